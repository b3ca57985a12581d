import os

import pytest
from pyspark.errors import AnalysisException

from quotawise import cli


def test_cli_writes_a_job_result(spark, sf_dir, scratch):
    out = os.path.join(scratch, "cli-band-counts")
    assert cli.main(["band_counts", sf_dir, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["year", "band", "periods", "agents"]
    assert written.count() > 0
    # An existing output folder is refused, not replaced.
    with pytest.raises(AnalysisException):
        cli.main(["band_counts", sf_dir, out])


def test_cli_knows_every_batch_job():
    assert {"kpi_dashboard", "sales_details", "constraint_audit", "seed_setup"} <= set(cli.JOBS)
