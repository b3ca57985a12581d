"""Command line: run one job over a data folder and write its result.

    spark-submit --py-files quotawise.zip quotawise/__main__.py kpi_dashboard /data/extracts /data/out/kpi
    python -m quotawise current_metrics /data/extracts --show 20

The output is written as Parquet to a folder that must not exist yet (an
existing folder is never replaced), unless ``--show`` is given, in which case
the first rows are printed instead.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotawise.plans import (
    catalog,
    dashboard,
    details,
    generation,
    loads,
    people,
    progress,
    quality,
    refresh,
    setup,
    targets,
)
from quotawise.session import apply_recommended_conf

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "sales_lines": dashboard.sales_lines,
    "target_periods": dashboard.target_periods,
    "sale_period_assignment": dashboard.sale_period_assignment,
    "kpi_dashboard": dashboard.kpi_dashboard,
    "current_metrics": dashboard.current_metrics,
    "current_metrics_inclusive": dashboard.current_metrics_inclusive,
    "period_bands": dashboard.period_bands,
    "band_counts": dashboard.band_counts,
    "dashboard_display_values": dashboard.dashboard_display_values,
    "dashboard_for_user": dashboard.dashboard_for_user,
    "attainment_ranking": dashboard.attainment_ranking,
    "product_discount_report": catalog.product_discount_report,
    "sales_details": details.sales_details,
    "details_for_user": details.details_for_user,
    "agent_detail_text": details.agent_detail_text,
    "agent_statements": details.agent_statements,
    "derive_usernames": people.derive_usernames,
    "assign_ids": people.assign_ids,
    "match_credentials": people.match_credentials,
    "revenue_change_drivers": progress.revenue_change_drivers,
    "secret_spraying": people.secret_spraying,
    "target_allocation": targets.target_allocation,
    "failed_logins_by_user": people.failed_logins_by_user,
    "suspicious_login_inputs": people.suspicious_login_inputs,
    "username_characters": generation.username_characters,
    "product_at_position": generation.product_at_position,
    "generate_targets": generation.generate_targets,
    "generate_sales": generation.generate_sales,
    "constraint_audit": quality.constraint_audit,
    "null_violations": quality.null_violations,
    "length_violations": quality.length_violations,
    "key_violations": quality.key_violations,
    "folded_unique_violations": quality.folded_unique_violations,
    "orphan_rows": quality.orphan_rows,
    "target_date_violations": quality.target_date_violations,
    "repeated_sale_rows": quality.repeated_sale_rows,
    "agents_missing_targets": quality.agents_missing_targets,
    "unassigned_sales": quality.unassigned_sales,
    "late_sale_arrivals": quality.late_sale_arrivals,
    "sign_ins_after_failures": people.sign_ins_after_failures,
    "target_reached": progress.target_reached,
    "dashboard_history": progress.dashboard_history,
    "year_end_forecast": progress.year_end_forecast,
    "dashboard_refresh": refresh.dashboard_refresh,
    "load_with_quarantine": refresh.load_with_quarantine,
    "sales_ingest": loads.sales_ingest_job,
    "validated_load": loads.validated_load_job,
    "reset_and_reload": loads.reset_and_reload_job,
    "upsert_targets": loads.upsert_targets_job,
    "seed_setup": setup.seed_setup,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quotawise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet for the source tables")
    parser.add_argument("output", nargs="?", help="Parquet folder to write the result to")
    parser.add_argument("--show", type=int, metavar="N", help="print the first N rows instead")
    args = parser.parse_args(argv)
    if args.output is None and args.show is None:
        parser.error("give an output folder or --show N")
    spark = SparkSession.builder.appName(f"quotawise-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = JOBS[args.job](spark, args.data_dir)
    if args.show is not None:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0
