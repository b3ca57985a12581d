import pytest

from quotawise.schema import AGENT_SALES, PRODUCTS
from quotawise.sources import jdbc
from quotawise.sources.store import _ident
from quotawise.sources.tables import table_path


def test_jdbc_reads_with_declared_types():
    assert jdbc._custom_schema(AGENT_SALES) == (
        "sale_ts TIMESTAMP_NTZ, agent_id BIGINT, product_id BIGINT, "
        "quantity DECIMAL(12,2), unit_price DECIMAL(12,2), recorded_at TIMESTAMP_NTZ"
    )
    assert "list_price DECIMAL(12,2)" in jdbc._custom_schema(PRODUCTS)
    assert jdbc.RANGE_COLUMNS["agent_sales"] == "sale_ts"


def test_store_accepts_only_plain_identifiers():
    assert _ident("qw_store") == "qw_store"
    # Made-up hostile names: they must be refused, not spliced into DDL.
    for bad in ("x; DROP TABLE agents", "a.b", "name'", ""):
        with pytest.raises(ValueError):
            _ident(bad)


def test_table_paths():
    assert table_path("/data/extracts/", "agents") == "/data/extracts/agents.parquet"
