"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from spendlens.plans import analytics, ingestion, load, streams
from spendlens.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_rows

SPECIAL = {
    "build_ledger": analytics.build_ledger_table,
    "roster_refresh": load.roster_refresh_job,
    "collect_and_load": load.collect_and_load_job,
    "ledger_after_load": load.ledger_after_load,
    "roster_refresh_stream": streams.roster_refresh_stream,
    "page_status_stream": streams.page_status_stream,
    "outlier_alert_stream": streams.outlier_alert_stream,
    "refresh_stored_documents": load.refresh_stored_documents,
}


def job(name):
    if name in SPECIAL:
        return SPECIAL[name]
    for module in (analytics, ingestion):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


ORDERED = {"outlier_documents", "expense_detail"}


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    from tests.conftest import data_root

    tables_dir = f"{data_root()}/{scale}"
    df = job(name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
