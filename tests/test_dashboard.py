"""One dashboard refresh gives the same figures as the standalone jobs."""

import pytest

from spendlens.plans import analytics, dashboard


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_sections_equal_standalone_jobs(spark, scale):
    from tests.conftest import data_root

    tables_dir = f"{data_root()}/{scale}"
    index = dashboard.dashboard_report(spark, tables_dir, start="2023-01", end="2024-06").collect()
    assert len(index) == 12
    for section in index:
        got = sorted(map(repr, spark.read.parquet(section.path).collect()))
        job = getattr(analytics, section.section)
        if section.section in ("category_index",):
            expected_df = job(spark, tables_dir)
        else:
            expected_df = job(spark, tables_dir, start="2023-01", end="2024-06")
        assert got == sorted(map(repr, expected_df.collect())), section.section
        assert section.rows == len(got)
