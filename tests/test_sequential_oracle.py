"""The run-by-run load against DuckDB applying the one-load reference SQL run after run."""

import duckdb
import pytest

from spendlens.plans import load
from spendlens.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows


def duckdb_sequential(tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE TABLE all_pages AS SELECT * FROM read_parquet('{tables_dir}/raw_pages.parquet')")
    con.execute(f"CREATE TABLE expenses AS SELECT * FROM read_parquet('{tables_dir}/expenses.parquet')")
    con.execute(f"CREATE TABLE members AS SELECT * FROM read_parquet('{tables_dir}/members.parquet')")
    runs = [r[0] for r in con.execute("SELECT DISTINCT run_id FROM all_pages ORDER BY 1").fetchall()]
    for run in runs:
        con.execute(f"CREATE OR REPLACE VIEW raw_pages AS SELECT * FROM all_pages WHERE run_id = {run}")
        con.execute(f"CREATE TABLE next_expenses AS {reference_sql('collect_and_load')}")
        con.execute(f"CREATE TABLE next_members AS {reference_sql('roster_refresh')}")
        con.execute("DROP TABLE expenses")
        con.execute("DROP TABLE members")
        con.execute("ALTER TABLE next_expenses RENAME TO expenses")
        con.execute("ALTER TABLE next_members RENAME TO members")
    rows = con.execute("SELECT doc_id, member_id, doc_date, amount, category FROM expenses").fetchall()
    con.close()
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sequential_load_matches_duckdb(spark, scale):
    from tests.conftest import data_root

    tables_dir = f"{data_root()}/{scale}"
    got = load.sequential_run_load_job(spark, tables_dir).collect()
    assert_same_rows(got, duckdb_sequential(tables_dir))
