"""The complete collection run: fetch the roster, fetch every listed member's expense
pages, land both, then load them into the store.

Fetched pages are landed (written and committed) before anything reads them, because
re-evaluating a fetch would call the API again and could return different pages.

A read that broke off is continued under its run: the landed pages tell how far each member was read, and
:func:`resume_expenses` asks only for the pages from there on. Pages of all reads form one sequence when they are decoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.loadstats import fetch_plan
from spendlens.plans.load import collect_and_load
from spendlens.plans.store import Store
from spendlens.sources import http
from spendlens.sources.pages import NO_RECORDS, pages_with_stops, roster_records


def land_pages(store: Store, name: str, pages: DataFrame) -> DataFrame:
    """Write fetched pages once under ``raw/load=<name>`` and return the landed copy."""
    return store.write_table("raw", name, pages)


def fetch_roster(
    store: Store,
    run_id: int,
    options: http.FetchOptions = http.FetchOptions(),
    transport_factory: Callable = http.default_transport_factory,
) -> DataFrame:
    """Read the roster pages of one run and land them."""
    pages = http.read_pages(http.roster_key(store.spark), run_id, 1, options, transport_factory)
    return land_pages(store, f"run-{run_id}-roster", pages)


def fetch_expenses(
    store: Store,
    run_id: int,
    members: DataFrame,
    max_parallel: int = 5,
    options: http.FetchOptions = http.FetchOptions(),
    transport_factory: Callable = http.default_transport_factory,
) -> DataFrame:
    """Read the expense pages of every member id in ``members`` and land them."""
    keys = members.select(F.col("member_id").cast("long")).filter(F.col("member_id").isNotNull()).distinct()
    pages = http.read_pages(keys, run_id, max_parallel, options, transport_factory)
    return land_pages(store, f"run-{run_id}-expenses", pages)


def read_progress(landed: DataFrame) -> DataFrame:
    """``member_id``, ``next_page`` to read, and whether the member is ``finished`` (a page without records came)."""
    stop = F.max("stop_page")
    return pages_with_stops(landed).groupBy("member_id").agg(
        F.coalesce(stop, F.max("page") + 1).cast("int").alias("next_page"),
        F.coalesce(F.max("stop_reason") == NO_RECORDS, F.lit(False)).alias("finished"),
    )


def resume_expenses(
    store: Store,
    run_id: int,
    max_parallel: int = 5,
    options: http.FetchOptions = http.FetchOptions(),
    transport_factory: Callable = http.default_transport_factory,
) -> DataFrame:
    """Continue a run's expense read where it ended for each member, and land the new pages.

    The progress is stored as a table of its own. Finished members are not asked for again.
    """
    name = f"run-{run_id}-expenses"
    reads = [ident for ident in store.commits("raw") if ident == name or ident.startswith(f"{name}-")]
    landed = store.spark.read.parquet(*[store.path("raw", "load", ident) for ident in reads])
    progress = store.write_table("progress", f"{name}-{len(reads)}", read_progress(landed))
    pages = http.read_pages(progress.where("not finished"), run_id, max_parallel, options, transport_factory)
    return land_pages(store, f"{name}-{len(reads) + 1}", pages)


def collection_run(
    store: Store,
    run_id: int,
    max_parallel: int = 5,
    options: http.FetchOptions = http.FetchOptions(),
    transport_factory: Callable = http.default_transport_factory,
) -> DataFrame:
    """Fetch, land and load one run; returns the expense store after the load."""
    roster = fetch_roster(store, run_id, options, transport_factory)
    plan = fetch_plan(roster_records(roster))
    expenses = fetch_expenses(store, run_id, plan, max_parallel, options, transport_factory)
    return collect_and_load(store, roster.unionByName(expenses), f"run-{run_id}")
