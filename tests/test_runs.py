"""Loading many runs at once against loading them one after another in plain Python. All pages are made up for the test."""

import datetime as dt
import json
import random

from spendlens import schemas
from spendlens.plans.load import sequential_run_load
from spendlens.plans.store import Store
from spendlens.plans.workspace import new_workspace
from spendlens.streaming import loader

DAY = dt.date(2024, 1, 1)
RUNS, MEMBERS = range(1, 25), range(1, 7)


def made_up_runs(rng):
    """Records ``(code, day)`` of every run and member; members share codes, and codes change their dates."""
    record = lambda run: (f"c{rng.randrange(90)}", run + rng.randrange(12))
    return {(run, member): [record(run) for _ in range(rng.randrange(1, 5))] for run in RUNS for member in MEMBERS}


def landed_pages(runs):
    at = dt.datetime(2024, 12, 2, tzinfo=dt.timezone.utc)
    when = lambda day: (DAY + dt.timedelta(days=day)).isoformat()
    for (run, member), records in runs.items():
        rows = [{"codDocumento": code, "dataDocumento": when(day), "valorDocumento": run} for code, day in records]
        yield run, member, 1, 200, json.dumps({"dados": rows}), None, at
    for run in RUNS:
        # The roster of a later run counts, also if it was fetched earlier.
        roster = json.dumps({"dados": [{"id": run % 5, "nome": f"name {run}"}]})
        yield run, None, 1, 200, roster, None, at - dt.timedelta(days=run)


def run_after_run(runs, stored):
    """Code -> (member, day, run) once every run has been loaded against what the earlier ones left."""
    store = {code: (member, day, 0) for code, member, day in stored}
    for run in RUNS:
        marks = {}
        for member, day, _ in store.values():
            marks[member] = max(day, marks.get(member, day))
        for member in MEMBERS:
            for code, day in runs[run, member]:
                if day > marks.get(member, -1) and code not in store:
                    store[code] = (member, day, run)
    return store


def test_many_runs_are_one_load_with_the_result_of_loading_each(spark):
    rng = random.Random(3)
    runs, stored = made_up_runs(rng), [("c1", 1, 6), ("c2", 2, 3)]
    expenses = [(code, member, DAY + dt.timedelta(days=day), None, None) for code, member, day in stored]
    members = [(0, "old", "A", "X"), (9, "kept", "B", "Y")]
    base = spark.createDataFrame(members, schemas.MEMBERS), spark.createDataFrame(expenses, schemas.EXPENSES)
    work = new_workspace(spark, "runs-test")
    raw = spark.createDataFrame(list(landed_pages(runs)), schemas.RAW_PAGES)
    raw.coalesce(1).write.parquet(f"{work}/landing/0")
    at_once, streamed = (Store(spark, f"{work}/{name}", *base) for name in ("at-once", "streamed"))
    sequential_run_load(at_once, raw)
    loader.run_stream(spark, f"{work}/landing/*", streamed, f"{work}/checkpoint")
    expected = run_after_run(runs, stored)
    for store in (at_once, streamed):
        got = {r.doc_id: (r.member_id, (r.doc_date - DAY).days, int(r.amount or 0)) for r in store.expenses().collect()}
        assert got == expected
        names = {r.member_id: r.name for r in store.members().collect()}
        assert names == {9: "kept", **{run % 5: f"name {run}" for run in RUNS}}
        assert len(store.commits("expenses")) == len(store.commits("members")) == 1
