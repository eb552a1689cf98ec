"""The paged reader against an in-process fake API (no network, no server)."""

import json

from spendlens.operators import loadstats
from spendlens.sources import http

FAST = http.FetchOptions(pause_seconds=0.0, retries=2, backoff_seconds=0.0)


class FakeApi:
    """Made-up API: member 1 has two pages; member 2 answers 503 once, then 200; member 3 always fails."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url, params, timeout):
        page = params["pagina"]
        key = (url, page)
        self.calls[key] = self.calls.get(key, 0) + 1
        if url.endswith("/deputados"):
            recs = [{"id": 1, "nome": "Ana"}, {"id": 2, "nome": "Bia"}, {"id": 3, "nome": "Caio"}] if page == 1 else []
            return 200, json.dumps({"dados": recs})
        member = int(url.split("/")[-2])
        if member == 3:
            raise ConnectionError("connection refused")
        if member == 2 and page == 1 and self.calls[key] == 1:
            return 503, ""
        n = 2 if member == 1 else 1
        recs = [{"codDocumento": f"{member}-{page}", "dataDocumento": "2024-06-01"}] if page <= n else []
        return 200, json.dumps({"dados": recs})


def factory(options):
    return FakeApi()


def test_roster_and_expense_reads(spark):
    roster = http.read_pages(http.roster_key(spark), 7, 1, FAST, factory).collect()
    assert [(r.page, r.status) for r in roster] == [(1, 200), (2, 200)]
    keys = spark.createDataFrame([(1,), (2,), (3,)], "member_id bigint")
    landed = http.read_pages(keys, 7, 3, FAST, factory).cache()
    rows = sorted((r.member_id, r.page, r.status, r.error) for r in landed.collect())
    assert rows[:3] == [(1, 1, 200, None), (1, 2, 200, None), (1, 3, 200, None)]
    assert (2, 1, 200, None) in rows  # retried after a 503
    failed = [r for r in rows if r[0] == 3]
    assert len(failed) == 1 and failed[0][2] is None and "ConnectionError" in failed[0][3]
    report = {r.member_id: r.stop_reason for r in loadstats.load_report(landed).collect()}
    assert report == {1: "no_records", 2: "no_records", 3: "http_null"}


def test_roster_requests_wait_longer():
    waits = []

    def answer(url, params, timeout):
        waits.append(timeout)
        return 200, '{"dados": []}'

    options = http.FetchOptions(pause_seconds=0.0, timeout_seconds=3.0, roster_timeout_seconds=8.0)
    for member in (None, 5):
        assert len(list(http.read_key(answer, 1, member, "made-up", {}, options))) == 1
    assert waits == [8.0, 3.0]


def test_is_terminal():
    assert http.is_terminal(404, '{"dados":[1]}')
    assert http.is_terminal(200, "  ")
    assert http.is_terminal(200, "<html>")
    assert http.is_terminal(200, '{"dados":[]}')
    assert http.is_terminal(200, "[1]")
    assert not http.is_terminal(200, '{"dados":[{"a":1}]}')


def test_collection_run_fetches_lands_and_loads(spark):
    from spendlens.plans.collect import collection_run
    from spendlens.plans.store import Store
    from spendlens.plans.workspace import new_workspace
    from tests.fixtures import expenses_df, members_df

    store = Store(spark, new_workspace(spark, "collection-test"), members_df(spark), expenses_df(spark))
    after = collection_run(store, 1, max_parallel=2, options=FAST, transport_factory=factory)
    added = sorted(r.doc_id for r in after.collect() if not r.doc_id.startswith("d"))
    assert added == ["1-1", "1-2", "2-1"]  # member 3 failed and is isolated
    landed = spark.read.parquet(store.path("raw", "load", "run-1-expenses"))
    assert landed.filter("member_id = 3").count() == 1
    members = {r.member_id: r.name for r in store.members().collect()}
    assert members[2] == "Bia" and members[3] == "Caio"
