"""A hand-made load: each landed record has one expected outcome."""

import json
from decimal import Decimal

import pytest

from spendlens.operators import ingest, loadstats
from spendlens.plans.load import collect_and_load
from spendlens.plans.store import Store
from spendlens.plans.workspace import new_workspace
from spendlens.sources import pages
from tests.fixtures import day, expenses_df, members_df, raw_pages_df


def expense_page(*records):
    return json.dumps({"dados": list(records)})


# Made-up expense records: (dataDocumento, codDocumento, valorDocumento); a missing key is left out.
A = {"dataDocumento": "2024-03-31T10:00:00", "codDocumento": "n1", "valorDocumento": 1}
B = {"dataDocumento": "2024-04-02T00:00:00", "codDocumento": 7001, "valorDocumento": 10.5}
C = {"dataDocumento": "2024-04-03", "codDocumento": 7001, "valorDocumento": 99}
Dd = {"dataDocumento": "2024-04-04", "codDocumento": "d06", "valorDocumento": 2}
E = {"dataDocumento": None, "codDocumento": "n2", "valorDocumento": 3}
F_ = {"dataDocumento": "2024-04-05", "valorDocumento": 4}
G = {"dataDocumento": "2023-12-01", "codDocumento": "A-1", "valorDocumento": 5}
H = {"dataDocumento": "2023-12-09", "codDocumento": "A-2", "valorDocumento": 6}

LANDED = [
    (1, None, 1, 200, '{"dados":[{"id":1,"nome":"Ana","siglaPartido":"PC","siglaUf":"SP"},{"id":6,"nome":"Gil"}]}'),
    (1, None, 2, 200, '{"dados":[{"id":7,"nome":"Ivo","siglaPartido":null,"siglaUf":"AM"}]}'),
    (1, None, 3, 200, "<html>"),
    (1, None, 4, 200, '{"dados":[{"id":8,"nome":"Lia"}]}'),
    (1, 1, 1, 200, expense_page(A, B, C, Dd, E, F_)),
    (1, 1, 2, 200, '{"dados":[]}'),
    (1, 5, 1, 200, expense_page(G)),
    (1, 5, 2, 404, ""),
    (1, 5, 3, 200, expense_page(H)),
]


@pytest.fixture(scope="module")
def raw(spark):
    return raw_pages_df(spark, LANDED)


def test_roster_decode(raw):
    roster = pages.roster_records(raw)
    members = ingest.normalize_members(roster)
    rows = sorted((r.member_id, r.name, r.party, r.state) for r in members.collect())
    assert rows == [(1, "Ana", "PC", "SP"), (6, "Gil", "S/P", "??"), (7, "Ivo", None, "AM")]


def test_load_report(raw):
    rows = {(r.member_id,): (r.pages, r.pages_kept, r.records, r.stop_page, r.stop_reason)
            for r in loadstats.load_report(raw).collect()}
    assert rows[(None,)] == (4, 2, 3, 3, "invalid_json")
    assert rows[(1,)] == (2, 1, 6, 2, "no_records")
    assert rows[(5,)] == (3, 1, 1, 2, "http_404")


def test_outcomes(spark, raw):
    stored = expenses_df(spark)
    recs = pages.expense_records(raw, keep_record=True)
    appended = {r.doc_id: (r.member_id, r.doc_date, r.amount) for r in ingest.appended_expenses(
        ingest.normalize_expenses(recs), stored).collect()}
    assert appended == {"7001": (1, day("2024-04-02"), Decimal("10.50")), "A-1": (5, day("2023-12-01"), Decimal("5.00"))}
    rejects = [(r.source, r.member_id, r.reason) for r in loadstats.rejected_records(
        pages.roster_records(raw, keep_record=True), recs).collect()]
    assert rejects == [("expense", 1, "no_key")]
    summary = {r.member_id: tuple(r)[1:] for r in loadstats.load_member_summary(recs, stored).collect()}
    # records, undated, rejected, before_mark, already_stored, repeated, appended
    assert summary[1] == (6, 1, 1, 1, 1, 1, 1)
    assert summary[5] == (1, 0, 0, 0, 0, 0, 1)


def test_store_after_load_and_replay(spark, raw):
    store = Store(spark, new_workspace(spark, "golden-store"), members_df(spark), expenses_df(spark))
    first = collect_and_load(store, raw, "load-1").collect()
    assert len(first) == 17 and store.members().count() == 7
    again = collect_and_load(store, raw, "load-1").collect()
    replay = collect_and_load(store, raw, "load-2").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first)) == sorted(map(tuple, replay))
    members = {r.member_id: (r.name, r.party, r.state) for r in store.members().collect()}
    assert members[1] == ("Ana", "PC", "SP") and members[7] == ("Ivo", None, "AM") and 8 not in members
    rejects = spark.read.parquet(store.path("rejects", "load", "load-1")).collect()
    assert [r.reason for r in rejects] == ["no_key"]
