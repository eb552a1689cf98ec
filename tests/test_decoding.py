"""Which landed bodies count as pages. All bodies are made up for the test."""

import datetime as dt

import pytest

from spendlens import schemas
from spendlens.operators.loadstats import load_report
from spendlens.plans import load
from spendlens.sources import pages
from spendlens.sources.http import is_terminal

RECORD = '{"codDocumento": 7, "dataDocumento": "2024-05-01", "valorDocumento": 1.5}'
BODIES = {
    '{"dados": [%s]}' % RECORD: "none",
    '{"dados": [%s]} junk' % RECORD: "invalid_json",
    '{"dados": [%s]}}' % RECORD: "invalid_json",
    '{"dados": [{"codDocumento": 1, "codDocumento": 2}]}': "none",
    '{"dados": [{"codDocumento": NaN}]}': "invalid_json",
    '{"dados": []}': "no_records",
    '{"dados": null}': "no_records",
    "[1]": "no_records",
    "\u00a0 \u2003\n": "blank",
    "": "blank",
    "<html>": "invalid_json",
}


def landed(spark, rows):
    at = dt.datetime(2024, 12, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(run, member, page, 200, body, None, at) for run, member, page, body in rows], schemas.RAW_PAGES)


def test_decoder_and_reader_agree_on_every_body(spark):
    raw = landed(spark, [(1, i, 1, body) for i, body in enumerate(BODIES)])
    reasons = {row.member_id: row.stop_reason for row in load_report(raw).collect()}
    assert [reasons[i] for i in range(len(BODIES))] == list(BODIES.values())
    assert [is_terminal(200, body) for body in BODIES] == [reason != "none" for reason in BODIES.values()]


def test_the_last_value_of_a_repeated_key_counts(spark):
    raw = landed(spark, [(1, 5, 1, '{"dados": [{"codDocumento": 1, "codDocumento": 2}]}')])
    assert [row.doc_code for row in pages.expense_records(raw).collect()] == ["2"]


def test_a_numeric_code_keeps_its_digits(spark):
    codes = ["7", "1.50", "-0.0", "1.0e3", "2E+05", "9" * 42, "12345678901234567890"]
    texts = ['"0012"', r'"say \"codDocumento\": 1.50, twice"']
    body = '{"dados": [%s]}' % ", ".join('{"codDocumento" : %s , "tipoDespesa": "x"}' % code for code in codes + texts)
    found = pages.expense_records(landed(spark, [(1, 5, 1, body), (1, 6, 1, '{"dados": [{"codDocumento": 01.50}]}')])).collect()
    assert [row.doc_code for row in sorted(found, key=lambda row: row.pos)] == [*codes, "0012", 'say "codDocumento": 1.50, twice']


def test_pages_that_land_later_for_a_loaded_run_are_loaded(spark, sf001):
    store = load.open_store(spark, sf001)
    before = store.expenses().count()
    body = '{"dados": [{"codDocumento": "%s", "dataDocumento": "2999-01-01", "valorDocumento": 1}]}'
    first = landed(spark, [(9, 1, 1, body % "made-up-1")])
    both = first.unionByName(landed(spark, [(9, 2, 1, body % "made-up-2")]))
    for raw, added in ((first, 1), (both, 2), (both, 2)):
        assert load.collect_and_load(store, raw, load.load_id_for(raw)).count() == before + added


@pytest.mark.parametrize("lookback_days, late", [(0, False), (10, True), (None, True)])
def test_a_late_document_loads_with_a_lookback(spark, sf001, lookback_days, late):
    store = load.open_store(spark, sf001)
    member, mark = store.marks().orderBy("member_id").first()
    day = mark - dt.timedelta(days=5)
    body = '{"dados": [{"codDocumento": "made-up-late", "dataDocumento": "%s", "valorDocumento": 1}]}' % day
    raw = landed(spark, [(9, member, 1, body)])
    after = load.collect_and_load(store, raw, load.load_id_for(raw), lookback_days)
    assert after.where("doc_id = 'made-up-late'").isEmpty() != late
