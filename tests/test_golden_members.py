"""Party switches, state medians, suppliers and double claims on rows worked out by hand. All data is made up."""

import datetime as dt
from decimal import Decimal

from spendlens import schemas
from spendlens.operators import claims, members
from tests.fixtures import D, day, expenses_df, members_df

TERMS = [
    (1, 1, "PA", day("2024-01-05")),
    (2, 1, "PA", day("2024-01-20")),  # repeats the party held: no switch
    (3, 1, "PX", day("2024-02-01")),
    (4, 1, None, day("2024-02-01")),  # corrects the entry above
    (5, 1, "PB", day("2024-03-31")),
    (6, 2, "PA", day("2024-01-01")),
    (7, 8, "PA", day("2024-01-01")),  # not a stored member
    (8, 8, "PB", day("2024-02-01")),
]


def test_party_switches(spark):
    terms = spark.createDataFrame(TERMS, schemas.PARTY_TERMS)
    rows = members.party_switch_spend(expenses_df(spark), members_df(spark), terms).orderBy("switch_date").collect()
    # d05 is dated before the first known party; d01 and d02 fall under PA, d03 under null, d04 under PB.
    assert [tuple(r) for r in rows] == [
        (1, day("2024-02-01"), "Ana", "PA", None, 2, D("9800.00"), 1, D("150.00")),
        (1, day("2024-03-31"), "Ana", None, "PB", 1, D("150.00"), 1, D("50.00")),
    ]


def test_state_median_of_an_even_number_of_members(spark):
    people = [(1, "A", "P", "SP"), (2, "B", "P", "SP"), (3, "C", "P", "??"), (4, "D", None, "RJ")]
    spend = [("a", 1, day("2024-01-01"), D("10"), None), ("b", 1, day("2024-02-01"), D("20"), None),
             ("c", 2, day("2024-01-01"), D("45"), None), ("d", 3, day("2024-01-01"), D("9"), None),
             ("e", 4, day("2024-01-01"), None, None)]
    rows = members.member_vs_state_median(expenses_df(spark, spend), members_df(spark, people)).orderBy("member_id").collect()
    assert [(r.member_id, r.months, r.monthly_mean, r.n_members, r.state_median, r.ratio) for r in rows] == [
        (1, 2, 15.0, 2, 30.0, 0.5), (2, 1, 45.0, 2, 30.0, 1.5), (4, 1, 0.0, 1, 0.0, None)]


def test_namesakes_stay_apart(spark):
    ledger = expenses_df(spark).join(members_df(spark), "member_id")
    rows = members.house_overview_by_id(ledger).collect()
    overall = next(r for r in rows if r.section == "overall")
    people = sorted((r.position, r.member_id) for r in rows if r.section == "member")
    assert overall.n_members == 4 and people == [(1, 1), (2, 2), (3, 4), (4, 3)]
    assert sum(r.total for r in rows if r.section == "member") == overall.total
    empty = members.house_overview_by_id(ledger.where("false")).collect()
    assert [(r.section, r.total, r.n_members, r.mean_per_member) for r in empty] == [("overall", Decimal(0), 0, 0.0)]


INCOMING = "run_id bigint, member_id bigint, page int, pos int, doc_id string, doc_date date, amount decimal(18,2), category string, fetched_at timestamp, supplier string"


def test_suppliers_and_refreshed_documents(spark):
    at = lambda hour: dt.datetime(2024, 5, 1, hour)
    rows = [
        (1, 1, 1, 0, "d02", day("2024-01-31"), D("200.00"), "FUEL", at(1), "Shop"),
        (2, 1, 1, 0, "d02", day("2024-01-31"), None, "FUEL", at(2), "Shop"),
        (2, 2, 1, 0, "d03", day("2024-01-01"), D("7.00"), "FUEL", at(2), "Shop"),  # stored under another member
        (2, 1, 1, 1, "d04", day("2024-03-31"), D("50.00"), "POST", at(2), None),
        (2, 3, 1, 1, "n1", day("2024-03-31"), D("7.00"), "POST", at(2), "Shop"),
    ]
    versions = spark.createDataFrame(rows, INCOMING)
    suppliers = {r.supplier: tuple(r)[1:] for r in claims.supplier_payments(versions).collect()}
    assert suppliers == {"Shop": (3, 3, D("14.00"), 2, D("7.00"), 0.5), None: (1, 1, D("50.00"), 1, D("50.00"), 1.0)}
    refreshed = claims.refreshed_documents(expenses_df(spark), versions)
    assert [(r.doc_id, r.amount) for r in refreshed.where("amended").collect()] == [("d02", None)]
    assert refreshed.count() == expenses_df(spark).count()
    again = claims.refreshed_documents(refreshed.drop("amended"), versions)
    assert again.where("amended").isEmpty()


def test_claims_under_several_codes(spark):
    stored = [("a", 1, day("2024-01-01"), D("-5"), None), ("b", 1, day("2024-01-01"), D("0"), "X"), ("c", 1, day("2024-01-01"), D("0"), "X")]
    new = [("A", 1, day("2024-01-01"), D("-5"), None), ("d", 1, day("2024-01-01"), None, None), ("e", 1, day("2024-01-01"), None, None)]
    rows = claims.double_counted_claims(expenses_df(spark, stored), expenses_df(spark, new)).collect()
    assert [tuple(r) for r in rows] == [(1, day("2024-01-01"), D("-5"), None, ["A", "a"], 2, 1, D("-5"))]
