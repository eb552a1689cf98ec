"""Turnover, outliers, figures, spend levels, supplier names and live spenders against plain computations."""

import datetime as dt
import itertools
import math
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from spendlens.operators import figures, levels, suppliers
from spendlens.plans import analytics, audit, ingestion
from spendlens.plans.store import Store
from spendlens.plans.workspace import new_workspace
from spendlens.schemas import EXPENSES
from spendlens.sources.pages import expense_records
from spendlens.sources.tables import read_expenses, table_path
from spendlens.streaming import top_spenders


def test_turnover_matches_exact_sets(spark, odd):
    ledger = analytics.ledger(spark, odd).collect()
    months = sorted({row.month for row in ledger})
    for a, b in [((None, None), (None, None)), (("2020-01", "2020-12"), ("2020-06", "2021-03")), (("2030-01", "2030-02"), ("2021-01", "2021-01"))]:
        year = lambda month, n: f"{(int(month[:4]) * 12 + int(month[5:]) - 1 + n) // 12:04}-{(int(month[5:]) - 1 + n) % 12 + 1:02}"
        period_a = (a[0] or months[0], a[1] or year(months[0], 11))
        period_b = (b[0] or year(months[-1], -11), b[1] or months[-1])
        seen = defaultdict(lambda: (set(), set()))
        for row in ledger:
            for i, (start, end) in enumerate((period_a, period_b)):
                if row.party is not None and row.name is not None and start <= row.month <= end:
                    seen[row.party][i].add(row.name)
        got = {row.party: tuple(row)[1:] for row in analytics.spender_turnover(spark, odd, *a, *b).collect()}
        assert got == {party: (len(x & y), len(y - x), len(x - y)) for party, (x, y) in seen.items()}


@pytest.mark.parametrize("period", [(None, None), ("2021-02", "2022-07")])
def test_category_outliers_hold_against_the_median(spark, sf01, period):
    rows = analytics.period(spark, sf01, *period).where("category is not null and amount is not null").collect()
    found = analytics.category_outliers(spark, sf01, *period).collect()
    typical = {row.category: row.typical for row in found}
    amounts = defaultdict(list)
    for row in rows:
        amounts[row.category].append(row.amount)
    for category, limit in typical.items():
        values = amounts[category]
        assert sum(v <= limit for v in values) >= 0.49 * len(values) and sum(v >= limit for v in values) >= 0.49 * len(values)
    expected = {row.doc_id for row in rows if row.category in typical and row.amount > 10 * typical[row.category]}
    assert {row.doc_id for row in found} == expected and len(found) == len(expected) > 50


def best_cuts(values, least=6):
    """The best segmentation by trying all."""
    n = len(values)
    if n < 2 * least or len(set(values)) == 1:
        return [0]
    spread = lambda part: sum((x - sum(part) / len(part)) ** 2 for x in part)
    v = spread(values) / n
    options = []
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                options.append((sum(spread(values[a:b]) for a, b in zip(edges, edges[1:])) + 2 * v * math.log(n) * k, k, cuts))
    lowest = min(option[0] for option in options)
    return [0, *min(option[1:] for option in options if option[0] < lowest + 1e-9 * n * v)[1]]


def test_level_starts_equal_trying_all_segmentations():
    rnd, cut = random.Random(4), 0
    for _ in range(150):
        n = rnd.choice([1, 5, 11, 12, 13, 18, 20, 25])
        steps = [rnd.choice([0, 0, 500, 9_000]) for _ in range(n // 6 + 1)]
        values = [steps[i // 6] + rnd.choice([0, 0, 1, rnd.randrange(800)]) for i in range(n)]
        assert levels.level_starts(values) == best_cuts(values)
        cut += len(best_cuts(values)) > 1
    assert cut > 20 and levels.level_starts([1, 2] * 12) == best_cuts([1, 2] * 12)


def test_spend_levels_cover_every_series(spark, odd):
    series = defaultdict(dict)
    for row in analytics.monthly_series_all_members(spark, odd).collect():
        series[row.member_label][row.month] = row.total
    stretches = defaultdict(list)
    for row in analytics.spend_level_changes(spark, odd).collect():
        stretches[row.member_label].append(row)
    assert set(stretches) == set(series)
    for label, rows in stretches.items():
        months, before = sorted(series[label]), None
        for row in sorted(rows, key=lambda row: row.first_month):
            part, months = months[: row.n_months], months[row.n_months :]
            assert (row.first_month, row.last_month) == (part[0], part[-1])
            mean = float(sum(series[label][month] for month in part) / len(part))
            assert math.isclose(row.mean_total, mean, abs_tol=1e-6)
            assert row.change is None if before is None else math.isclose(row.change, mean - before, abs_tol=1e-6)
            before = mean
        assert not months


NAMES = ["Café São João Ltda.", "CAFE  SAO-JOAO LTDA", "Cafe Sao Joao", "Posto Alvorada", "Posto Alvorada II", "Auto Posto Alvorada", "...", "", "A", "a!", "Ä", "B2", "b 2"]


@pytest.mark.parametrize("least", [0.3, 0.7, 1.0])
def test_supplier_matches_equal_all_pairs(spark, least):
    rnd = random.Random(2)
    words = "posto hotel aereo grafica alvorada central mineira norte sul editora".split()
    made = {" ".join(rnd.choices(words, k=rnd.randrange(1, 4))) for _ in range(120)}
    made |= {name[:-1] + rnd.choice("xyz") for name in list(made)[:40]}
    rows = [(name, Decimal(i)) for i, name in enumerate(sorted({*NAMES, *made}))] + [(None, Decimal(5))]
    payments = spark.createDataFrame(rows, "supplier string, total decimal(38,2)")
    pieces = {}
    for name, total in rows:
        plain = suppliers.plain_name(name or "")
        if plain.strip():
            pieces[name] = {plain[i : i + 3] for i in range(len(plain) - 2)}, total
    expected = []
    for a, b in itertools.combinations(sorted(pieces), 2):
        (x, total_a), (y, total_b) = pieces[a], pieces[b]
        if len(x & y) / len(x | y) >= least:
            expected.append((a, b, len(x & y) / len(x | y), total_a, total_b))
    assert sorted(map(tuple, suppliers.supplier_name_matches(payments, least).collect())) == expected and expected


def test_plain_names():
    assert suppliers.plain_name("  Café  SÃO-joão & Cia. nº 12 ") == " cafe sao joao cia nº 12 "


def test_live_spenders_stay_within_their_bounds(spark):
    rnd, work = random.Random(8), new_workspace(spark, "live-test")
    exact, seen = defaultdict(Decimal), 0
    for turn in range(4):
        rows = []
        for i in range(4_000):
            member = rnd.choice([1, 2, 3, rnd.randrange(10, 20), rnd.randrange(100, 3_000)]) if turn != 2 else rnd.randrange(5_000, 9_000)
            amount = rnd.choice([None, Decimal(0), Decimal("-50.00"), Decimal(rnd.randrange(1, 90_000)) / 100])
            rows.append((f"{turn}-{i}", member, dt.date(2024, 1, 1), amount, None))
            exact[member] += max(amount or 0, 0)
        spark.createDataFrame(rows, EXPENSES).repartition(2).write.parquet(f"{work}/in/{turn}")
        found = top_spenders.run_top_spenders(spark, f"{work}/in/*", f"{work}/out", f"{work}/checkpoint", 1).collect()
        whole = sum(exact.values())
        for row in found:
            assert row.low <= exact[row.member_id] <= row.high and row.high - row.low <= whole / 200
            assert exact[row.member_id] * 200 >= whole
        assert {member for member, spent in exact.items() if spent * 100 > whole} <= {row.member_id for row in found}
        seen += len(found)
    assert seen > 10


def test_audit_list_names_every_reason(spark, odd):
    rows = audit.audit_worklist(spark, odd).collect()
    reasons = defaultdict(set)
    for row in analytics.outlier_documents_all_members(spark, odd).collect():
        reasons[row.doc_id].add("outlier")
    for row in ingestion.double_counted_claims(spark, odd).collect():
        for code in row.doc_ids:
            reasons[code].add("repeated_claim")
    for row in ingestion.doc_id_conflicts(spark, odd).collect():
        reasons[row.doc_id].add("conflict")
    for row in analytics.orphan_expenses(spark, odd).collect():
        reasons[row.doc_id].add("orphan")
    stored = {row.doc_id: tuple(row) for row in read_expenses(spark, table_path(odd, "expenses")).collect()}
    expected = [(*stored[code], sorted(why)) for code, why in reasons.items() if code in stored]
    expected.sort(key=lambda row: (-len(row[5]), row[3] is None, -(row[3] or 0), row[0]))
    assert [tuple(row) for row in sorted(rows, key=lambda row: row.position)] == [(*row, i) for i, row in enumerate(expected, 1)]
