"""Column functions against plain Python on many values, odd ones included."""

import datetime as dt
import random
from decimal import Decimal

from spendlens.functions.columns import doc_date_from_text, member_label, money_text, month_key


def test_money_text_matches_python_formatting(spark):
    rng = random.Random(7)
    values = [Decimal("0.00"), Decimal("-0.01"), Decimal("999.99"), Decimal("1000.00"), Decimal("-1234567.89"),
              Decimal("9999999999999999.99"), None]
    values += [Decimal(rng.randint(-10**15, 10**15)) / 100 for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "amount decimal(18,2)")
    rows = df.select("amount", money_text("amount").alias("t"), money_text("amount", grouped=True).alias("g")).collect()
    for r in rows:
        if r.amount is None:
            assert r.t is None and r.g is None
        else:
            assert r.t == f"R$ {r.amount:.2f}"
            assert r.g == f"R$ {r.amount:,.2f}"


def test_doc_date_matches_python_parsing(spark):
    rng = random.Random(11)
    # Made-up date texts, many malformed on purpose.
    texts = ["2024-02-29", "2023-02-29", "2024-02-30T00:00:00", "2024-13-01", "31/12/2024", "2024-1-05",
             "2024-04-02 10:00:00", "2024-04-02T23:59:59.999", " 2024-04-02", "", "20240402", "0001-01-01"]
    for _ in range(300):
        texts.append(f"{rng.randint(1990, 2030)}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}" + rng.choice(["", "T00:00:00", "x"]))

    def python_parse(text):
        head = text[:10]
        if len(head) != 10 or head[4] != "-" or head[7] != "-" or not (head[:4] + head[5:7] + head[8:]).isdigit():
            return None
        try:
            return dt.date(int(head[:4]), int(head[5:7]), int(head[8:]))
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", doc_date_from_text("t").alias("d")).collect()}
    assert got == {t: python_parse(t) for t in texts}


def test_label_and_month(spark):
    df = spark.createDataFrame(
        [("Ana", "PA", dt.date(2024, 1, 31)), (None, "PA", dt.date(2024, 12, 1)), ("Ana", None, dt.date(1999, 9, 9))],
        "name string, party string, d date",
    )
    rows = df.select(member_label().alias("l"), month_key("d").alias("m")).collect()
    assert [(r.l, r.m) for r in rows] == [("Ana (PA)", "2024-01"), (None, "2024-12"), (None, "1999-09")]
