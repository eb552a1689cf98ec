"""Small hand-made tables for edge cases. All names, codes and amounts are made up for the tests."""

import datetime as dt
from decimal import Decimal

from spendlens import schemas


def D(x):
    return None if x is None else Decimal(x)


def day(s):
    return dt.date.fromisoformat(s)


MEMBERS = [
    (1, "Ana", "PA", "SP"),
    (2, "Bruno", "PA", "RJ"),
    (3, "Ana", "PB", "MG"),  # namesake of member 1 in another party
    (4, "Davi", None, "BA"),  # null party
    (5, "Eva", "PB", "RS"),  # no expenses
]

EXPENSES = [
    ("d01", 1, day("2024-01-10"), D("9600.00"), "AIR"),
    ("d02", 1, day("2024-01-31"), D("200.00"), "FUEL"),
    ("d03", 1, day("2024-03-01"), D("150.00"), "PHONE"),
    ("d04", 1, day("2024-03-31"), D("50.00"), "POST"),
    ("d05", 1, day("2024-01-01"), D("40.00"), None),
    ("d06", 2, day("2024-02-01"), D("300.00"), "FUEL"),
    ("d07", 2, day("2024-02-02"), D("-20.00"), "AIR"),
    ("d08", 2, day("2024-02-03"), None, "POST"),
    ("d09", 3, day("2024-01-15"), D("100.00"), "FUEL"),
    ("d10", 3, day("2024-01-16"), D("-100.00"), "AIR"),
    ("d11", 4, day("2024-03-05"), D("280.00"), "FUEL"),
    ("d12", 4, day("2024-03-06"), D("20.00"), "FUEL"),
    ("d13", 4, day("2024-03-07"), D("60.00"), "FUEL"),
    ("d14", 2, day("2024-04-01"), D("999.00"), "FUEL"),  # outside the period
    ("d15", 9, day("2024-01-20"), D("77.00"), "FUEL"),  # orphan
]

PERIOD = ("2024-01", "2024-03")
SELECTION = ["Ana (PA)", "Bruno (PA)", "Ana (PB)"]


def members_df(spark, rows=MEMBERS):
    return spark.createDataFrame(rows, schemas.MEMBERS)


def expenses_df(spark, rows=EXPENSES):
    return spark.createDataFrame(rows, schemas.EXPENSES)


def raw_pages_df(spark, rows):
    """Landed pages from (run_id, member_id, page, status, body) tuples, fetched one second apart."""
    base = dt.datetime(2024, 12, 2, 6, 0, 0)
    full = [(r[0], r[1], r[2], r[3], r[4], None if r[3] == 200 else "HTTP error", base + dt.timedelta(seconds=i))
            for i, r in enumerate(rows)]
    return spark.createDataFrame(full, schemas.RAW_PAGES)
