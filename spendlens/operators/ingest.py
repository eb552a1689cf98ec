"""Loading decoded records into the member dimension and the expense fact table.

The rules:

* members are refreshed by id (type 1: the latest record wins, nothing is deleted);
* an incoming expense is new when it is dated after its member's high-water mark
  (the latest stored date; members without one take everything);
* within a load the first occurrence of a document code wins, ordered by
  (run_id, member_id, page, pos), and codes already stored are never touched, so a
  replay appends nothing.

Records that cannot be loaded are set aside with a reason instead of stopping a member
or a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import doc_date_from_text

RECORD_ORDER = ("run_id", "member_id", "page", "pos")
ROSTER_ORDER = ("fetched_at", "run_id", "page", "pos")

# Defaults the loader applies to roster keys that are absent (not to explicit nulls).
NO_PARTY = "S/P"
NO_STATE = "??"

# Reasons a record is set aside.
NO_KEY = "no_key"
NO_NAME = "no_name"
BAD_DATE = "bad_date"


def roster_reject_reason(records: DataFrame):
    return F.when(F.col("id").isNull(), F.lit(NO_KEY)).when(~F.col("has_name"), F.lit(NO_NAME))


def normalize_members(roster: DataFrame) -> DataFrame:
    """Member rows from decoded roster records, with defaults for absent party and state.

    Records without an id or without a ``nome`` key are excluded (see
    :func:`roster_reject_reason`); an explicit null stays null.
    """
    return roster.filter(roster_reject_reason(roster).isNull()).select(
        "run_id", "page", "pos", "fetched_at",
        F.col("id").alias("member_id"),
        "name",
        F.when(F.col("has_party"), F.col("party")).otherwise(F.lit(NO_PARTY)).alias("party"),
        F.when(F.col("has_state"), F.col("state")).otherwise(F.lit(NO_STATE)).alias("state"),
    )


def is_undated(records: DataFrame):
    return F.col("date_text").isNull() | (F.col("date_text") == "")


def expense_reject_reason(records: DataFrame):
    """Reason a dated expense record is set aside: no code, or no valid leading date."""
    return F.when(is_undated(records), None).when(F.col("doc_code").isNull(), F.lit(NO_KEY)).when(
        doc_date_from_text("date_text").isNull(), F.lit(BAD_DATE)
    )


def normalize_expenses(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed expense rows from decoded expense records, with the columns ``keep`` carried along.

    Undated records are dropped; records without a code or with a bad date are excluded
    (see :func:`expense_reject_reason`). Repeated records stay.
    """
    return records.filter(~is_undated(records) & expense_reject_reason(records).isNull()).select(
        "run_id", "member_id", "page", "pos",
        F.col("doc_code").alias("doc_id"),
        doc_date_from_text("date_text").alias("doc_date"),
        "amount",
        "category",
        *keep,
    )


def high_water_marks(expenses: DataFrame) -> DataFrame:
    """Latest stored document date per member id (members without rows have no mark)."""
    return expenses.groupBy("member_id").agg(F.max("doc_date").alias("mark"))


def incremental_filter(incoming: DataFrame, marks: DataFrame, lookback_days: int | None = 0) -> DataFrame:
    """Incoming rows dated after their member's mark (all rows of unmarked members).

    ``lookback_days`` widens the window to ``mark - n`` days (strict at 0); ``None``
    disables the date test. Adds the ``mark`` column. The marks table has one row per
    member, so it is a candidate for a broadcast join.
    """
    joined = incoming.join(marks, "member_id", "left").select(*incoming.columns, "mark")
    if lookback_days is None:
        return joined
    keep = F.col("mark").isNull() | (F.col("doc_date") > F.date_sub(F.col("mark"), int(lookback_days)))
    return joined.filter(keep)


def _top_per_key(rows: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    # Planned as ``row_number() == 1``, which Spark turns into a partial per-key limit before the
    # shuffle (``WindowGroupLimit``), so a heavily repeated key is reduced on the map side.
    w = Window.partitionBy(*([key] if isinstance(key, str) else key)).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def first_per_key(rows: DataFrame, key: str | Sequence[str] = "doc_id", order: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """The first row of each key by ``order``."""
    return _top_per_key(rows, key, [F.col(c).asc() for c in order])


def last_per_key(rows: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last row of each key by ``order``."""
    return _top_per_key(rows, key, [F.col(c).desc() for c in order])


def stored_rows_among(stored: DataFrame, batch: DataFrame, key: str = "doc_id", columns: Sequence[str] | None = None) -> DataFrame:
    """Stored rows (``columns``, default all) whose key also occurs in ``batch``.

    The store is the large side. Adaptive execution broadcasts the batch's distinct keys when
    they turn out small, so the store is then scanned but not shuffled.
    """
    cols = list(columns) if columns is not None else stored.columns
    return stored.select(*cols).join(batch.select(key).distinct(), key, "left_semi")


def stored_keys_among(stored: DataFrame, batch: DataFrame, key: str = "doc_id") -> DataFrame:
    """The distinct stored keys that also occur in ``batch`` (see :func:`stored_rows_among`)."""
    return stored_rows_among(stored, batch, key, [key]).distinct()


def insert_absent(batch: DataFrame, stored: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet (the stored row always wins).

    Only the stored keys that collide with the batch (see :func:`stored_keys_among`)
    meet the batch, so the anti join is small.
    """
    return batch.join(stored_keys_among(stored, batch, key), key, "left_anti")


def new_expenses(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """First-wins by code among candidates, minus codes already stored, as expense rows."""
    winners = first_per_key(candidates, "doc_id", RECORD_ORDER)
    return insert_absent(winners, stored, "doc_id").select("doc_id", "member_id", "doc_date", "amount", "category")


def appended_expenses(
    normalized: DataFrame, stored: DataFrame, lookback_days: int | None = 0, marks: DataFrame | None = None
) -> DataFrame:
    """The expense rows one load appends: mark filter, first-wins, insert-if-absent.

    ``marks`` may be given when they are maintained elsewhere (see
    :meth:`spendlens.plans.store.Store.marks`); otherwise they are computed from ``stored``.
    """
    marks = marks if marks is not None else high_water_marks(stored)
    return new_expenses(incremental_filter(normalized, marks, lookback_days), stored)


def appended_without_marks(normalized: DataFrame, stored: DataFrame) -> DataFrame:
    """What insert-if-absent alone would append, with no date mark."""
    return new_expenses(normalized, stored)


def run_limits(rows: DataFrame, appended: DataFrame) -> DataFrame:
    """For every run and member of ``rows``, the latest date (``limit``) that the member's earlier runs appended."""
    earlier = Window.partitionBy("member_id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = appended.groupBy("run_id", "member_id").agg(F.max("doc_date").alias("latest"))
    return (
        rows.select("run_id", "member_id").distinct()
        .join(latest, ["run_id", "member_id"], "left")
        .select("run_id", "member_id", F.max("latest").over(earlier).alias("limit"))
    )


def appended_within(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """First row of each code among those dated after the limit of their run and member (see :func:`run_limits`)."""
    dated = rows.join(limits, ["run_id", "member_id"]).where("limit is null or doc_date > limit")
    return first_per_key(dated.select(*rows.columns), "doc_id", RECORD_ORDER)


def late_documents(normalized: DataFrame, stored: DataFrame) -> DataFrame:
    """Codes never stored because every incoming row of theirs fell on or before the mark.

    A code is late when it is not stored and none of its rows passes the mark filter.
    One aggregation per code gives both the first row and whether any row passed.
    """
    marks = high_water_marks(stored)
    flagged = incremental_filter(normalized, marks, lookback_days=None).withColumn(
        "passes", F.col("mark").isNull() | (F.col("doc_date") > F.col("mark"))
    )
    first = F.min(F.struct(*[F.col(c) for c in RECORD_ORDER], "doc_date", "amount", "category", "mark"))
    per_code = flagged.groupBy("doc_id").agg(first.alias("f"), F.max("passes").alias("any_passes"))
    late = insert_absent(per_code.filter(~F.col("any_passes")), stored)
    return late.select(
        "doc_id",
        F.col("f.member_id").alias("member_id"),
        F.col("f.doc_date").alias("doc_date"),
        F.col("f.amount").alias("amount"),
        F.col("f.category").alias("category"),
        F.col("f.mark").alias("mark"),
        F.datediff(F.col("f.mark"), F.col("f.doc_date")).alias("days_late"),
    )


def latest_member_records(members: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per member id: its latest record by (fetched_at, run_id, page, pos), kept on request."""
    w = Window.partitionBy("member_id").orderBy(*[F.col(c).desc() for c in ROSTER_ORDER])
    return (
        members.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select("member_id", "name", "party", "state", *(ROSTER_ORDER if keep_order else ()))
    )


def upsert_members(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Type-1 upsert by member id: updates overwrite (nulls included), nothing is deleted."""
    cols = ["member_id", "name", "party", "state"]
    return stored.select(*cols).join(updates.select("member_id"), "member_id", "left_anti").unionByName(
        updates.select(*cols)
    )


def roster_refresh(normalized_members: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored members refreshed with the latest roster record of each id."""
    return upsert_members(stored, latest_member_records(normalized_members))
