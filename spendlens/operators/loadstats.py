"""What a load read, skipped and stopped on: reports for monitoring and repair.

All of these are aggregates over deduplicated pages or decoded records; none needs
more than one row per page, per sequence or per member in a single group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import doc_date_from_text
from spendlens.functions.ranking import positions
from spendlens.operators.ingest import (
    expense_reject_reason,
    first_per_key,
    high_water_marks,
    is_undated,
    latest_member_records,
    normalize_members,
    roster_reject_reason,
    stored_keys_among,
    stored_rows_among,
)
from spendlens.sources.pages import NO_RECORDS, NO_STOP, SEQUENCE, pages_with_stops

REPORT_COLUMNS = ["run_id", "member_id", "pages", "pages_kept", "records", "stop_page", "stop_reason"]


def load_report(raw_pages: DataFrame) -> DataFrame:
    """Per fetch sequence: pages landed and kept, records read, and why reading stopped."""
    return report_from_pages(pages_with_stops(raw_pages))


def report_from_pages(pages: DataFrame) -> DataFrame:
    """:func:`load_report` over pages already classified by ``pages_with_stops``.

    The stop page and reason are the same on every page of a sequence, so they are
    grouping keys; the aggregates are then plain counts and sums (a hash aggregate).
    """
    return (
        pages.groupBy(*SEQUENCE, "stop_page", "stop_reason")
        .agg(
            F.count("*").alias("pages"),
            F.count_if("kept").alias("pages_kept"),
            F.coalesce(F.sum(F.when(F.col("kept"), F.size("dados"))), F.lit(0)).cast("long").alias("records"),
        )
        .withColumn("stop_reason", F.coalesce(F.col("stop_reason"), F.lit(NO_STOP)))
        .select(*REPORT_COLUMNS)
    )


def is_early_stop(reason_col: str = "stop_reason"):
    return ~F.col(reason_col).isin(NO_RECORDS, NO_STOP)


def run_summary(raw_pages: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """One monitoring line per collection run."""
    report = report if report is not None else load_report(raw_pages)
    per_run = report.groupBy("run_id").agg(
        F.coalesce(F.sum(F.when(F.col("member_id").isNull(), F.col("records"))), F.lit(0)).cast("long").alias("roster_records"),
        F.count_distinct("member_id").alias("members_fetched"),
        F.coalesce(F.sum(F.when(F.col("member_id").isNotNull(), F.col("records"))), F.lit(0)).cast("long").alias("expense_records"),
        F.count_if(F.col("member_id").isNotNull() & is_early_stop()).alias("early_stops"),
    )
    span = raw_pages.groupBy("run_id").agg(F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    return per_run.join(span, "run_id", "inner").select(
        "run_id", "roster_records", "members_fetched", "expense_records", "early_stops", "first_fetch", "last_fetch"
    )


def duplicate_landed_pages(raw_pages: DataFrame) -> DataFrame:
    """Pages landed more than once: copies, distinct versions and their fetch span.

    Keys are counted first on the narrow key columns; only the repeated keys' rows are
    then compared in full.
    """
    key = ["run_id", "member_id", "page"]
    counts = raw_pages.groupBy(*key).agg(
        F.count("*").alias("copies"), F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch")
    ).filter(F.col("copies") > 1)
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in key]
    repeated = raw_pages.alias("r").join(counts.alias("c"), cond, "left_semi")
    versions = repeated.groupBy(*key).agg(
        F.count_distinct(F.struct(*raw_pages.columns)).alias("versions")
    )
    vcond = [F.col(f"c.{k}").eqNullSafe(F.col(f"v.{k}")) for k in key]
    return counts.alias("c").join(versions.alias("v"), vcond, "inner").select(
        *[F.col(f"c.{k}") for k in key], "c.copies", "v.versions", "c.first_fetch", "c.last_fetch"
    )


def roster_rejects(roster: DataFrame) -> DataFrame:
    """Roster records without an id (``no_key``) or without a ``nome`` key (``no_name``).

    ``roster`` holds decoded records that still carry their VARIANT ``record`` column.
    """
    return roster.withColumn("reason", roster_reject_reason(roster)).filter(F.col("reason").isNotNull()).select(
        F.lit("roster").alias("source"), "run_id", F.lit(None).cast("long").alias("member_id"), "page", "pos",
        "reason", F.to_json("record").alias("raw"),
    )


def expense_rejects(expenses: DataFrame) -> DataFrame:
    """Dated expense records without a code (``no_key``) or with a bad date (``bad_date``)."""
    return expenses.withColumn("reason", expense_reject_reason(expenses)).filter(F.col("reason").isNotNull()).select(
        F.lit("expense").alias("source"), "run_id", "member_id", "page", "pos", "reason", F.to_json("record").alias("raw"),
    )


def rejected_records(roster: DataFrame, expenses: DataFrame) -> DataFrame:
    """Every decoded record that cannot be loaded, with its reason and JSON text."""
    return roster_rejects(roster).unionByName(expense_rejects(expenses))


def doc_id_conflicts(normalized: DataFrame, stored: DataFrame) -> DataFrame:
    """Codes seen with more than one (member, date, amount, category) version.

    Only stored rows whose code also arrives are read into the comparison.
    """
    version = ["member_id", "doc_date", "amount", "category"]
    incoming = normalized.select("doc_id", *version, F.lit(False).alias("is_stored"))
    kept_stored = stored_rows_among(stored, incoming, "doc_id", ["doc_id", *version]).withColumn("is_stored", F.lit(True))
    return (
        incoming.unionByName(kept_stored)
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct(*version)).alias("versions"),
            F.count_distinct("member_id").alias("members"),
            F.max("is_stored").alias("stored"),
            F.array_sort(F.collect_set("amount")).alias("amounts"),
        )
        .filter(F.col("versions") > 1)
    )


def member_changes(normalized_members: DataFrame, stored: DataFrame) -> DataFrame:
    """Members a roster refresh adds or changes (nulls compare equal; text exactly)."""
    updates = latest_member_records(normalized_members)
    old = stored.select(
        "member_id", F.col("name").alias("old_name"), F.col("party").alias("old_party"), F.col("state").alias("old_state")
    )
    joined = updates.join(old.withColumn("_known", F.lit(True)), "member_id", "left")
    same = (
        F.col("name").eqNullSafe(F.col("old_name"))
        & F.col("party").eqNullSafe(F.col("old_party"))
        & F.col("state").eqNullSafe(F.col("old_state"))
    )
    return (
        joined.withColumn("change", F.when(F.col("_known").isNull(), F.lit("new")).when(~same, F.lit("changed")))
        .filter(F.col("change").isNotNull())
        .select(
            "member_id", "change", "old_name", "old_party", "old_state",
            F.col("name").alias("new_name"), F.col("party").alias("new_party"), F.col("state").alias("new_state"),
        )
    )


def load_freshness(normalized: DataFrame, stored: DataFrame) -> DataFrame:
    """Per member: stored mark, newest incoming date and the lag between them."""
    seen = normalized.groupBy("member_id").agg(F.max("doc_date").alias("newest_seen"))
    return (
        high_water_marks(stored)
        .join(seen, "member_id", "full_outer")
        .select("member_id", "mark", "newest_seen", F.datediff("newest_seen", "mark").alias("lag_days"))
    )


def planned_members(roster: DataFrame) -> DataFrame:
    """The first valid record of each member on a run's readable roster pages."""
    return first_per_key(normalize_members(roster), ["run_id", "member_id"], ["page", "pos"])


def fetch_plan(roster: DataFrame) -> DataFrame:
    """Members each run must fetch: valid ids of its readable roster pages, in roster order.

    A run's roster can be long, so positions come from
    :func:`~spendlens.functions.ranking.positions` rather than a window per run.
    """
    ranked = positions(planned_members(roster), [F.col("page").asc(), F.col("pos").asc()], partition_by=["run_id"], start=0)
    return ranked.select("run_id", "member_id", "position")


def members_to_refetch(plan: DataFrame, report: DataFrame) -> DataFrame:
    """Planned members whose expense pages were never fetched or stopped early."""
    seqs = report.filter(F.col("member_id").isNotNull()).select("run_id", "member_id", "stop_page", "stop_reason")
    joined = plan.join(seqs, ["run_id", "member_id"], "left")
    reason = F.when(F.col("stop_reason").isNull(), F.lit("not_fetched")).when(is_early_stop(), F.lit("early_stop"))
    from_page = F.when(F.col("stop_reason").isNull(), F.lit(1)).otherwise(F.col("stop_page"))
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("run_id", "member_id", "reason", from_page.cast("int").alias("from_page"))
    )


def load_member_summary(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Per member: what became of each incoming expense record in one load.

    Outcomes (they add up to ``records``): undated, rejected, before_mark,
    already_stored, repeated (lost first-wins) and appended. Each record is classified
    in place; only the stored-code lookup and the first-wins winners need joins.
    """
    key = ["run_id", "member_id", "page", "pos"]
    undated = is_undated(records)
    rejected = expense_reject_reason(records).isNotNull()
    valid = ~undated & ~rejected
    rows = (
        records.join(high_water_marks(stored), "member_id", "left")
        .select(
            *key,
            F.when(valid, F.col("doc_code")).alias("doc_id"),
            F.when(valid, doc_date_from_text("date_text")).alias("doc_date"),
            undated.alias("_undated"),
            rejected.alias("_rejected"),
            "mark",
        )
        .withColumn("_kept", F.col("doc_id").isNotNull() & (F.col("mark").isNull() | (F.col("doc_date") > F.col("mark"))))
    )
    stored_ids = stored_keys_among(stored, rows.filter(F.col("doc_id").isNotNull())).withColumn("_stored", F.lit(True))
    rows = rows.join(stored_ids, "doc_id", "left").withColumn("_stored", F.coalesce("_stored", F.lit(False)))
    fresh = rows.filter(F.col("_kept") & ~F.col("_stored"))
    winners = first_per_key(fresh, "doc_id").select(*key, F.lit(True).alias("_appended"))
    rows = rows.join(winners, key, "left").withColumn("_appended", F.coalesce("_appended", F.lit(False)))
    return rows.groupBy("member_id").agg(
        F.count("*").alias("records"),
        F.count_if("_undated").alias("undated"),
        F.count_if("_rejected").alias("rejected"),
        F.count_if(F.col("doc_id").isNotNull() & ~F.col("_kept")).alias("before_mark"),
        F.count_if(F.col("_kept") & F.col("_stored")).alias("already_stored"),
        F.count_if(F.col("_kept") & ~F.col("_stored") & ~F.col("_appended")).alias("repeated"),
        F.count_if("_appended").alias("appended"),
    )


def member_party_history(roster: DataFrame) -> DataFrame:
    """Every (member, party) the readable roster pages showed, with the runs and times seen.

    A member who switched party has one row per party; ``party`` keeps the roster default
    for an absent key and stays null for an explicit null.
    """
    return (
        normalize_members(roster)
        .groupBy("member_id", "party")
        .agg(
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
            F.count_distinct("run_id").alias("n_runs"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def amended_documents(normalized: DataFrame) -> DataFrame:
    """Codes whose incoming content differs between records: one row per distinct version.

    A version is (member_id, doc_date, amount, category), nulls equal. Only codes with two
    or more versions are listed, each version with the first and last run that carried it
    and how many records did; ``n_versions`` is the code's number of versions.
    """
    version = ["member_id", "doc_date", "amount", "category"]
    versions = normalized.groupBy("doc_id", *version).agg(
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"), F.count("*").alias("n_records")
    )
    counts = versions.groupBy("doc_id").agg(F.count("*").alias("n_versions")).filter(F.col("n_versions") >= 2)
    return versions.join(counts, "doc_id", "inner").select(
        "doc_id", *version, "first_run", "last_run", "n_records", "n_versions"
    )
