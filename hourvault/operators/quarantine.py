"""Duplicate-id quarantine: find event hours with a repeated id and set them aside.

One repeated event id sets its whole event hour aside.  The quarantine log
is insert-only: hours once logged stay excluded even when their duplicates
are gone, and the NULL hour (events without a time) is logged at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourvault.functions.times import hour_of

REASON = "duplicate_event_id"
# Distinct hours of any realistic load window (a year is 8,760); above this the
# hour set is joined with a shuffle instead of being broadcast.
MAX_BROADCAST_HOURS = 200_000


def with_event_hour(staged: DataFrame, ts: str = "created_at", name: str = "partition_hour") -> DataFrame:
    return staged.withColumn(name, hour_of(ts))


def duplicate_hours(staged: DataFrame, ts: str = "created_at", key: str = "event_id") -> DataFrame:
    """(partition_hour, dup_count): hours in which some id occurs on more than one row.

    Two aggregates, both combined on the map side: (hour, id) counts, then
    repeated ids per hour.  NULL times form one NULL hour.
    """
    per_id = (with_event_hour(staged, ts)
              .groupBy("partition_hour", key).count()
              .where(F.col("count") > 1))
    return per_id.groupBy("partition_hour").agg(F.count("*").alias("dup_count"))


def quarantine_log_update(history: DataFrame, dups: DataFrame, run_time) -> DataFrame:
    """New log rows for hours not logged yet (NULL hour matched NULL-safely)."""
    logged = history.select(F.col("partition_hour").alias("_logged")).distinct()
    fresh = dups.join(logged, dups["partition_hour"].eqNullSafe(logged["_logged"]), "left_anti")
    return fresh.select(
        "partition_hour",
        F.lit(REASON).alias("reason"),
        F.col("dup_count").cast("long").alias("detail_count"),
        F.lit(run_time).cast("timestamp").alias("quarantined_at"))


def updated_quarantine_log(history: DataFrame, dups: DataFrame, run_time) -> DataFrame:
    """The whole insert-only log after appending newly found hours."""
    cols = ["partition_hour", "reason", "detail_count", "quarantined_at"]
    return history.select(*cols).unionByName(quarantine_log_update(history, dups, run_time))


def quarantined_hours(history: DataFrame, dups: DataFrame) -> DataFrame:
    """Distinct non-NULL hours that are excluded from the fact: logged or found now."""
    return (history.select("partition_hour")
            .unionByName(dups.select("partition_hour"))
            .where(F.col("partition_hour").isNotNull())
            .distinct())


def logged_hours(log: DataFrame) -> DataFrame:
    """Distinct non-NULL hours of a log that holds the current duplicates already."""
    return log.where(F.col("partition_hour").isNotNull()).select("partition_hour").distinct()


def release_candidates(log: DataFrame, dups: DataFrame, staged: DataFrame) -> DataFrame:
    """Logged hours whose duplicates are gone, with the rows that a release would bring into the fact.

    Hours that were also logged for another reason stay out, as does the NULL hour. Nothing is released here.
    """
    logged = (log.where(F.col("partition_hour").isNotNull()).groupBy("partition_hour")
              .agg(F.min("quarantined_at").alias("first_quarantined_at"), F.max("detail_count").alias("logged_ids"),
                   F.bool_and(F.col("reason") == REASON).alias("_only_duplicates"))
              .where("_only_duplicates").drop("_only_duplicates").join(dups, "partition_hour", "left_anti"))
    rows = with_event_hour(staged).groupBy("partition_hour").agg(F.count("*").alias("staged_rows"))
    return logged.join(rows, "partition_hour", "left").na.fill(0, ["staged_rows"])


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def exclude_hours(events: DataFrame, hours: DataFrame, ts: str = "created_at") -> DataFrame:
    """Drop events whose hour is in ``hours``; events without a time are kept."""
    h = bounded_broadcast(hours.select(F.col("partition_hour").alias("_q_hour")), MAX_BROADCAST_HOURS)
    return events.join(h, hour_of(ts) == F.col("_q_hour"), "left_anti")


def quarantine_summary(staged: DataFrame, dups: DataFrame, ts: str = "created_at") -> DataFrame:
    """One row: total, passed and quarantined non-NULL event hours of the current data."""
    hours = with_event_hour(staged, ts).where(F.col("partition_hour").isNotNull()) \
        .select("partition_hour").distinct()
    flagged = dups.where(F.col("partition_hour").isNotNull()).select(
        "partition_hour", F.lit(True).alias("_dup"))
    joined = hours.join(flagged, "partition_hour", "left")
    return joined.agg(
        F.count("*").alias("total_hours"),
        F.count_if(F.col("_dup").isNull()).alias("passed_hours"),
        F.count_if(F.col("_dup")).alias("quarantined_hours"))
