"""Analytical serving queries over the event fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourvault.functions.times import hours_crossed, utc_date, week_start


def weekly_active(fact: DataFrame, key: str = "repo_key", ts: str = "event_timestamp",
                  out: str = "active_repo_count") -> DataFrame:
    """Distinct non-NULL ``key`` values per Monday-based week, in week order."""
    return (fact.where(F.col(key).isNotNull())
            .groupBy(week_start(ts).alias("week_start"))
            .agg(F.count_distinct(key).alias(out))
            .orderBy(F.col("week_start").asc_nulls_last()))


def open_close_latency(events: DataFrame, keys: list[str], action: str = "pr_action",
                       ts: str = "event_timestamp") -> DataFrame:
    """Earliest 'opened' to earliest 'closed' per ``keys``; both present, closed not before opened.

    One aggregate computes both times (no self-join); latency counts hour
    boundaries crossed.
    """
    filtered = events.where(_all_not_null(keys))
    agg = filtered.groupBy(*keys).agg(
        F.min(F.when(F.col(action) == "opened", F.col(ts))).alias("opened_at"),
        F.min(F.when(F.col(action) == "closed", F.col(ts))).alias("closed_at"))
    return (agg.where(F.col("opened_at").isNotNull() & F.col("closed_at").isNotNull()
                      & (F.col("closed_at") >= F.col("opened_at")))
            .withColumn("latency_hours", hours_crossed("opened_at", "closed_at").cast("long")))


def _all_not_null(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def pr_merge_latency(fact: DataFrame, key: str = "repo_key") -> DataFrame:
    return open_close_latency(fact, [key, "pr_number"]).select(
        key, "pr_number", "opened_at", "closed_at", "latency_hours")


def top_event_types(fact: DataFrame) -> DataFrame:
    """Rows per event type (NULL a group), largest first, no limit."""
    return (fact.groupBy("event_type").agg(F.count("*").alias("event_count"))
            .orderBy(F.col("event_count").desc(), F.col("event_type").asc_nulls_last()))


def stars_per_day(fact: DataFrame) -> DataFrame:
    """WatchEvent rows per UTC date; days without stars are absent."""
    return (fact.where(F.col("event_type") == "WatchEvent")
            .groupBy(utc_date("event_timestamp").alias("event_date"))
            .agg(F.count("*").alias("star_count"))
            .orderBy(F.col("event_date").asc_nulls_last()))
