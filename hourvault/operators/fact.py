"""The event fact: clean staged events with actor, date and repository keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourvault.operators.quarantine import exclude_hours
from hourvault.operators.scd2 import point_in_time_join

FACT_COLUMNS = ["event_id", "event_type", "event_timestamp", "actor_key", "repo_key", "date_key",
                "push_commit_count", "pr_action", "pr_number"]


def attach_keys(events: DataFrame, actors: DataFrame, repos: DataFrame, dates: DataFrame) -> DataFrame:
    """Look up actor, date and repository-version keys; a failed lookup gives NULL.

    Each lookup is a left join against a table unique on its key, so the row
    count never changes.  The calendar is bounded by its date range and is
    broadcast; actor and repository dimensions grow with the data, so the
    planner (with adaptive execution) chooses the join and splits skewed
    partitions of hot actors and repositories.
    """
    a = actors.select(F.col("actor_id").alias("_a_id"), "actor_key")
    d = F.broadcast(dates.select(F.col("full_date").alias("_d_date"), "date_key"))
    out = (events
           .join(a, F.col("actor_id") == F.col("_a_id"), "left")
           .join(d, F.to_date("created_at") == F.col("_d_date"), "left"))
    out = point_in_time_join(out, repos, take=["repo_key"])
    return out.drop("_a_id", "_d_date")


def fact_events(staged: DataFrame, hours: DataFrame, actors: DataFrame, repos: DataFrame,
                dates: DataFrame) -> DataFrame:
    """Staged rows outside quarantined hours (NULL-time rows kept), with keys."""
    clean = exclude_hours(staged, hours)
    keyed = attach_keys(clean, actors, repos, dates)
    return keyed.select(
        "event_id", "event_type", F.col("created_at").alias("event_timestamp"),
        "actor_key", "repo_key", "date_key", "push_commit_count", "pr_action", "pr_number")
