"""Flatten raw event lines into the typed staging table.

Staging keeps one row per parsed line that has an event id; redelivered
lines stay repeated (quarantine and deduplication decide about them later).
The projection is a single narrow ``select`` with no shuffle, so it fuses
into the scan's whole-stage code and reads only the envelope columns used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourvault.functions import payload as P
from hourvault.functions.times import file_date, parse_event_time

NAME_LIMIT = 255

STAGED_COLUMNS = ["event_id", "event_type", "actor_login", "actor_id", "repo_name", "repo_id",
                  "created_at", "push_commit_count", "pr_action", "pr_number", "payload_json",
                  "source_date"]


def usable_lines(raw: DataFrame) -> DataFrame:
    """Lines that parsed as JSON and carry an event id: the only staging filter."""
    return raw.where(F.col("corrupt_record").isNull() & F.col("id").isNotNull())


def flatten_events(raw: DataFrame, keep: list | None = None) -> DataFrame:
    """Raw event rows -> the staging columns (no row filter); ``keep`` adds extra columns."""
    is_push = F.col("type") == "PushEvent"
    is_pr = F.col("type") == "PullRequestEvent"
    return raw.select(
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        F.substring("actor.login", 1, NAME_LIMIT).alias("actor_login"),
        F.col("actor.id").cast("long").alias("actor_id"),
        F.substring("repo.name", 1, NAME_LIMIT).alias("repo_name"),
        F.col("repo.id").cast("long").alias("repo_id"),
        parse_event_time("created_at").alias("created_at"),
        F.when(is_push, P.array_length("payload", "$.commits")).cast("int").alias("push_commit_count"),
        F.when(is_pr, P.field_text("payload", "$.action")).alias("pr_action"),
        F.when(is_pr, P.field_long("payload", "$.pull_request.number")).alias("pr_number"),
        F.col("payload").alias("payload_json"),
        file_date("source_file").alias("source_date"),
        *(keep or []),
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """Typed staged rows: flatten every usable raw line."""
    return flatten_events(usable_lines(raw))


def usable_rows(staged: DataFrame) -> DataFrame:
    """Staged rows without the markers of files that have been staged but have no event."""
    return staged.where("event_id IS NOT NULL")


def write_staged(staged: DataFrame, root: str, dates: list | None = None) -> None:
    """Write staged rows partitioned by ``source_date``, replacing only restaged dates.

    Dynamic partition overwrite replaces exactly the dates present in
    ``staged``.  A restaged date that comes out empty writes no files, so each
    date in ``dates`` with no rows is overwritten with an empty partition.
    """
    (staged.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_date")
     .parquet(root))
    if dates:
        # one row per staged date: bounded by the days being restaged
        present = {str(r[0]) for r in staged.select("source_date").distinct().collect()}
        empty = staged.drop("source_date").limit(0)
        for d in {str(x) for x in dates}:
            if d not in present:
                empty.write.mode("overwrite").parquet(f"{root.rstrip('/')}/source_date={d}")
