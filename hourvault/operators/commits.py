"""Commits of pushes as rows of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourvault.functions.times import file_hour
from hourvault.operators.staging import flatten_events, usable_lines

COMMITS = ("commits array<struct<sha: string, author: struct<name: string, email: string>, message: string, "
           "distinct: boolean>>")


def push_commits(raw: DataFrame) -> DataFrame:
    """One row per commit of each push, from the push's first delivery (earliest file hour, then lowest line).

    Pushes without a commit list, or with an empty one, give no row. Absent fields are NULL; texts stay unchanged.
    """
    pushes = flatten_events(usable_lines(raw), keep=["source_file", "line_no"]).where("event_type = 'PushEvent'")
    arrival = Window.partitionBy("event_id").orderBy(file_hour("source_file").asc_nulls_last(), "line_no")
    first = pushes.withColumn("delivery", F.row_number().over(arrival)).where("delivery = 1")
    parsed = F.from_json("payload_json", COMMITS)["commits"]
    return (first.select("event_id", F.col("created_at").alias("pushed_at"), "actor_id", "repo_id",
                         F.posexplode(parsed).alias("position", "commit"))
            .select("event_id", (F.col("position") + 1).alias("commit_no"), "pushed_at", "actor_id", "repo_id",
                    "commit.sha", F.col("commit.author.name").alias("author_name"),
                    F.col("commit.author.email").alias("author_email"), "commit.message",
                    F.col("commit.distinct").alias("is_distinct")))
