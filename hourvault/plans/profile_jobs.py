"""Raw-line profiling and staging audit jobs as ``job(spark, root)``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.functions.times import file_date
from hourvault.operators import commits, profiling, staging
from hourvault.plans.loading_jobs import _FILE_HOUR_OF_SOURCE
from hourvault.plans.model_jobs import STAGED_LINES_SQL, STAGED_SQL, with_ctes
from hourvault.session import checkpoint_dir, snapshot, use_utc
from hourvault.sources import tables

SAMPLE_TYPES = ["PushEvent", "PullRequestEvent"]
PROFILE_DAY = "2025-02-12"

RAW_TYPE_DISTRIBUTION_SQL = """
SELECT coalesce(type, 'UNKNOWN') AS event_type, count(*) AS event_count
FROM gh_events WHERE corrupt_record IS NULL GROUP BY 1 ORDER BY event_count DESC, event_type"""


def raw_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines per type over all files, largest first; missing types count as UNKNOWN."""
    return profiling.type_distribution(tables.raw_events(spark, root))


RAW_TOP_TYPES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, event_type) AS INTEGER) AS rank, event_type, event_count
FROM ({RAW_TYPE_DISTRIBUTION_SQL} LIMIT 5)"""


def raw_top_types(spark: SparkSession, root: str) -> DataFrame:
    """The five most common raw event types."""
    return profiling.top_types(profiling.type_distribution(tables.raw_events(spark, root)))


FIRST_SAMPLE_PER_TYPE_SQL = f"""
SELECT type AS event_type, source_file, line_no, id, created_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY type ORDER BY fh NULLS LAST,
            try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') NULLS LAST, id NULLS LAST, line_no) AS rn
  FROM (SELECT *, {_FILE_HOUR_OF_SOURCE} AS fh FROM gh_events
        WHERE corrupt_record IS NULL AND type IN ('PushEvent', 'PullRequestEvent')))
WHERE rn = 1"""


def first_sample_per_type(spark: SparkSession, root: str) -> DataFrame:
    """The first whole raw PushEvent and PullRequestEvent line, as a reproducible sample."""
    use_utc(spark)
    return profiling.first_sample_per_type(tables.raw_events(spark, root), SAMPLE_TYPES)


PAYLOAD_STRUCTURE_COMPARE_SQL = """
SELECT field, count(*) FILTER (WHERE type = 'PushEvent') AS rows_a,
       count(*) FILTER (WHERE type = 'PullRequestEvent') AS rows_b,
       CASE WHEN count(*) FILTER (WHERE type = 'PushEvent') > 0
             AND count(*) FILTER (WHERE type = 'PullRequestEvent') > 0 THEN 'shared'
            WHEN count(*) FILTER (WHERE type = 'PushEvent') > 0 THEN 'only_a' ELSE 'only_b' END AS presence
FROM (SELECT type, unnest(list_distinct(json_keys(payload))) AS field FROM gh_events
      WHERE corrupt_record IS NULL AND type IN ('PushEvent', 'PullRequestEvent')
        AND json_type(payload) = 'OBJECT')
GROUP BY 1"""


def payload_structure_compare(spark: SparkSession, root: str, type_a: str = "PushEvent",
                              type_b: str = "PullRequestEvent") -> DataFrame:
    """Which top-level payload fields two event types share and which belong to one."""
    return profiling.payload_field_presence(tables.raw_events(spark, root), type_a, type_b)


RAW_DAY_PROFILE_SQL = f"""
SELECT coalesce(type, 'UNKNOWN') AS event_type, count(*) AS event_count
FROM gh_events WHERE corrupt_record IS NULL AND starts_with(source_file, '{PROFILE_DAY}-')
GROUP BY 1 ORDER BY event_count DESC, event_type"""


def raw_day_profile(spark: SparkSession, root: str, day: str = PROFILE_DAY) -> DataFrame:
    """Event types that arrived in one day's raw files, before any cleaning."""
    return profiling.type_distribution(profiling.files_of_day(tables.raw_events(spark, root), day))


def raw_day_report(spark: SparkSession, root: str, day: str = PROFILE_DAY) -> dict[str, DataFrame]:
    """A day's profile: type counts, the five most common types, samples and payload field comparison."""
    use_utc(spark)
    raw = profiling.files_of_day(tables.raw_events(spark, root), day)
    dist = profiling.type_distribution(raw)
    return {"types": dist, "top_types": profiling.top_types(dist),
            "samples": profiling.first_sample_per_type(raw, SAMPLE_TYPES),
            "fields": profiling.payload_field_presence(raw, *SAMPLE_TYPES)}


def _stage_and_read_back(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Stage every landed line into a fresh folder of the shared checkpoint area; (raw, staged read back)."""
    use_utc(spark)
    raw = tables.raw_events(spark, root)
    path = f"{checkpoint_dir(spark).rstrip('/')}/staged-{uuid.uuid4().hex}"
    staging.write_staged(staging.stage_events(raw), path)
    return raw, spark.read.parquet(path).select(*staging.STAGED_COLUMNS)


STAGE_EVENTS_SQL = with_ctes(STAGED_SQL, query="SELECT * FROM staged")


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Stage every usable raw line into Parquet partitioned by file date and return what was written."""
    return _stage_and_read_back(spark, root)[1]


STAGE_ROW_COUNTS_SQL = r"""
SELECT CAST(regexp_extract(source_file, '^(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS source_date,
       count(*) AS lines_read,
       count(*) FILTER (WHERE corrupt_record IS NULL AND id IS NOT NULL) AS rows_kept,
       count(*) FILTER (WHERE corrupt_record IS NULL AND id IS NOT NULL) AS rows_visible
FROM gh_events GROUP BY 1"""


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per staged date: lines read, rows kept, and rows visible after the write."""
    raw, staged = _stage_and_read_back(spark, root)
    read = raw.groupBy(file_date("source_file").alias("source_date")).agg(
        F.count("*").alias("lines_read"),
        F.count_if(F.col("corrupt_record").isNull() & F.col("id").isNotNull()).alias("rows_kept"))
    visible = staged.groupBy("source_date").agg(F.count("*").alias("rows_visible"))
    return (read.join(visible, "source_date", "left")
            .select("source_date", "lines_read", "rows_kept",
                    F.coalesce("rows_visible", F.lit(0)).cast("long").alias("rows_visible")))


PAYLOAD_SCHEMA_DRIFT_SQL = with_ctes(STAGED_SQL, query="""
SELECT source_date, event_type, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(json_type(payload_json) = 'OBJECT'
             AND list_contains(json_keys(payload_json),
                               CASE WHEN event_type = 'PushEvent' THEN 'commits' ELSE 'pull_request' END), false))
         AS missing_field,
       count(*) FILTER (WHERE event_type = 'PushEvent'
             AND json_array_length(json_extract(payload_json, '$.commits')) = 0) AS empty_list
FROM staged WHERE event_type IN ('PushEvent', 'PullRequestEvent') GROUP BY 1, 2""")


def payload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per day: pushes and pull requests whose payload lacks the field the warehouse reads."""
    use_utc(spark)
    return profiling.payload_schema_drift(staging.stage_events(tables.raw_events(spark, root)))


def sampled_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Raw type mix estimated from a one percent sample of lines (repeatable across retries)."""
    return profiling.sampled_type_distribution(tables.raw_events(spark, root))


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT {_FILE_HOUR_OF_SOURCE} AS file_hour,
       date_diff('hour', date_trunc('hour', try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')),
                 {_FILE_HOUR_OF_SOURCE}) AS lag_hours,
       count(*) AS lines
FROM gh_events WHERE corrupt_record IS NULL AND try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
GROUP BY 1, 2"""


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lines per file hour by lag, in whole hours, between the event's hour and its file's hour."""
    use_utc(spark)
    return profiling.late_arrival_profile(tables.raw_events(spark, root))


PUSH_COMMITS_SQL = with_ctes(STAGED_LINES_SQL, query="""
SELECT event_id, CAST(i AS INTEGER) AS commit_no, created_at AS pushed_at, actor_id, repo_id,
       json_extract_string(c, '$.sha') AS sha, json_extract_string(c, '$.author.name') AS author_name,
       json_extract_string(c, '$.author.email') AS author_email, json_extract_string(c, '$.message') AS message,
       CAST(json_extract_string(c, '$.distinct') AS BOOLEAN) AS is_distinct
FROM (SELECT *, unnest(commits) AS c, generate_subscripts(commits, 1) AS i
      FROM (SELECT *, json_extract(payload_json, '$.commits[*]') AS commits,
                   row_number() OVER (PARTITION BY event_id ORDER BY file_hour, line_no) AS delivery
            FROM staged_lines WHERE event_type = 'PushEvent') WHERE delivery = 1)""")


def push_commits(spark: SparkSession, root: str) -> DataFrame:
    """Write the commits of all pushes as a table, for analyses of authorship, and return it."""
    return snapshot(commits.push_commits(tables.raw_events(spark, root)))
