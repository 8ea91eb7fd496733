"""Jobs that stage raw lines and build the star schema, each as ``job(spark, root)``.

Each job reads the landing folder ``root`` and returns a DataFrame.  The SQL
constants beside them state the same results in plain SQL over the landed
tables (as views named after them); the test suite runs them on DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.functions.times import file_hour, hour_of
from hourvault.operators import fact as fact_ops
from hourvault.operators import quarantine, scd2, staging
from hourvault.plans import settings
from hourvault.plans.warehouse import shared_warehouse

# --- shared SQL building blocks -------------------------------------------

_STAGED_SELECT = r"""
  SELECT id AS event_id, type AS event_type,
         substr(actor.login, 1, 255) AS actor_login, actor.id AS actor_id,
         substr(repo.name, 1, 255) AS repo_name, repo.id AS repo_id,
         try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
         CASE WHEN type = 'PushEvent'
              THEN CAST(json_array_length(json_extract(payload, '$.commits')) AS INTEGER) END
           AS push_commit_count,
         CASE WHEN type = 'PullRequestEvent' THEN json_extract_string(payload, '$.action') END
           AS pr_action,
         CASE WHEN type = 'PullRequestEvent'
              THEN TRY_CAST(json_extract_string(payload, '$.pull_request.number') AS BIGINT) END
           AS pr_number,
         payload AS payload_json,
         CAST(regexp_extract(source_file, '^(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS source_date{extra}
  FROM gh_events
  WHERE corrupt_record IS NULL AND id IS NOT NULL"""

_FILE_HOUR_EXPR = (r"(strptime(regexp_extract(source_file, '^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json', 1), '%Y-%m-%d')"
                 r" + to_hours(CAST(regexp_extract(source_file, '^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json', 2) AS INTEGER)))")

STAGED_SQL = "\nstaged AS (" + _STAGED_SELECT.replace("{extra}", "") + ")"
STAGED_LINES_SQL = ("\nstaged_lines AS (" + _STAGED_SELECT.replace(
    "{extra}", f",\n         source_file, line_no, {_FILE_HOUR_EXPR} AS file_hour") + ")")

DUPLICATE_HOURS_SQL_CTE = """
dup_ids AS (
  SELECT date_trunc('hour', created_at) AS partition_hour, event_id
  FROM staged GROUP BY 1, 2 HAVING count(*) > 1),
dups AS (SELECT partition_hour, count(*) AS dup_count FROM dup_ids GROUP BY partition_hour)"""

QUARANTINED_HOURS_SQL_CTE = """
qhours AS (
  SELECT partition_hour FROM quarantine_history WHERE partition_hour IS NOT NULL
  UNION SELECT partition_hour FROM dups WHERE partition_hour IS NOT NULL)"""

DIM_ACTOR_SQL_CTE = """
latest_login AS (
  SELECT actor_id, actor_login FROM (
    SELECT actor_id, actor_login,
           row_number() OVER (PARTITION BY actor_id
                              ORDER BY created_at DESC NULLS LAST, actor_login DESC NULLS LAST) AS rn
    FROM staged WHERE actor_id IS NOT NULL) WHERE rn = 1),
dim_actor AS (
  SELECT row_number() OVER (ORDER BY actor_id) AS actor_key, actor_id, actor_login,
         ends_with(actor_login, '[bot]') AS is_bot
  FROM latest_login)"""

DIM_REPO_SQL_CTE = """
repo_obs AS (
  SELECT DISTINCT repo_id, repo_name, created_at FROM staged
  WHERE repo_id IS NOT NULL AND created_at IS NOT NULL),
repo_flag AS (
  SELECT *, CASE WHEN repo_name IS NOT NULL AND prev_name IS NOT NULL AND repo_name <> prev_name
                 THEN 1 ELSE 0 END AS is_start
  FROM (SELECT *, lag(repo_name) OVER (PARTITION BY repo_id ORDER BY created_at, repo_name NULLS LAST)
                  AS prev_name FROM repo_obs)),
repo_runs AS (
  SELECT *, sum(is_start) OVER (PARTITION BY repo_id ORDER BY created_at, repo_name NULLS LAST
                                ROWS UNBOUNDED PRECEDING) AS run
  FROM repo_flag),
repo_versions AS (
  SELECT repo_id, repo_name, run, min(created_at) AS valid_from FROM repo_runs
  GROUP BY repo_id, repo_name, run),
repo_next AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY repo_id ORDER BY valid_from, run, repo_name NULLS LAST)
              AS next_from
  FROM repo_versions),
dim_repo AS (
  SELECT row_number() OVER (ORDER BY repo_id, valid_from, run, repo_name NULLS LAST) AS repo_key,
         repo_id, repo_name, valid_from,
         coalesce(next_from, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
         next_from IS NULL AS is_current
  FROM repo_next)"""

DIM_DATE_SQL_CTE = """
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date
  FROM range(TIMESTAMP '2025-02-10', TIMESTAMP '2025-02-17', INTERVAL 1 DAY) t(d))"""

FACT_SQL_CTE = """
fact AS (
  SELECT s.event_id, s.event_type, s.created_at AS event_timestamp, a.actor_key, r.repo_key,
         dd.date_key, s.push_commit_count, s.pr_action, s.pr_number
  FROM staged s
  LEFT JOIN dim_actor a ON s.actor_id = a.actor_id
  LEFT JOIN dim_date dd ON CAST(s.created_at AS DATE) = dd.full_date
  LEFT JOIN dim_repo r ON s.repo_id = r.repo_id
        AND s.created_at >= r.valid_from AND s.created_at < r.valid_to
  WHERE NOT EXISTS (SELECT 1 FROM qhours q WHERE q.partition_hour = date_trunc('hour', s.created_at)))"""


def with_ctes(*ctes: str, query: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + query


MODEL_CTES = (STAGED_SQL, DUPLICATE_HOURS_SQL_CTE, QUARANTINED_HOURS_SQL_CTE, DIM_ACTOR_SQL_CTE,
              DIM_REPO_SQL_CTE, DIM_DATE_SQL_CTE, FACT_SQL_CTE)


def model_sql(query: str) -> str:
    """A query over the full model (staged, dups, qhours, dim_actor, dim_repo, dim_date, fact)."""
    return with_ctes(*MODEL_CTES, query=query)


# --- staging ----------------------------------------------------------------

STAGED_ROWS_SQL = with_ctes(STAGED_SQL, query="SELECT * FROM staged")


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every usable raw line flattened into one typed staged row."""
    return shared_warehouse(spark, root).staged


# --- dimensions -------------------------------------------------------------

DIM_ACTOR_SQL = with_ctes(STAGED_SQL, DIM_ACTOR_SQL_CTE, query="SELECT * FROM dim_actor")


def dim_actor(spark: SparkSession, root: str) -> DataFrame:
    """Actor dimension: latest login per actor id, bot flag, dense key in id order."""
    return shared_warehouse(spark, root).dim_actor


DIM_REPO_SCD2_SQL = with_ctes(STAGED_SQL, DIM_REPO_SQL_CTE, query="SELECT * FROM dim_repo")


def dim_repo_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 repository dimension with half-open validity and a current flag."""
    return shared_warehouse(spark, root).dim_repo


REPO_VERSION_AT_EVENT_SQL = with_ctes(STAGED_SQL, DIM_REPO_SQL_CTE, query="""
SELECT s.event_id, s.repo_id, s.created_at, r.repo_key, r.repo_name AS repo_name_then
FROM staged s LEFT JOIN dim_repo r ON s.repo_id = r.repo_id
  AND s.created_at >= r.valid_from AND s.created_at < r.valid_to""")


def repo_version_at_event(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time join of every staged event to the repository version valid then."""
    wh = shared_warehouse(spark, root)
    events = wh.staged.select("event_id", "repo_id", "created_at")
    return scd2.point_in_time_join(
        events, wh.dim_repo.withColumnRenamed("repo_name", "repo_name_then"),
        take=["repo_key", "repo_name_then"])


# --- quarantine -------------------------------------------------------------

DUPLICATE_HOURS_SQL = with_ctes(STAGED_SQL, DUPLICATE_HOURS_SQL_CTE, query="SELECT * FROM dups")


def duplicate_hours(spark: SparkSession, root: str) -> DataFrame:
    """Event hours in which an event id repeats, with the number of repeated ids."""
    return shared_warehouse(spark, root).duplicate_hours


QUARANTINE_LOG_UPDATE_SQL = with_ctes(STAGED_SQL, DUPLICATE_HOURS_SQL_CTE, query=f"""
SELECT partition_hour, reason, detail_count, quarantined_at FROM quarantine_history
UNION ALL
SELECT d.partition_hour, 'duplicate_event_id', d.dup_count, TIMESTAMP '{settings.RUN_TIME}'
FROM dups d
WHERE NOT EXISTS (SELECT 1 FROM quarantine_history h
                  WHERE h.partition_hour IS NOT DISTINCT FROM d.partition_hour)""")


def quarantine_log_update(spark: SparkSession, root: str, run_time: str = settings.RUN_TIME) -> DataFrame:
    """The insert-only quarantine log after appending newly found duplicate hours."""
    wh = shared_warehouse(spark, root)
    return quarantine.updated_quarantine_log(wh.quarantine_history, wh.duplicate_hours, run_time)


QUARANTINE_SUMMARY_SQL = with_ctes(STAGED_SQL, DUPLICATE_HOURS_SQL_CTE, query="""
SELECT count(*) AS total_hours,
       count(*) FILTER (WHERE d.partition_hour IS NULL) AS passed_hours,
       count(*) FILTER (WHERE d.partition_hour IS NOT NULL) AS quarantined_hours
FROM (SELECT DISTINCT date_trunc('hour', created_at) AS h FROM staged WHERE created_at IS NOT NULL) x
LEFT JOIN dups d ON d.partition_hour = x.h""")


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total, passed and quarantined event hours of the current data."""
    wh = shared_warehouse(spark, root)
    return quarantine.quarantine_summary(wh.staged, wh.duplicate_hours)


FACT_EVENTS_BY_HOUR_STATUS_SQL = with_ctes(
    STAGED_SQL, DUPLICATE_HOURS_SQL_CTE, QUARANTINED_HOURS_SQL_CTE, query="""
SELECT h.partition_hour, h.staged_rows, q.partition_hour IS NOT NULL AS quarantined,
       CASE WHEN q.partition_hour IS NOT NULL THEN 0 ELSE h.staged_rows END AS fact_rows
FROM (SELECT date_trunc('hour', created_at) AS partition_hour, count(*) AS staged_rows
      FROM staged GROUP BY 1) h
LEFT JOIN qhours q ON q.partition_hour = h.partition_hour""")


def fact_events_by_hour_status(spark: SparkSession, root: str) -> DataFrame:
    """Per event hour: staged rows, whether the hour is quarantined, rows kept in the fact."""
    wh = shared_warehouse(spark, root)
    per_hour = (wh.staged.groupBy(hour_of("created_at").alias("partition_hour"))
                .agg(F.count("*").alias("staged_rows")))
    q = quarantine.bounded_broadcast(
        wh.quarantined_hours.select(F.col("partition_hour").alias("_q"), F.lit(True).alias("_flag")),
        quarantine.MAX_BROADCAST_HOURS)
    joined = per_hour.join(q, per_hour["partition_hour"] == q["_q"], "left")
    is_q = F.coalesce(F.col("_flag"), F.lit(False))
    return joined.select(
        "partition_hour", "staged_rows", is_q.alias("quarantined"),
        F.when(is_q, F.lit(0).cast("long")).otherwise(F.col("staged_rows")).alias("fact_rows"))


QUARANTINE_IMPACT_SQL = with_ctes(STAGED_SQL, DUPLICATE_HOURS_SQL_CTE, query="""
SELECT h.partition_hour,
       coalesce(s.staged_rows, 0) AS staged_rows, coalesce(s.distinct_ids, 0) AS distinct_ids,
       coalesce(s.staged_rows - s.distinct_ids, 0) AS redelivered_rows,
       h.partition_hour IN (SELECT partition_hour FROM quarantine_history WHERE partition_hour IS NOT NULL)
         AS in_history,
       h.partition_hour IN (SELECT partition_hour FROM dups WHERE partition_hour IS NOT NULL) AS found_now
FROM (SELECT partition_hour FROM quarantine_history WHERE partition_hour IS NOT NULL
      UNION SELECT partition_hour FROM dups WHERE partition_hour IS NOT NULL) h
LEFT JOIN (SELECT date_trunc('hour', created_at) AS partition_hour, count(*) AS staged_rows,
                  count(DISTINCT event_id) AS distinct_ids
           FROM staged WHERE created_at IS NOT NULL GROUP BY 1) s
  ON s.partition_hour = h.partition_hour""")


def quarantine_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per quarantined hour: rows, distinct events and pure redeliveries it held."""
    wh = shared_warehouse(spark, root)
    hist = (wh.quarantine_history.where(F.col("partition_hour").isNotNull())
            .select("partition_hour").distinct().withColumn("in_history", F.lit(True)))
    found = (wh.duplicate_hours.where(F.col("partition_hour").isNotNull())
             .select("partition_hour").withColumn("found_now", F.lit(True)))
    hours = hist.join(found, "partition_hour", "full")
    # only rows of the listed hours are counted; the hour list is bounded by hours in the data
    h = quarantine.bounded_broadcast(hours.select(F.col("partition_hour").alias("_h")),
                                     quarantine.MAX_BROADCAST_HOURS)
    rows = wh.staged.select(hour_of("created_at").alias("_hour"), "event_id") \
        .join(h, F.col("_hour") == F.col("_h"), "left_semi")
    per_id = rows.groupBy("_hour", "event_id").count()
    stats = per_id.groupBy("_hour").agg(F.sum("count").alias("staged_rows"),
                                        F.count("*").alias("distinct_ids"))
    out = hours.join(stats, hours["partition_hour"] == stats["_hour"], "left")
    staged_rows = F.coalesce(F.col("staged_rows"), F.lit(0)).cast("long")
    distinct_ids = F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("long")
    return out.select(
        "partition_hour", staged_rows.alias("staged_rows"), distinct_ids.alias("distinct_ids"),
        (staged_rows - distinct_ids).alias("redelivered_rows"),
        F.coalesce("in_history", F.lit(False)).alias("in_history"),
        F.coalesce("found_now", F.lit(False)).alias("found_now"))


# --- fact -------------------------------------------------------------------

FACT_EVENTS_SQL = model_sql("SELECT * FROM fact")


def fact_events(spark: SparkSession, root: str) -> DataFrame:
    """The event fact: quarantine applied, actor/date/repository-version keys attached."""
    return shared_warehouse(spark, root).fact


DEDUPLICATED_FACT_EVENTS_SQL = with_ctes(
    STAGED_SQL, STAGED_LINES_SQL, DIM_ACTOR_SQL_CTE, DIM_REPO_SQL_CTE, DIM_DATE_SQL_CTE, query="""
SELECT s.event_id, s.event_type, s.created_at AS event_timestamp, a.actor_key, r.repo_key,
       dd.date_key, s.push_commit_count, s.pr_action, s.pr_number
FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id, date_trunc('hour', created_at)
                                     ORDER BY file_hour, line_no) AS rn
        FROM staged_lines) WHERE rn = 1) s
LEFT JOIN dim_actor a ON s.actor_id = a.actor_id
LEFT JOIN dim_date dd ON CAST(s.created_at AS DATE) = dd.full_date
LEFT JOIN dim_repo r ON s.repo_id = r.repo_id AND s.created_at >= r.valid_from AND s.created_at < r.valid_to""")

_FIRST_COPY_FIELDS = ["event_type", "created_at", "actor_id", "repo_id", "push_commit_count",
                      "pr_action", "pr_number"]


def deduplicated_fact_events(spark: SparkSession, root: str) -> DataFrame:
    """The fact built by keeping the first delivery of each (event id, event hour); no quarantine.

    The first delivery is the copy from the earliest file hour, then the
    lowest line number.  A hash aggregate keeps the minimum of a struct led by
    (file hour, line number), so redelivered copies collapse on the map side
    and a hot id never gathers its copies in one task.
    """
    wh = shared_warehouse(spark, root)
    lines = staging.usable_lines(wh.raw)
    flat = staging.flatten_events(lines, keep=[file_hour("source_file").alias("_file_hour"),
                                               F.col("line_no").alias("_line_no")])
    first = F.min(F.struct("_file_hour", "_line_no", *_FIRST_COPY_FIELDS))
    kept = (flat.groupBy("event_id", hour_of("created_at").alias("_hour"))
            .agg(first.alias("m"))
            .select("event_id", *[F.col(f"m.{c}").alias(c) for c in _FIRST_COPY_FIELDS]))
    keyed = fact_ops.attach_keys(kept, wh.dim_actor, wh.dim_repo, wh.dim_date)
    return keyed.select(
        "event_id", "event_type", F.col("created_at").alias("event_timestamp"),
        "actor_key", "repo_key", "date_key", "push_commit_count", "pr_action", "pr_number")


# --- releasing the quarantine --------------------------------------------------

QUARANTINE_RELEASE_CANDIDATES_SQL = with_ctes(STAGED_SQL, DUPLICATE_HOURS_SQL_CTE, query="""
SELECT q.partition_hour, min(quarantined_at) AS first_quarantined_at, max(detail_count) AS logged_ids,
       (SELECT count(*) FROM staged s WHERE date_trunc('hour', s.created_at) = q.partition_hour) AS staged_rows
FROM quarantine_history q
WHERE q.partition_hour IS NOT NULL
  AND q.partition_hour NOT IN (SELECT partition_hour FROM dups WHERE partition_hour IS NOT NULL)
GROUP BY q.partition_hour HAVING bool_and(reason = 'duplicate_event_id')""")


def quarantine_release_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined hours that hold no repeated ids any more, for someone to review and release."""
    wh = shared_warehouse(spark, root)
    return quarantine.release_candidates(wh.quarantine_history, wh.duplicate_hours, wh.staged_snapshot)
