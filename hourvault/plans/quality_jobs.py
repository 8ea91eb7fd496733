"""Quality checks, diagnostics and raw-line audits as ``job(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.functions.times import parse_event_time
from hourvault.operators import quality, quarantine
from hourvault.plans import settings
from hourvault.plans.model_jobs import model_sql
from hourvault.plans.publishing import fresh_folder, record_quality_run
from hourvault.plans.warehouse import Warehouse, shared_warehouse
from hourvault.sources import tables

# --- reconciliation -------------------------------------------------------------

RECONCILE_COUNTS_SQL = model_sql("""
SELECT 'staging_to_fact_raw' AS check_name, s.n AS source_count, t.n AS target_count,
       s.n - t.n AS row_diff, CASE WHEN s.n = t.n THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS n FROM staged) s, (SELECT count(*) AS n FROM fact) t""")


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """All staged rows against fact rows; any difference fails."""
    wh = shared_warehouse(spark, root)
    return quality.reconcile(wh.staged, wh.fact, "staging_to_fact_raw")


RECONCILE_CLEAN_COUNTS_SQL = model_sql("""
SELECT 'staging_to_fact' AS check_name, s.n AS source_count, t.n AS target_count,
       s.n - t.n AS row_diff, CASE WHEN s.n = t.n THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS n FROM staged x
      WHERE NOT EXISTS (SELECT 1 FROM qhours q WHERE q.partition_hour = date_trunc('hour', x.created_at))) s,
     (SELECT count(*) AS n FROM fact) t""")


def _clean_reconciliation(wh: Warehouse) -> DataFrame:
    source = quarantine.exclude_hours(wh.staged, wh.quarantined_hours)
    return quality.reconcile(source, wh.fact, "staging_to_fact")


def reconcile_clean_counts(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows outside quarantined hours against fact rows."""
    return _clean_reconciliation(shared_warehouse(spark, root))


# --- published dimension checks ---------------------------------------------------

KEY_UNIQUENESS_SQL = """
SELECT 'uniqueness_actor_dim_published_actor_key' AS check_name, CAST(NULL AS BIGINT) AS source_count,
       CAST(NULL AS BIGINT) AS target_count, n AS row_diff, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) FILTER (WHERE c > 1) AS n FROM (SELECT actor_key, count(*) AS c FROM actor_dim_published GROUP BY 1))
UNION ALL
SELECT 'uniqueness_repo_dim_published_repo_key', NULL, NULL, n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END
FROM (SELECT count(*) FILTER (WHERE c > 1) AS n FROM (SELECT repo_key, count(*) AS c FROM repo_dim_published GROUP BY 1))"""


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys of the published dimensions that occur more than once."""
    actors = tables.actor_dim_published(spark, root)
    repos = tables.repo_dim_published(spark, root)
    return (quality.key_uniqueness(actors, "actor_key", "uniqueness_actor_dim_published_actor_key")
            .unionByName(quality.key_uniqueness(repos, "repo_key", "uniqueness_repo_dim_published_repo_key")))


_OVERLAP_PAIRS_SQL = """
SELECT a.repo_id, a.repo_key AS key_a, a.repo_name AS name_a, a.valid_from AS from_a, a.valid_to AS to_a,
       b.repo_key AS key_b, b.repo_name AS name_b, b.valid_from AS from_b, b.valid_to AS to_b
FROM {dim} a JOIN {dim} b ON a.repo_id = b.repo_id AND a.repo_key < b.repo_key
  AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to"""

SCD2_OVERLAP_CHECK_SQL = f"""
SELECT 'scd2_overlap_check' AS check_name, CAST(NULL AS BIGINT) AS source_count,
       CAST(NULL AS BIGINT) AS target_count, count(*) AS row_diff,
       CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM ({_OVERLAP_PAIRS_SQL.format(dim="repo_dim_published")})"""


def scd2_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping version pairs in the published type-2 repository dimension."""
    return quality.scd2_overlap_check(tables.repo_dim_published(spark, root))


DIAGNOSE_REPO_OVERLAPS_SQL = f"""
SELECT * FROM ({_OVERLAP_PAIRS_SQL.format(dim="repo_dim_published")})
ORDER BY repo_id, key_a, key_b LIMIT 10"""


def diagnose_repo_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """The first ten overlapping version pairs of the published repository dimension."""
    return quality.first_overlap_pairs(tables.repo_dim_published(spark, root))


FRESHNESS_CHECK_SQL = f"""
SELECT 'freshness_check' AS check_name, CAST(NULL AS BIGINT) AS source_count, CAST(NULL AS BIGINT) AS target_count,
       lag AS row_diff, CASE WHEN lag IS NOT NULL AND lag <= {settings.FRESHNESS_LIMIT_HOURS}
                             THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT date_diff('hour', max(partition_hour), TIMESTAMP '{settings.CHECK_TIME}') AS lag FROM load_history)"""


def freshness_check(spark: SparkSession, root: str, now: str = settings.CHECK_TIME,
                    limit_hours: int = settings.FRESHNESS_LIMIT_HOURS) -> DataFrame:
    """How many hours the newest logged load lags behind ``now``."""
    return quality.freshness(tables.load_history(spark, root), now, limit_hours)


ACTOR_SURPLUS_ROWS_SQL = """
SELECT CAST(sum(c - 1) AS BIGINT) AS surplus_rows
FROM (SELECT actor_id, count(*) AS c FROM actor_dim_published GROUP BY 1) WHERE c > 1"""


def actor_surplus_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the published actor dimension beyond one per actor id (NULL when none)."""
    return quality.surplus_rows(tables.actor_dim_published(spark, root), "actor_id")


DIAGNOSE_ACTOR_DUPLICATES_SQL = """
SELECT actor_id, count(*) AS row_count,
       string_agg(actor_login, ' | ' ORDER BY actor_login COLLATE "binary") AS logins_seen
FROM actor_dim_published GROUP BY 1 HAVING count(*) > 1
ORDER BY row_count DESC, actor_id LIMIT 10"""


def diagnose_actor_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Actor ids with more than one published row: the ten with most rows and their logins."""
    return quality.duplicate_key_report(tables.actor_dim_published(spark, root), "actor_id", "actor_login")


# --- the suite ------------------------------------------------------------------

RUN_QUALITY_SUITE_SQL = model_sql(f"""
SELECT * FROM (
SELECT 'staging_to_fact' AS check_name, s.n AS source_count, t.n AS target_count,
       s.n - t.n AS row_diff, CASE WHEN s.n = t.n THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS n FROM staged x
      WHERE NOT EXISTS (SELECT 1 FROM qhours q WHERE q.partition_hour = date_trunc('hour', x.created_at))) s,
     (SELECT count(*) AS n FROM fact) t
UNION ALL
SELECT 'uniqueness_dim_actor_actor_key', NULL, NULL, n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END
FROM (SELECT count(*) FILTER (WHERE c > 1) AS n FROM (SELECT actor_key, count(*) AS c FROM dim_actor GROUP BY 1))
UNION ALL
SELECT 'uniqueness_dim_repo_repo_key', NULL, NULL, n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END
FROM (SELECT count(*) FILTER (WHERE c > 1) AS n FROM (SELECT repo_key, count(*) AS c FROM dim_repo GROUP BY 1))
UNION ALL
SELECT 'uniqueness_dim_date_date_key', NULL, NULL, n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END
FROM (SELECT count(*) FILTER (WHERE c > 1) AS n FROM (SELECT date_key, count(*) AS c FROM dim_date GROUP BY 1))
UNION ALL
SELECT 'scd2_overlap_check', NULL, NULL, count(*), CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END
FROM ({_OVERLAP_PAIRS_SQL.format(dim="dim_repo")})
UNION ALL
SELECT 'freshness_check', NULL, NULL, lag,
       CASE WHEN lag IS NOT NULL AND lag <= {settings.FRESHNESS_LIMIT_HOURS} THEN 'PASS' ELSE 'FAIL' END
FROM (SELECT date_diff('hour', max(partition_hour), TIMESTAMP '{settings.CHECK_TIME}') AS lag FROM load_history))""")


def quality_suite_tables(staged: DataFrame, hours: DataFrame, fact: DataFrame, actors: DataFrame,
                         repos: DataFrame, dates: DataFrame, log: DataFrame,
                         now: str = settings.CHECK_TIME,
                         limit_hours: int = settings.FRESHNESS_LIMIT_HOURS) -> DataFrame:
    """The six checks of a build over the given tables, as rows in the audit-log shape."""
    source = quarantine.exclude_hours(staged, hours)
    return (quality.reconcile(source, fact, "staging_to_fact")
            .unionByName(quality.key_uniqueness(actors, "actor_key", "uniqueness_dim_actor_actor_key"))
            .unionByName(quality.key_uniqueness(repos, "repo_key", "uniqueness_dim_repo_repo_key"))
            .unionByName(quality.key_uniqueness(dates, "date_key", "uniqueness_dim_date_date_key"))
            .unionByName(quality.scd2_overlap_check(repos))
            .unionByName(quality.freshness(log, now, limit_hours)))


def quality_suite(wh: Warehouse, log: DataFrame, now: str = settings.CHECK_TIME,
                  limit_hours: int = settings.FRESHNESS_LIMIT_HOURS) -> DataFrame:
    """The six checks of a warehouse model (quarantine detection runs first, inside the model)."""
    return quality_suite_tables(wh.staged_snapshot, wh.quarantined_hours, wh.fact, wh.dim_actor,
                                wh.dim_repo, wh.dim_date, log, now, limit_hours)


def run_quality_suite(spark: SparkSession, root: str, now: str = settings.CHECK_TIME) -> DataFrame:
    """Run the build's quality checks, append them to the audit log and return them as written.

    The log starts from the landed history. The run's overall verdict is stored beside it; a failed check doesn't raise.
    """
    results = quality_suite(shared_warehouse(spark, root), tables.load_history(spark, root), now)
    folder = fresh_folder(spark, "audit")
    tables.audit_history(spark, root).write.parquet(f"{folder}/audit_log")
    record_quality_run(results, f"{folder}/audit_log", now).write.parquet(f"{folder}/verdicts")
    return (spark.read.parquet(f"{folder}/audit_log").where(F.col("run_ts") == F.lit(now).cast("timestamp"))
            .select(results.columns))


# --- audit history and raw-line audits -------------------------------------------

AUDIT_CHECK_TREND_SQL = """
SELECT check_name, count(*) AS runs, count(*) FILTER (WHERE status = 'FAIL') AS failures,
       max(run_ts) AS last_run_ts,
       arg_max(status, (run_ts, coalesce(row_diff IS NOT NULL, false), row_diff)) AS last_status,
       arg_max(row_diff, (run_ts, coalesce(row_diff IS NOT NULL, false), row_diff)) AS last_row_diff,
       min(run_ts) FILTER (WHERE status = 'FAIL') AS first_failed_at
FROM audit_history GROUP BY 1"""


def audit_check_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per check: runs, failures, the latest result and the first failure."""
    audit = tables.audit_history(spark, root)
    latest = F.max(F.struct("run_ts", "row_diff", "status"))
    return (audit.groupBy("check_name")
            .agg(F.count("*").alias("runs"),
                 F.count_if(F.col("status") == "FAIL").alias("failures"),
                 F.max("run_ts").alias("last_run_ts"),
                 latest.alias("_last"),
                 F.min(F.when(F.col("status") == "FAIL", F.col("run_ts"))).alias("first_failed_at"))
            .select("check_name", "runs", "failures", "last_run_ts",
                    F.col("_last.status").alias("last_status"),
                    F.col("_last.row_diff").alias("last_row_diff"), "first_failed_at"))


NULL_KEY_REPORT_SQL = """
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE corrupt_record IS NOT NULL) AS malformed,
       count(*) FILTER (WHERE corrupt_record IS NULL AND id IS NULL) AS no_id,
       count(*) FILTER (WHERE corrupt_record IS NULL
                        AND try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') IS NULL) AS no_time,
       count(*) FILTER (WHERE corrupt_record IS NULL AND actor.id IS NULL) AS no_actor_id,
       count(*) FILTER (WHERE corrupt_record IS NULL AND repo.id IS NULL) AS no_repo_id
FROM gh_events GROUP BY 1"""


def null_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines, malformed lines and parsed lines missing each key field."""
    raw = tables.raw_events(spark, root)
    parsed = F.col("corrupt_record").isNull()
    return raw.groupBy("source_file").agg(
        F.count("*").alias("lines"),
        F.count_if(~parsed).alias("malformed"),
        F.count_if(parsed & F.col("id").isNull()).alias("no_id"),
        F.count_if(parsed & parse_event_time("created_at").isNull()).alias("no_time"),
        F.count_if(parsed & F.col("actor.id").isNull()).alias("no_actor_id"),
        F.count_if(parsed & F.col("repo.id").isNull()).alias("no_repo_id"))


MALFORMED_LINE_REPORT_SQL = """
SELECT source_file, line_no, CAST(length(corrupt_record) AS INTEGER) AS text_length,
       substr(corrupt_record, 1, 200) AS text_head
FROM gh_events WHERE corrupt_record IS NOT NULL"""


def malformed_lines(raw: DataFrame) -> DataFrame:
    """Lines that are not valid JSON, whole and with the head that reports show."""
    return (raw.where(F.col("corrupt_record").isNotNull())
            .select("source_file", "line_no",
                    F.char_length("corrupt_record").cast("int").alias("text_length"),
                    F.substring("corrupt_record", 1, 200).alias("text_head"), F.col("corrupt_record").alias("text")))


def malformed_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line that is not valid JSON, with file, position, length and head."""
    return malformed_lines(tables.raw_events(spark, root)).drop("text")
