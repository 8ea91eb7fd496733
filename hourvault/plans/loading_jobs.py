"""Incremental loading and load-log jobs as ``job(spark, root)``.

The hour range and run clock default to the loaded week (see ``settings``);
each job returns the new log or report, and the load log itself is only ever
replaced by writing a new snapshot (``write_log_snapshot``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hourvault.operators import loading
from hourvault.plans import settings
from hourvault.session import checkpoint_dir, snapshot, use_utc
from hourvault.sources import tables

FORCE_RELOAD_LAST_DAY = "2025-02-11"
CLEAR_FIRST_DAY = "2025-02-09"
CLEAR_LAST_DAY = "2025-02-10"


def _spine_sql(first_day: str, last_day: str) -> str:
    return (f"spine AS (SELECT partition_hour FROM range(TIMESTAMP '{first_day}', "
            f"TIMESTAMP '{last_day}' + INTERVAL 1 DAY, INTERVAL 1 HOUR) t(partition_hour))")


_COUNTS_SQL = "counts AS (SELECT source_file, count(*) AS lines FROM gh_events GROUP BY 1)"

_ATTEMPTS_SQL = """attempts AS (
  SELECT s.partition_hour, f.file_name, coalesce(f.intact, false) AND f.file_name IS NOT NULL AS readable,
         CASE WHEN coalesce(f.intact, false) AND f.file_name IS NOT NULL THEN coalesce(c.lines, 0) END AS row_count
  FROM {hours} s LEFT JOIN hour_files f ON f.file_hour = s.partition_hour
  LEFT JOIN counts c ON c.source_file = f.file_name)"""

_UPSERT_SQL = """
SELECT coalesce(l.partition_hour, a.partition_hour) AS partition_hour,
       CASE WHEN a.partition_hour IS NOT NULL THEN TIMESTAMP '{t}' ELSE l.loaded_at END AS loaded_at,
       CASE WHEN a.partition_hour IS NOT NULL AND a.readable THEN a.row_count
            WHEN a.partition_hour IS NOT NULL THEN coalesce(l.row_count, 0) ELSE l.row_count END AS row_count,
       CASE WHEN a.partition_hour IS NOT NULL AND a.readable THEN 'success'
            WHEN a.partition_hour IS NOT NULL THEN 'failed' ELSE l.status END AS status
FROM load_history l FULL JOIN attempts a ON l.partition_hour = a.partition_hour"""


def _inputs(spark: SparkSession, root: str):
    use_utc(spark)
    raw = tables.raw_events(spark, root)
    return tables.hour_files(spark, root), loading.file_line_counts(raw.select("source_file"))


def write_log_snapshot(log: DataFrame, log_root: str) -> str:
    """Write a load log as a new snapshot folder under ``log_root``; the previous one stays readable."""
    path = f"{log_root.rstrip('/')}/snapshot={uuid.uuid4().hex}"
    log.write.parquet(path)
    return path


def _written(log: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """The log as read back from a new snapshot in the shared folder.

    A report on the run goes to a folder of the same name under ``load_reports``.
    """
    spark = log.sparkSession
    folder = checkpoint_dir(spark).rstrip("/")
    path = write_log_snapshot(log, f"{folder}/load_log")
    if report is not None:
        report.write.parquet(f"{folder}/load_reports/{path.rsplit('/', 1)[-1]}")
    return spark.read.parquet(path)


PENDING_HOURS_SQL = f"""WITH {_spine_sql(settings.WEEK_FIRST_DAY, settings.WEEK_LAST_DAY)}
SELECT s.partition_hour, l.status AS prior_status
FROM spine s LEFT JOIN load_history l ON l.partition_hour = s.partition_hour
WHERE l.status IS NULL OR l.status <> 'success'"""


def pending_hours(spark: SparkSession, root: str, start_date: str = settings.WEEK_FIRST_DAY,
                  end_date: str = settings.WEEK_LAST_DAY) -> DataFrame:
    """Hours of the range never attempted or whose last attempt failed."""
    use_utc(spark)
    spine = loading.hour_spine(spark, start_date, end_date)
    return loading.pending_hours(spine, tables.load_history(spark, root))


HOURLY_ROW_COUNTS_SQL = (f"WITH {_spine_sql(settings.WEEK_FIRST_DAY, settings.WEEK_LAST_DAY)}, "
                         f"{_COUNTS_SQL}, {_ATTEMPTS_SQL.format(hours='spine')}\nSELECT * FROM attempts")


def hourly_row_counts(spark: SparkSession, root: str, start_date: str = settings.WEEK_FIRST_DAY,
                      end_date: str = settings.WEEK_LAST_DAY) -> DataFrame:
    """Lines of each expected hourly file; missing and unreadable files give NULL."""
    files, counts = _inputs(spark, root)
    return loading.hour_attempts(loading.hour_spine(spark, start_date, end_date), files, counts)


FORCE_RELOAD_LOG_UPSERT_SQL = (
    f"WITH {_spine_sql(settings.WEEK_FIRST_DAY, FORCE_RELOAD_LAST_DAY)}, {_COUNTS_SQL}, "
    f"{_ATTEMPTS_SQL.format(hours='spine')}" + _UPSERT_SQL.format(t=settings.RELOAD_TIME))


def force_reload_log_upsert(spark: SparkSession, root: str, start_date: str = settings.WEEK_FIRST_DAY,
                            end_date: str = FORCE_RELOAD_LAST_DAY,
                            run_time: str = settings.RELOAD_TIME) -> DataFrame:
    """Reload every hour of the range, merge the outcomes into the log by upsert and write it as a new snapshot."""
    files, counts = _inputs(spark, root)
    attempts = loading.hour_attempts(loading.hour_spine(spark, start_date, end_date), files, counts)
    return _written(loading.upsert_load_log(tables.load_history(spark, root), attempts, run_time))


INCREMENTAL_HOURLY_LOAD_SQL = (
    f"WITH {_spine_sql(settings.WEEK_FIRST_DAY, settings.WEEK_LAST_DAY)}, {_COUNTS_SQL}, "
    "pending AS (SELECT s.partition_hour FROM spine s LEFT JOIN load_history l "
    "ON l.partition_hour = s.partition_hour WHERE l.status IS NULL OR l.status <> 'success'), "
    f"{_ATTEMPTS_SQL.format(hours='pending')}" + _UPSERT_SQL.format(t=settings.RUN_TIME))


def plan_incremental_load(spark: SparkSession, root: str, start_date: str, end_date: str,
                          run_time: str) -> tuple[DataFrame, DataFrame]:
    """(new load log, summary) for loading the pending hours of a range."""
    use_utc(spark)
    files, log = tables.hour_files(spark, root), tables.load_history(spark, root)
    spine = loading.hour_spine(spark, start_date, end_date)
    pending = loading.pending_hours(spine, log)
    counts = loading.lines_of_hours(tables.raw_events(spark, root), files, pending)
    attempts = snapshot(loading.hour_attempts(pending.select("partition_hour"), files, counts))
    return loading.upsert_load_log(log, attempts, run_time), loading.load_summary(spine, pending, attempts)


def incremental_hourly_load(spark: SparkSession, root: str, start_date: str = settings.WEEK_FIRST_DAY,
                            end_date: str = settings.WEEK_LAST_DAY,
                            run_time: str = settings.RUN_TIME) -> DataFrame:
    """Load the pending hours of the range and return the new load log, written as a new snapshot.

    The numbers of hours in the range, loaded, skipped and failed are written beside it.
    """
    return _written(*plan_incremental_load(spark, root, start_date, end_date, run_time))


def incremental_load_summary(spark: SparkSession, root: str, start_date: str = settings.WEEK_FIRST_DAY,
                             end_date: str = settings.WEEK_LAST_DAY,
                             run_time: str = settings.RUN_TIME) -> DataFrame:
    """Hours in range, loaded, skipped and failed for an incremental load."""
    return plan_incremental_load(spark, root, start_date, end_date, run_time)[1]


CLEAR_LOAD_LOG_RANGE_SQL = f"""
SELECT * FROM load_history
WHERE NOT (partition_hour >= TIMESTAMP '{CLEAR_FIRST_DAY}'
           AND partition_hour < TIMESTAMP '{CLEAR_LAST_DAY}' + INTERVAL 1 DAY)"""


def clear_load_log_range(spark: SparkSession, root: str, start_date: str = CLEAR_FIRST_DAY,
                         end_date: str = CLEAR_LAST_DAY) -> DataFrame:
    """The load log without the hours of the date range, so they are loaded again, written as a new snapshot.

    The number of removed rows is written beside it.
    """
    use_utc(spark)
    return _written(*loading.clear_range(tables.load_history(spark, root), start_date, end_date))


def clear_load_log_report(spark: SparkSession, root: str, start_date: str = CLEAR_FIRST_DAY,
                          end_date: str = CLEAR_LAST_DAY) -> DataFrame:
    """How many load-log rows clearing the range removes."""
    use_utc(spark)
    return loading.clear_range(tables.load_history(spark, root), start_date, end_date)[1]


HOUR_COMPLETENESS_REPORT_SQL = f"""WITH {_spine_sql(settings.WEEK_FIRST_DAY, settings.WEEK_LAST_DAY)}, {_COUNTS_SQL}
SELECT s.partition_hour,
       CASE WHEN f.file_name IS NULL THEN 'missing' WHEN NOT coalesce(f.intact, false) THEN 'broken'
            WHEN coalesce(c.lines, 0) = 0 THEN 'empty' ELSE 'ok' END AS file_state,
       CASE WHEN f.file_name IS NOT NULL AND coalesce(f.intact, false) AND coalesce(c.lines, 0) > 0
            THEN c.lines ELSE 0 END AS lines,
       l.status AS log_status, l.row_count AS log_row_count,
       coalesce(l.status <> 'success', true) AS needs_load
FROM spine s LEFT JOIN hour_files f ON f.file_hour = s.partition_hour
LEFT JOIN counts c ON c.source_file = f.file_name
LEFT JOIN load_history l ON l.partition_hour = s.partition_hour"""


def hour_completeness_report(spark: SparkSession, root: str, start_date: str = settings.WEEK_FIRST_DAY,
                             end_date: str = settings.WEEK_LAST_DAY) -> DataFrame:
    """Per expected hour: did its file arrive usable, and what does the load log say."""
    files, counts = _inputs(spark, root)
    return loading.hour_completeness(loading.hour_spine(spark, start_date, end_date), files, counts,
                                     tables.load_history(spark, root))


_FILE_HOUR_OF_SOURCE = (r"(strptime(regexp_extract(source_file, '^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json', 1), "
                        r"'%Y-%m-%d') + to_hours(CAST(regexp_extract(source_file, "
                        r"'^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json', 2) AS INTEGER)))")

LOAD_VS_STAGE_RECONCILIATION_SQL = f"""
SELECT l.partition_hour, l.row_count AS logged_rows, coalesce(p.present_lines, 0) AS present_lines,
       coalesce(p.staged_rows, 0) AS staged_rows, l.row_count = coalesce(p.present_lines, 0) AS matches
FROM load_history l LEFT JOIN (
  SELECT {_FILE_HOUR_OF_SOURCE} AS file_hour, count(*) AS present_lines,
         count(*) FILTER (WHERE corrupt_record IS NULL AND id IS NOT NULL) AS staged_rows
  FROM gh_events GROUP BY 1) p ON p.file_hour = l.partition_hour
WHERE l.status = 'success'"""


def load_vs_stage_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per successfully logged hour: logged count against lines present and rows staged now."""
    use_utc(spark)
    per_hour = loading.lines_per_file_hour(tables.raw_events(spark, root))
    return loading.load_vs_stage(tables.load_history(spark, root), per_hour)
