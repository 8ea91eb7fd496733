"""Materialised builds: staging, star schema, audited quality runs and the serving layer.

Each step writes its tables under a warehouse folder and is safe to repeat:
logs are written as new snapshots or appended only for work not yet
recorded, and serving tables are published as atomic versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.operators import fact as fact_ops
from hourvault.operators import quarantine, serving, staging
from hourvault.plans import settings
from hourvault.plans.model_jobs import model_sql
from hourvault.plans.serving_jobs import (PR_MERGE_LATENCY_SQL, STARS_PER_DAY_SQL, TOP_EVENT_TYPES_SQL,
                                          WEEKLY_ACTIVE_REPOS_SQL)
from hourvault.plans.warehouse import Warehouse, shared_warehouse
from hourvault.session import checkpoint_dir, has_data, use_utc
from hourvault.sources import tables
from hourvault.sources.published import PublishedModel, PublishedTable

SERVING_TABLES = ["weekly_active_repos", "pr_merge_latency", "top_event_types", "stars_per_day"]
SERVING_ORDER = {"weekly_active_repos": ["week_start"], "pr_merge_latency": ["repo_key", "pr_number"],
                 "top_event_types": ["event_count"], "stars_per_day": ["event_date"]}


DIMENSIONS = ["dim_date", "dim_actor", "dim_repo"]


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the shared checkpoint area for a job's own output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def log_duplicate_hours(spark: SparkSession, warehouse: str, history: DataFrame, duplicates: DataFrame,
                        run_time: str) -> DataFrame:
    """Append duplicate hours to the warehouse's insert-only quarantine log, once each; returns the log as written.

    ``history`` starts the log where the warehouse has none yet.
    """
    log_path = f"{warehouse}/quarantine_log"
    if not has_data(spark, log_path):
        # one file, so a stop leaves the whole history or none of it
        (history.select("partition_hour", "reason", "detail_count", "quarantined_at").coalesce(1)
         .write.mode("append").parquet(log_path))
    new_rows = quarantine.quarantine_log_update(spark.read.parquet(log_path), duplicates, run_time)
    new_rows.write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)


# --- star schema ----------------------------------------------------------------

def build_star_schema_into(spark: SparkSession, staged: DataFrame, warehouse: str, history: DataFrame,
                           run_time: str = settings.RUN_TIME,
                           calendar_start: str = settings.CALENDAR_START,
                           calendar_end: str = settings.CALENDAR_END) -> DataFrame:
    """Publish dim_date, dim_actor, dim_repo and fact_events as one version of the model under ``warehouse``.

    Newly found duplicate hours are appended to the insert-only quarantine log
    first; the fact is then built from the log as written.  Dimensions use all
    staged rows, quarantined hours included.  Returns the fact as written.
    """
    use_utc(spark)
    wh = Warehouse(spark, warehouse, calendar_start, calendar_end, staged=staged)
    hours = quarantine.logged_hours(log_duplicate_hours(spark, warehouse, history, wh.duplicate_hours, run_time))
    model = published_model(spark, warehouse)
    version = model.new_version()
    folder = model.folder(version)
    for name in DIMENSIONS:
        getattr(wh, name).write.parquet(f"{folder}/{name}")
    dates, actors, repos = (spark.read.parquet(f"{folder}/{name}") for name in DIMENSIONS)
    fact = fact_ops.fact_events(wh.staged_snapshot, hours, actors, repos, dates)
    # rows of a date come together before they are written, so no task writes a file for every date
    fact.hint("rebalance", F.col("date_key")).write.partitionBy("date_key").parquet(f"{folder}/fact_events")
    model.commit(version, spark.read.parquet(f"{folder}/fact_events").count())
    return model.table("fact_events").select(*fact_ops.FACT_COLUMNS)


def published_model(spark: SparkSession, warehouse: str) -> PublishedModel:
    """The star schema of a warehouse folder."""
    return PublishedModel(spark, warehouse, "model")


BUILD_STAR_SCHEMA_SQL = model_sql("SELECT * FROM fact")


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Stage the landed lines, rebuild the star schema into a fresh warehouse folder, return the fact."""
    use_utc(spark)
    warehouse = fresh_folder(spark, "warehouse")
    staged = staging.stage_events(tables.raw_events(spark, root))
    return build_star_schema_into(spark, staged, warehouse, tables.quarantine_history(spark, root))


PUBLISH_STAR_SCHEMA_SQL = model_sql("""
SELECT 'fact_events' AS table_name, count(*) AS row_count, NULL AS unmatched_facts FROM fact
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date), count(*) FILTER (WHERE date_key IS NULL) FROM fact
UNION ALL SELECT 'dim_actor', (SELECT count(*) FROM dim_actor), count(*) FILTER (WHERE actor_key IS NULL) FROM fact
UNION ALL SELECT 'dim_repo', (SELECT count(*) FROM dim_repo), count(*) FILTER (WHERE repo_key IS NULL) FROM fact""")


def model_report(model: PublishedModel) -> DataFrame:
    """Rows of each table of the live version, and how many facts found no partner in it."""
    fact = model.table("fact_events")
    report = fact.agg(F.lit("fact_events").alias("table_name"), F.count("*").alias("row_count"),
                      F.lit(None).cast("long").alias("unmatched_facts"))
    for name, key in zip(DIMENSIONS, ["date_key", "actor_key", "repo_key"], strict=True):
        rows = model.table(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        unmatched = fact.agg(F.lit(name).alias("table_name"), F.count_if(F.col(key).isNull()).alias("unmatched_facts"))
        report = report.unionByName(rows.join(unmatched, "table_name"))
    return report


def publish_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Publish the landed data's star schema as one version and report its tables."""
    use_utc(spark)
    warehouse = fresh_folder(spark, "warehouse")
    build_star_schema_into(spark, staging.stage_events(tables.raw_events(spark, root)), warehouse,
                           tables.quarantine_history(spark, root))
    return model_report(published_model(spark, warehouse))


# --- audited quality run ---------------------------------------------------------------

def record_quality_run(results: DataFrame, audit_path: str, run_ts: str) -> DataFrame:
    """Append one audit row per check with the run's time; returns (run_ts, all_passed) in one row."""
    time = F.lit(run_ts).cast("timestamp")
    results.select(time.alias("run_ts"), "*").write.mode("append").parquet(audit_path)
    return (results.sparkSession.read.parquet(audit_path).where(F.col("run_ts") == time)
            .groupBy("run_ts").agg(F.bool_and(F.col("status") == "PASS").alias("all_passed")))


# --- serving layer ---------------------------------------------------------------------

def serving_tables(fact: DataFrame) -> dict[str, DataFrame]:
    return {"weekly_active_repos": serving.weekly_active(fact),
            "pr_merge_latency": serving.pr_merge_latency(fact),
            "top_event_types": serving.top_event_types(fact),
            "stars_per_day": serving.stars_per_day(fact)}


def refresh_serving(spark: SparkSession, fact: DataFrame, serving_root: str) -> DataFrame:
    """Publish the four serving tables in order; stop at the first failure (an empty result raises)."""
    counts = []
    for name, df in serving_tables(fact).items():
        counts.append((name, PublishedTable(spark, serving_root, name).publish(df)))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def _count_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


REFRESH_SERVING_LAYER_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {_count_of(sql)} AS row_count"
    for name, sql in [("weekly_active_repos", WEEKLY_ACTIVE_REPOS_SQL), ("pr_merge_latency", PR_MERGE_LATENCY_SQL),
                      ("top_event_types", TOP_EVENT_TYPES_SQL), ("stars_per_day", STARS_PER_DAY_SQL)])


def refresh_serving_layer(spark: SparkSession, root: str) -> DataFrame:
    """Publish the serving tables of the landed data's model build into a fresh folder."""
    fact = shared_warehouse(spark, root).fact
    return refresh_serving(spark, fact, fresh_folder(spark, "serving"))


def preview_table(spark: SparkSession, serving_root: str, name: str = "stars_per_day",
                  order: list[str] | None = None, k: int = 10) -> DataFrame:
    table = PublishedTable(spark, serving_root, name).read()
    cols = [F.col(c).asc_nulls_last() for c in (order or SERVING_ORDER[name])]
    return table.orderBy(*cols).limit(k)


PREVIEW_SERVING_TABLE_SQL = f"SELECT * FROM ({STARS_PER_DAY_SQL}) ORDER BY event_date NULLS LAST LIMIT 10"


def preview_serving_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish stars_per_day from the landed data and show its first ten rows by date."""
    serving_root = fresh_folder(spark, "serving")
    fact = shared_warehouse(spark, root).fact_rows
    PublishedTable(spark, serving_root, "stars_per_day").publish(serving.stars_per_day(fact))
    return preview_table(spark, serving_root, "stars_per_day")
