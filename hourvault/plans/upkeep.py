"""A star schema that is kept up to date: restaged files change only what depends on them.

From the restaged rows follow the event hours they touch, from these the newly
found duplicate hours, and from both the dates of the fact to write again.
Actors and repositories in the restaged rows are merged into the dimensions
and keep their keys for good.  Where a repository's name history changed, the
dates of its events in the changed intervals are written again too.  All
other dates keep their files: each version of the model lists which build
holds which date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.functions.times import file_date, hour_of
from hourvault.operators import dimensions, loading, merges, quarantine, scd2, staging
from hourvault.operators import fact as fact_ops
from hourvault.plans import settings
from hourvault.plans.archive_jobs import stage_files, staged_rows
from hourvault.plans.nightly import newest_load_log, write_load_log
from hourvault.plans.publishing import log_duplicate_hours, refresh_serving
from hourvault.plans.warehouse import MODEL_COLUMNS
from hourvault.session import snapshot, use_utc
from hourvault.sources import tables
from hourvault.sources.published import PublishedModel

_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


class KeptModel(PublishedModel):
    """Dimensions of one version, and a fact whose dates may come from earlier builds."""

    def __init__(self, spark: SparkSession, warehouse: str):
        super().__init__(spark, warehouse, "kept_model")

    def builds(self) -> dict[dt.date | None, str]:
        """The build that holds each date's facts; one entry per date."""
        return {r["event_date"]: r["build"] for r in self.table("fact_dates").collect()} if self.live() else {}

    def fact(self) -> DataFrame:
        paths = [f"{self.path}/fact/build={build}/event_date={day or _NO_DATE}" for day, build in self.builds().items()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(*paths).select(fact_ops.FACT_COLUMNS)

    schema = ("event_id string, event_type string, event_timestamp timestamp, actor_key long, repo_key long, date_key int, "
              "push_commit_count int, pr_action string, pr_number long")


def _changed_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions that are new or have another key or end than before."""
    columns = ["repo_key", "repo_id", "valid_from", "valid_to"]
    return after.select(columns).exceptAll(before.select(columns))


def update_model(spark: SparkSession, warehouse: str, files: DataFrame, hours: DataFrame, history: DataFrame, run_time: str,
                 calendar_start: str = settings.CALENDAR_START, calendar_end: str = settings.CALENDAR_END) -> KeptModel:
    """Bring the model up to date with the restaged ``files`` (source_file) and publish it as a new version.

    ``hours`` (event_hour) are those in which the files had rows before, so that rows which are gone leave the fact.
    The first call builds the model; then the files must be all staged ones.  ``history`` is the quarantine log
    of earlier runs.  An actor or repository whose rows are all gone stays in its dimension, with its key.
    """
    model = KeptModel(spark, warehouse)
    staged = staged_rows(spark, warehouse).select(*MODEL_COLUMNS, "source_file")
    restaged = snapshot(staged.join(files, "source_file", "left_semi").drop("source_file"))
    staged = staged.drop("source_file")
    touched = snapshot(restaged.select(hour_of("created_at").alias("event_hour")).unionByName(hours).distinct())
    in_touched = staged.join(touched, hour_of("created_at").eqNullSafe(F.col("event_hour")), "left_semi")
    log = log_duplicate_hours(spark, warehouse, history, quarantine.duplicate_hours(in_touched), run_time)

    label = model.new_version()
    folder = model.folder(label)
    actors = dimensions.dim_actor(staged.join(restaged.select("actor_id").distinct(), "actor_id", "left_semi"))
    seen = restaged.select("repo_id").distinct()
    names = staged.join(seen, "repo_id", "left_semi")
    if model.live():
        known = model.table("dim_repo")
        before = known.join(seen, "repo_id", "left_semi")
        merged = snapshot(merges.repo_dim_scd2_merge(before, names, merges.max_key(known, "repo_key")))
        versions = known.join(seen, "repo_id", "left_anti").unionByName(merged)
        actors = merges.actor_dim_upsert(model.table("dim_actor"), actors).drop("change")
        changed = _changed_versions(before, merged)
        moved = staged.join(changed.withColumnRenamed("repo_id", "_repo"), (F.col("repo_id") == F.col("_repo"))
                            & (F.col("created_at") >= F.col("valid_from")) & (F.col("created_at") < F.col("valid_to")))
        days = touched.select(F.to_date("event_hour").alias("day")).unionByName(moved.select(F.to_date("created_at").alias("day")))
    else:
        versions, days = scd2.dim_repo_scd2(names), touched.select(F.to_date("event_hour").alias("day"))
    calendar = dimensions.dim_date(spark, calendar_start, calendar_end)
    for name, table in (("dim_date", calendar), ("dim_actor", actors), ("dim_repo", versions)):
        table.write.parquet(f"{folder}/{name}")
    calendar, actors, versions = (spark.read.parquet(f"{folder}/{n}") for n in ("dim_date", "dim_actor", "dim_repo"))

    # one row per date; the bounds let the scan skip what was staged for other times
    stale = {r["day"] for r in days.distinct().collect()}
    dated = sorted(stale - {None})
    bounds = F.lit(False)
    if dated:
        bounds = F.col("created_at").between(F.lit(dated[0]).cast("timestamp"),
                                             F.lit(dated[-1] + dt.timedelta(days=1)).cast("timestamp"))
    day = F.to_date("created_at")
    rows = staged.where((bounds & day.isin(dated)) | (day.isNull() if None in stale else F.lit(False)))
    facts = fact_ops.fact_events(rows, quarantine.logged_hours(log), actors, versions, calendar)
    build = f"{model.path}/fact/build={label}"
    (facts.withColumn("event_date", F.to_date("event_timestamp")).hint("rebalance", F.col("event_date"))
     .write.partitionBy("event_date").parquet(build))
    held = {d: b for d, b in model.builds().items() if d not in stale}
    if facts.limit(1).count():
        held |= {r[0]: label for r in spark.read.parquet(build).select(F.col("event_date").cast("date")).distinct().collect()}
    (spark.createDataFrame(list(held.items()), "event_date date, build string").coalesce(1)
     .write.parquet(f"{folder}/fact_dates"))
    model.commit(label, len(held))
    return model


def _rows_per_date(fact: DataFrame, name: str) -> DataFrame:
    return fact.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(F.count("*").alias(name))


def backfill_day(spark: SparkSession, root: str, warehouse: str, day: str, run_time: str) -> DataFrame:
    """Load one day's landed files again and bring model and serving tables up to date.

    Returns the fact's rows per event date before and after.  Late events and repeated ids can change other dates
    as well.  The load log is written last, so a day stopped half way is simply loaded again.
    """
    use_utc(spark)
    raw = tables.raw_events(spark, root).where(file_date("source_file") == F.lit(day).cast("date"))
    log, _ = loading.clear_range(newest_load_log(spark, warehouse, tables.load_history(spark, root)), day, day)
    spine = loading.hour_spine(spark, day, day)
    attempts = snapshot(loading.hour_attempts(spine, tables.hour_files(spark, root),
                                              loading.file_line_counts(raw.select("source_file"))))
    files = snapshot(attempts.where("readable").select(F.col("file_name").alias("source_file"))
                     .unionByName(raw.select("source_file")).distinct())
    model = KeptModel(spark, warehouse)
    before = snapshot(_rows_per_date(model.fact(), "rows_before"))
    earlier = snapshot(staged_rows(spark, warehouse).join(files, "source_file", "left_semi")
                       .select(hour_of("created_at").alias("event_hour")).distinct())
    stage_files(raw, files, warehouse)
    model = update_model(spark, warehouse, files, earlier, tables.quarantine_history(spark, root), run_time)
    refresh_serving(spark, model.fact(), f"{warehouse}/serving")
    write_load_log(loading.upsert_load_log(log, attempts, run_time),
                   loading.load_summary(spine, spine, attempts), warehouse, f"backfill-{day}")
    after = _rows_per_date(model.fact(), "rows_after").withColumnRenamed("event_date", "_date")
    return (before.join(after, F.col("event_date").eqNullSafe(F.col("_date")), "full")
            .select(F.coalesce("event_date", "_date").alias("event_date"),
                    *(F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_after"))))
