"""Streaming jobs over landing hourly files.

Each ``start_*`` function starts a query with its own checkpoint folder and
returns the ``StreamingQuery``; each ``read_*`` function reads the query's
sink and returns the current result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourvault.functions.times import file_hour, hour_of, parse_event_time, utc_date
from hourvault.operators import staging
from hourvault.streaming.sinks import ChangelogSink, latest_per_key
from hourvault.streaming.sources import raw_line_stream


def _start(writer, checkpoint: str, available_now: bool):
    """Start a query. Its first start fixes the number of state partitions: the session's shuffle partitions then."""
    w = writer.option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


# --- staging ---------------------------------------------------------------------

def start_stage_stream(spark: SparkSession, landing: str, staged_out: str, malformed_out: str,
                       checkpoint: str, available_now: bool = True, files_per_trigger: int = 1):
    """Stage lines as they land: typed rows to ``staged_out`` (by source_date), malformed lines aside.

    Two file-sink queries over the same input; each file sink records its
    committed batches, so a restart neither loses nor repeats rows.
    """
    raw = raw_line_stream(spark, landing, files_per_trigger)
    staged = staging.stage_events(raw)
    bad = (raw.where(F.col("corrupt_record").isNotNull())
           .select("source_file", "line_no", "corrupt_record"))
    q1 = _start(staged.writeStream.format("parquet").partitionBy("source_date")
                .option("path", staged_out).outputMode("append"), f"{checkpoint}/staged", available_now)
    q2 = _start(bad.writeStream.format("parquet").option("path", malformed_out).outputMode("append"),
                f"{checkpoint}/malformed", available_now)
    return q1, q2


def read_staged(spark: SparkSession, staged_out: str) -> DataFrame:
    return spark.read.parquet(staged_out).select(*staging.STAGED_COLUMNS)


# --- running counts per event hour and type (late rows revise their hour) ---------------

def start_hourly_type_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                             available_now: bool = True, files_per_trigger: int = 1):
    staged = staging.stage_events(raw_line_stream(spark, landing, files_per_trigger)).where(F.col("created_at").isNotNull())
    counts = (staged.groupBy(hour_of("created_at").alias("event_hour"), "event_type")
              .agg(F.count("*").alias("events")))
    return _start(counts.writeStream.outputMode("update").foreachBatch(ChangelogSink(out)),
                  checkpoint, available_now)


def read_hourly_type_counts(spark: SparkSession, out: str) -> DataFrame:
    log = ChangelogSink(out).read(spark)
    return latest_per_key(log, ["event_hour", "event_type"], ["events"])


# --- duplicate-hour alerts -----------------------------------------------------------

_ALERT_SCHEMA = T.StructType([T.StructField("partition_hour", T.TimestampType()),
                              T.StructField("event_id", T.StringType()),
                              T.StructField("batch_id", T.LongType())])


def start_duplicate_hour_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                                available_now: bool = True, files_per_trigger: int = 1):
    """Alert the first time an (event hour, id) pair is seen on a second row.

    The running count per (hour, id) is Spark's streaming state; each batch's
    updated pairs with a count above one that were not alerted before become
    alert rows.  The check against earlier alerts reads only the alert log.
    """
    staged = staging.stage_events(raw_line_stream(spark, landing, files_per_trigger))
    counts = (staged.groupBy(hour_of("created_at").alias("partition_hour"), "event_id")
              .agg(F.count("*").alias("seen")))
    sink = ChangelogSink(out)

    def new_alerts(batch: DataFrame, batch_id: int) -> DataFrame:
        repeated = batch.where(F.col("seen") > 1).select("partition_hour", "event_id")
        before = sink.earlier(batch.sparkSession, batch_id, _ALERT_SCHEMA)
        cond = (repeated["partition_hour"].eqNullSafe(before["partition_hour"])
                & (repeated["event_id"] == before["event_id"]))
        return repeated.join(before, cond, "left_anti")

    sink.transform = new_alerts
    return _start(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def read_duplicate_hours(spark: SparkSession, out: str) -> DataFrame:
    alerts = ChangelogSink(out).read(spark)
    return alerts.groupBy("partition_hour").agg(F.count("*").alias("dup_count"))


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Alert rows: (partition_hour, event_id, batch_id), one per id the first time it repeats in its hour."""
    return ChangelogSink(out).read(spark)


def read_hour_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One alert per event hour: the micro-batch in which the hour first got a repeated id."""
    return (ChangelogSink(out).read(spark).groupBy("partition_hour")
            .agg(F.min("batch_id").alias("first_alert_batch"), F.count("*").alias("repeated_ids")))


# --- first delivery --------------------------------------------------------------------

def _new_in_this_batch(batch: DataFrame) -> DataFrame:
    """Updated keys whose first row arrived in the current micro-batch.

    The streaming aggregate keeps, per key, the batch time of its earliest row
    and of its latest row.  Update mode hands over only keys that received rows
    in this batch, so their latest time is this batch's; a key is new exactly
    when its earliest row came in the same batch.  The batch time is recorded
    in the offset log, so a replayed batch sees the same times.
    """
    return batch.where(F.col("first._batch_ts") == F.col("_last_batch_ts"))


def start_first_delivery_dedup(spark: SparkSession, landing: str, out: str, checkpoint: str,
                               available_now: bool = True, files_per_trigger: int = 1):
    """Pass each event on once, at its first delivery in arrival order (file hour, then line).

    The earliest copy per id is streaming state (Spark's state store), so each
    batch costs work in proportion to its own rows, however long the stream.
    """
    raw = raw_line_stream(spark, landing, files_per_trigger)
    events = (raw.where(F.col("corrupt_record").isNull() & F.col("id").isNotNull())
              .select(F.col("id").alias("event_id"), file_hour("source_file").alias("_fh"), "source_file",
                      "line_no", F.col("type").alias("event_type"),
                      parse_event_time("created_at").alias("created_at"),
                      F.current_timestamp().alias("_batch_ts")))
    firsts = events.groupBy("event_id").agg(
        F.min(F.struct("_fh", "line_no", "source_file", "event_type", "created_at", "_batch_ts")).alias("first"),
        F.max("_batch_ts").alias("_last_batch_ts"))
    sink = ChangelogSink(out, transform=lambda batch, _id: _new_in_this_batch(batch).select(
        "event_id", "first.source_file", "first.line_no", "first.event_type", "first.created_at"))
    return _start(firsts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def read_first_deliveries(spark: SparkSession, out: str) -> DataFrame:
    return ChangelogSink(out).read(spark).select("event_id", "source_file", "line_no", "event_type", "created_at")


# --- sliding 24-hour active repositories ---------------------------------------------------

def start_sliding_active_repos(spark: SparkSession, landing: str, out: str, checkpoint: str,
                               available_now: bool = True, files_per_trigger: int = 1):
    """Note every repository once for each hour in which it was active.

    The (hour, repository) pairs are streaming state; each batch appends the pairs it sees for the first time, late
    rows included.  Windows of any length are made of whole hours, so they are only formed when the pairs are read.
    """
    staged = staging.stage_events(raw_line_stream(spark, landing, files_per_trigger)).where(
        F.col("repo_id").isNotNull() & F.col("created_at").isNotNull())
    pairs = (staged.select(hour_of("created_at").alias("event_hour"), "repo_id", F.current_timestamp().alias("_batch_ts"))
             .groupBy("event_hour", "repo_id")
             .agg(F.min(F.struct("_batch_ts")).alias("first"), F.max("_batch_ts").alias("_last_batch_ts")))
    sink = ChangelogSink(out, transform=lambda batch, _id: _new_in_this_batch(batch).select(
        "event_hour", "repo_id"))
    return _start(pairs.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def read_sliding_active_repos(spark: SparkSession, out: str, hours: int = 24) -> DataFrame:
    """Distinct repositories per [s, s + ``hours``) window for every whole hour s with at least one.

    An active hour puts its repository into the ``hours`` windows that hold it.  Those that also hold the
    repository's active hour before have it already, so each hour adds only the later ones: as many as hours have
    passed since then.  Hours are counted by that number first, and only the counts are spread over windows.
    """
    before = F.lag("event_hour").over(Window.partitionBy("repo_id").orderBy("event_hour"))
    passed = F.timestamp_diff("HOUR", before, F.col("event_hour"))
    added = (ChangelogSink(out).read(spark)
             .select("event_hour", F.least(F.lit(hours), passed).cast("int").alias("windows"))
             .groupBy("event_hour", "windows").agg(F.count("*").alias("repos")))
    return (added.select(F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("back"), "event_hour", "repos")
            .groupBy(F.timestamp_add("HOUR", -F.col("back"), "event_hour").alias("window_start"))
            .agg(F.sum("repos").alias("active_repos"))
            .select("window_start", F.timestamp_add("HOUR", F.lit(hours), "window_start").alias("window_end"),
                    "active_repos"))


# --- stars per day, each star once ----------------------------------------------------------

def start_stars_per_day(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        available_now: bool = True, files_per_trigger: int = 1):
    staged = staging.stage_events(raw_line_stream(spark, landing, files_per_trigger)).where(
        (F.col("event_type") == "WatchEvent") & F.col("created_at").isNotNull())
    keys = (staged.groupBy(utc_date("created_at").alias("event_date"), "event_id")
            .agg(F.count("*").alias("deliveries")))
    return _start(keys.writeStream.outputMode("update").foreachBatch(ChangelogSink(out)),
                  checkpoint, available_now)


def read_stars_per_day(spark: SparkSession, out: str) -> DataFrame:
    log = ChangelogSink(out).read(spark)
    return (log.select("event_date", "event_id").distinct()
            .groupBy("event_date").agg(F.count("*").alias("star_count")))
