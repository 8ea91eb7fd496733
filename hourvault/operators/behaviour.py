"""Behavioural analytics: sessions, cohort retention, volume anomalies, approximate aggregates.

Sessions are cut per actor in two levels so that a hot account (a bot that
makes a tenth of all events) is never sorted in one task: events are first
sessionised inside (actor, hour) chunks, then the few chunk-level sessions of
each actor are stitched where the gap across a chunk boundary is within the
limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourvault.functions.times import hour_of, utc_date


def _gap_runs(df: DataFrame, keys: list[str], start: str, end: str, gap_seconds: int) -> DataFrame:
    """Number runs of rows (ordered by start) that are separated by more than ``gap_seconds``."""
    w = Window.partitionBy(*keys).orderBy(F.col(start), F.col(end))
    prev_end = F.max(F.col(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.col(start).cast("long") - prev_end.cast("long")
    new = F.when(prev_end.isNull() | (gap > gap_seconds), 1).otherwise(0)
    return (df.withColumn("_new", new)
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))


def sessions(events: DataFrame, key: str = "actor_id", ts: str = "created_at",
             gap_minutes: int = 30) -> DataFrame:
    """(key, session_no, session_start, session_end, events) with a new session after a gap > limit."""
    gap = gap_minutes * 60
    e = events.select(key, F.col(ts).alias("_ts"), F.lit(1).alias("_n"))
    e = e.withColumn("_chunk", hour_of("_ts"))
    local = _gap_runs(e.withColumn("_end", F.col("_ts")), [key, "_chunk"], "_ts", "_end", gap)
    pieces = (local.groupBy(key, "_chunk", "_run")
              .agg(F.min("_ts").alias("_s"), F.max("_ts").alias("_e"), F.sum("_n").alias("_events")))
    stitched = _gap_runs(pieces, [key], "_s", "_e", gap)
    out = (stitched.groupBy(key, "_run")
           .agg(F.min("_s").alias("session_start"), F.max("_e").alias("session_end"),
                F.sum("_events").cast("long").alias("events")))
    return out.select(key, F.col("_run").cast("int").alias("session_no"), "session_start",
                      "session_end", "events")


def cohort_retention(events: DataFrame, start: str, end: str, key: str = "actor_id",
                     ts: str = "created_at") -> DataFrame:
    """Actors by first active day in [start, end) and how many are active on each later day."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    last = e - dt.timedelta(days=1)
    inside = events.where(F.col(key).isNotNull() & (F.col(ts) >= F.lit(start).cast("timestamp"))
                          & (F.col(ts) < F.lit(end).cast("timestamp")))
    days = inside.select(key, utc_date(ts).alias("day")).distinct()
    first = days.groupBy(key).agg(F.min("day").alias("cohort_date"))
    activity = (days.join(first, key)
                .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("day_offset"))
                .agg(F.count("*").alias("active_actors")))
    sizes = first.groupBy("cohort_date").agg(F.count("*").alias("cohort_size"))
    spark = events.sparkSession
    n_days = (e - s).days
    # every (cohort day, offset up to the last day) pair, so days without activity show as 0
    grid = (spark.range(n_days).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("cohort_date"))
            .select("cohort_date",
                    F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last), "cohort_date"))).alias("day_offset")))
    return (grid.join(sizes, "cohort_date")
            .join(activity, ["cohort_date", "day_offset"], "left")
            .select("cohort_date", F.col("day_offset").cast("int"), "cohort_size",
                    F.coalesce("active_actors", F.lit(0)).cast("long").alias("active_actors")))


def hourly_volume_anomalies(staged: DataFrame, start: str, end: str, threshold: float = 3.0) -> DataFrame:
    """Robust z-score of each hour's volume against the median and MAD of all hours of the range."""
    spark = staged.sparkSession
    s, e = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    n_hours = int((e - s).total_seconds() // 3600)
    spine = spark.range(n_hours).select(
        F.timestamp_add("HOUR", F.col("id"), F.lit(start).cast("timestamp")).alias("event_hour"))
    counts = staged.groupBy(hour_of("created_at").alias("event_hour")).agg(F.count("*").alias("events"))
    per_hour = spine.join(counts, "event_hour", "left").select(
        "event_hour", F.coalesce("events", F.lit(0)).cast("long").alias("events"))
    # the series has one row per hour of the range: a whole-series window stays tiny
    whole = Window.partitionBy()
    med = F.percentile(F.col("events"), 0.5).over(whole)
    with_med = per_hour.withColumn("median_events", med.cast("double"))
    mad = F.percentile(F.abs(F.col("events") - F.col("median_events")), 0.5).over(whole)
    scored = with_med.withColumn("mad", mad.cast("double"))
    z = F.when(F.col("mad") != 0, (F.col("events") - F.col("median_events")) / (F.lit(1.4826) * F.col("mad")))
    return (scored.withColumn("robust_z", z)
            .withColumn("is_anomaly", F.when(F.col("mad") != 0, F.abs(F.col("robust_z")) > threshold)
                        .otherwise(F.col("events") != F.col("median_events"))))


def approx_distinct_per(df: DataFrame, group, col: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimate per group (relative standard deviation ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).cast("long").alias(out))


def approx_latency_quantiles(latency: DataFrame, col: str = "latency_hours",
                             accuracy: int = 10_000) -> DataFrame:
    """Count and approximate 50/90/99th percentiles (rank error about 1/accuracy)."""
    q = F.percentile_approx(col, [0.5, 0.9, 0.99], accuracy)
    return latency.agg(F.count("*").alias("prs"), q.alias("_q")).select(
        "prs", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows.

    Counts are combined per task before the shuffle, so even a key with a third
    of all rows reaches the reducer as one partial count per task; the total
    is a single count.
    """
    total = df.count()
    counts = df.groupBy(key).agg(F.count("*").alias("est_events"))
    return counts.where(F.col("est_events") >= F.lit(share * total)).select(key, "est_events")
