"""Type-2 repository dimension and the point-in-time join to it.

Name history is built per repository id from distinct (id, name, second)
observations: a row starts a new run when its name and the previous name are
both non-NULL and differ; a version is a distinct (id, name, run) whose
``valid_from`` is its first time, and ``valid_to`` is the next version's
``valid_from`` (half-open), or the open end for the current version.

Distinct observations are taken first (a partial aggregate before the
shuffle), and runs are numbered per (repository, hour) chunk and stitched
across chunks, so the busiest repository is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourvault.functions.times import hour_of, open_end
from hourvault.operators.keys import add_dense_key

#: Versions of one key up to which an event may be compared with all of them.
FEW_VERSIONS = 100


def name_runs(observations: DataFrame, key: str = "repo_id", name: str = "repo_name",
              ts: str = "created_at") -> DataFrame:
    """Distinct (key, name, ts) observations, each with the number of its run.

    Runs are numbered in two levels so that a busy repository is never sorted
    in one task: observations are ordered inside (key, hour) chunks, each
    chunk is summarised by its first name, last name and number of run
    starts, and a window over the few chunk summaries of each key adds the
    starts of earlier chunks and decides whether a chunk's first row starts a
    run (its name and the previous chunk's last name both non-NULL and
    different).  The result equals numbering over the whole ordered history.
    """
    obs = (observations
           .where(F.col(key).isNotNull() & F.col(ts).isNotNull())
           .select(key, name, ts).distinct()
           .withColumn("_chunk", F.date_trunc("hour", F.col(ts))))
    w = Window.partitionBy(key, "_chunk").orderBy(F.col(ts).asc(), F.col(name).asc_nulls_last())
    prev = F.lag(name).over(w)
    local_start = (F.col(name).isNotNull() & prev.isNotNull() & (F.col(name) != prev)).cast("long")
    local = (obs.withColumn("_ls", F.coalesce(local_start, F.lit(0)))
             .withColumn("_lrun", F.sum("_ls").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_pos", F.row_number().over(w)))
    chunks = local.groupBy(key, "_chunk").agg(
        F.min_by(name, "_pos").alias("_first"), F.max_by(name, "_pos").alias("_last"),
        F.max("_lrun").alias("_starts"))
    wc = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last").over(wc)
    boundary = (F.col("_first").isNotNull() & prev_last.isNotNull() & (F.col("_first") != prev_last)).cast("long")
    chunks = chunks.withColumn("_boundary", F.coalesce(boundary, F.lit(0)))
    chunks = chunks.withColumn(
        "_offset", F.coalesce(F.sum(F.col("_boundary") + F.col("_starts"))
                              .over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    runs = local.join(chunks.select(key, "_chunk", "_boundary", "_offset"), [key, "_chunk"])
    return runs.select(key, name, ts, (F.col("_offset") + F.col("_boundary") + F.col("_lrun")).alias("run"))


def name_versions(runs: DataFrame, key: str = "repo_id", name: str = "repo_name",
                  ts: str = "created_at") -> DataFrame:
    """(key, name, run, valid_from) versions from observations with their runs."""
    return runs.groupBy(key, name, "run").agg(F.min(ts).alias("valid_from"))


def scd2_from_versions(versions: DataFrame, key: str = "repo_id",
                       name: str = "repo_name") -> DataFrame:
    """Close each version at the next one's start; the last is current."""
    w = Window.partitionBy(key).orderBy(F.col("valid_from"), F.col("run"),
                                        F.col(name).asc_nulls_last())
    nxt = F.lead("valid_from").over(w)
    return (versions
            .withColumn("_next", nxt)
            .withColumn("valid_to", F.coalesce(F.col("_next"), open_end()))
            .withColumn("is_current", F.col("_next").isNull())
            .drop("_next"))


def dim_repo_scd2(staged: DataFrame) -> DataFrame:
    """Repository name history with keys 1..N over (repo_id, valid_from, run, repo_name)."""
    versions = scd2_from_versions(name_versions(name_runs(staged)))
    keyed = add_dense_key(
        versions, "repo_key",
        [F.col("repo_id").asc_nulls_first(), F.col("valid_from").asc(), F.col("run").asc(),
         F.col("repo_name").asc_nulls_last()],
        "repo_id")
    return keyed.select("repo_key", "repo_id", "repo_name", "valid_from", "valid_to", "is_current")


def point_in_time_join(events: DataFrame, dim: DataFrame, key: str = "repo_id",
                       ts: str = "created_at", take: list[str] | None = None, few: int = FEW_VERSIONS) -> DataFrame:
    """Attach the dimension version valid at each event's time (``valid_from <= ts < valid_to``).

    It never adds or drops event rows because versions of one key do not overlap.  NULL keys or
    times, and zero-length versions, match nothing.  Where every key has a ``few`` versions at most, this is a left
    join on the key with a range residual; otherwise events and versions are merged in time order.
    """
    take = take or ["repo_key"]
    if dim.groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > few)).limit(1).count():
        return _merge_in_time(events, dim, key, ts, take)
    d = dim.select(F.col(key).alias("_pit_key"), F.col("valid_from").alias("_pit_from"),
                   F.col("valid_to").alias("_pit_to"), *take)
    cond = ((F.col(key) == F.col("_pit_key"))
            & (F.col(ts) >= F.col("_pit_from")) & (F.col(ts) < F.col("_pit_to")))
    return events.join(d, cond, "left").drop("_pit_key", "_pit_from", "_pit_to")


def _merge_in_time(events: DataFrame, dim: DataFrame, key: str, ts: str, take: list[str]) -> DataFrame:
    """The point-in-time join as one pass over events and versions in time order, without pairs of them.

    Each (key, hour) is sorted by itself, so a busy key is spread over its hours.  The version an hour begins with is
    the last one started in an earlier hour, found among one row per key and hour.
    """
    versions = (dim.where(F.col(key).isNotNull() & (F.col("valid_from") < F.col("valid_to")))
                .select(F.col(key).alias("key"), F.col("valid_from").alias("at"), hour_of("valid_from").alias("hour"),
                        F.struct("valid_from", "valid_to", *take).alias("version")))
    # events without key or time match nothing: they stay in groups of their tasks instead of forming one
    lost = F.col(key).isNull() | F.col(ts).isNull()
    timed = events.select(F.struct(*events.columns).alias("event"), F.col(key).alias("key"), F.col(ts).alias("at"),
                          hour_of(ts).alias("hour"), F.when(lost, F.spark_partition_id()).alias("aside"))
    last = (versions.select("key", "hour", "version")
            .unionByName(timed.where("aside IS NULL").select("key", "hour"), allowMissingColumns=True)
            .groupBy("key", "hour").agg(F.max("version").alias("version")))
    earlier = Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("key", "hour", F.col("hour").alias("at"), F.last("version", ignorenulls=True).over(earlier).alias("version"))
    merged = (timed.withColumn("place", F.lit(2))
              .unionByName(versions.withColumn("place", F.lit(1)), allowMissingColumns=True)
              .unionByName(carried.withColumn("place", F.lit(0)), allowMissingColumns=True))
    so_far = (Window.partitionBy("key", "hour", "aside").orderBy("at", "place")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    valid = merged.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("place = 2")
    return valid.select("event.*", *(F.when(F.col("at") < F.col("version.valid_to"), F.col(f"version.{c}")).alias(c)
                                     for c in take))
