"""Data-quality checks, each returning rows in the audit-log shape.

Shape: (check_name, source_count, target_count, row_diff, status).  Counts are
computed on executors as aggregates; no violating row is collected to the
Spark driver.  Row counts of two tables are taken in one pass over their union
rather than by joining two one-row results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourvault.functions.times import hours_crossed

CHECK_COLUMNS = ["check_name", "source_count", "target_count", "row_diff", "status"]
PASS, FAIL = "PASS", "FAIL"


def _status(ok: Column) -> Column:
    return F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL))


def reconcile(source: DataFrame, target: DataFrame, check_name: str) -> DataFrame:
    """source rows - target rows; PASS only at 0 (negative means target fan-out)."""
    tagged = (source.select(F.lit(1).alias("_s"), F.lit(0).alias("_t"))
              .unionByName(target.select(F.lit(0).alias("_s"), F.lit(1).alias("_t"))))
    counts = tagged.agg(F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("source_count"),
                        F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("target_count"))
    diff = F.col("source_count") - F.col("target_count")
    return counts.select(F.lit(check_name).alias("check_name"), "source_count", "target_count",
                         diff.alias("row_diff"), _status(diff == 0).alias("status"))


def _measure(df: DataFrame, check_name: str, measure: Column, ok: Column | None = None) -> DataFrame:
    out = df.agg(measure.alias("row_diff"))
    ok = ok if ok is not None else (F.col("row_diff") == 0)
    return out.select(F.lit(check_name).alias("check_name"),
                      F.lit(None).cast("long").alias("source_count"),
                      F.lit(None).cast("long").alias("target_count"),
                      F.col("row_diff").cast("long").alias("row_diff"),
                      _status(F.coalesce(ok, F.lit(False))).alias("status"))


def repeated_key_count(df: DataFrame, key: str) -> DataFrame:
    """One-row frame: number of key values (NULL is one value) occurring on more than one row."""
    return (df.groupBy(key).count()
            .agg(F.count_if(F.col("count") > 1).cast("long").alias("n")))


def key_uniqueness(df: DataFrame, key: str, check_name: str) -> DataFrame:
    return _measure(repeated_key_count(df, key), check_name, F.first("n"))


def _interval_stats(dim: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Per ``keys``: overlapping pairs of rows among well-formed intervals, by a sweep.

    Rows {a, b} overlap when a.start < b.end and b.start < a.end.  Counting
    them as all pairs minus non-overlapping ones needs only the number of
    interval ends at or before each start: a running sum over the group's
    start and end points sorted by time.  No pair of rows is ever
    materialised, so a group with very many versions costs a sort, not a square.
    """
    wf = dim.where(F.col(start) <= F.col(end)).select(*keys, start, end)
    points = (wf.select(*keys, F.col(end).alias("_t"), F.lit(0).alias("_kind"))
              .unionByName(wf.select(*keys, F.col(start).alias("_t"), F.lit(1).alias("_kind"))))
    w = (Window.partitionBy(*keys).orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends_so_far = F.sum(1 - F.col("_kind")).over(w)
    ordered_apart = (points.withColumn("_ends", ends_so_far)
                     .where(F.col("_kind") == 1)
                     .groupBy(*keys).agg(F.sum("_ends").alias("apart")))
    zero = (wf.where(F.col(start) == F.col(end)).groupBy(*keys, start).count()
            .groupBy(*keys).agg(F.sum("count").alias("zero"),
                                F.sum(F.col("count") * (F.col("count") - 1) / 2).alias("same_point")))
    sizes = wf.groupBy(*keys).agg(F.count("*").alias("n"))
    s = sizes.join(ordered_apart, keys, "left").join(zero, keys, "left")
    n = F.col("n")
    non_overlapping = (F.coalesce("apart", F.lit(0)) - F.coalesce("zero", F.lit(0))
                       - F.coalesce("same_point", F.lit(0)))
    return s.select(*keys, (n * (n - 1) / 2 - non_overlapping).cast("long").alias("overlaps"))


def overlap_pairs(dim: DataFrame, key: str = "repo_id", id_col: str = "repo_key",
                  start: str = "valid_from", end: str = "valid_to", name: str = "repo_name") -> DataFrame:
    """Overlapping version pairs of the given keys (callers restrict ``dim`` to flagged keys first)."""
    a = dim.select(F.col(key), F.col(id_col).alias("key_a"), F.col(name).alias("name_a"),
                   F.col(start).alias("from_a"), F.col(end).alias("to_a"))
    b = dim.select(F.col(key).alias("_k"), F.col(id_col).alias("key_b"), F.col(name).alias("name_b"),
                   F.col(start).alias("from_b"), F.col(end).alias("to_b"))
    cond = ((F.col(key) == F.col("_k")) & (F.col("key_a") < F.col("key_b"))
            & (F.col("from_a") < F.col("to_b")) & (F.col("from_b") < F.col("to_a")))
    return a.join(b, cond).drop("_k")


def overlap_count_per_key(dim: DataFrame, key: str = "repo_id", id_col: str = "repo_key",
                          start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """(key, overlaps) for every key with at least one overlapping pair.

    Well-formed keys use the sweep; the rare key holding a reversed interval
    (end before start) is counted by pairing only that key's versions.
    """
    reversed_keys = dim.where(F.col(start) > F.col(end)).select(key).distinct()
    clean = dim.join(reversed_keys, key, "left_anti")
    # pairs of rows sharing a surrogate key are not version pairs: count them apart and subtract
    all_rows = _interval_stats(clean, [key], start, end)
    same_id = (_interval_stats(clean, [key, id_col], start, end)
               .groupBy(key).agg(F.sum("overlaps").alias("_same")))
    swept = (all_rows.join(same_id, key, "left")
             .select(key, (F.col("overlaps") - F.coalesce("_same", F.lit(0))).cast("long").alias("overlaps")))
    odd = dim.join(reversed_keys, key, "left_semi")
    paired = (overlap_pairs(odd.withColumn("_name", F.lit(None).cast("string")), key, id_col, start, end,
                            "_name")
              .groupBy(key).agg(F.count("*").cast("long").alias("overlaps")))
    return swept.unionByName(paired).where(F.col("overlaps") > 0)


def scd2_overlap_check(dim: DataFrame, check_name: str = "scd2_overlap_check") -> DataFrame:
    per_key = overlap_count_per_key(dim)
    return _measure(per_key, check_name, F.coalesce(F.sum("overlaps"), F.lit(0)))


def first_overlap_pairs(dim: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` overlapping pairs by (repo_id, key_a, key_b).

    Only the lowest repository ids whose overlap counts reach ``k`` are paired,
    so the pairing work is bounded by the report size.
    """
    per_key = overlap_count_per_key(dim)
    w = Window.orderBy("repo_id").rowsBetween(Window.unboundedPreceding, -1)
    # per_key holds one row per repository with overlaps; keep those needed for the first k pairs
    needed = (per_key.orderBy("repo_id").limit(k)
              .withColumn("_before", F.coalesce(F.sum("overlaps").over(w), F.lit(0)))
              .where(F.col("_before") < k).select("repo_id"))
    flagged = dim.join(F.broadcast(needed), "repo_id", "left_semi")
    return (overlap_pairs(flagged)
            .orderBy("repo_id", "key_a", "key_b").limit(k)
            .select("repo_id", "key_a", "name_a", "from_a", "to_a", "key_b", "name_b", "from_b", "to_b"))


def freshness(log: DataFrame, now, limit_hours: int, check_name: str = "freshness_check",
              ts: str = "partition_hour") -> DataFrame:
    """Hour boundaries from the newest logged hour to ``now``; PASS when at most the limit."""
    lag = hours_crossed(F.max(ts), F.lit(now).cast("timestamp"))
    return _measure(log, check_name, lag,
                    ok=F.col("row_diff").isNotNull() & (F.col("row_diff") <= limit_hours))


def surplus_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows beyond one per key value, over keys with more than one row; NULL when none."""
    counts = df.groupBy(key).count().where(F.col("count") > 1)
    return counts.agg(F.sum(F.col("count") - 1).cast("long").alias("surplus_rows"))


def duplicate_key_report(df: DataFrame, key: str, label: str, k: int = 10) -> DataFrame:
    """The ``k`` key values with most rows (> 1), with their labels joined in code-point order.

    Rows are counted per key first; labels are gathered only for the ``k``
    reported keys.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    top = counts.where(F.col("row_count") > 1).orderBy(F.col("row_count").desc(), F.col(key).asc()).limit(k)
    labels = (df.join(F.broadcast(top.select(key)), key, "left_semi")
              .groupBy(key).agg(F.sort_array(F.collect_list(label)).alias("_labels")))
    joined = top.join(labels, key, "left")
    return (joined.select(key, "row_count",
                          F.when(F.size("_labels") > 0, F.array_join("_labels", " | ")).alias("logins_seen"))
            .orderBy(F.col("row_count").desc(), F.col(key).asc()))
