"""Dense surrogate keys 1..N in a total order, without a single-partition window.

A global ``row_number()`` over an unpartitioned window moves every row into
one task.  Instead the leading (numeric) order column is cut into value
ranges at approximate quantiles; rows are numbered inside their range (one
window per range, spread over the cluster) and each range adds the number of
rows in all lower ranges.  Only the quantile cut points and one count per
range reach the Spark driver.  Because ranges are fixed literal values, every
recomputation assigns rows to the same range, so the keys are repeatable even
if tasks are retried.  A table of at most ``ROWS_PER_RANGE`` rows is one range,
numbered by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourvault.session import snapshot_counted

_BUCKET = "__key_range"
_OFFSET = "__key_offset"
MAX_RANGES = 4096
ROWS_PER_RANGE = 2_000_000


def _range_count(rows: int) -> int:
    """Enough ranges that each holds about ``ROWS_PER_RANGE`` rows (numbered in one task)."""
    return max(1, min(MAX_RANGES, -(-rows // ROWS_PER_RANGE)))


def _bucket_expr(lead: str, cuts: list[float]) -> Column:
    """Index of the value range holding ``lead`` (NULLs first, in range 0).

    A balanced tree of comparisons, so a row is placed in log2(ranges) steps.
    """
    value = F.col(lead).cast("double")

    def tree(lo: int, hi: int) -> Column:
        # ranges lo..hi; cut i separates range i from range i + 1
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(cuts[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return F.when(value.isNull(), F.lit(0)).otherwise(tree(0, len(cuts)))


def add_dense_key(df: DataFrame, key: str, order: list[Column], lead: str,
                  ranges: int | None = None) -> DataFrame:
    """Add ``key`` = 1..N following ``order`` (a total order whose first term is ``lead`` ascending).

    ``lead`` must be numeric and ascending NULLs first in ``order``.
    """
    # the cut points, the range counts and the numbering all read one snapshot
    df, rows = snapshot_counted(df)
    n = ranges or _range_count(rows)
    probs = [i / n for i in range(1, n)]
    cuts = sorted(set(df.approxQuantile(lead, probs, 0.001))) if probs else []
    if not cuts:
        # at most ROWS_PER_RANGE rows: one range, numbered by one task, offset 0
        w1 = Window.orderBy(*order)
        return df.withColumn(key, F.row_number().over(w1).cast("long"))
    bucketed = df.withColumn(_BUCKET, _bucket_expr(lead, cuts))
    counts = bucketed.groupBy(_BUCKET).count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r[0]):
        offsets.append((row[0], running))
        running += row[1]
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], f"{_BUCKET} int, {_OFFSET} long")
    w = Window.partitionBy(_BUCKET).orderBy(*order)
    return (bucketed
            .join(F.broadcast(offset_df), _BUCKET)
            .withColumn(key, (F.row_number().over(w) + F.col(_OFFSET)).cast("long"))
            .drop(_BUCKET, _OFFSET))
