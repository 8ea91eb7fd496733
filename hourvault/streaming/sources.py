"""Streaming input: raw event lines as hourly files land in a folder.

The file source picks files up in arrival (modification-time) order; with
one file per trigger, each micro-batch is one hourly file read in line order,
so "first delivery" means the first line in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hourvault.sources.raw_json import ACTOR_TYPE, ORG_TYPE, REPO_TYPE
from hourvault.session import use_utc

# Raw event rows as landed (one row per non-blank line of an hourly file).
RAW_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", ACTOR_TYPE),
    T.StructField("repo", REPO_TYPE),
    T.StructField("payload", T.StringType()),
    T.StructField("public", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("org", ORG_TYPE),
    T.StructField("corrupt_record", T.StringType()),
])


def raw_line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw lines from Parquet files landing in ``landing``, oldest file first."""
    use_utc(spark)
    return (spark.readStream.schema(RAW_LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))
