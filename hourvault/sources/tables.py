"""Readers for the warehouse's landed tables.

A landing folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Log and dimension tables store wall-clock UTC times without a zone; they are
read as zone-aware timestamps under the UTC session clock so they compare
directly with parsed event times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourvault.session import use_utc

RAW_EVENTS = "gh_events"
HOUR_FILES = "hour_files"
LOAD_HISTORY = "load_history"
QUARANTINE_HISTORY = "quarantine_history"
AUDIT_HISTORY = "audit_history"
ACTOR_DIM_PUBLISHED = "actor_dim_published"
REPO_DIM_PUBLISHED = "repo_dim_published"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def with_zoned_times(df: DataFrame) -> DataFrame:
    """Cast every TIMESTAMP_NTZ column to TIMESTAMP (same UTC wall clock)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast(T.TimestampType()).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return with_zoned_times(spark.read.parquet(table_path(root, name)))


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw event lines: one row per non-blank line of an hourly file."""
    return read_table(spark, root, RAW_EVENTS)


def hour_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HOUR_FILES)


def load_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOAD_HISTORY)


def quarantine_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, QUARANTINE_HISTORY)


def audit_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, AUDIT_HISTORY)


def actor_dim_published(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ACTOR_DIM_PUBLISHED)


def repo_dim_published(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REPO_DIM_PUBLISHED)


def staged_view(spark: SparkSession, path: str, name: str = "staged_events") -> DataFrame:
    """Expose every staged date written under ``path`` as a temporary view ``name`` for SQL users."""
    use_utc(spark)
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df
