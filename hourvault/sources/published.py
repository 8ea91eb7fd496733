"""Versioned tables with an atomic publish step.

A table lives in ``<root>/<name>/``.  Each refresh writes a complete new
version folder aside (``v=<label>``), counts the rows it wrote, and only
then appends one commit record to ``_commits``.  Readers open the version
named by the newest commit record, so they see the old version or the new
one, never a partial write.  An empty result is refused: nothing is
committed and the live version stays.  Older versions stay readable for
running readers; a commit record names the version it supersedes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hourvault.session import path_exists

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("supersedes", T.StringType()),
])


class EmptyResultError(ValueError):
    """A refresh produced no rows; the live version was kept."""


class PublishedTable:
    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.path = f"{root.rstrip('/')}/{name}"

    def commits(self) -> list:
        if not path_exists(self.spark, f"{self.path}/_commits"):
            return []
        rows = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.path}/_commits").collect()
        return sorted(rows, key=lambda r: r["seq"])

    def live(self):
        c = self.commits()
        return c[-1] if c else None

    def read(self) -> DataFrame:
        head = self.live()
        if head is None:
            raise FileNotFoundError(f"{self.name} has no committed version")
        return self.spark.read.parquet(f"{self.path}/v={head['version']}")

    def new_version(self) -> str:
        """Label of the version after the live one; nobody reads it before ``commit``."""
        head = self.live()
        return f"{head['seq'] + 1 if head else 1:06d}-{uuid.uuid4().hex[:8]}"

    def folder(self, label: str) -> str:
        return f"{self.path}/v={label}"

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as a new version and commit it; returns its row count."""
        label = self.new_version()
        version = self.folder(label)
        df.write.parquet(version)
        # validate what was written: the count comes from the new version's Parquet footers
        n = self.spark.read.parquet(version).count()
        if n == 0:
            raise EmptyResultError(f"refresh of {self.name} produced no rows; keeping the live version")
        self.commit(label, n)
        return n

    def commit(self, label: str, row_count: int) -> None:
        """Make a written version the live one."""
        head = self.live()
        record = [(int(label.split("-")[0]), label, row_count, dt.datetime.now(dt.timezone.utc).isoformat(),
                   head["version"] if head else None)]
        self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{self.path}/_commits")


class PublishedModel(PublishedTable):
    """Several tables that readers see change together: each version's folder holds them all."""

    def table(self, name: str) -> DataFrame:
        head = self.live()
        if head is None:
            raise FileNotFoundError(f"{self.name} has no committed version")
        return self.spark.read.parquet(f"{self.folder(head['version'])}/{name}")
