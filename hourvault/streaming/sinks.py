"""Idempotent micro-batch sinks.

``ChangelogSink`` writes every micro-batch into its own ``batch_id=<n>``
folder with overwrite, so a batch replayed after a restart replaces exactly
what its first attempt wrote; together with the query checkpoint this makes
the sink exactly-once.  Readers fold the changelog into current values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.session import path_exists


class ChangelogSink:
    def __init__(self, path: str, transform=None):
        self.path = path.rstrip("/")
        self.transform = transform

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def earlier(self, spark: SparkSession, batch_id: int, schema) -> DataFrame:
        """Rows written by batches before ``batch_id`` (empty when there are none)."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema).drop("batch_id")
        logged = spark.read.schema(schema).parquet(self.path)
        return logged.where(F.col("batch_id") < batch_id).drop("batch_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch, batch_id) if self.transform else batch
        out.write.mode("overwrite").parquet(self.batch_path(batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


def latest_per_key(changelog: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Fold an update-mode changelog: the value written by the latest batch for each key."""
    last = F.max_by(F.struct(*values), F.col("batch_id"))
    return changelog.groupBy(*keys).agg(last.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
