"""Graph jobs over repository identities and activity, as ``job(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.operators import graph
from hourvault.operators.keys import add_dense_key
from hourvault.plans.warehouse import shared_warehouse
from hourvault.session import snapshot_counted

INFLUENCE_TYPES = ["WatchEvent", "ForkEvent", "PushEvent"]


def repo_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Group repository ids that shared a name, directly or through rename chains."""
    staged = shared_warehouse(spark, root).staged_snapshot
    pairs = staged.where(F.col("repo_id").isNotNull() & F.col("repo_name").isNotNull())
    return graph.id_name_components(pairs)


def repo_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank repositories by PageRank over who stars, forks and pushes to what."""
    staged = shared_warehouse(spark, root).staged_snapshot
    pairs = staged.where(F.col("event_type").isin(INFLUENCE_TYPES) & F.col("actor_id").isNotNull()
                         & F.col("repo_id").isNotNull()).select("actor_id", "repo_id")
    scores, count = snapshot_counted(graph.bipartite_pagerank(pairs).where(F.col("node_kind") == "repo_id"))
    # scores shrink as the graph grows: times the number of nodes they don't, and rounding far below their accuracy
    # makes equal ones tie exactly
    placed = scores.select(F.col("node_id").alias("repo_id"), "score", (-F.round(F.col("score") * count, 10)).alias("_at"))
    return add_dense_key(placed, "rank", [F.col("_at").asc_nulls_first(), F.col("repo_id").asc()], "_at").drop("_at")
