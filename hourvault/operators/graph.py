"""Iterative graph algorithms as repeated DataFrame joins and aggregates.

Each round joins the edge table with the current labels or scores
and aggregates per node (combined on the map side, so a node with very many edges
costs one partial row per task).  The Spark driver only sees one number per round
(how much changed); labels and scores are written to the shared checkpoint
folder every round so the plan never grows with the number of rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourvault.session import snapshot, snapshot_counted


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the edges of one partition: each node with the smallest node it reaches there."""
    parent: dict = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    schema = None
    for batch in batches:
        schema = batch.schema
        for u, v in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            u, v = root(u), root(v)
            parent[max(u, v)] = min(u, v)
    found = [(x, r) for x in parent if (r := root(x)) != x]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in
                                          zip(zip(*found, strict=True), schema, strict=True)], schema=schema)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach: (node, component).

    Each round first joins up the edges within every partition, then takes two
    star steps over all of them: a node hands its larger neighbours to the
    smallest node around it, then its smaller ones.  All steps keep what is
    connected and never add edges, a chain of n nodes takes about log(n) rounds,
    and edges that fit one partition take a single one.  The rounds end when every
    node hangs on a node that hangs on no other, so the labels are always final.
    Minima are combined on the map side, and joins back to a hub's edges are plain equi-joins that adaptive
    execution can split.  A self-loop makes its node known; edges with a NULL end are ignored.
    """
    known = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    nodes = snapshot(known.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    kind = nodes.select("u", "v").schema
    stars = snapshot(nodes.where("u <> v").mapInArrow(_join_up, kind).distinct())
    while True:
        ends = (stars.select(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above"))
                .unionByName(stars.select(F.col("v").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
                .groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")))
        if ends.where("below + above > 1").isEmpty():
            break
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = snapshot(both.where("v > u").join(lowest, "u")
                          .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        stars = snapshot(larger.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                         .unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()
                         .mapInArrow(_join_up, kind).distinct())
    everyone = nodes.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return (everyone.join(stars.select(F.col("u").alias("node"), "v"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))


def id_name_components(pairs: DataFrame, node: str = "repo_id", other: str = "repo_name") -> DataFrame:
    """Connected components of the bipartite graph of ids and the names they carried.

    Ids that share a name are linked through the smallest of them, so the
    graph has one edge per (id, name) pair; the component is named by its smallest id.
    """
    pairs = snapshot(pairs.select(node, other).distinct())
    first = pairs.groupBy(other).agg(F.min(node).alias("_first"))
    labels = snapshot(connected_components(pairs.join(first, other), node, "_first")
                      .select(F.col("node").alias(node), F.col("component").alias("label")))
    per_component = labels.groupBy("label").agg(F.count("*").alias("component_ids"))
    names = (pairs.join(labels, node).select("label", other).distinct()
             .groupBy("label").agg(F.count("*").alias("component_names")))
    return (labels.join(per_component, "label").join(names, "label")
            .select(node, F.col("label").alias("component_id"), "component_ids", "component_names"))


def bipartite_pagerank(pairs: DataFrame, left: str = "actor_id", right: str = "repo_id",
                       damping: float = 0.85, tolerance: float = 1e-12, max_rounds: int = 10_000) -> DataFrame:
    """PageRank over an undirected bipartite graph (both id spaces are nodes, uniform teleport).

    A left node's score follows from those of its right neighbours, so only the right
    scores are iterated: a round passes them to the left nodes and back, and reads every
    edge once in each direction.  Every node has an edge, so no score leaks to
    dangling nodes and the scores keep summing to one.  Rounds use Chebyshev
    acceleration and end when a plain round would change the scores by less than
    ``tolerance`` in total, the stopping rule of the plain power iteration.
    Returns (node_kind, node_id, score).
    """
    spark = pairs.sparkSession
    once, n_edges = snapshot_counted(pairs.select(F.col(left).alias("a"), F.col(right).alias("b")).distinct())
    # kept by source, in as many partitions as every shuffle has: rounds move scores, never edges
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

    def edges_from(source: str) -> DataFrame:
        return (once.repartition(parts, source)
                .withColumn("degree", F.count("*").over(Window.partitionBy(source))).persist())

    from_left, from_right = edges_from("a"), edges_from("b")
    ends = from_right.select("b", "degree").distinct()
    n = from_left.select("a").distinct().count() + ends.count()
    base = (1.0 - damping) / max(n, 1)

    def passed_on(scores: DataFrame, edges: DataFrame, source: str, target: str) -> DataFrame:
        """base + damping * (scores flowing in along the edges), per target node."""
        return (edges.join(scores.select(source, "s").hint("shuffle_hash"), source)
                .groupBy(target).agg((F.lit(base) + F.lit(damping) * F.sum(F.col("s") / F.col("degree"))).alias("s")))

    # Chebyshev semi-iteration: there and back, the walk has a real spectrum in [0, 1], which damping
    # bounds by its square.  x[k+1] = w[k+1] * (g * (T(x[k]) - x[k]) + x[k] - x[k-1]) + x[k-1] reaches the
    # fixed point of the plain rounds x[k+1] = T(x[k]) in about a quarter of them.
    gain = 2.0 / (2.0 - damping ** 2)
    spread = damping ** 2 / (2.0 - damping ** 2)
    omega = 1.0
    # without teleport a node's score is its share of all edge ends
    start = F.lit(base) + F.lit(damping / max(2 * n_edges, 1)) * F.col("degree")
    state = snapshot(ends.select("b", start.alias("s"), start.alias("p")))
    for rounds in range(1, max_rounds + 1):
        plain = passed_on(passed_on(state, from_right, "b", "a"), from_left, "a", "b").withColumnRenamed("s", "t")
        step = snapshot(plain.join(state.hint("shuffle_hash"), "b"))
        delta = step.agg(F.sum(F.abs(F.col("t") - F.col("s")))).first()[0] or 0.0
        if delta < tolerance:
            break
        ahead = F.lit(gain) * (F.col("t") - F.col("s")) + F.col("s") - F.col("p")
        state = step.select("b", (F.lit(omega) * ahead + F.col("p")).alias("s"), F.col("s").alias("p"))
        omega = 1.0 / (1.0 - spread ** 2 * (omega / 4.0 if rounds > 1 else 0.5))
    else:
        raise RuntimeError(f"the scores still change after {max_rounds} rounds")
    scores = step.select("b", F.col("t").alias("s"))
    others = snapshot(passed_on(scores, from_right, "b", "a"))
    from_left.unpersist()
    from_right.unpersist()
    return (scores.select(F.lit(right).alias("node_kind"), F.col("b").alias("node_id"), F.col("s").alias("score"))
            .unionByName(others.select(F.lit(left).alias("node_kind"), F.col("a").alias("node_id"),
                                       F.col("s").alias("score"))))
