"""Mix sources to target weights by budgets that flow down a tree of domains, languages and sources.

The weights split the token budget at every node among its children.  Where a
child has too few tokens, its siblings take over the shortage in proportion to
their weights; only what all of them together can't supply goes back to the
level above.  Each leaf then reads its documents in a seeded order, epoch after epoch, until its budget is spent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourvault.llm.tokens import read_vocabulary, vocabulary_path, word_tokens
from hourvault.llm.words import in_batches, rows, utf8
from hourvault.session import snapshot

OTHER = "*"
#: Ranges of the seeded order per leaf; only the range in which a budget ends is sorted.
RANGES = 4096


@dataclass(frozen=True)
class Mixture:
    """Target weights; names that a level doesn't list share the weight and the node of ``*``.

    The lists bound the number of leaves, whatever the corpus holds. ``domains`` names each source's domain.
    """

    domain_weights: Mapping[str, float] = field(default_factory=lambda: {OTHER: 1.0})
    language_weights: Mapping[str, float] = field(default_factory=lambda: {OTHER: 1.0})
    source_weights: Mapping[str, float] = field(default_factory=lambda: {OTHER: 1.0})
    domains: Mapping[str, str] = field(default_factory=dict)

    def levels(self) -> list[Mapping[str, float]]:
        return [self.domain_weights, self.language_weights, self.source_weights]


def share_out(budget: float, weights: Sequence[float], capacities: Sequence[float]) -> list[float]:
    """Split a budget by weight; what a full child can't take goes to its siblings by their weights."""
    given, open_ = [0.0] * len(weights), [i for i, c in enumerate(capacities) if c > 0 and weights[i] > 0]
    left = min(budget, sum(capacities[i] for i in open_))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if capacities[i] <= unit * weights[i]]
        if not full:
            for i in open_:
                given[i] = unit * weights[i]
            break
        for i in full:
            given[i] = capacities[i]
            left -= capacities[i]
        open_ = [i for i in open_ if i not in full]
    return given


def leaf_budgets(budget: float, levels: Sequence[Mapping[str, float]],
                 capacities: Mapping[tuple[str, ...], float]) -> dict[tuple[str, ...], float]:
    """Budget of each leaf; ``capacities`` has the tokens that each path through the levels can supply."""
    if not levels:
        return {(): min(budget, capacities.get((), 0.0))}
    below: dict[str, dict] = defaultdict(dict)
    for path, capacity in capacities.items():
        below[path[0]][path[1:]] = capacity
    names = sorted(below)
    parts = share_out(budget, [levels[0].get(n, levels[0].get(OTHER, 0.0)) for n in names],
                      [_supply(levels[1:], below[n]) for n in names])
    return {(name, *path): b for name, part in zip(names, parts, strict=True)
            for path, b in leaf_budgets(part, levels[1:], below[name]).items()}


def _supply(levels: Sequence[Mapping[str, float]], capacities: Mapping[tuple[str, ...], float]) -> float:
    """Tokens below a node that its weights allow: nodes of weight 0 supply nothing."""
    return sum(c for path, c in capacities.items()
               if all(level.get(n, level.get(OTHER, 0.0)) > 0 for level, n in zip(levels, path, strict=True)))


def _node(value: Column, weights: Mapping[str, float]) -> Column:
    named = [n for n in weights if n != OTHER]
    return F.when(value.isin(named), value).otherwise(F.lit(OTHER)) if named else F.lit(OTHER)


def count_tokens(docs: DataFrame, mixture: Mixture, vocabulary: str, key: str = "doc_id",
                 row: str | None = None) -> DataFrame:
    """(doc_id, row, domain, language, source, tokens) with the names of the tree's nodes."""
    domain = F.lit(OTHER)
    for source, name in mixture.domains.items():
        domain = F.when(F.col("source") == source, F.lit(name)).otherwise(domain)
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("domain", pa.string()), ("language", pa.string()),
                        ("source", pa.string()), ("tokens", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(vocabulary)
        return in_batches(((*names, len(tokens.encode(t)) // 4) for *names, t in rows(batches)), schema)

    return docs.select(F.col(key).cast("long").alias("doc_id"), (F.col(row) if row else F.lit(None)).cast("long").alias("row"),
                       _node(domain, mixture.domain_weights).alias("domain"),
                       _node(F.col("lang"), mixture.language_weights).alias("language"),
                       _node(F.col("source"), mixture.source_weights).alias("source"), utf8("text")).mapInArrow(
        count, "doc_id long, row long, domain string, language string, source string, tokens long")


def mix_sources(docs: DataFrame, mixture: Mixture, share: float, max_epochs: int = 1, seed: int = 17,
                vocabulary: str | None = None, key: str = "doc_id", row: str | None = None) -> DataFrame:
    """Choose documents so that tokens follow the mixture: (doc_id, domain, language, source, tokens, epochs).

    ``share`` is the budget as a share of all tokens.  ``epochs`` says how often a document is read, at most ``max_epochs``;
    rows that are not read are left out.  Whole epochs come first; in the last one, a leaf reads
    the documents that start before its budget ends, in an order that ``seed`` and the epoch set.
    Texts without tokens are never read.  NULL languages and sources belong to ``*``;
    a row with a NULL id is treated like any other.  ``row`` names a column of numbers that tell such rows apart;
    it is returned too, as ``row``.
    """
    spark = docs.sparkSession
    leaf = ["domain", "language", "source"]
    counted = snapshot(count_tokens(docs, mixture, read_vocabulary(vocabulary or vocabulary_path()), key, row)
                       .where("tokens > 0"))
    totals = {tuple(r[:3]): r[3] for r in counted.groupBy(*leaf).agg(F.sum("tokens")).collect()}
    budgets = leaf_budgets(share * sum(totals.values()), mixture.levels(),
                           {path: max_epochs * tokens for path, tokens in totals.items()})
    plan = spark.createDataFrame(
        [(*path, int(b // totals[path]), float(b % totals[path])) for path, b in budgets.items()],
        "domain string, language string, source string, whole int, rest double")
    # a leaf's seeded order is cut into ranges: sums place all ranges, and only the one the budget ends in is sorted
    draw = F.xxhash64(F.lit(seed), "whole", F.coalesce("doc_id", "row"))
    drawn = (counted.join(F.broadcast(plan), leaf).withColumn("draw", draw)
             .withColumn("range", F.shiftrightunsigned("draw", 64 - RANGES.bit_length() + 1)))
    sums = drawn.groupBy(*leaf, "range").agg(F.sum("tokens").alias("in_range"))
    before = sums.select(*leaf, "range", "in_range", (F.sum("in_range").over(
        Window.partitionBy(*leaf).orderBy("range")) - F.col("in_range")).alias("before"))
    # at most RANGES rows per leaf of the mixture
    placed = drawn.join(F.broadcast(before), [*leaf, "range"])
    clear = (placed.where("before + in_range <= rest OR before >= rest")
             .withColumn("again", (F.col("before") < F.col("rest")).cast("int")))
    within = Window.partitionBy(*leaf, "range").orderBy("draw", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    edge = (placed.where("before + in_range > rest AND before < rest")
            .withColumn("again", (F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
                                  < F.col("rest")).cast("int")))
    return (clear.unionByName(edge).withColumn("epochs", F.col("whole") + F.col("again")).where("epochs > 0")
            .select("doc_id", *["row"] * bool(row), *leaf, "tokens", "epochs"))
