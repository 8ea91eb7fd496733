"""Near-duplicate texts by bottom-k sketches from a single hash function.

1. A text's sketch is its ``INDEXED`` smallest shingle hashes.  Similar texts share most of their sketches, so they
   share at least one of the *rarest* retained values; each text enters the inverted lists of just enough of those.
   Passages that many unlike texts share are frequent and drop out here.
2. Texts that share a list, directly or through others, form an island; links exist within islands only.
3. Within an island, blocks of texts meet once.  Larger sketches estimate the similarity from the union of both,
   and pairs near or above the threshold are confirmed on their full shingle sets.

A block reports at most one link per text and block it met, enough to connect what is alike, so a
family of n near copies costs about n rows per block and never n squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourvault.llm.words import in_batches, rows, shingles, utf8
from hourvault.operators.graph import connected_components
from hourvault.session import snapshot

#: Retained values used for the inverted lists, and the part of them that linked texts share at the least. At a
#: similarity of 0.75 the share is 0.75 +- 0.054, so fewer than 1 link in 100,000 falls below a half.
INDEXED, SHARED = 64, 0.5
#: Values of the larger sketch, and how far below the threshold its estimate (+- 0.031) may lie.
ESTIMATED, MARGIN = 192, 0.13
#: Texts in a block of an island, and values compared at once when two blocks meet: both bound a task's memory.
BLOCK, COLUMNS = 256, 8192

_SKETCHES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                       ("sketch", pa.list_(pa.int64()))])
_SETS = pa.schema([("doc_id", pa.int64()), ("shingle_set", pa.binary())])


def sketch_texts(docs: DataFrame, n_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: doc_id, n_shingles, set_id (digest of its shingle set) and its bottom-k sketch."""
    import hashlib

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(i, t):
            s = shingles(t, n_words)
            return i, len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), s[:INDEXED].view(np.int64)
        return in_batches((one(i, t) for i, t in rows(batches)), _SKETCHES)

    return docs.select(F.col(key).cast("long"), utf8(text)).mapInArrow(
        sketches, "doc_id long, n_shingles long, set_id binary, sketch array<long>")


def inverted_lists(sketches: DataFrame) -> DataFrame:
    """(value, doc_id) for the rarest retained values of each text, without the values that only it has.

    Two texts that share ``SHARED`` of their sketches share one of the ``size - ceil(SHARED * size) + 1`` rarest
    values of either; a text with that many values of its own can be like no other and enters no list.
    """
    retained = sketches.select("doc_id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    common = retained.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    by_rarity = Window.partitionBy("doc_id").orderBy("texts", "value")
    return (retained.join(common, "value")
            .withColumn("own", F.col("size") - F.count("*").over(Window.partitionBy("doc_id")))
            .withColumn("place", F.col("own") + F.row_number().over(by_rarity))
            .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * SHARED) + 1)
            .select("value", "doc_id"))


def _links(part: pd.DataFrame, threshold_pct: int) -> list[tuple[int, int]]:
    """Links that connect all similar texts of one block, or of two blocks that meet."""
    ids, side = part["doc_id"].tolist(), part["block"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in part["shingle_set"]]
    n, sizes = len(sets), np.array([len(s) for s in sets])
    sketches = [s[:ESTIMATED] for s in sets]
    values, column, texts = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), np.minimum(sizes, ESTIMATED))
    several = (texts > 1)[column]
    row, column = row[several], (np.cumsum(texts > 1) - 1)[column[several]]
    both = np.zeros((n, n), np.float32)
    for start in range(0, int((texts > 1).sum()), COLUMNS):
        here = (column >= start) & (column < start + COLUMNS)
        inside = np.zeros((n, COLUMNS), np.float32)
        inside[row[here], column[here] - start] = 1
        both += inside @ inside.T
    # two sketches are complete up to the smaller of their last values: their union is a sample up to there
    whole = sizes <= ESTIMATED
    last = np.array([np.iinfo(np.uint64).max if w else s[-1] for w, s in zip(whole, sketches, strict=True)], np.uint64)
    upto = np.stack([np.searchsorted(s, last, "right") for s in sketches])
    exact = whole[:, None] & whole
    share = np.where(exact, threshold_pct, threshold_pct - 100 * MARGIN)
    likely = 100 * both >= share * (upto + upto.T - both)
    if side.min() != side.max():
        likely &= side[:, None] != side
    group, links = np.arange(n), []
    for i in range(n):
        for j in np.flatnonzero(likely[i, i + 1:] & (group[i + 1:] != group[i])) + i + 1:
            if group[j] == group[i]:
                continue
            common = both[i, j] if exact[i, j] else len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= threshold_pct * (sizes[i] + sizes[j] - common):
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return links


def link_islands(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Links (a, b) within islands; members are (island, doc_id, shingle_set).

    Islands of more than ``BLOCK`` texts are cut into blocks, and each pair of blocks meets in a task of its own.
    """
    sizes = members.groupBy("island").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine = (members.join(sizes, "island")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("meeting", F.struct(F.least("block", "other"), F.greatest("block", "other"))))

    def link(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_links(part, threshold_pct) if len(part) > 1 else [], columns=["a", "b"])

    # the join has put whole islands into one task; meetings are dealt out anew
    return mine.repartition("island", "meeting").groupBy("island", "meeting").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, n_words: int = 5, threshold_pct: int = 75, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group texts whose sets of ``n_words``-word shingles have a Jaccard similarity of ``threshold_pct`` % or more.

    One row per input row: doc_id, n_shingles, component_id (the smallest id reachable over links), kept (doc_id =
    component_id).  Texts with the same set are one text from the start.  A NULL or wordless text, or a row
    with a NULL id, is linked with nothing; a NULL id has a NULL component_id and is kept.  Rows that repeat an id are
    all kept or all dropped.
    """
    sketches = snapshot(sketch_texts(docs, n_words, key, text))
    worded = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    texts = snapshot(worded.groupBy("set_id").agg(F.min("doc_id").alias("first"),
                                                  F.any_value("sketch").alias("sketch")))
    lists = snapshot(inverted_lists(texts.select(F.col("first").alias("doc_id"), "sketch")))
    heads = lists.groupBy("value").agg(F.min("doc_id").alias("head"), F.count("*").alias("texts")).where("texts > 1")
    islands = snapshot(connected_components(lists.join(heads, "value").select("doc_id", "head"), "doc_id", "head"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((i, shingles(t, n_words).tobytes()) for i, t in rows(batches)), _SETS)

    in_islands = (docs.select(F.col(key).cast("long").alias("node"), utf8(text).alias("text"))
                  .join(islands.select("node"), "node", "left_semi")
                  .mapInArrow(full_sets, "doc_id long, shingle_set binary").dropDuplicates(["doc_id"]))
    members = snapshot(in_islands.join(islands.select(F.col("node").alias("doc_id"),
                                                      F.col("component").alias("island")), "doc_id"))
    groups = connected_components(snapshot(link_islands(members, threshold_pct)))
    named = (texts.select("set_id", F.col("first").alias("node")).join(groups, "node", "left")
             .select("set_id", F.coalesce("component", "node").alias("component")))
    return (sketches.select("doc_id", "n_shingles",
                            F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_id"))
                            .alias("set_id"))
            .join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
