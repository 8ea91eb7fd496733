"""Exact duplicate texts, against what earlier loads delivered and among new rows.

The distinct digests of the history are kept as a minimal perfect hash: a few
bits per digest lead to one slot each, and the slot holds the whole digest and
the row that won its group.  New digests are looked up there and compared
byte by byte; those that the history does not hold are grouped on their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourvault.llm.words import in_batches, mix, rows, utf8
from hourvault.session import snapshot

#: Digests per shard of the index; a shard is built and searched in one task (about 1 MB).
SHARD_DIGESTS = 8192
_BITS_PER_KEY = 2
_DIGESTS = pa.schema([("id", pa.int64()), ("digest", pa.binary())])


def text_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, digest): SHA-256 of every whole text, A to Z lower-cased, NULL as empty."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((i, hashlib.sha256(t.lower()).digest()) for i, t in rows(batches)), _DIGESTS)

    return docs.select(F.col(key).cast("long"), utf8(text)).mapInArrow(digest, "id long, digest binary")


class PerfectHash:
    """Minimal perfect hash of distinct digests: each gets its own slot from 0 to n - 1.

    Every level is a bit table. A digest that hits a position alone sets the
    bit and is placed; the rest go on to the next level. Its slot is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self.ranks = [np.cumsum(bits) - 1 + before for bits, before in zip(levels, counts, strict=False)]

    @staticmethod
    def _place(words: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(words[:, level % 4] + np.uint64(level * 0x632BE59BD9B4E019 & (1 << 64) - 1))
                % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, words: np.ndarray) -> PerfectHash:
        """From distinct digests as rows of four 64-bit numbers."""
        levels = []
        while len(words):
            at = cls._place(words, len(levels), _BITS_PER_KEY * len(words) + 1)
            hits = np.bincount(at, minlength=_BITS_PER_KEY * len(words) + 1)
            levels.append(hits == 1)
            words = words[hits[at] != 1]
        return cls(levels)

    def slots(self, words: np.ndarray) -> np.ndarray:
        """A slot for each digest, or -1; a digest that was not built in may get any slot."""
        found, left = np.full(len(words), -1), np.arange(len(words))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = self._place(words[left], level, len(bits))
            found[left[bits[at]]] = ranks[at[bits[at]]]
            left = left[~bits[at]]
        return found


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """The history's groups (digest, keep_id, group_size) as one row per shard.

    ``levels`` holds the bit tables, ``digests`` and ``keep_ids`` and ``sizes`` the slots in order. Digests
    are spread evenly over shards, so a shard has about the same size in every corpus.
    """
    def build(part: pd.DataFrame) -> pd.DataFrame:
        words = _words(part["digest"])
        table = PerfectHash.build(words)
        order = np.argsort(table.slots(words))
        return pd.DataFrame([{"shard": part["shard"].iloc[0],
                              "levels": [np.packbits(bits).tobytes() for bits in table.levels],
                              "widths": [len(bits) for bits in table.levels],
                              "digests": words[order].tobytes(),
                              "keep_ids": part["keep_id"].to_numpy(np.int64)[order],
                              "sizes": part["group_size"].to_numpy(np.int64)[order]}])

    return (groups.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(
        build, "shard int, levels array<binary>, widths array<long>, digests binary, keep_ids array<long>, "
               "sizes array<long>"))


def merge_with_index(index: DataFrame, groups: DataFrame, shards: int) -> DataFrame:
    """All groups of history and new rows together: (digest, keep_id, group_size).

    A new group whose digest lies in the slot it leads to joins that slot's group: the larger id is kept and the
    sizes add up. The others stay groups of their own.
    """
    def merge(history: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        digests, ids, sizes = (new["digest"].tolist(), new["keep_id"].to_numpy(np.int64),
                               new["group_size"].to_numpy(np.int64))
        if history.empty:
            return pd.DataFrame({"digest": digests, "keep_id": ids, "group_size": sizes})
        shard = history.iloc[0]
        table = PerfectHash([np.unpackbits(np.frombuffer(bits, np.uint8), count=int(n)).astype(bool)
                             for bits, n in zip(shard["levels"], shard["widths"], strict=True)])
        held = np.frombuffer(shard["digests"], "<u8").reshape(-1, 4)
        keep, size = np.array(shard["keep_ids"], np.int64), np.array(shard["sizes"], np.int64)
        words = _words(new["digest"]) if digests else np.empty((0, 4), np.uint64)
        slot = table.slots(words)
        member = (slot >= 0) & (held[slot] == words).all(axis=1)
        keep[slot[member]] = np.maximum(keep[slot[member]], ids[member])
        size[slot[member]] += sizes[member]
        alone = np.flatnonzero(~member)
        return pd.DataFrame({"digest": [row.tobytes() for row in held] + [digests[i] for i in alone],
                             "keep_id": np.concatenate([keep, ids[alone]]),
                             "group_size": np.concatenate([size, sizes[alone]])})

    new = groups.withColumn("shard", _shard(shards))
    return index.groupBy("shard").cogroup(new.groupBy("shard")).applyInPandas(
        merge, "digest binary, keep_id long, group_size long")


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")


def split_by_id(digests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lower half of the ids as history, with rows that have none, and the upper half as new rows."""
    middle = digests.agg(F.expr("percentile_approx(id, 0.5)")).first()[0]
    old = F.coalesce(F.col("id") <= F.lit(middle), F.lit(True))
    return digests.where(old), digests.where(~old)


def duplicate_groups(history: DataFrame, new: DataFrame) -> DataFrame:
    """Group equal digests over history and new rows, both (id, digest).

    Returns one row per row of either: id, digest, keep_id (the largest id of
    the group), group_size (rows of the group), kept (id = keep_id).  Hot groups are
    counted on the map side, so only one row per digest and task is shuffled.
    Rows with a NULL id count in their group; a group of only such rows keeps all of them, with a NULL keep_id.
    Rows that repeat an id are all kept or all dropped. Either side may be empty.
    """
    # NULL ids are the least of a group: -2^63 stands for them inside the index
    lowest = F.lit(-(1 << 63)).cast("long")

    def grouped(side: DataFrame) -> DataFrame:
        return side.groupBy("digest").agg(F.max(F.coalesce("id", lowest)).alias("keep_id"),
                                          F.count("*").alias("group_size"))

    old, fresh = snapshot(grouped(history)), snapshot(grouped(new))
    # the larger side sets the number, so a shard stays small whichever side has grown
    shards = max(old.count(), fresh.count()) // SHARD_DIGESTS + 1
    index = snapshot(build_index(old, shards))
    groups = merge_with_index(index, fresh, shards)
    return (history.unionByName(new).join(groups, "digest")
            .select("id", "digest", F.nullif("keep_id", lowest).alias("keep_id"), "group_size",
                    (F.coalesce("id", lowest) == F.col("keep_id")).alias("kept")))
