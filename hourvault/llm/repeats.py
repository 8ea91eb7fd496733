"""Remove passages that occur more than once in a corpus, found from fixed-block anchors.

1. Every text is cut into reference blocks of consecutive words that don't overlap.  A repeated window holds at
   least one whole block wherever it stands, and that block's words occur again elsewhere.
2. All rolling windows of block length probe the blocks. A block that two windows match, at any two places, is an
   anchor. Only hashes travel here, packed and without places, so this costs a few bytes per word.
3. Around its anchors, each text looks for exact repeats of the full window length; overlapping ones
   join into maximal repeats, and the words they cover are removed.

Texts near anchors travel in parts of a few megabytes.  A part asks for each of its windows whether it occurs again,
packed like the probes, and gets one byte per window back; no pair of places is ever built.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourvault.llm.words import hash_blocks, hash_windows, hash_words, in_batches, rows, utf8
from hourvault.session import snapshot

#: Words hashed before the hashes are packed: bounds a task's memory.
_WORDS_AT_ONCE = 2_000_000
#: Low bits of a probe: it also is a reference block; it was met more than once already.
_BLOCK, _AGAIN = 1, 2
_KEY_BITS = np.uint64(0xFFFFFFFC)
#: Bytes of text in a part.
_PART = 4 << 20


def _slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(slots)) >> np.uint64(32)


def _probes(texts: DataFrame, block: int, slots: int) -> DataFrame:
    """(slot, probes): the rolling windows' hashes, grouped by their high bits; a probe is 30 more bits and two marks."""
    def pack(hashes: list[np.ndarray]) -> pa.RecordBatch:
        # sorted with the marks of blocks last, so the end of each run tells whether one of it is a block
        marks = np.concatenate([np.arange(len(h)) % block == 0 for h in hashes])
        h = np.sort((np.concatenate(hashes) & ~np.uint64(3)) | marks)
        start = np.flatnonzero(np.concatenate([[True], h[1:] >> np.uint64(2) != h[:-1] >> np.uint64(2)]))
        end = np.append(start[1:], len(h))
        h = h[end - 1] | np.where(end - start > 1, np.uint64(_AGAIN), np.uint64(0))
        slot = _slots(h, slots)
        cut = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
        keys = pa.array((h & np.uint64(0xFFFFFFFF)).astype(np.uint32)).view(pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(slot[cut].astype(np.int32)),
             pa.ListArray.from_arrays(pa.array(np.append(cut, len(h)).astype(np.int32)), keys)], ["slot", "probes"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for (text,) in rows(batches):
            h = hash_windows(hash_words(text.split()), block)
            if len(h):
                held.append(h)
                size += len(h)
            if size >= _WORDS_AT_ONCE:
                yield pack(held)
                held, size = [], 0
        if held:
            yield pack(held)

    return texts.select("text").mapInArrow(probe, "slot int, probes array<int>")


def _anchors(probes: DataFrame) -> DataFrame:
    """(slot, anchor): blocks whose words at least two windows hold."""
    def match(table: pa.Table) -> pa.Table:
        h = np.sort(table.column("probes").combine_chunks().flatten().to_numpy().view(np.uint32))
        key = h & np.uint32(_KEY_BITS)
        start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(h) else np.empty(0, np.int64)
        marks = np.bitwise_or.reduceat(h & np.uint32(3), start) if len(h) else h
        several = np.diff(np.append(start, len(h))) > 1
        found = key[start[((marks & _BLOCK) > 0) & (several | ((marks & _AGAIN) > 0))]]
        slot = table.column("slot")[0].as_py()
        return pa.table({"slot": pa.array(np.full(len(found), slot, np.int32)),
                         "anchor": pa.array(found.view(np.int32))})

    return probes.groupBy("slot").applyInArrow(match, "slot int, anchor int")


_BLOCKS = pa.schema([("slot", pa.int32()), ("anchor", pa.int32()), ("row", pa.int64()), ("block", pa.int32())])
_DONE = [("row", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary()),
         ("kept_sha256", pa.string())]
_PLACED = [*_DONE, ("text", pa.binary()), ("blocks", pa.list_(pa.int32())), ("part", pa.int64()),
           ("place", pa.int64())]


def _blocks(texts: DataFrame, block: int, slots: int) -> DataFrame:
    """Where each reference block stands: (slot, anchor, row, block)."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in rows([batch]):
                h = hash_blocks(hash_words(text.split()), block)
                found.append((_slots(h, slots), h & _KEY_BITS, np.full(len(h), row), np.arange(len(h))))
            if found:
                slot, anchor, row, number = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot.astype(np.int32)), pa.array(anchor.astype(np.uint32).view(np.int32)),
                     pa.array(row, pa.int64()), pa.array(number.astype(np.int32))], schema=_BLOCKS)

    return texts.select("row", "text").mapInArrow(place, "slot int, anchor int, row long, block int")


def _near_anchors(part: pa.Table, window: int, block: int) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
    """The windows of a part that hold an anchor.

    Returns (row, text, starts) per text, and over all windows in that order: the distinct hashes, sorted and with
    the last bit free, how often each occurs in the part, and the place of each window's hash among them.
    """
    texts, hashes = [], [np.empty(0, np.uint64)]
    for row in part.sort_by("place").select(["row", "text", "blocks"]).to_pylist():
        h = hash_words(row["text"].split())
        near = np.zeros(max(0, len(h) - window + 1), bool)
        for at in row["blocks"]:
            near[max(0, block * (at + 1) - window):block * at + 1] = True
        starts = np.flatnonzero(near)
        texts.append((row["row"], row["text"], starts))
        hashes.append(hash_windows(h, window)[starts])
    keys, where, times = np.unique(np.concatenate(hashes) & ~np.uint64(1), return_inverse=True, return_counts=True)
    return texts, keys, times, where


def _repeated(parts: DataFrame, window: int, block: int, slots: int) -> DataFrame:
    """(part, slot, again): for the windows of each part, sorted by hash, a byte that tells whether they occur again."""
    def ask(part: pa.Table) -> pa.Table:
        _, keys, times, _ = _near_anchors(part, window, block)
        slot = _slots(keys, slots)
        cut = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]])) if len(keys) else np.empty(0, np.int64)
        marked = pa.array((keys | (times > 1)).view(np.int64))
        return pa.table({"part": pa.array(np.full(len(cut), part.column("part")[0].as_py())),
                         "slot": pa.array(slot[cut].astype(np.int32)),
                         "keys": pa.ListArray.from_arrays(pa.array(np.append(cut, len(keys)).astype(np.int32)), marked)})

    def answer(asked: pa.Table) -> pa.Table:
        lists = asked.column("keys").combine_chunks()
        marked = lists.flatten().to_numpy().view(np.uint64)
        _, where, times = np.unique(marked >> np.uint64(1), return_inverse=True, return_counts=True)
        within = np.bincount(where, marked & np.uint64(1)) > 0
        again = ((times > 1) | within)[where].astype(np.uint8).tobytes()
        ends = np.cumsum(lists.value_lengths().to_numpy()).tolist()
        return pa.table({"part": asked.column("part"), "slot": asked.column("slot"),
                         "again": pa.array([again[a:b] for a, b in zip([0, *ends], ends, strict=False)], pa.binary())})

    return (parts.groupBy("part").applyInArrow(ask, "part long, slot int, keys array<long>")
            .groupBy("slot").applyInArrow(answer, "part long, slot int, again binary"))


def _without(row: int, text: bytes, starts: np.ndarray, window: int, with_text: bool) -> tuple:
    """A text's result: its words but those that the windows at ``starts`` cover."""
    words = kept = text.split()
    if len(starts):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + window, -1)
        kept = [w for w, covered in zip(words, np.cumsum(steps[:-1]).tolist(), strict=True) if not covered]
    joined = b" ".join(kept)
    return (row, len(words), len(words) - len(kept), joined if with_text else None,
            hashlib.sha256(joined).hexdigest())


def remove_repeats(docs: DataFrame, window: int = 35, with_text: bool = True, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Remove every word covered by ``window`` words whose sequence also starts anywhere else, the same text included.

    One row per input row: doc_id, n_words, n_removed, kept (the other words, joined by single spaces; NULL unless
    ``with_text``) and kept_sha256.  A NULL text has no words, and texts shorter than the window stay whole.
    Ids must be unique; a row with a NULL id is returned whole, and its words don't count as repeats elsewhere.
    """
    block = max(1, (window + 1) // 2)
    # as many groups as the cluster's shuffles have partitions, times four: groups stay small as the corpus grows
    slots = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(key).cast("long").alias("row"), utf8(text).alias("text"))
    anchors = snapshot(_anchors(_probes(texts, block, slots)))
    hits = (_blocks(texts, block, slots).join(anchors, ["slot", "anchor"])
            .groupBy("row").agg(F.collect_list("block").alias("blocks")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts without anchors are done; the others go on with their text, numbered within parts."""
        part, size = TaskContext.get().partitionId() << 32, 0

        def results() -> Iterator[tuple]:
            nonlocal part, size
            for number, (row, t, blocks) in enumerate(rows(batches)):
                if blocks is None:
                    yield *_without(row, t, np.empty(0, int), window, with_text), None, None, None, None
                    continue
                yield row, None, None, None, None, t, blocks, part, number
                size += len(t)
                if size > _PART:
                    part, size = part + 1, 0

        return in_batches(results(), pa.schema(_PLACED))

    done = "row long, n_words long, n_removed long, kept binary, kept_sha256 string"
    placed = snapshot(texts.join(hits, "row", "left").mapInArrow(
        place, f"{done}, text binary, blocks array<int>, part long, place long"))
    parts = placed.where("part IS NOT NULL").select("part", "place", "row", "text", "blocks")

    def remove(part: pa.Table, answers: pa.Table) -> pa.Table:
        found, _, _, where = _near_anchors(part, window, block)
        again = np.frombuffer(b"".join(answers.sort_by("slot").column("again").to_pylist()), np.uint8)[where] > 0
        results, at = [], 0
        for row, t, starts in found:
            results.append(_without(row, t, starts[again[at:at + len(starts)]], window, with_text))
            at += len(starts)
        return pa.Table.from_batches(in_batches(results, pa.schema(_DONE)), pa.schema(_DONE))

    cleaned = (parts.groupBy("part").cogroup(_repeated(parts, window, block, slots).groupBy("part"))
               .applyInArrow(remove, done))
    return (placed.where("part IS NULL").select(*cleaned.columns).unionByName(cleaned)
            .select(F.col("row").alias("doc_id"), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"),
                    "kept_sha256"))
