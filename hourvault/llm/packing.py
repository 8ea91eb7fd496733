"""Pack tokenised documents into as few training sequences as possible.

Pieces of equal length are interchangeable, so the packing is planned on the
number of pieces of each length, at most one row per possible length however
large the corpus is.  Best-fit decreasing makes the first plan; a local search then moves pieces to the sequences
they fit best, or exchanges them, wherever that makes the fill more uneven, until sequences empty.  The plan
comes back as ranges of piece numbers per length, which an equi-join applies to the pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourvault.llm.tokens import read_vocabulary, vocabulary_path, word_tokens
from hourvault.llm.words import in_batches, rows, utf8
from hourvault.session import snapshot

#: Full sequences opened for each one that a plan has beyond the lower bound, before the search gives up.
MOST_OPENED = 256
END = b"\0\0\0\0"  # token id 0 closes each document

_PIECES = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
           ("ids_crc32", pa.int64()), ("part", pa.int32()), ("place", pa.int64())]

#: A kind of sequence: piece lengths in descending order, each with the number of sequences filled that way.
Plan = dict[tuple[int, ...], int]


def cut_pieces(docs: DataFrame, capacity: int, vocabulary: str, with_ids: bool, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Token pieces of at most ``capacity`` ids; (part, place) numbers the pieces of each length within a task."""
    schema = pa.schema(_PIECES + [("ids", pa.binary())] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, seen = word_tokens(vocabulary), TaskContext.get().partitionId(), Counter()

        def pieces():
            for i, t in rows(batches):
                ids = tokens.encode(t) + END
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    length = len(own) // 4
                    yield (i, piece, start // 4, length, zlib.crc32(own), part, seen[length], *[own] * with_ids)
                    seen[length] += 1

        return in_batches(pieces(), schema)

    return docs.select(F.col(key).cast("long"), utf8(text)).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"
             + ", ids binary" * with_ids)


def best_fit(lengths: dict[int, int], capacity: int) -> Plan:
    """Longest pieces first, each into the fullest sequence that still has room for it."""
    room: dict[int, Plan] = defaultdict(dict)  # by free space
    free: list[int] = []

    def put(pattern: tuple[int, ...], n: int) -> None:
        left = capacity - sum(pattern)
        if left not in room:
            free.insert(bisect_left(free, left), left)
        room[left][pattern] = room[left].get(pattern, 0) + n

    for length in sorted(lengths, reverse=True):
        count = lengths[length]
        while count:
            at = bisect_left(free, length)
            if at < len(free):
                left = free[at]
                pattern, n = room[left].popitem()
                if not room[left]:
                    del room[left], free[at]
            else:
                left, pattern, n = capacity, (), count
            fit = min(left // length, count)
            used = min(n, count // fit)
            if pattern and used < n:
                put(pattern, n - used)
            put(pattern + (length,) * fit, used)
            count -= fit * used
    return dict(Counter({p: n for plan in room.values() for p, n in plan.items()}))


class _Sequences:
    """A plan whose underfull sequences can be found by their free space and the pieces they hold."""

    def __init__(self, plan: Plan, capacity: int):
        self.capacity, self.count = capacity, 0
        self.plan: Counter = Counter()
        self.free: list[int] = []
        self.rooms: dict[int, dict[tuple[int, ...], None]] = defaultdict(dict)
        self.pieces: dict[int, Counter] = defaultdict(Counter)
        for pattern, n in plan.items():
            self.add(pattern, n)

    def add(self, pattern: tuple[int, ...], n: int) -> None:
        """Add ``n`` sequences of a kind; with a negative number, take them away."""
        if not pattern or not n:
            return
        self.count += n
        new = pattern not in self.plan
        self.plan[pattern] += n
        left = self.capacity - sum(pattern)
        if left and new:
            if not self.rooms[left]:
                insort(self.free, left)
            self.rooms[left][pattern] = None
            self.pieces[left].update(set(pattern))
        if not self.plan[pattern]:
            del self.plan[pattern]
            if left:
                del self.rooms[left][pattern]
                self.pieces[left] = +(self.pieces[left] - Counter(set(pattern)))
                if not self.rooms[left]:
                    del self.free[bisect_left(self.free, left)]

    def partner(self, a: tuple[int, ...], left: int, back: tuple[int, ...]) -> tuple[int, ...] | None:
        """An underfull sequence other than one ``a`` with that much free space and the piece to give back."""
        return next((b for b in self.rooms[left] if (b != a or self.plan[a] > 1) and all(y in b for y in back)), None)

    def change(self, a: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[int, ...], tuple[int, ...]] | None:
        """(given, given back, partner): what fills a sequence at least as full as ``a`` best, or None.

        Tried are a move, then an exchange of one for one, then of two for one; each raises the sum of squared fills.
        """
        own = self.capacity - sum(a)
        singles = {(x,) for x in a}
        doubles = {(x, y) for i, x in enumerate(a) for y in a[i + 1:]}
        fuller = self.free[:bisect_right(self.free, own)]
        for groups, exchange in ((singles, False), (singles, True), (doubles, True)):
            best, least = None, self.capacity
            for given in sorted(groups, key=lambda g: (-sum(g), g)):
                size = sum(given)
                for left in fuller if exchange else fuller[bisect_left(fuller, size):]:
                    # the smallest piece that makes enough room, so that the partner gains most
                    back = ()
                    if exchange:
                        back = (size - left,) if size - left in self.pieces[left] else (
                            min((y for y in self.pieces[left] if size - left < y < size), default=0),)
                        if not back[0]:
                            continue
                    after = left - size + sum(back)
                    if after < least and (partner := self.partner(a, left, back)):
                        best, least = (given, back, partner), after
                    if not least or not exchange:
                        break
                if not least:
                    break
            if best:
                return best
        return None


def _exchanged(pattern: tuple[int, ...], out: tuple[int, ...], into: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(sorted((Counter(pattern) - Counter(out) + Counter(into)).elements(), reverse=True))


def _improve(plan: Plan, capacity: int, least: int) -> tuple[Plan, int]:
    """Change underfull sequences, the emptiest first, until none can be improved or only ``least`` are left."""
    all_, improved = _Sequences(plan, capacity), True
    while improved and all_.count > least:
        improved = False
        for left in reversed(list(all_.free)):
            for a in list(all_.rooms[left]):
                while a in all_.plan and all_.count > least and (found := all_.change(a)):
                    given, back, b = found
                    n = all_.plan[a] // 2 if a == b else min(all_.plan[a], all_.plan[b])
                    for pattern, by in ((a, -n), (b, -n), (_exchanged(a, given, back), n), (_exchanged(b, back, given), n)):
                        all_.add(pattern, by)
                    improved = True
                    if a not in all_.plan:
                        a = _exchanged(a, given, back)
    return dict(all_.plan), all_.count


def local_search(plan: Plan, capacity: int) -> Plan:
    """Exchange and move pieces between underfull sequences, which makes their fill more uneven, until sequences empty.

    Sequences filled alike change together. Where no change is left, small pieces may be locked up in full sequences: some
    of these are opened, each of their pieces alone in a sequence, and the search goes on; ever more of them while
    that doesn't help. It ends at the lower bound (all tokens over the capacity), or when opening all of them or
    ``MOST_OPENED`` for each sequence beyond the bound didn't help.
    """
    least = -(-sum(sum(p) * n for p, n in plan.items()) // capacity)
    plan, count = _improve(plan, capacity, least)
    opened = 2
    while count > least:
        trial, wanted = Counter(plan), opened * (count - least)
        for pattern in sorted(plan, key=lambda p: (-len(p), p)):
            # a few of each kind, as different pieces fill more gaps
            n = min(plan[pattern], wanted, count - least)
            trial[pattern] -= n
            for length in pattern:
                trial[(length,)] += n
            wanted -= n
        found, n = _improve(+trial, capacity, least)
        if n < count:
            plan, count, opened = found, n, 2
        elif wanted or opened > MOST_OPENED:
            break
        else:
            opened *= 2
    return plan


def slots(plan: Plan) -> list[tuple[int, int, int, int, int]]:
    """(length, first number, one past the last, first sequence, offset): where the pieces of a length go."""
    taken: Counter = Counter()
    found, sequence = [], 0
    for pattern, n in sorted(plan.items(), reverse=True):
        offset = 0
        for length in pattern:
            found.append((length, taken[length], taken[length] + n, sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return found


def pack_documents(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None, with_ids: bool = False,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document's tokens, closed by id 0, in sequences of at most ``capacity`` tokens.

    Only documents of more than ``capacity`` tokens are cut.  One row per piece: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset, and with ``with_ids`` the ids (little-endian 32-bit).  Texts that are NULL or
    empty are one token; rows that repeat an id are packed each for itself, and ids may be NULL.
    ``vocabulary`` is the path of the tokenizer file.
    """
    spark = docs.sparkSession
    pieces = snapshot(cut_pieces(docs, capacity, read_vocabulary(vocabulary or vocabulary_path()), with_ids, key, text))
    counts = snapshot(pieces.groupBy("part", "length").agg(F.count("*").alias("n")))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = slots(local_search(best_fit(lengths, capacity), capacity))
    places = spark.createDataFrame(plan, "length long, first long, past long, first_sequence long, offset long")
    before = counts.select("part", "length", (F.sum("n").over(Window.partitionBy("length").orderBy("part"))
                                              - F.col("n")).alias("before"))
    numbered = pieces.join(before, ["part", "length"]).withColumn("number", F.col("before") + F.col("place"))
    # the plan has a few rows per possible length, whatever the size of the corpus
    return (numbered.join(F.broadcast(places), "length").where("number >= first AND number < past")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset",
                    *["ids"] * with_ids))
