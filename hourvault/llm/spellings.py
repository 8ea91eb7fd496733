"""Spelling variants in a vocabulary: words that differ by one character, found with full-text indexes of the words.

A word with one error still has its first or its second half intact.  Each half is matched exactly in an index that
reads the words from that end; the search then goes on through the other half and allows one
inserted, deleted or replaced character.  An index stores the delimited words as an FM-index: what has been
matched so far is an interval of suffix ranks, and the next character narrows it.

The vocabulary is cut into ranges of words with the same beginnings (or endings), one index each; a word is looked up
only in the ranges that its intact half can lie in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourvault.llm.words import in_batches, rows
from hourvault.session import snapshot

#: Words of an index, about, and words looked up at once: both bound a task's memory.
INDEX_WORDS, LOOKED_UP = 1 << 15, 1 << 12
#: Different words that a task counts before it hands the counts on.
COUNTED = 500_000
#: Latin-1 letters, A to Z made small; every other character separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
_NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def latin_words(text: str) -> bytes:
    """The text with letters (A-Z, a-z, U+00C0 to U+00FF) as Latin-1 and a blank in place of any other character.

    A to Z are lower-cased. Every character of the text is one byte of the result.
    """
    return text.encode("latin-1", "replace").translate(_LETTERS)


def count_words(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): the vocabulary of whole texts, without short and rare words. NULL texts have no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[tuple[str, int]]:
            words: Counter[bytes] = Counter()
            for (value,) in rows(batches):
                words.update(latin_words(value).split())
                if len(words) > COUNTED:
                    yield from ((w.decode("latin-1"), n) for w, n in words.items() if len(w) >= least_length)
                    words.clear()
            yield from ((w.decode("latin-1"), n) for w, n in words.items() if len(w) >= least_length)
        return in_batches(counted(), _COUNTS)

    return (docs.where(F.col(text).isNotNull()).select(text).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


class WordIndex:
    """FM-index of distinct words that reads each from its first character on.

    The words are stored backwards between delimiters, because an FM-index grows a match to the left.
    """

    def __init__(self, words: list[str]):
        turned = sorted((w[::-1], i) for i, w in enumerate(words))
        self.numbers = np.array([i for _, i in turned])
        self.count = len(words)
        points = np.frombuffer("".join(["\0", *(w + "\0" for w, _ in turned)]).encode("utf-32-le"), np.uint32)
        self.alphabet, codes = np.unique(points, return_inverse=True)
        n = self.size = len(codes)
        # each delimiter sorts by the word after it, the last one first: no two suffixes are equal
        ranks = codes + self.count
        ranks[codes == 0] = np.roll(np.arange(self.count + 1), -1)
        step = 1
        while True:
            pairs = ranks.astype(np.int64) * (n + self.count + len(self.alphabet)) + np.roll(ranks, -step)
            order = np.argsort(pairs, kind="stable")
            ranks = np.empty(n, np.int64)
            ranks[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[0]]) != 0)
            if ranks[order[-1]] == n - 1:
                break
            step *= 2
        #: The character before each suffix, in order of the suffixes, and where each character stands there.
        self.before = codes[order - 1]
        self.places = np.sort(self.before.astype(np.int64) * (n + 1) + np.arange(n))

    def codes(self, text: str) -> np.ndarray:
        """Numbers of characters; -1 for those that no word has."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at, -1)

    def narrow(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the matches that go on with the given characters."""
        return (np.searchsorted(self.places, code * (self.size + 1) + low),
                np.searchsorted(self.places, code * (self.size + 1) + high))

    def following(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every way a match can go on but to end: the number of the match, and the character."""
        nodes, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        first, last = np.divmod(nodes, self.size + 1)
        node, row = _ranges(first, last - first)
        ways = np.unique(node * len(self.alphabet) + self.before[row])
        node, code = np.divmod(ways[ways % len(self.alphabet) > 0], len(self.alphabet))
        start = np.searchsorted(node, np.arange(len(nodes) + 1))
        match, way = _ranges(start[which], np.diff(start)[which])
        return match, code[way]

    def near(self, words: list[str], intact: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (given word, indexed word) one error apart that share the given word's first ``intact`` characters."""
        codes = self.codes("".join(w + "\0" for w in words))
        at = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
        until = at + np.array(intact)
        word, low, high = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), self.count + 1)
        ready = []
        while len(word):
            done = at == until
            ready.append((word[done], at[done], low[done], high[done]))
            word, at, until, low, high = (x[~done] for x in (word, at, until, low, high))
            low, high = self.narrow(codes[at], low, high)
            word, at, until, low, high = (x[low < high] for x in (word, at + 1, until, low, high))
        # all words go through their other half together; "exact" has no error yet, "wrong" has one
        exact = [np.concatenate(x) for x in zip(*ready, strict=True)]
        wrong, found = [x[:0] for x in exact], []
        while len(exact[0]) or len(wrong[0]):
            word, at, low, high = exact
            code = codes[at]
            match, other = self.following(low, high)
            differs = other != code[match]
            match, other = match[differs], other[differs]
            child_low, child_high = self.narrow(other, low[match], high[match])
            inside = code[match] != 0
            # of equal neighbours, only the last is dropped, and an insertion comes after its equals
            drop = (code != 0) & (code != codes[np.minimum(at + 1, len(codes) - 1)])
            branches = [(word[match], at[match], child_low, child_high),
                        (word[match][inside], at[match][inside] + 1, child_low[inside], child_high[inside]),
                        (word[drop], at[drop] + 1, low[drop], high[drop])]
            word, at, low, high = (np.concatenate(x) for x in zip(wrong, *branches, strict=True))
            low, high = self.narrow(codes[at], low, high)
            alive = low < high
            ended = alive & (codes[at] == 0)
            found.append((word[ended], self.numbers[low[ended] - 1]))
            alive &= ~ended
            wrong = [word[alive], at[alive] + 1, low[alive], high[alive]]
            word, at, low, high = exact
            low, high = self.narrow(code, low, high)
            alive = (low < high) & (code != 0)
            exact = [word[alive], at[alive] + 1, low[alive], high[alive]]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (word[:0], word[:0])


def _ranges(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, each with the number of its range."""
    which = np.repeat(np.arange(len(start)), size)
    return which, np.arange(len(which)) + (start - np.cumsum(size) + size)[which]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every two words of (word, n) that are one inserted, deleted or replaced character apart.

    Each pair is there in both directions, once.  The words must be distinct, not NULL and have two characters at least.
    """
    words = snapshot(words.select("word", "n"))
    parts = words.count() // INDEX_WORDS + 1
    # ranges of words in alphabetical order from either end; one cut per range
    cuts = []
    for read in (F.col("word"), F.reverse("word")):
        ranges = words.select(read.alias("read")).repartitionByRange(parts, "read").groupBy(F.spark_partition_id())
        cuts.append(sorted(r["low"] for r in ranges.agg(F.min("read").alias("low")).collect())[1:])
    dealt = pa.schema([("side", pa.int32()), ("part", pa.int32()), ("read", pa.string()), ("n", pa.int64()),
                       ("intact", pa.int32()), ("own", pa.bool_())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from bisect import bisect_right

        def placed() -> Iterator[tuple]:
            for word, n in rows(batches):
                half = len(word) // 2
                for side, (read, intact) in enumerate(((word, half), (word[::-1], len(word) - half))):
                    own = bisect_right(cuts[side], read)
                    last = bisect_right(cuts[side], read[:intact] + "\U0010ffff")
                    for part in range(bisect_right(cuts[side], read[:intact]), last + 1):
                        yield side, part, read, n, intact, part == own
        return in_batches(placed(), dealt)

    def link(part: pa.Table) -> pa.Table:
        own, side = part.filter(part["own"]), part["side"][0].as_py()
        indexed, counts = own["read"].to_pylist(), own["n"].to_numpy()
        asked, intact = part["read"].to_pylist(), part["intact"].to_pylist()
        if not indexed:
            return _NEAR.empty_table()
        index, tables = WordIndex(indexed), []
        for start in range(0, len(asked), LOOKED_UP):
            some = asked[start:start + LOOKED_UP]
            given, found = index.near(some, intact[start:start + LOOKED_UP])
            pairs = [(some[g], indexed[f], n) for g, f, n in
                     zip(given.tolist(), found.tolist(), counts[found].tolist(), strict=True)]
            if side:  # pairs that share their first halves come from the other side
                pairs = [(g[::-1], w[::-1], n) for g, w, n in pairs]
                pairs = [(g, w, n) for g, w, n in pairs if not w.startswith(g[:len(g) // 2])]
            tables += map(pa.Table.from_batches, ([batch] for batch in in_batches(pairs, _NEAR, LOOKED_UP << 4)))
        return pa.concat_tables(tables) if tables else _NEAR.empty_table()

    return (words.mapInArrow(deal, "side int, part int, read string, n long, intact int, own boolean")
            .groupBy("side", "part").applyInArrow(link, "word string, near string, near_n long"))


def spelling_forms(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Group a vocabulary (word, n) by spelling: word, n, n_near, form, form_n, root.

    A word's form is its most frequent near word, if that is at least ``ratio`` times as frequent; of equally frequent
    ones, the first in code-point order.  Its root is the last of the forms that follow one another, or the word itself.
    NULL words are left out; of rows with the same word the counts are added up.
    """
    words = snapshot(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = F.col("best.less") <= -ratio * F.col("n")
    forms = snapshot(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("best.form")).alias("form"), F.when(formed, -F.col("best.less")).alias("form_n")))
    # every round doubles the distance, and a form is ratio times as frequent as the word: a few rounds reach the last
    links, moved = snapshot(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))), 1
    while moved:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = snapshot(links.select("word", "root").join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = links.where("moved").count()
    return forms.join(links.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
