"""Quality scores of whole texts by a factorisation machine.

A text's features are its hashed words, statistics of its structure and given metadata columns.  Each
feature has a weight and a short vector; every pair of features present adds the product of their vectors, so the model
knows, say, that a word counts for less in a text of capitals.  The pairs are never
listed: half of (square of the sum - sum of the squares) is the same number, in time linear in the features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourvault.llm.words import hash_words, in_batches, rows, utf8

#: Buckets that words are hashed into, and bins of each statistic and metadata column.
BUCKETS, BINS = 1 << 16, 64
#: Labelled documents of each label that the model is fitted to, at most: those with the lowest hashes of their ids.
SAMPLE_PER_LABEL = 5000
_CAPITALS, _SMALL = (bytes(range(ord(a), ord(a) + 26)) for a in "Aa")
_DIGITS, _BLANKS, _HIGH = b"0123456789", b" \t\n\v\f\r", bytes(range(128, 256))
_SIGNS = bytes(set(range(128)) - {*_CAPITALS, *_SMALL, *_DIGITS, *_BLANKS})
#: Signs become "!" and white space a blank.
_ENDS = bytes.maketrans(_SIGNS + _BLANKS, b"!" * len(_SIGNS) + b" " * len(_BLANKS))
STATISTICS = ("words", "bytes a word", "distinct words", "words that repeat the last one", "capitals", "digits",
              "signs", "beyond ASCII", "words that end in a sign", "distinct lines")
_FEATURES = pa.schema([("id", pa.int64()), ("ids", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))])


@dataclass
class Machine:
    """Bias, one weight and one vector per feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        self.squares = (self.vectors ** 2).sum(axis=1)

    def score(self, ids: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1 for one text's features."""
        pairs = ((values @ self.vectors[ids]) ** 2).sum() - values ** 2 @ self.squares[ids]
        return float(_sigmoid(self.bias + values @ self.weights[ids] + pairs / 2))


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


def structure(text: bytes, hashes: np.ndarray, distinct: int) -> list[int]:
    """The bin of each of ``STATISTICS``: binary logarithm, whole number, or share in steps of a sixty-third."""
    size, n = max(len(text), 1), max(len(hashes), 1)
    blanks, capitals, digits, signs, high = (len(text) - len(text.translate(None, chars))
                                             for chars in (_BLANKS, _CAPITALS, _DIGITS, _SIGNS, _HIGH))
    lines = text.split(b"\n")
    shares = [distinct / n, (hashes[1:] == hashes[:-1]).sum() / n, capitals / size, digits / size, signs / size,
              high / size, (text.translate(_ENDS) + b" ").count(b"! ") / n, len(set(lines)) / len(lines)]
    return [len(hashes).bit_length(), min((len(text) - blanks) // n, BINS - 1),
            *(min(round(share * (BINS - 1)), BINS - 1) for share in shares)]


def text_features(text: bytes, metadata: Sequence[int | None] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one whole text; an empty one has no words but a structure.

    Words count by the logarithm of their frequency and together have length 1. Metadata are
    binned by binary logarithm; NULL and negative values share the last bin.
    """
    hashes = hash_words(text.lower().split())
    ids, counts = np.unique(hashes % np.uint64(BUCKETS), return_counts=True)
    values = np.log1p(counts)
    bins = structure(text, hashes, len(ids)) + [
        BINS - 1 if m is None or m < 0 else min(int(m).bit_length(), BINS - 2) for m in metadata]
    marks = BUCKETS + BINS * np.arange(len(bins)) + bins
    return (np.concatenate([ids.astype(np.int64), marks]).astype(np.int32),
            np.concatenate([values / max(np.sqrt(values @ values), 1e-9), np.full(len(bins), 0.5)]).astype(np.float32))


def gradient(machine: Machine, starts: np.ndarray, ids: np.ndarray, values: np.ndarray, labels: np.ndarray,
             importance: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gradient of the mean weighted log loss over some texts, whose features lie one after another.

    Returns the bias's gradient, the features that occur, and their gradients of weight and vector.
    """
    text = np.repeat(np.arange(len(labels)), np.diff(np.append(starts, len(ids))))
    own = values[:, None] * machine.vectors[ids]
    sums = np.add.reduceat(own, starts)
    pairs = (sums ** 2).sum(axis=1) - np.add.reduceat((own ** 2).sum(axis=1), starts)
    scores = machine.bias + np.add.reduceat(values * machine.weights[ids], starts) + pairs / 2
    wrong = importance * (_sigmoid(scores) - labels) / len(labels)
    pull = wrong[text] * values
    order = np.argsort(ids, kind="stable")
    seen, first = np.unique(ids[order], return_index=True)
    return (float(wrong.sum()), seen, np.add.reduceat(pull[order], first),
            np.add.reduceat((pull[:, None] * (sums[text] - own))[order], first))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, importance: np.ndarray, features: int,
        factors: int = 8, epochs: int = 12, batch: int = 128, rate: float = 0.1, decay: float = 1e-5,
        seed: int = 3) -> Machine:
    """Fit a machine to (ids, values) of texts by stochastic gradient descent with a step size per feature."""
    rng = np.random.default_rng(seed)
    machine = Machine(0.0, np.zeros(features, np.float32), rng.normal(0, 0.05, (features, factors)).astype(np.float32))
    bias_sum, weight_sums, vector_sums = 1e-6, np.full(features, 1e-6), np.full((features, factors), 1e-6)
    for _ in range(epochs * max(1, 2000 // len(texts))):
        turn = rng.permutation(len(texts))
        for at in range(0, len(turn), batch):
            chosen = turn[at:at + batch]
            ids, values = (np.concatenate([texts[i][part] for i in chosen]) for part in (0, 1))
            starts = np.cumsum([0, *(len(texts[i][0]) for i in chosen[:-1])])
            d_bias, seen, d_weights, d_vectors = gradient(machine, starts, ids, values, labels[chosen],
                                                          importance[chosen])
            d_weights, d_vectors = d_weights + decay * machine.weights[seen], d_vectors + decay * machine.vectors[seen]
            bias_sum += d_bias ** 2
            weight_sums[seen] += d_weights ** 2
            vector_sums[seen] += d_vectors ** 2
            machine.bias -= rate * d_bias / np.sqrt(bias_sum)
            machine.weights[seen] -= rate * d_weights / np.sqrt(weight_sums[seen])
            machine.vectors[seen] -= rate * d_vectors / np.sqrt(vector_sums[seen])
    return Machine(machine.bias, machine.weights, machine.vectors)


def _inputs(docs: DataFrame, key: str, text: str, metadata: Sequence[str]) -> DataFrame:
    numbers = (F.col(m).cast("long").alias(f"m{i}") for i, m in enumerate(metadata))
    return docs.select(F.col(key).cast("long").alias("id"), *numbers, utf8(text).alias("text"))


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, key: str = "doc_id",
                  text: str = "text", label: str = "quality", metadata: Sequence[str] = (),
                  per_label: int = SAMPLE_PER_LABEL) -> Machine | None:
    """Fit to at most ``per_label`` documents labelled 0 and as many labelled 1.

    ``usable`` is a condition on the rows of ``labels``.  Each label's documents count as much as all its labelled rows,
    so scores are probabilities in the whole table.  Rows with a NULL id or another label are not used; an id with both
    labels counts as 0. None if no labelled document is there.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    known = known.where(usable) if usable is not None else known
    counts = {r[0]: r[1] for r in known.groupBy(F.col(label).cast("int")).count().collect()}
    # at most per_label rows of each label, so small enough for every task
    drawn = [known.where(F.col(label) == value).orderBy(F.xxhash64(key), key).limit(per_label)
             .select(F.col(key).cast("long").alias("id"), F.lit(value).alias("label")) for value in (0, 1)]
    drawn = drawn[0].unionByName(drawn[1]).groupBy("id").agg(F.min("label").alias("label"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((i, *text_features(t, m)) for i, *m, t in rows(batches)), _FEATURES)

    found = (_inputs(docs, key, text, metadata).join(F.broadcast(drawn.select("id")), "id", "left_semi")
             .mapInArrow(features, "id long, ids array<int>, values array<float>")
             .join(F.broadcast(drawn), "id").orderBy(F.xxhash64("id"), "id").toArrow())
    if not found.num_rows:
        return None
    y = found["label"].to_numpy()
    share = np.array([counts.get(v, 0) / max((y == v).sum(), 1) for v in (0, 1)])
    importance = share[y] / share[y].mean()
    texts = [(i.values.to_numpy(), v.values.to_numpy()) for i, v in
             zip(found["ids"].combine_chunks(), found["values"].combine_chunks(), strict=True)]
    return fit(texts, y, importance, BUCKETS + BINS * (len(STATISTICS) + len(metadata)))


def with_quality(docs: DataFrame, machine: Machine | None, key: str = "doc_id", text: str = "text",
                 metadata: Sequence[str] = ()) -> DataFrame:
    """(id, score) per row: the probability that a whole text is of quality 1; NULL reads as empty.

    Without a machine every score is 0.5.  ``metadata`` must be the columns that the machine was fitted with.
    """
    schema = pa.schema([("id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((i, machine.score(*text_features(t, m)) if machine else 0.5)
                           for i, *m, t in rows(batches)), schema)

    return _inputs(docs, key, text, metadata).mapInArrow(score, "id long, score double")
