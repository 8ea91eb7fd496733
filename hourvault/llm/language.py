"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word in both directions and labels every
byte position with a probability per language; a document's probabilities are
the mean over all its positions.  The state starts anew with each word, so a
word gives the same result wherever it stands and is computed once per task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourvault.llm.words import kept_in_worker, utf8

UNKNOWN = "und"
#: Bytes read in one go; longer words are read in pieces of this length.
SPAN = 24
#: Bounds of the training sample: labelled texts, and the words taken from each, evenly over the whole text.
SAMPLE_TEXTS, SAMPLE_WORDS = 3000, 60
#: The labels share the texts evenly, within these bounds for each. Up to 1000, Spark cuts a label's rows before it
#: shuffles them.
LEAST_TEXTS, MOST_TEXTS = 50, 1000
#: Words whose results a task keeps, and bytes of text it splits at once: both bound its memory.
CACHED_WORDS, TEXT_AT_ONCE = 300_000, 1_000_000
_PAD = 256


@dataclass
class ByteGru:
    """Weights of the network. Per direction: input rows (bytes and padding), recurrent weights, recurrent biases."""

    languages: list[str]
    forward: list[np.ndarray]
    backward: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(codes: np.ndarray, weights: list[np.ndarray], keep: bool = False):
    """States after each position (positions, words, units); with ``keep`` also what the gradient needs.

    ``weights``: input table (257, 3 h), recurrent update and reset gates (h, 2 h), recurrent candidate (h, h).
    Padding leaves the state as it is.
    """
    table, gates, candidate = weights
    h = np.zeros((codes.shape[1], candidate.shape[0]), np.float32)
    states, steps, n = [], [], candidate.shape[0]
    for code in codes:
        x = table[code]
        zr = _sigmoid(x[:, :2 * n] + h @ gates)
        z, r = zr[:, :n], zr[:, n:]
        c = np.tanh(x[:, 2 * n:] + (r * h) @ candidate)
        z = z * (code != _PAD)[:, None]
        new = h + z * (c - h)
        if keep:
            steps.append((code, h, z, r, c))
        states.append(new)
        h = new
    return np.stack(states), steps


def _learn(steps: list, weights: list[np.ndarray], d_states: np.ndarray) -> list[np.ndarray]:
    """Gradients of one direction by backpropagation through time."""
    table, gates, candidate = weights
    n = candidate.shape[0]
    d_table, d_gates, d_candidate = (np.zeros_like(w) for w in weights)
    carried = np.zeros_like(d_states[0])
    for (code, h, z, r, c), d_state in zip(reversed(steps), d_states[::-1], strict=True):
        d = d_state + carried
        d_c = d * z * (1 - c * c)
        d_rh = d_c @ candidate.T
        d_z = d * (c - h) * z * (1 - z)
        d_r = d_rh * h * r * (1 - r)
        d_zr = np.concatenate([d_z, d_r], axis=1)
        np.add.at(d_table, code, np.concatenate([d_zr, d_c], axis=1))
        d_gates += h.T @ d_zr
        d_candidate += (r * h).T @ d_c
        carried = d * (1 - z) + d_rh * r + d_zr @ gates.T
    return [d_table, d_gates, d_candidate]


def _codes(words: list[bytes]) -> np.ndarray:
    """Bytes of the words, one column each, padded at the end."""
    width = max(map(len, words))
    flat = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width).astype(np.int64)
    return np.where(np.arange(width) < np.array([len(w) for w in words])[:, None], flat, _PAD).T


def _turned(codes: np.ndarray) -> np.ndarray:
    """Positions in reverse, padding first; it leaves the state at zero."""
    return codes[::-1]


def _probabilities(net: ByteGru, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    scores = np.concatenate([ahead, back[::-1]], axis=2) @ net.output + net.bias
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True)


def label_positions(net: ByteGru, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(position, word, language) probabilities for words of at most ``SPAN`` bytes, and which positions are real."""
    codes = _codes(words)
    return (_probabilities(net, _read(codes, net.forward)[0], _read(_turned(codes), net.backward)[0]), codes != _PAD)


def train(texts: list[tuple[bytes, str]], units: int = 16, steps: int = 500, batch: int = 512, rate: float = 0.01,
          seed: int = 11) -> ByteGru | None:
    """Fit the network to labelled texts with Adam; every position of a word learns its text's label."""
    rng = np.random.default_rng(seed)
    languages = sorted({label for _, label in texts})
    examples: dict[str, list[bytes]] = {label: [] for label in languages}
    for text, label in texts:
        words = text.split()
        for at in rng.integers(0, len(words), SAMPLE_WORDS) if words else ():
            examples[label].append(words[at].lower()[:SPAN])
    languages = [label for label in languages if examples[label]]
    if not languages:
        return None

    def weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    net = ByteGru(languages, *([weights(257, 3 * units), weights(units, 2 * units), weights(units, units)]
                               for _ in range(2)), weights(2 * units, len(languages)),
                  np.zeros(len(languages), np.float32))
    means, squares = None, None
    for step in range(1, steps + 1):
        label = rng.integers(0, len(languages), batch)  # languages count alike, however much text each has
        codes = _codes([examples[languages[k]][rng.integers(len(examples[languages[k]]))] for k in label])
        ahead, kept_ahead = _read(codes, net.forward, keep=True)
        back, kept_back = _read(_turned(codes), net.backward, keep=True)
        wrong = _probabilities(net, ahead, back)
        wrong[:, np.arange(batch), label] -= 1
        real = codes != _PAD
        wrong *= real[:, :, None] / real.sum()
        both = np.concatenate([ahead, back[::-1]], axis=2)
        d_both = wrong @ net.output.T
        parameters = [*net.forward, *net.backward, net.output, net.bias]
        gradients = [*_learn(kept_ahead, net.forward, d_both[:, :, :units]),
                     *_learn(kept_back, net.backward, d_both[::-1, :, units:]),
                     np.einsum("pwi,pwo->io", both, wrong), wrong.sum(axis=(0, 1))]
        means = means or [np.zeros_like(p) for p in parameters]
        squares = squares or [np.zeros_like(p) for p in parameters]
        for p, g, m, s in zip(parameters, gradients, means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (1 - 0.9 * step / steps) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


class WordLabels:
    """Summed position probabilities of each distinct word, computed when first met."""

    def __init__(self, net: ByteGru):
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.at: dict[bytes, int] = {}
        self.sums = np.empty((0, len(self.net.languages)))
        self.bytes = np.empty(0)

    def add(self, words: list[bytes]) -> None:
        """Read new words in groups of similar length."""
        words.sort(key=len)
        sums = np.zeros((len(words), len(self.net.languages)))
        short = [w for w in words if len(w) <= SPAN]
        for start in range(0, len(short), 2048):
            group = short[start:start + 2048]
            found, real = label_positions(self.net, group)
            sums[start:start + len(group)] = (found * real[:, :, None]).sum(axis=0)
        for i in range(len(short), len(words)):
            # a long word: its pieces, a bounded number at a time
            for start in range(0, len(words[i]), 1024 * SPAN):
                run = words[i][start:start + 1024 * SPAN]
                found, real = label_positions(self.net, [run[k:k + SPAN] for k in range(0, len(run), SPAN)])
                sums[i] += (found * real[:, :, None]).sum(axis=(0, 1))
        self.at.update(zip(words, range(len(self.at), len(self.at) + len(words)), strict=True))
        self.sums = np.concatenate([self.sums, sums])
        self.bytes = np.concatenate([self.bytes, [len(w) for w in words]])

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all positions of each text; zeros for a text without words."""
        if len(self.at) > CACHED_WORDS:
            self.forget()
        split = [t.lower().split() for t in texts]
        if new := {w for words in split for w in words if w not in self.at}:
            self.add(list(new))
        pooled = np.zeros((len(texts), len(self.net.languages)))
        for i, words in enumerate(split):
            if words:
                at = np.fromiter(map(self.at.__getitem__, words), np.int64, len(words))
                pooled[i] = self.sums[at].sum(axis=0) / self.bytes[at].sum()
        return pooled


def held_out(key: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of them, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def spread_words(text: str) -> Column:
    """``SAMPLE_WORDS`` words at equal distances in a text, their beginnings joined by blanks; short texts repeat some."""
    words = F.split(F.trim(F.regexp_replace(text, r"[ \t-\r]+", " ")), " ")
    places = F.sequence(F.lit(0), F.lit(SAMPLE_WORDS - 1))
    return F.array_join(F.transform(places, lambda i: F.substring(
        F.get(words, F.floor(i * F.size(words) / SAMPLE_WORDS).cast("int")), 1, SPAN)), " ")


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang") -> ByteGru | None:
    """Train on a bounded sample of the labelled documents that are not held out.

    The sample has the documents with the lowest hashes of their ids within each label, so rare languages are learned
    too; None if there are no labelled words.
    """
    labels = docs.where(F.col(label).isNotNull()).select(label).distinct().count()
    each = min(max(SAMPLE_TEXTS // max(labels, 1), LEAST_TEXTS), MOST_TEXTS)
    known = (docs.where(~held_out(key) & F.col(label).isNotNull() & (F.length(text) > 0))
             .select(F.col(label).cast("string").alias("label"), F.xxhash64(key).alias("draw"),
                     F.col(key).cast("string").alias("key"), F.col(text).alias("text")))

    def lowest(rows: DataFrame, then: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("label").orderBy("draw", then))
        return rows.withColumn("place", place).where(F.col("place") <= each)

    last = lowest(known.select("label", "draw", "key"), "key").groupBy("label").agg(F.max("draw").alias("last"))
    drawn = (known.join(F.broadcast(last), "label").where("draw <= last")
             .select("label", "draw", F.sha2(utf8("text"), 256).alias("digest"),
                     spread_words("text").cast("binary").alias("text")))
    sample = lowest(drawn, "digest").orderBy("draw", "digest", "label").collect()
    return train([(bytes(r["text"]), r["label"]) for r in sample]) if sample else None


def has_letter(text: str) -> Column:
    """Whether a text can be in a language at all; false for NULL."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, net: ByteGru | None, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct (lang_pred, score): the most probable language of the whole text and its probability.

    ``und`` with score 0 where the text is NULL or has no letter, and everywhere without a trained network.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if net is None:
        return docs.withColumn(into, nothing)
    number = zlib.crc32(b"".join(w.tobytes() for w in [*net.forward, *net.backward, net.output, net.bias]))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = kept_in_worker(("languages", number), lambda: WordLabels(net))
        names = np.array(net.languages, object)
        for texts in batches:
            values, pooled, start = texts.tolist(), [], 0
            while start < len(values):  # about a megabyte of text at a time
                end, size = start, 0
                while end < len(values) and size < TEXT_AT_ONCE:
                    size += len(values[end])
                    end += 1
                pooled.append(reader.pool(values[start:end]))
                start = end
            found = np.concatenate(pooled) if pooled else np.zeros((0, len(names)))
            yield pd.DataFrame({"lang_pred": names[found.argmax(axis=1)], "score": np.clip(found.max(axis=1), 0, 1)})

    return (docs.withColumn(into, predict(utf8(text)))
            .withColumn(into, F.when(has_letter(text), F.col(into)).otherwise(nothing)))
