"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it if it lies within a cap around
it, and similar vectors pass many of the same filters.  The directions are all
sums of one codeword from each of a few short random codes, so a vector finds
the filters it passes from the sums of a few products, without trying each of
the hundreds of thousands of directions.  Vectors that pass the same filter meet and are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourvault.llm.words import rows
from hourvault.operators.graph import connected_components
from hourvault.session import snapshot

#: Codes, words in each, and the cap's height in standard deviations of a random vector's product with a direction:
#: 64 ** 3 filters, of which a vector passes about 80 and at least 48. Vectors of fewer than 64 numbers have shorter codes.
CODES, CODEWORDS, HEIGHT, LEAST = 3, 64, 3.6, 48
#: Vectors of a filter that meet in one task; a filter with more is cut into tiles, and each pair of tiles meets.
TILE = 512
_VECTOR_SCALE, _CODE_SCALE = 1 << 14, 1 << 12


@lru_cache(maxsize=4)
def _codes(width: int) -> tuple[np.ndarray, int]:
    """(code, dimension, word) products as whole numbers, so sums are exact in any order, and the cap's height."""
    rng = np.random.default_rng(20_011)
    turned = np.linalg.qr(rng.normal(size=(width, width)))[0]
    parts = np.array_split(np.arange(width), min(CODES, width))
    words = []
    for part in parts:
        word = rng.normal(size=(len(part), min(CODEWORDS, max(4, width))))
        words.append(turned[:, part] @ (word / np.linalg.norm(word, axis=0)) / np.sqrt(len(parts)))
    words += [np.zeros((width, 1))] * (CODES - len(parts))
    height = min(HEIGHT / np.sqrt(width), 0.5)
    return [np.rint(w * _CODE_SCALE) for w in words], int(height * _VECTOR_SCALE * _CODE_SCALE)


def passed_filters(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (row, filter) with the row's unit vector inside the filter's cap, by row.

    Vectors in a thinly covered direction pass few filters; each of them widens the caps until it passes ``LEAST``.
    """
    codes, height = _codes(unit.shape[1])
    found_rows, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in range(0, len(unit), 512):
        open_ = np.arange(start, min(start + 512, len(unit)))
        products = [np.rint(unit[open_] * _VECTOR_SCALE) @ c for c in codes]
        reach = height
        while len(open_):
            first, second, third = products
            pairs = (first[:, :, None] + second[:, None, :]).reshape(len(open_), -1)
            row, pair = np.nonzero(pairs + third.max(axis=1, keepdims=True) >= reach)
            at, last = np.nonzero(pairs[row, pair][:, None] + third[row] >= reach)
            passed = np.bincount(row[at], minlength=len(open_)) >= min(LEAST, pairs.shape[1] * third.shape[1])
            done = passed[row[at]]
            found_rows.append(open_[row[at][done]])
            found.append((pair[at] * CODEWORDS + last)[done])
            open_, products, reach = open_[~passed], [p[~passed] for p in products], reach - height // 20
    return np.concatenate(found_rows), np.concatenate(found)


def _unit(vectors: list[bytes]) -> np.ndarray:
    v = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


_VALID = pa.schema([("vec_id", pa.int64()), ("label", pa.string()), ("vector", pa.binary())])
_DEALT = pa.schema([("vec_id", pa.int64()), ("label", pa.string()), ("weight", pa.int64()), ("vector", pa.binary()),
                    ("filter", pa.int32())])
_FOUND = pa.schema([("vec_id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors that can be compared, as bytes of doubles."""
    for batch in batches:
        kept = []
        for i, label, values in rows([batch]):
            if values and None not in values:
                v = np.array(values, np.float64)
                if np.isfinite(v).all() and v.any():
                    kept.append((i, label, (v + 0.0).tobytes()))  # -0.0 becomes 0.0
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept, strict=True), _VALID,
                                                                                  strict=True)], schema=_VALID)


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every filter that a vector passes."""
    for batch in batches:
        vectors = np.array(batch.column("vector").to_pylist(), object)
        widths = np.array([len(v) for v in vectors])
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            for start in range(0, len(own), 256):  # some 10 MB of rows at a time
                part = own[start:start + 256]
                row, passed = passed_filters(_unit(vectors[part].tolist()))
                taken = batch.take(pa.array(part[row]))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(passed, pa.int32())], schema=_DEALT)


def _first_met(ids: np.ndarray, unit: np.ndarray, bucket: int) -> np.ndarray:
    """Whether each pair has no filter before ``bucket`` in common, so every link counts once over all filters."""
    row, passed = passed_filters(unit)
    row, passed = row[passed < bucket], passed[passed < bucket]
    names, column, times = np.unique(passed, return_inverse=True, return_counts=True)
    shared = (times > 1)[column]
    inside = np.zeros((len(ids), len(names)), np.float32)
    inside[row[shared], column[shared]] = 1
    inside = inside[:, times > 1]
    return inside @ inside.T == 0


def _meet(run: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Per linked vector of one filter (or two of its tiles): id, links counted here, smallest id it reaches here."""
    if run.num_rows < 2:
        return None
    ids, weight, tile = (run.column(c).to_numpy() for c in ("vec_id", "weight", "tile"))
    vectors = run.column("vector").to_pylist()
    if len({len(v) for v in vectors}) > 1:  # vectors of different lengths are never linked
        parts = [_meet(run.filter(pc.equal(pc.binary_length(run.column("vector")), n)), threshold)
                 for n in {len(v) for v in vectors}]
        parts = [p for p in parts if p]
        return tuple(np.concatenate(c) for c in zip(*parts, strict=True)) if parts else None
    unit = _unit(vectors)
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    if tile.min() != tile.max():
        linked &= tile[:, None] != tile
    near = np.flatnonzero(linked.any(axis=1))
    if not len(near):
        return None
    linked, ids, weight = linked[np.ix_(near, near)], ids[near], weight[near]
    links = (linked & _first_met(ids, unit[near], run.column("filter")[0].as_py())) @ weight
    root, before = ids, None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
    return ids, links, root


def _compare(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each filter; rows come sorted, and a filter's rows may span batches."""
    keys = ["label", "filter", "low", "high"]
    held: pa.Table | None = None

    def runs(table: pa.Table, last: bool) -> tuple[pa.Table, list[tuple]]:
        n = table.num_rows
        change = np.zeros(n, bool)
        for key in keys:
            column = table.column(key).combine_chunks()
            values = column.dictionary_encode().indices.to_numpy() if key == "label" else column.to_numpy()
            change[1:] |= values[1:] != values[:-1]
        starts = np.concatenate([[0], np.flatnonzero(change), [n]])
        ends = starts[1:] if last else starts[1:-1]
        found = [f for a, b in zip(starts, ends, strict=False) if b - a > 1 and (f := _meet(table.slice(a, b - a),
                                                                                           threshold))]
        return table.slice(starts[-2]), found

    def out(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in
                                              zip(*found, strict=True)], schema=_FOUND)

    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            held, found = runs(pa.concat_tables([held, table]) if held is not None else table, last=False)
            yield from out(found)
    if held is not None:
        yield from out(runs(held, last=True)[1])


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id", embedding: str = "embedding",
                    label: str = "label") -> DataFrame:
    """Link vectors of the same label with a cosine of ``threshold`` or more.

    One row per input row: vec_id, n_links (other vectors linked directly), component_id (the smallest id reachable
    over links) and kept (vec_id = component_id).  Equal vectors are compared as one and count for each copy.
    Vectors that are NULL, empty, zero or hold NULL or non-finite numbers, and rows with a NULL
    label or id, are linked with nothing; a NULL id has a NULL component_id and is kept.  Ids should be unique.
    """
    rows_in = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"),
                             F.col(embedding).cast("array<double>").alias("embedding"))
    usable = snapshot(rows_in.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
                      .mapInArrow(_usable, "vec_id long, label string, vector binary"))
    classes = snapshot(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first"),
                                                             F.count("*").alias("weight")))
    dealt = classes.select(F.col("first").alias("vec_id"), "label", "weight", "vector").mapInArrow(
        _deal, "vec_id long, label string, weight long, vector binary, filter int")
    crowded = (dealt.groupBy("label", "filter").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
               .where("tiles > 1"))
    tiled = (dealt.join(crowded, ["label", "filter"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
             .drop("tiles", "other"))
    meeting = ["label", "filter", "low", "high"]
    found = snapshot(tiled.repartition(*meeting).sortWithinPartitions(*meeting).mapInArrow(
        lambda batches: _compare(batches, threshold), "vec_id long, links long, root long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "vec_id", "root")
    known = (classes.join(links.withColumnRenamed("vec_id", "first"), "first", "left")
             .join(groups.withColumnRenamed("node", "first"), "first", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    placed = usable.join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows_in.select("vec_id").join(placed.select("vec_id"), "vec_id", "left_anti")
    return (placed.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").alias("component_id")))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
