"""Hashed words and windows, and the memory that record batches take as Python values."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from hourvault.llm import words


@pytest.mark.parametrize("count", [0, 4, 5, 6, 23])
def test_blocks_have_the_hashes_of_their_windows(count):
    h = words.hash_words([b"w%d" % i for i in range(count)])
    assert np.array_equal(words.hash_blocks(h, 5), words.hash_windows(h, 5)[::5])


def test_only_some_rows_of_a_batch_are_python_values_at_once():
    batch = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array([b"x" * 10_000] * 3000)], ["id", "text"])
    tracemalloc.start()
    try:
        assert [i for i, text in words.rows([batch]) if len(text) == 10_000] == list(range(3000))
        assert tracemalloc.get_traced_memory()[1] < 10_000_000
    finally:
        tracemalloc.stop()
