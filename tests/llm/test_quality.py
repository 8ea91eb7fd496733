"""The factorisation machine against explicit pairs and numeric gradients, and on texts held out from training."""

import numpy as np
import pytest

from hourvault.llm import quality


@pytest.fixture
def machine():
    rng = np.random.default_rng(2)
    return quality.Machine(0.3, rng.normal(size=40), rng.normal(size=(40, 3)))


def test_score_equals_the_sum_over_all_pairs(machine):
    ids, values = np.array([1, 5, 7, 39]), np.array([0.5, 1.0, -0.2, 0.7])
    total = machine.bias + values @ machine.weights[ids] + sum(
        values[i] * values[j] * machine.vectors[ids[i]] @ machine.vectors[ids[j]] for i in range(4) for j in range(i))
    assert machine.score(ids, values) == pytest.approx(1 / (1 + np.exp(-total)))


def test_gradient_equals_differences(machine):
    ids, values = np.array([1, 5, 7, 5, 39]), np.array([0.5, 1.0, -0.2, 0.7, 0.1])
    starts, labels, importance = np.array([0, 3]), np.array([1, 0]), np.array([0.5, 2.0])

    def loss():
        p = np.array([machine.score(ids[:3], values[:3]), machine.score(ids[3:], values[3:])])
        return -(importance * np.log(np.where(labels == 1, p, 1 - p))).mean()

    bias, seen, weights, vectors = quality.gradient(machine, starts, ids, values, labels, importance)
    assert seen.tolist() == [1, 5, 7, 39]
    for part, found in ((machine.weights, weights), (machine.vectors, vectors)):
        for at in np.ndindex(found.shape):
            where, step = (seen[at[0]], *at[1:]), 1e-5
            before = part[where]
            part[where] = before + step
            machine.__post_init__()
            up = loss()
            part[where] = before - step
            machine.__post_init__()
            down = loss()
            part[where] = before
            machine.__post_init__()
            assert found[at] == pytest.approx((up - down) / 2 / step, abs=1e-6)


def test_learns_junk_from_labels_and_scores_every_row(spark):
    # made-up texts: odd ids are junk
    texts = [(i, ("river stone cloud tree " * (3 + i % 5) if i % 2 == 0 else "BUY!! NOW!! $$$ " * (3 + i % 7)) + str(i), i)
             for i in range(200)]
    odd = [(None, "river stone", None), (500, None, 0), (501, "", -1), (502, "cloud " * 50_000, 7), (3, "repeated id", 1)]
    docs = spark.createDataFrame([(i, t, n, "x", 0) for i, t, n in texts + odd],
                                 "doc_id long, text string, n_chars long, id string, score int")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)] + [(None, 1), (130, None), (4, 0), (999, 1)],
                                   "doc_id long, quality int")
    model = quality.learn_quality(docs, labels, metadata=["n_chars"], per_label=50)
    got = quality.with_quality(docs, model, metadata=["n_chars"]).collect()
    assert len(got) == 205 and all(0 <= r["score"] <= 1 for r in got)
    held_out = [r for r in got if r["id"] is not None and 120 <= r["id"] < 200]
    assert all((r["score"] > 0.5) == (r["id"] % 2 == 0) for r in held_out)
    assert quality.learn_quality(docs, labels.limit(0)) is None
    assert {r["score"] for r in quality.with_quality(docs, None).collect()} == {0.5}
