"""The most similar sets against a comparison of all pairs, with made-up members."""

import random

import pytest

from hourvault.operators.overlap import most_similar_sets


def _all_pairs(sets, k):
    rows = []
    for a, of_a in sets.items():
        scored = [(-len(of_a & of_b) / len(of_a | of_b), -len(of_a & of_b), b) for b, of_b in sets.items() if a != b and of_a & of_b]
        rows += [(a, i, b, -shared, -s) for i, (s, shared, b) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("common", [0, 4, 500])
def test_common_members_change_the_work_but_not_the_result(spark, common):
    rng = random.Random(5)
    # member 0 is in most sets, 1 to 3 in many, the others in few; sets 40 to 59 hold member 0 alone
    sets = {o: {0} if o >= 40 else {m for m in range(4) if rng.random() < 0.6} | {rng.randrange(4, 60) for _ in range(o % 5)}
            for o in range(60)}
    sets[60] = {99}  # shares nothing
    rows = [(o, m) for o, members in sets.items() for m in members]
    df = spark.createDataFrame(rows + rows[:50] + [(None, 1), (7, None)], "repo_id long, actor_id long")
    found = sorted(tuple(r) for r in most_similar_sets(df, k=3, common=common).collect())
    assert found == _all_pairs({o: m for o, m in sets.items() if m}, 3)


def test_no_members(spark):
    assert most_similar_sets(spark.createDataFrame([], "repo_id long, actor_id long")).count() == 0
