"""Graph jobs against brute-force answers on small hand-built graphs."""

import numpy as np

from hourvault.operators import graph


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, n in pairs:
        a, b = find(("i", i)), find(("n", n))
        if a != b:
            parent[a] = b
    groups = {}
    for i, n in pairs:
        groups.setdefault(find(("i", i)), set()).add(("i", i))
        groups.setdefault(find(("i", i)), set()).add(("n", n))
    out = {}
    for members in groups.values():
        ids = sorted(v for k, v in members if k == "i")
        names = [v for k, v in members if k == "n"]
        for i in ids:
            out[i] = (ids[0], len(ids), len(names))
    return out


def test_components_follow_rename_and_reuse_chains(spark):
    # a/x -> a/y -> a/x (rename back), b takes a/y later, c shares nothing, names differ only in case
    pairs = [(1, "a/x"), (1, "a/y"), (1, "a/x"), (2, "a/y"), (2, "b/z"), (3, "c/c"), (4, "C/C"),
             (5, "b/z"), (6, "q/q"), (7, "q/q"), (7, "r/r"), (8, "r/r")]
    df = spark.createDataFrame(pairs, "repo_id long, repo_name string")
    got = {r["repo_id"]: (r["component_id"], r["component_ids"], r["component_names"])
           for r in graph.id_name_components(df).collect()}
    assert got == _union_find(pairs)


def _numpy_pagerank(pairs, d=0.85, tol=1e-12):
    pairs = sorted(set(pairs))
    left = sorted({a for a, _ in pairs})
    right = sorted({b for _, b in pairs})
    idx = {("l", a): i for i, a in enumerate(left)}
    idx.update({("r", b): len(left) + j for j, b in enumerate(right)})
    n = len(idx)
    m = np.zeros((n, n))
    for a, b in pairs:
        m[idx[("r", b)], idx[("l", a)]] = 1
        m[idx[("l", a)], idx[("r", b)]] = 1
    m = m / m.sum(axis=0, keepdims=True)
    r = np.full(n, 1.0 / n)
    while True:
        nxt = (1 - d) / n + d * m @ r
        if np.abs(nxt - r).sum() < tol:
            r = nxt
            break
        r = nxt
    return {("repo_id", b): r[idx[("r", b)]] for b in right} | {("actor_id", a): r[idx[("l", a)]] for a in left}


def test_pagerank_matches_power_iteration(spark):
    # a hub repository, a repository reached by one actor, repeated pairs and an isolated pair
    pairs = [(1, 10), (2, 10), (3, 10), (3, 11), (4, 12), (1, 10), (5, 13), (5, 10), (6, 13)]
    df = spark.createDataFrame(pairs, "actor_id long, repo_id long")
    got = {(r["node_kind"], r["node_id"]): r["score"] for r in graph.bipartite_pagerank(df).collect()}
    want = _numpy_pagerank(pairs)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-10


def test_pagerank_settles_a_long_chain_within_thirty_rounds(spark):
    pairs = [(i, i + step) for i in range(40) for step in (0, 1)]
    df = spark.createDataFrame(pairs, "actor_id long, repo_id long")
    got = {(r["node_kind"], r["node_id"]): r["score"] for r in graph.bipartite_pagerank(df, max_rounds=30).collect()}
    want = _numpy_pagerank(pairs)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12


def test_jobs_on_landed_data_match_brute_force(spark):
    from pyspark.sql import functions as F

    from hourvault.plans import graph_jobs
    from hourvault.plans.warehouse import shared_warehouse
    from tests.conftest import data_root

    root = data_root("sf0.01")
    staged = shared_warehouse(spark, root).staged_snapshot
    pairs = [tuple(r) for r in staged.where("repo_id IS NOT NULL AND repo_name IS NOT NULL")
             .select("repo_id", "repo_name").distinct().collect()]
    got = {r["repo_id"]: (r["component_id"], r["component_ids"], r["component_names"])
           for r in graph_jobs.repo_identity_components(spark, root).collect()}
    assert got == _union_find(pairs)

    links = [tuple(r) for r in staged.where(F.col("event_type").isin(graph_jobs.INFLUENCE_TYPES)
                                            & F.col("actor_id").isNotNull() & F.col("repo_id").isNotNull())
             .select("actor_id", "repo_id").distinct().collect()]
    want = {k[1]: v for k, v in _numpy_pagerank(links).items() if k[0] == "repo_id"}
    ranked = graph_jobs.repo_influence_rank(spark, root).collect()
    assert {r["repo_id"] for r in ranked} == set(want)
    for r in ranked:
        assert abs(r["score"] - want[r["repo_id"]]) < 1e-10
    order = sorted(want, key=lambda k: (-round(want[k], 14), k))
    assert [r["repo_id"] for r in sorted(ranked, key=lambda r: r["rank"])] == order
