"""Properties against brute force on random small inputs (hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourvault.operators import behaviour, keys, quality

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2025, 1, 1)


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 40)), st.integers(0, 3)), min_size=1, max_size=60,
                unique=True))
def test_dense_keys_equal_a_global_numbering(spark, rows):
    df = spark.createDataFrame(rows, "a long, b long")
    got = keys.add_dense_key(df, "k", [F.col("a").asc_nulls_first(), F.col("b").asc()], "a", ranges=4)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert sorted((r["k"], r["a"], r["b"]) for r in got.collect()) == [(i + 1, a, b) for i, (a, b) in enumerate(want)]


def _brute_pairs(rows):
    n = 0
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[1] == b[1] and a[0] != b[0]:
                lo, hi = (a, b) if a[0] < b[0] else (b, a)
                if lo[2] < hi[3] and hi[2] < lo[3]:
                    n += 1
    return n


interval = st.tuples(st.integers(1, 6), st.integers(1, 3), st.integers(0, 10), st.integers(0, 10))


@SLOW
@given(st.lists(interval, min_size=1, max_size=25))
def test_sweep_counts_exactly_the_overlapping_pairs(spark, rows):
    # repeated rows and repeated keys are allowed, as in a faulty published dimension
    data = [(k, r, T0 + dt.timedelta(hours=s), T0 + dt.timedelta(hours=e)) for k, r, s, e in rows]
    dim = spark.createDataFrame(data, "repo_key long, repo_id long, valid_from timestamp, valid_to timestamp") \
        .withColumn("repo_name", F.lit("n"))
    got = quality.scd2_overlap_check(dim).first()["row_diff"]
    expanded = [(k, r, s, e) for k, r, s, e in rows]
    assert got == _brute_pairs(expanded)


@SLOW
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 600)), min_size=1, max_size=40))
def test_sessions_match_a_direct_scan(spark, events):
    rows = [(a, T0 + dt.timedelta(minutes=m)) for a, m in events]
    df = spark.createDataFrame(rows, "actor_id long, created_at timestamp")
    got = sorted((r["actor_id"], r["session_no"], r["session_start"], r["session_end"], r["events"])
                 for r in behaviour.sessions(df).collect())
    want = []
    for actor in sorted({a for a, _ in rows}):
        times = sorted(t for a, t in rows if a == actor)
        start = prev = times[0]
        n, no = 1, 1
        for t in times[1:]:
            if (t - prev).total_seconds() > 1800:
                want.append((actor, no, start, prev, n))
                no, start, n = no + 1, t, 0
            n += 1
            prev = t
        want.append((actor, no, start, prev, n))
    assert got == sorted(want)


def _brute_versions(rows):
    """The type-2 rules applied directly to one ordered history per repository."""
    out = []
    for rid in sorted({r for r, _, _ in rows}):
        obs = sorted({(t, n) for r, n, t in rows if r == rid}, key=lambda x: (x[0], x[1] is None, x[1] or ""))
        run, prev, firsts = 0, None, {}
        for i, (t, n) in enumerate(obs):
            if i > 0 and n is not None and prev is not None and n != prev:
                run += 1
            firsts.setdefault((n, run), t)
            prev = n
        versions = sorted(((t, run, n) for (n, run), t in firsts.items()),
                          key=lambda v: (v[0], v[1], v[2] is None, v[2] or ""))
        for j, (t, _, n) in enumerate(versions):
            to = versions[j + 1][0] if j + 1 < len(versions) else None
            out.append((rid, n, t, to))
    return sorted(out, key=lambda v: (v[0], v[2], v[1] is None, v[1] or "", v[3] or T0))


@SLOW
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["A", "B", "b", None]), st.integers(0, 300)),
                min_size=1, max_size=40))
def test_name_history_matches_the_rules(spark, obs):
    from hourvault.operators import scd2
    rows = [(r, n, T0 + dt.timedelta(minutes=7 * m)) for r, n, m in obs]
    df = spark.createDataFrame([(str(i), None, None, r, n, t) for i, (r, n, t) in enumerate(rows)],
                               "event_id string, actor_id long, actor_login string, repo_id long, "
                               "repo_name string, created_at timestamp")
    got = sorted(((r["repo_id"], r["repo_name"], r["valid_from"],
                   None if r["valid_to"].year == 9999 else r["valid_to"]) for r in scd2.dim_repo_scd2(df).collect()),
                 key=lambda v: (v[0], v[2], v[1] is None, v[1] or "", v[3] or T0))
    assert got == _brute_versions(rows)
