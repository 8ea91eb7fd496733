"""Eleven hand-made staged rows end to end, with results worked out by hand."""

import datetime as dt

import pytest

from hourvault.operators import quality, serving
from hourvault.plans.warehouse import Warehouse

T = dt.datetime

# made-up staged rows: two renames of repo 10, a bot, a duplicated event, a row without actor or repo
ROWS = [
    ("1", "PushEvent", 1, "ann", 10, "a/x", T(2025, 1, 1, 10, 0, 0), 2, None, None),
    ("2", "PullRequestEvent", 1, "ann", 10, "a/x", T(2025, 1, 1, 10, 59, 0), None, "opened", 1),
    ("3", "PullRequestEvent", 2, "ci[bot]", 10, "a/x", T(2025, 1, 1, 11, 1, 0), None, "closed", 1),
    ("4", "PullRequestEvent", 1, "ann", 10, "a/x", T(2025, 1, 1, 12, 0, 0), None, "opened", 2),
    ("5", "WatchEvent", 3, "robot", 10, "b/x", T(2025, 1, 2, 9, 0, 0), None, None, None),
    ("6", "PullRequestEvent", 1, "ann2", 10, "b/x", T(2025, 1, 2, 9, 30, 0), None, "closed", 2),
    ("7", "WatchEvent", 4, "dee", 20, "c/y", T(2025, 1, 3, 8, 10, 0), None, None, None),
    ("7", "WatchEvent", 4, "dee", 20, "c/y", T(2025, 1, 3, 8, 10, 0), None, None, None),
    ("8", "PushEvent", 4, "dee", 20, "c/y", T(2025, 1, 3, 8, 50, 0), 1, None, None),
    ("9", "WatchEvent", None, None, None, None, T(2025, 1, 5, 23, 59, 59), None, None, None),
    ("10", "PushEvent", 1, "ann2", 10, "a/x", T(2025, 1, 6, 0, 0, 0), 0, None, None),
]
SCHEMA = ("event_id string, event_type string, actor_id long, actor_login string, repo_id long, "
          "repo_name string, created_at timestamp, push_commit_count int, pr_action string, pr_number long")
OPEN = T(9999, 12, 31)


@pytest.fixture(scope="module")
def wh(spark):
    staged = spark.createDataFrame(ROWS, SCHEMA)
    empty_log = spark.createDataFrame(
        [], "partition_hour timestamp, reason string, detail_count long, quarantined_at timestamp")
    return Warehouse(spark, "unused", "2025-01-01", "2025-01-08", staged=staged, quarantine_log=empty_log)


def test_dimensions(wh):
    assert sorted(tuple(r) for r in wh.dim_actor.collect()) == [
        (1, 1, "ann2", False), (2, 2, "ci[bot]", True), (3, 3, "robot", False), (4, 4, "dee", False)]
    repos = sorted(tuple(r) for r in wh.dim_repo.collect())
    assert repos == [(1, 10, "a/x", T(2025, 1, 1, 10), T(2025, 1, 2, 9), False),
                     (2, 10, "b/x", T(2025, 1, 2, 9), T(2025, 1, 6), False),
                     (3, 10, "a/x", T(2025, 1, 6), OPEN, True),
                     (4, 20, "c/y", T(2025, 1, 3, 8, 10), OPEN, True)]
    dates = {r["full_date"]: r for r in wh.dim_date.collect()}
    assert len(dates) == 7
    assert [d.day for d, r in sorted(dates.items()) if r["is_weekend"]] == [4, 5]
    assert dates[dt.date(2025, 1, 5)]["week_number"] == 1 and dates[dt.date(2025, 1, 6)]["week_number"] == 2


def test_quarantine_and_fact(wh):
    assert [tuple(r) for r in wh.duplicate_hours.collect()] == [(T(2025, 1, 3, 8), 1)]
    fact = {r["event_id"]: r for r in wh.fact.collect()}
    assert sorted(fact, key=int) == ["1", "2", "3", "4", "5", "6", "9", "10"]
    assert [fact[i]["repo_key"] for i in ["1", "2", "3", "4", "5", "6", "10"]] == [1, 1, 1, 1, 2, 2, 3]
    assert fact["9"]["actor_key"] is None and fact["9"]["repo_key"] is None


def test_serving(wh):
    f = wh.fact
    assert [tuple(r) for r in serving.weekly_active(f).collect()] == [(T(2024, 12, 30), 2), (T(2025, 1, 6), 1)]
    assert [tuple(r) for r in serving.pr_merge_latency(f).collect()] == [
        (1, 1, T(2025, 1, 1, 10, 59), T(2025, 1, 1, 11, 1), 1)]
    assert [tuple(r) for r in serving.top_event_types(f).collect()] == [
        ("PullRequestEvent", 4), ("PushEvent", 2), ("WatchEvent", 2)]
    assert [tuple(r) for r in serving.stars_per_day(f).collect()] == [(dt.date(2025, 1, 2), 1), (dt.date(2025, 1, 5), 1)]


def test_reconciliation(wh):
    clean = quality.reconcile(wh.fact_rows, wh.fact, "staging_to_fact").first()
    assert (clean["source_count"], clean["target_count"], clean["status"]) == (8, 8, "PASS")
    raw = quality.reconcile(wh.staged, wh.fact, "staging_to_fact_raw").first()
    assert (raw["row_diff"], raw["status"]) == (3, "FAIL")
