"""Approximate answers stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from hourvault.plans import analytics_jobs, profile_jobs, serving_jobs
from hourvault.plans.warehouse import shared_warehouse
from tests.conftest import data_root


def test_weekly_active_repos_estimate_within_five_percent(spark):
    root = data_root("sf0.01")
    exact = {r[0]: r[1] for r in serving_jobs.weekly_active_repos_by_repo_id(spark, root).collect()}
    est = {r[0]: r[1] for r in analytics_jobs.approx_weekly_active_repos(spark, root).collect()}
    assert set(est) == set(exact)
    for week, n in exact.items():
        assert abs(est[week] - n) <= 0.05 * n


def test_daily_distinct_actors_estimate_within_five_percent(spark):
    root = data_root("sf0.01")
    staged = shared_warehouse(spark, root).staged_snapshot
    exact = {r[0]: r[1] for r in staged.where("actor_id is not null and created_at is not null")
             .groupBy(F.to_date("created_at")).agg(F.count_distinct("actor_id")).collect()}
    est = {r[0]: r[1] for r in analytics_jobs.approx_daily_distinct_actors(spark, root).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_latency_quantiles_within_one_percent_of_rank(spark):
    root = data_root("sf0.1")
    values = sorted(r[0] for r in serving_jobs.pr_merge_latency(spark, root).select("latency_hours").collect())
    n = len(values)
    row = analytics_jobs.approx_pr_latency_quantiles(spark, root).first()
    assert row["prs"] == n
    for q, v in [(0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])]:
        lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(lo - 1 <= p <= hi + 1 for p in positions), (q, v)


def test_heavy_hitters_are_exactly_the_one_percent_repos(spark):
    root = data_root("sf0.01")
    staged = shared_warehouse(spark, root).staged_snapshot.where("repo_id is not null")
    total = staged.count()
    exact = {r[0]: r[1] for r in staged.groupBy("repo_id").count().collect()}
    got = {r[0]: r[1] for r in analytics_jobs.approx_heavy_hitter_repos(spark, root).collect()}
    for repo, n in exact.items():
        if n >= 0.01 * total:
            assert repo in got
        if n < 0.009 * total:
            assert repo not in got
    for repo, n in got.items():
        assert abs(n - exact[repo]) <= 0.001 * total


def test_sampled_distribution_is_repeatable_and_close(spark):
    root = data_root("sf0.1")
    first = sorted(profile_jobs.sampled_type_distribution(spark, root).collect())
    again = sorted(profile_jobs.sampled_type_distribution(spark, root).collect())
    assert first == again
    exact = {r[0]: r[1] for r in profile_jobs.raw_type_distribution(spark, root).collect()}
    sample = {r["event_type"]: r for r in first}
    push = exact["PushEvent"]
    assert sample["PushEvent"]["est_count"] == 100 * sample["PushEvent"]["sampled_lines"]
    # about 440 sampled pushes at this scale: a 20% band is several standard deviations wide
    assert abs(sample["PushEvent"]["est_count"] - push) <= 0.2 * push
