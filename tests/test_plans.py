"""Physical plans stay JVM-side, avoid pair-producing joins and keep filters at the scan."""

import contextlib
import io

import pytest

from hourvault.plans import model_jobs, serving_jobs
from hourvault.plans.warehouse import shared_warehouse
from tests.conftest import data_root

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [model_jobs.dim_actor, model_jobs.dim_repo_scd2, model_jobs.fact_events,
                                 model_jobs.repo_version_at_event, model_jobs.duplicate_hours,
                                 serving_jobs.weekly_active_repos, serving_jobs.pr_merge_latency,
                                 serving_jobs.repo_daily_activity, serving_jobs.actor_activity_summary],
                         ids=lambda f: f.__name__)
def test_no_python_and_no_pair_joins(spark, job):
    plan = _plan(job(spark, data_root("sf0.01")))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_reports_never_gather_rows_into_one_partition(spark):
    root = data_root("sf0.01")
    for job in [serving_jobs.weekly_active_repos, serving_jobs.pr_merge_latency,
                serving_jobs.repo_daily_activity, model_jobs.duplicate_hours, model_jobs.fact_events]:
        assert "SinglePartition" not in _plan(job(spark, root)), job.__name__


def test_key_numbering_is_spread_over_ranges(spark):
    from pyspark.sql import functions as F

    from hourvault.operators.keys import add_dense_key
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("a"))
    plan = _plan(add_dense_key(df, "k", [F.col("a").asc_nulls_first()], "a", ranges=8))
    assert "SinglePartition" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "hashpartitioning(__key_range" in plan


def test_staging_filters_and_prunes_at_the_scan(spark):
    plan = _plan(shared_warehouse(spark, data_root("sf0.01")).staged)
    assert "PushedFilters: [IsNull(corrupt_record), IsNotNull(id)]" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ["display_login", "avatar_url", "org", "public"]:
        assert unused not in read_schema
