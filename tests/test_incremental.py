"""Incremental maintenance ends where a full rebuild would."""

import os

import pytest
from pyspark.sql import functions as F

from hourvault.functions.times import file_date
from hourvault.operators import merges, scd2, staging
from hourvault.plans import incremental_jobs, loading_jobs
from hourvault.plans.warehouse import shared_warehouse
from hourvault.sources import tables
from hourvault.sources.published import PublishedTable
from tests.conftest import data_root


def _versions(df):
    return sorted(((r["repo_id"], r["repo_name"] or "", r["valid_from"], r["valid_to"], r["is_current"])
                   for r in df.collect()))


def test_merging_later_files_into_an_earlier_build_equals_a_rebuild(spark):
    # split by file, so that the later part holds late lines of the earlier hours
    raw = tables.raw_events(spark, data_root("sf0.01"))
    staged = staging.stage_events(raw)
    early = scd2.dim_repo_scd2(staging.stage_events(raw.where(file_date("source_file") < "2025-02-13")))
    late = staged.where("source_date >= '2025-02-13' AND created_at < '2025-02-12 20:00:00'")
    assert late.count() > 0
    merged = merges.repo_dim_scd2_merge(early, staged)
    assert _versions(merged) == _versions(scd2.dim_repo_scd2(staged))
    assert merged.select("repo_key").distinct().count() == merged.count()


def _fact(df):
    return sorted(map(repr, df.collect()))


def test_a_stop_before_the_ledger_neither_loses_nor_repeats_rows(spark, scratch, monkeypatch):
    root = data_root("sf0.001")
    wh, raw = shared_warehouse(spark, root), tables.raw_events(spark, root)
    first = raw.where(file_date("source_file") <= "2025-02-11")
    more = raw.where(file_date("source_file") <= "2025-02-13")
    keys = wh.dim_actor, wh.dim_repo, wh.dim_date
    incremental_jobs.append_fact_files(spark, scratch, first, *keys)
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental_jobs, "_record_load", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental_jobs.append_fact_files(spark, scratch, more, *keys)
    assert len(os.listdir(f"{scratch}/fact_rows")) == 2
    assert incremental_jobs.append_fact_files(spark, scratch, raw, *keys) > 0
    assert incremental_jobs.append_fact_files(spark, scratch, raw, *keys) == 0
    assert _fact(incremental_jobs.read_appended_fact(spark, scratch, wh.quarantined_hours)) == _fact(wh.fact)


def test_merged_versions_tile_time(spark):
    root = data_root("sf0.01")
    staged = shared_warehouse(spark, root).staged_snapshot
    early = scd2.dim_repo_scd2(staged.where(F.col("created_at") < "2025-02-13"))
    merged = merges.repo_dim_scd2_merge(early, staged).collect()
    by_repo = {}
    for r in merged:
        by_repo.setdefault(r["repo_id"], []).append(r)
    for versions in by_repo.values():
        versions.sort(key=lambda r: (r["valid_from"], r["repo_key"]))
        assert sum(r["is_current"] for r in versions) == 1 and versions[-1]["is_current"]
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"]


def test_published_repository_dimension_becomes_a_version(spark, scratch):
    root = data_root("sf0.001")
    n = incremental_jobs.publish_repo_dim(spark, root, scratch)
    assert PublishedTable(spark, scratch, "dim_repo").read().count() == n


def test_incremental_load_summary_adds_up(spark):
    root = data_root("sf0.01")
    s = loading_jobs.incremental_load_summary(spark, root).first()
    assert s["total_hours"] == 168
    assert s["loaded_hours"] + s["failed_hours"] + s["skipped_hours"] == s["total_hours"]
    log = loading_jobs.incremental_hourly_load(spark, root)
    assert log.count() == log.select("partition_hour").distinct().count()
