"""The nightly run survives stops between steps and reruns without double counting."""

import glob
import os

import pytest
from hourvault.operators import staging
from hourvault.plans import publishing
from hourvault.plans.publishing import fresh_folder
from hourvault.sources import tables
from tests.conftest import data_root


def _report(df):
    return sorted(tuple(r) for r in df.collect())


def _staged_files(warehouse):
    files = glob.glob(f"{warehouse.removeprefix('file:')}/staged/source_date=*/*.parquet")
    return {f.split("source_date=")[1] for f in files}


def test_a_stop_during_the_build_leaves_the_old_model(spark, monkeypatch):
    root = data_root("sf0.001")
    folder = fresh_folder(spark, "model")
    staged, log = staging.stage_events(tables.raw_events(spark, root)), tables.quarantine_history(spark, root)
    publishing.build_star_schema_into(spark, staged, folder, log)
    before = _report(publishing.model_report(publishing.published_model(spark, folder)))
    with monkeypatch.context() as stopped:
        stopped.setattr(publishing.fact_ops, "fact_events", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publishing.build_star_schema_into(spark, staged.limit(5), folder, log)
    assert _report(publishing.model_report(publishing.published_model(spark, folder))) == before


def test_a_stop_in_the_first_log_write_is_made_up_for(spark):
    root = data_root("sf0.001")
    folder, straight = fresh_folder(spark, "model"), fresh_folder(spark, "model")
    staged, log = staging.stage_events(tables.raw_events(spark, root)), tables.quarantine_history(spark, root)
    os.makedirs(f"{folder.removeprefix('file:')}/quarantine_log/_temporary/0")
    facts = [publishing.build_star_schema_into(spark, staged, f, log).count() for f in (folder, straight)]
    assert facts[0] == facts[1] > 0
    assert spark.read.parquet(f"{folder}/quarantine_log").count() == spark.read.parquet(f"{straight}/quarantine_log").count()
