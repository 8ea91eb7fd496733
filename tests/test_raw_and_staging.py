"""Scanning raw gzip lines and staging them: malformed, blank and drifting input never fails a job."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from hourvault.operators import staging


def _write_gz(folder, name, lines):
    path = os.path.join(folder, name)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        for line in lines:
            f.write(line + "\n")
    return path


def _event(i, typ, created="2025-01-01T10:00:00Z", payload=None, actor_id=1, login="ann"):
    return json.dumps({"id": str(i), "type": typ, "actor": {"id": actor_id, "login": login},
                       "repo": {"id": 10, "name": "a/x"}, "created_at": created, "payload": payload or {}})


def test_restaging_a_date_replaces_only_that_date(spark, scratch):
    schema = "event_id string, event_type string, actor_login string, actor_id long, repo_name string, " \
             "repo_id long, created_at timestamp, push_commit_count int, pr_action string, pr_number long, " \
             "payload_json string, source_date date"
    day1 = spark.createDataFrame([("1", "PushEvent", None, None, None, None, None, None, None, None, "{}",
                                   __import__("datetime").date(2025, 1, 1))], schema)
    day2 = spark.createDataFrame([("2", "PushEvent", None, None, None, None, None, None, None, None, "{}",
                                   __import__("datetime").date(2025, 1, 2))], schema)
    root = os.path.join(scratch, "staged")
    staging.write_staged(day1.unionByName(day2), root)
    staging.write_staged(day1.withColumn("event_id", F.lit("1b")), root, dates=["2025-01-01"])
    assert sorted(r[0] for r in spark.read.parquet(root).select("event_id").collect()) == ["1b", "2"]
    staging.write_staged(day1.limit(0), root, dates=["2025-01-01"])
    assert sorted(r[0] for r in spark.read.parquet(root).select("event_id").collect()) == ["2"]
    from hourvault.sources.tables import staged_view
    staged_view(spark, root)
    assert spark.sql("SELECT count(*) FROM staged_events").first()[0] == 1
