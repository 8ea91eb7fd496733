"""Edge cases of the model, quarantine, checks and load log, on small rows built here."""

import datetime as dt

import pytest

from hourvault.operators import dimensions, quality, quarantine, scd2
from hourvault.sources.published import EmptyResultError, PublishedTable

T = dt.datetime
STAGED = "event_id string, actor_id long, actor_login string, repo_id long, repo_name string, created_at timestamp"
LOG = "partition_hour timestamp, loaded_at timestamp, row_count long, status string"
QLOG = "partition_hour timestamp, reason string, detail_count long, quarantined_at timestamp"


def test_latest_login_ties_go_to_the_greatest_login(spark):
    rows = [("1", 1, "amy", None, None, T(2025, 1, 1, 9)), ("2", 1, "bob", None, None, T(2025, 1, 1, 9)),
            ("3", 1, None, None, None, T(2025, 1, 1, 9)), ("4", 1, "zed", None, None, None),
            ("5", 2, None, None, None, T(2025, 1, 1)), ("6", 2, "x[bot]", None, None, T(2024, 1, 1)),
            ("7", 3, "y[BOT]", None, None, T(2024, 1, 1)), ("8", None, "nobody", None, None, T(2024, 1, 1))]
    dim = {r["actor_id"]: r for r in dimensions.dim_actor(spark.createDataFrame(rows, STAGED)).collect()}
    assert dim[1]["actor_login"] == "bob"
    assert dim[2]["actor_login"] is None and dim[2]["is_bot"] is None
    assert dim[3]["is_bot"] is False
    assert sorted((r["actor_key"], i) for i, r in dim.items()) == [(1, 1), (2, 2), (3, 3)]


def _versions(spark, rows):
    df = spark.createDataFrame([(str(i), None, None, r, n, t) for i, (r, n, t) in enumerate(rows)], STAGED)
    return sorted(((r["repo_name"], r["valid_from"], r["valid_to"], r["is_current"])
                   for r in scd2.dim_repo_scd2(df).collect()), key=lambda v: (v[1], v[0] or ""))


def test_two_names_in_one_second_give_a_zero_length_version(spark):
    t1, t2 = T(2025, 1, 1, 1), T(2025, 1, 1, 2)
    got = _versions(spark, [(1, "A", t1), (1, "B", t2), (1, "C", t2)])
    assert got == [("A", t1, t2, False), ("B", t2, t2, False), ("C", t2, T(9999, 12, 31), True)]


def test_a_null_name_forms_its_own_current_version(spark):
    t1, t2, t3 = T(2025, 1, 1, 1), T(2025, 1, 1, 2), T(2025, 1, 1, 3)
    got = _versions(spark, [(1, "A", t1), (1, None, t2), (1, "A", t3)])
    assert got == [("A", t1, t2, False), (None, t2, T(9999, 12, 31), True)]


def test_many_versions_are_merged_in_time_order(spark):
    """Both ways of the point-in-time join agree, also at borders of hours and for a key with 20,000 versions."""
    start = "timestamp_seconds(1739145600 + {})"
    many = spark.range(20_000).selectExpr(
        "id AS repo_key", "7L AS repo_id", f"{start.format('id * 30')} AS valid_from",
        # every tenth version lasts no time, every eleventh leaves a gap
        f"{start.format('id * 30 + CASE WHEN id % 10 = 0 THEN 0 WHEN id % 11 = 0 THEN 12 ELSE 30 END')} AS valid_to")
    single = spark.sql("SELECT -1L, 8L, timestamp'2025-02-10 05:00:00', timestamp'9999-12-31 00:00:00' "
                       "UNION ALL SELECT -2L, NULL, timestamp'2025-02-10 00:00:00', timestamp'9999-12-31 00:00:00'")
    events = spark.range(3_000).selectExpr(
        "id AS event_id", "CASE WHEN id % 50 = 0 THEN NULL ELSE 7 + id % 3 END AS repo_id",
        f"CASE WHEN id % 70 <> 0 THEN {start.format('(id * 7919 % 41000) * 15 - 3600')} END AS created_at")
    dim = many.unionAll(single)
    paired, merged = (sorted(map(tuple, scd2.point_in_time_join(events, dim, few=few).collect()), key=repr)
                      for few in (100_000, 100))
    assert merged == paired and len(merged) == 3_000
    assert sum(r[-1] is not None for r in merged) > 1_000


def test_point_in_time_join_keeps_every_event(spark):
    t1, t2 = T(2025, 1, 1, 1), T(2025, 1, 1, 2)
    staged = spark.createDataFrame([("1", None, None, 1, "A", t1), ("2", None, None, 1, "B", t2),
                                    ("3", None, None, 1, "B", t2), ("4", None, None, None, None, t2),
                                    ("5", None, None, 1, None, None)], STAGED)
    joined = scd2.point_in_time_join(staged, scd2.dim_repo_scd2(staged), take=["repo_key", "repo_name"])
    assert joined.count() == staged.count()
    keys = {r["event_id"]: r["repo_key"] for r in joined.collect()}
    assert keys["1"] == 1 and keys["2"] == keys["3"] == 2 and keys["4"] is None and keys["5"] is None


def test_quarantine_rules(spark):
    h = T(2025, 1, 1, 10)
    rows = [("a", None, None, None, None, h), ("a", None, None, None, None, h.replace(minute=5)),
            ("a", None, None, None, None, h.replace(minute=9)), ("b", None, None, None, None, h),
            ("b", None, None, None, None, h.replace(hour=11)),
            ("n", None, None, None, None, None), ("n", None, None, None, None, None)]
    staged = spark.createDataFrame(rows, STAGED)
    dups = quarantine.duplicate_hours(staged)
    assert sorted(dups.collect(), key=lambda r: (r[0] is None, r[0] or h)) == [(h, 1), (None, 1)]
    empty = spark.createDataFrame([], QLOG)
    run = T(2025, 1, 2)
    once = quarantine.updated_quarantine_log(empty, dups, run)
    twice = quarantine.updated_quarantine_log(once, dups, run)
    assert once.count() == 2 and twice.count() == 2
    summary = quarantine.quarantine_summary(staged, dups).first()
    assert tuple(summary) == (2, 1, 1)
    # the duplicates are gone, but a logged hour stays excluded
    clean = staged.where("event_id = 'b'")
    hours = quarantine.quarantined_hours(once, quarantine.duplicate_hours(clean))
    assert [r[0] for r in hours.collect()] == [h]
    assert quarantine.exclude_hours(clean, hours).count() == 1
    assert tuple(quarantine.quarantine_summary(clean, quarantine.duplicate_hours(clean)).first()) == (2, 2, 0)


def test_published_actor_checks(spark):
    schema = "actor_key long, actor_id long, actor_login string, is_bot boolean"
    dirty = spark.createDataFrame([(1, 1, "a", False)] * 3 + [(2, 2, "b", False)], schema)
    assert quality.key_uniqueness(dirty, "actor_key", "u").first()["row_diff"] == 1
    assert quality.surplus_rows(dirty, "actor_id").first()[0] == 2
    assert [tuple(r) for r in quality.duplicate_key_report(dirty, "actor_id", "actor_login").collect()] == [
        (1, 3, "a | a | a")]
    clean = spark.createDataFrame([(1, 1, "a", False), (2, 2, None, None)], schema)
    assert quality.duplicate_key_report(clean, "actor_id", "actor_login").count() == 0
    assert quality.surplus_rows(clean, "actor_id").first()[0] is None


@pytest.mark.parametrize("second,pairs", [((3, 8), 1), ((5, 8), 0)])
def test_overlap_touching_is_not_overlap(spark, second, pairs):
    rows = [(1, 10, "a", T(2025, 1, 1), T(2025, 1, 5)),
            (2, 10, "b", T(2025, 1, second[0]), T(2025, 1, second[1]))]
    dim = spark.createDataFrame(rows, "repo_key long, repo_id long, repo_name string, valid_from timestamp, "
                                      "valid_to timestamp")
    check = quality.scd2_overlap_check(dim).first()
    assert check["row_diff"] == pairs and check["status"] == ("FAIL" if pairs else "PASS")
    assert quality.first_overlap_pairs(dim).count() == pairs


@pytest.mark.parametrize("lag,status", [(26, "PASS"), (27, "FAIL")])
def test_freshness_limit(spark, lag, status):
    now = T(2025, 1, 3, 6, 30)
    log = spark.createDataFrame([(now - dt.timedelta(hours=lag), now, 1, "failed")], LOG)
    r = quality.freshness(log, now, 26).first()
    assert (r["row_diff"], r["status"]) == (lag, status)


def test_freshness_of_an_empty_log_fails(spark):
    r = quality.freshness(spark.createDataFrame([], LOG), T(2025, 1, 3), 26).first()
    assert r["row_diff"] is None and r["status"] == "FAIL"


def test_empty_refresh_keeps_the_live_version(spark, scratch):
    table = PublishedTable(spark, scratch, "t")
    assert table.publish(spark.createDataFrame([(1,)], "x int")) == 1
    with pytest.raises(EmptyResultError):
        table.publish(spark.createDataFrame([], "x int"))
    assert [r[0] for r in table.read().collect()] == [1]
    assert table.publish(spark.createDataFrame([(2,), (3,)], "x int")) == 2
    assert sorted(r[0] for r in table.read().collect()) == [2, 3]


def test_merged_actor_dimension_is_published_as_a_version(spark, scratch):
    import os
    from hourvault.plans import incremental_jobs
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    n = incremental_jobs.publish_actor_dim(spark, root, scratch)
    live = PublishedTable(spark, scratch, "dim_actor").read()
    assert live.count() == n and live.select("actor_id").distinct().count() == n
