"""Streams over a few hand-made hourly files: redeliveries, a malformed line, late rows."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from hourvault.streaming import queries as sq
from hourvault.streaming.sources import RAW_LINE_SCHEMA


def _line(name, no, i, typ="WatchEvent", created="2025-01-01T10:00:00Z", repo=10, corrupt=None):
    if corrupt is not None:
        return {"source_file": name, "line_no": no, "corrupt_record": corrupt}
    return {"source_file": name, "line_no": no, "id": i, "type": typ, "created_at": created,
            "actor": {"id": 1, "login": "ann"}, "repo": {"id": repo, "name": "a/x"},
            "payload": json.dumps({"action": "started"})}


def _arrow_type(t):
    simple = {"bigint": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
    if t.simpleString() in simple:
        return simple[t.simpleString()]
    return pa.struct([pa.field(c.name, _arrow_type(c.dataType)) for c in t.fields])


def _land(folder, files):
    """Write each hourly file as Parquet, modification times in file order (the arrival order)."""
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in RAW_LINE_SCHEMA.fields])
    for k, (name, rows) in enumerate(files):
        path = os.path.join(folder, f"{k:03d}-{name}.parquet")
        full = [{f.name: r.get(f.name) for f in RAW_LINE_SCHEMA.fields} for r in rows]
        pq.write_table(pa.Table.from_pylist(full, schema=schema), path)
        os.utime(path, (1_700_000_000 + 60 * k, 1_700_000_000 + 60 * k))


# made-up archive: id 1 redelivered in the next file, id 2 reused later with another time,
# a malformed line, and a late star for the first hour arriving in the third file
FILES = [
    ("2025-01-01-10.json.gz", [_line("2025-01-01-10.json.gz", 1, "1"), _line("2025-01-01-10.json.gz", 2, "2"),
                               _line("2025-01-01-10.json.gz", 3, None, corrupt="{not json")]),
    ("2025-01-01-11.json.gz", [_line("2025-01-01-11.json.gz", 1, "1"),
                               _line("2025-01-01-11.json.gz", 2, "3", created="2025-01-01T11:05:00Z", repo=20)]),
    ("2025-01-01-12.json.gz", [_line("2025-01-01-12.json.gz", 1, "2", created="2025-01-01T13:00:00Z"),
                               _line("2025-01-01-12.json.gz", 2, "4", created="2025-01-01T10:30:00Z", repo=30)]),
]


def test_stage_first_delivery_and_stars(spark, scratch):
    landing = os.path.join(scratch, "in")
    _land(landing, FILES)
    q1, q2 = sq.start_stage_stream(spark, landing, f"{scratch}/staged", f"{scratch}/bad", f"{scratch}/c1")
    q1.awaitTermination()
    q2.awaitTermination()
    assert sq.read_staged(spark, f"{scratch}/staged").count() == 6
    assert spark.read.parquet(f"{scratch}/bad").count() == 1

    sq.start_first_delivery_dedup(spark, landing, f"{scratch}/first", f"{scratch}/c2",
                                  files_per_trigger=2).awaitTermination()
    firsts = {r["event_id"]: (r["source_file"], r["line_no"]) for r in sq.read_first_deliveries(
        spark, f"{scratch}/first").collect()}
    assert firsts == {"1": ("2025-01-01-10.json.gz", 1), "2": ("2025-01-01-10.json.gz", 2),
                      "3": ("2025-01-01-11.json.gz", 2), "4": ("2025-01-01-12.json.gz", 2)}

    sq.start_stars_per_day(spark, landing, f"{scratch}/stars", f"{scratch}/c3").awaitTermination()
    assert [tuple(r)[1] for r in sq.read_stars_per_day(spark, f"{scratch}/stars").collect()] == [4]

    sq.start_sliding_active_repos(spark, landing, f"{scratch}/win", f"{scratch}/c4").awaitTermination()
    windows = {r["window_start"].hour: r["active_repos"] for r in sq.read_sliding_active_repos(
        spark, f"{scratch}/win").collect() if r["window_start"].day == 1}
    # the window starting at 10:00 holds repositories 10, 20 and the late 30
    assert windows[10] == 3 and windows[11] == 2 and windows[13] == 1

    sq.start_duplicate_hour_alerts(spark, landing, f"{scratch}/alerts", f"{scratch}/c5").awaitTermination()
    assert [tuple(r)[1] for r in sq.read_duplicate_hours(spark, f"{scratch}/alerts").collect()] == [1]


def test_an_active_hour_is_kept_once_for_windows_of_any_length(spark, scratch):
    landing = os.path.join(scratch, "in")
    _land(landing, FILES)
    sq.start_sliding_active_repos(spark, landing, f"{scratch}/win", f"{scratch}/c").awaitTermination()
    assert spark.read.parquet(f"{scratch}/win").count() == 4  # repositories 10 and 30 at 10:00, 20 at 11:00, 10 at 13:00
    windows = {r["window_start"].hour: (r["window_end"].hour, r["active_repos"])
               for r in sq.read_sliding_active_repos(spark, f"{scratch}/win", hours=2).collect()}
    assert windows == {9: (11, 2), 10: (12, 3), 11: (13, 1), 12: (14, 1), 13: (15, 1)}
