"""Command line: run warehouse jobs over a landing folder and a warehouse folder.

    python -m hourvault nightly --root /data/landing --warehouse /data/wh
    python -m hourvault nightly --root /data/landing --archive /data/archive --warehouse /data/wh
    python -m hourvault load --root ... --warehouse ... --start 2025-02-10 --end 2025-02-16
    python -m hourvault stage | build | check | serve --root ... --warehouse ...
    python -m hourvault view --warehouse ... --table stars_per_day
    python -m hourvault clear-log --root ... --warehouse ... --start 2025-02-10 --end 2025-02-10
    python -m hourvault profile --root ... --day 2025-02-12
    python -m hourvault diagnose-actors | diagnose-repos --root ...
"""

from __future__ import annotations

import argparse
import datetime as dt

from hourvault.plans import nightly, profile_jobs, publishing, quality_jobs, settings
from hourvault.operators import loading
from hourvault.session import build_session


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="hourvault")
    p.add_argument("command", choices=["nightly", "load", "stage", "build", "check", "serve", "view",
                                       "clear-log", "profile", "diagnose-actors", "diagnose-repos"])
    p.add_argument("--root", help="landing folder (one Parquet dataset per table)")
    p.add_argument("--warehouse", help="warehouse folder for staged, model, log and serving tables")
    p.add_argument("--archive", help="folder of hourly .json.gz files; the nightly run loads these instead of the landed table")
    p.add_argument("--start", default=settings.WEEK_FIRST_DAY)
    p.add_argument("--end", default=settings.WEEK_LAST_DAY)
    p.add_argument("--run-time", default=None, help="clock of the run (default: now, UTC)")
    p.add_argument("--day", default=profile_jobs.PROFILE_DAY)
    p.add_argument("--table", default="stars_per_day")
    p.add_argument("--master", default=None)
    a = p.parse_args(argv)
    spark = build_session(master=a.master)
    run_time = a.run_time or _now()
    wh = a.warehouse
    if a.command == "nightly":
        nightly.nightly_run(spark, a.root, wh, a.start, a.end, run_time, run_time, archive=a.archive).show()
    elif a.command == "load":
        name = run_time.replace(" ", "T").replace(":", "")
        nightly.load_step(spark, a.root, wh, a.start, a.end, run_time, name).show()
    elif a.command == "stage":
        nightly.stage_step(spark, a.root, wh)
        spark.read.parquet(f"{wh}/staged").groupBy("source_date").count().orderBy("source_date").show(100)
    elif a.command == "build":
        nightly.model_step(spark, a.root, wh, run_time).groupBy("event_type").count().show(100)
    elif a.command == "check":
        name = run_time.replace(" ", "T").replace(":", "")
        nightly.quality_step(spark, a.root, wh, run_time, run_time, name).show(truncate=False)
    elif a.command == "serve":
        nightly.serve_step(spark, wh).show()
    elif a.command == "view":
        publishing.preview_table(spark, f"{wh}/serving", a.table).show(truncate=False)
    elif a.command == "clear-log":
        log = nightly.current_load_log(spark, a.root, wh)
        remaining, removed = loading.clear_range(log, a.start, a.end)
        removed.show()
        name = run_time.replace(" ", "T").replace(":", "")
        remaining.write.parquet(nightly.log_snapshot(spark, wh, f"{name}-cleared"))
    elif a.command == "profile":
        for title, df in profile_jobs.raw_day_report(spark, a.root, a.day).items():
            print(title)
            df.show(50, truncate=120)
    elif a.command == "diagnose-actors":
        quality_jobs.diagnose_actor_duplicates(spark, a.root).show(truncate=False)
        quality_jobs.actor_surplus_rows(spark, a.root).show()
    elif a.command == "diagnose-repos":
        quality_jobs.diagnose_repo_overlaps(spark, a.root).show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
