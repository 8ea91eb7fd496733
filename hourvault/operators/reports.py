"""Activity reports over the fact and staged events.

Every report is an aggregate that Spark combines partially on the map side
before its shuffle, so hot actors and repositories are reduced to one partial
row per task before they meet.  Lists (name paths, login paths) are gathered
only per repository or actor after reducing to one row per distinct value,
so their size is the number of renames, not the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourvault.functions import payload as P
from hourvault.functions.times import hour_of, utc_date
from hourvault.operators.serving import open_close_latency


def daily_event_type_counts(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(utc_date("event_timestamp").alias("event_date"), "event_type")
            .agg(F.count("*").alias("event_count")))


def hourly_event_volume(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("event_timestamp").isNotNull())
            .groupBy(hour_of("event_timestamp").alias("event_hour"))
            .agg(F.count("*").alias("events"),
                 F.count_distinct("actor_key").alias("actors"),
                 F.count_distinct("repo_key").alias("repos")))


def commit_volume_per_day(fact: DataFrame) -> DataFrame:
    pcc = F.col("push_commit_count")
    return (fact.where((F.col("event_type") == "PushEvent") & F.col("event_timestamp").isNotNull())
            .groupBy(utc_date("event_timestamp").alias("event_date"))
            .agg(F.count("*").alias("pushes"),
                 F.coalesce(F.sum(pcc), F.lit(0)).cast("long").alias("commits"),
                 F.count_if(pcc.isNull()).alias("pushes_without_list"),
                 F.count_if(pcc == 0).alias("empty_pushes")))


def event_type_mix_by_hour_of_day(fact: DataFrame) -> DataFrame:
    counts = (fact.where(F.col("event_timestamp").isNotNull())
              .groupBy(F.hour("event_timestamp").alias("hour_of_day"), "event_type")
              .agg(F.count("*").alias("events")))
    # at most 24 x (event types) rows remain, so the per-hour total is a tiny window
    total = F.sum("events").over(Window.partitionBy("hour_of_day"))
    return counts.withColumn("share", F.col("events") / total)


def repo_daily_activity(fact_wide: DataFrame) -> DataFrame:
    f = fact_wide.where(F.col("repo_key").isNotNull() & F.col("event_timestamp").isNotNull())
    return (f.groupBy("repo_id", utc_date("event_timestamp").alias("activity_date"))
            .agg(F.count("*").alias("events"),
                 F.count_if(F.col("event_type") == "PushEvent").alias("pushes"),
                 F.coalesce(F.sum("push_commit_count"), F.lit(0)).cast("long").alias("commits"),
                 F.count_if(F.col("event_type") == "WatchEvent").alias("stars"),
                 F.count_distinct("actor_key").alias("actors")))


def repo_star_running_total(fact_wide: DataFrame) -> DataFrame:
    stars = (fact_wide.where((F.col("event_type") == "WatchEvent") & F.col("repo_key").isNotNull()
                             & F.col("event_timestamp").isNotNull())
             .groupBy("repo_id", utc_date("event_timestamp").alias("star_date"))
             .agg(F.count("*").alias("stars")))
    w = Window.partitionBy("repo_id").orderBy("star_date").rowsBetween(Window.unboundedPreceding, 0)
    return stars.withColumn("total_stars", F.sum("stars").over(w).cast("long"))


def actor_activity_summary(fact_wide: DataFrame, actors: DataFrame) -> DataFrame:
    f = fact_wide.where(F.col("actor_key").isNotNull())
    ts = F.col("event_timestamp")
    per_actor = f.groupBy("actor_key").agg(
        F.count("*").alias("events"),
        F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"),
        F.count_distinct(F.when(F.col("repo_key").isNotNull(), F.col("repo_id"))).alias("repos"),
        F.count_distinct(utc_date(ts)).alias("active_days"))
    a = actors.select("actor_key", "actor_id", "actor_login", "is_bot")
    return per_actor.join(a, "actor_key", "left").select(
        "actor_key", "actor_id", "actor_login", "is_bot", "events", "first_seen", "last_seen",
        "repos", "active_days")


def top_starred_repos(fact_wide: DataFrame, repos: DataFrame, k: int = 10) -> DataFrame:
    stars = (fact_wide.where((F.col("event_type") == "WatchEvent") & F.col("repo_key").isNotNull())
             .groupBy("repo_id").agg(F.count("*").alias("stars")))
    top = stars.orderBy(F.col("stars").desc(), F.col("repo_id").asc()).limit(k)
    current = repos.where(F.col("is_current")).select("repo_id", F.col("repo_name").alias("current_name"))
    w = Window.orderBy(F.col("stars").desc(), F.col("repo_id").asc())
    # ranks over the k rows left after the top-k
    return (top.join(current, "repo_id", "left")
            .select(F.row_number().over(w).alias("rank"), "repo_id", "current_name", "stars"))


def top_committers(fact_wide: DataFrame, actors: DataFrame, k: int = 10) -> DataFrame:
    pushes = fact_wide.where((F.col("event_type") == "PushEvent") & F.col("actor_key").isNotNull())
    per_actor = pushes.groupBy("actor_key").agg(
        F.coalesce(F.sum("push_commit_count"), F.lit(0)).cast("long").alias("commits"))
    humans = actors.where(~F.coalesce(F.col("is_bot"), F.lit(False))) \
        .select("actor_key", "actor_id", "actor_login")
    joined = per_actor.join(humans, "actor_key")
    top = joined.orderBy(F.col("commits").desc(), F.col("actor_id").asc()).limit(k)
    w = Window.orderBy(F.col("commits").desc(), F.col("actor_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "actor_id", "actor_login", "commits")


def bot_activity_share(fact_wide: DataFrame, actors: DataFrame) -> DataFrame:
    f = fact_wide.where(F.col("event_timestamp").isNotNull() & F.col("actor_key").isNotNull())
    per = (f.groupBy(utc_date("event_timestamp").alias("event_date"), "actor_key")
           .agg(F.count("*").alias("n")))
    joined = per.join(actors.select("actor_key", "is_bot"), "actor_key", "left")
    return (joined.groupBy("event_date")
            .agg(F.sum("n").cast("long").alias("events"),
                 F.coalesce(F.sum(F.when(F.col("is_bot"), F.col("n"))), F.lit(0)).cast("long")
                 .alias("bot_events"))
            .withColumn("bot_share", F.col("bot_events") / F.col("events")))


def pr_lifecycle_summary(staged: DataFrame) -> DataFrame:
    prs = staged.where((F.col("event_type") == "PullRequestEvent") & F.col("repo_id").isNotNull()
                       & F.col("pr_number").isNotNull() & F.col("created_at").isNotNull())
    one_copy = (prs.groupBy("repo_id", "pr_number", "event_id")
                .agg(F.min(F.struct("created_at", "pr_action")).alias("m"))
                .select("repo_id", "pr_number", "event_id", "m.created_at", "m.pr_action"))
    act = F.col("pr_action")
    out = one_copy.groupBy("repo_id", "pr_number").agg(
        F.count_if(act == "opened").alias("opens"),
        F.count_if(act == "closed").alias("closes"),
        F.count_if(act == "reopened").alias("reopens"),
        F.min(F.when(act == "opened", F.col("created_at"))).alias("first_opened_at"),
        F.max(F.when(act == "closed", F.col("created_at"))).alias("last_closed_at"),
        F.max(F.struct("created_at", "event_id", "pr_action")).alias("last"))
    return out.select(
        "repo_id", "pr_number", "opens", "closes", "reopens", "first_opened_at", "last_closed_at",
        F.col("last.pr_action").alias("final_action"),
        F.coalesce(F.col("last.pr_action").isin("opened", "reopened"), F.lit(False)).alias("is_open"))


def issue_close_latency(staged: DataFrame) -> DataFrame:
    issues = (staged.where((F.col("event_type") == "IssuesEvent") & F.col("repo_id").isNotNull()
                           & F.col("created_at").isNotNull())
              .select("repo_id", "created_at",
                      P.field_text("payload_json", "$.action").alias("action"),
                      P.field_long("payload_json", "$.issue.number").alias("issue_number")))
    return open_close_latency(issues, ["repo_id", "issue_number"], action="action",
                              ts="created_at").select(
        "repo_id", "issue_number", "opened_at", "closed_at", "latency_hours")


def new_repos_per_day(staged: DataFrame) -> DataFrame:
    creates = (staged.where((F.col("event_type") == "CreateEvent") & F.col("created_at").isNotNull())
               .select(utc_date("created_at").alias("event_date"), "event_id", "repo_id",
                       P.field_text("payload_json", "$.ref_type").alias("ref_type")))
    rt = F.col("ref_type")
    return creates.groupBy("event_date").agg(
        F.count_distinct(F.when(rt == "repository", F.col("repo_id"))).alias("new_repos"),
        F.count_distinct(F.when(rt == "branch", F.col("event_id"))).alias("new_branches"),
        F.count_distinct(F.when(rt == "tag", F.col("event_id"))).alias("new_tags"))


def fork_counts_per_repo(staged: DataFrame) -> DataFrame:
    forks = staged.where((F.col("event_type") == "ForkEvent") & F.col("repo_id").isNotNull())
    return forks.groupBy("repo_id").agg(
        F.count_distinct("event_id").alias("forks"),
        F.count_distinct("actor_id").alias("forkers"),
        F.max("created_at").alias("last_fork_at"))


def repo_rename_history(repos: DataFrame) -> DataFrame:
    named = F.struct(F.col("repo_key"), F.coalesce(F.col("repo_name"), F.lit("<null>")).alias("n"))
    per = repos.groupBy("repo_id").agg(
        F.count("*").alias("versions"),
        F.sort_array(F.collect_list(named)).alias("path"),
        F.min("valid_from").alias("first_valid_from"),
        F.max_by(F.col("repo_name"), F.col("is_current").cast("int")).alias("current_name"))
    return (per.where(F.col("versions") > 1)
            .select("repo_id", "versions",
                    F.array_join(F.transform("path", lambda x: x["n"]), " -> ").alias("name_path"),
                    "first_valid_from", "current_name"))


def actor_login_changes(staged: DataFrame) -> DataFrame:
    s = staged.where(F.col("actor_id").isNotNull() & F.col("actor_login").isNotNull()
                     & F.col("created_at").isNotNull())
    firsts = s.groupBy("actor_id", "actor_login").agg(F.min("created_at").alias("first_at"))
    per = firsts.groupBy("actor_id").agg(
        F.count("*").alias("logins"),
        F.sort_array(F.collect_list(F.struct("first_at", "actor_login"))).alias("path"))
    return (per.where(F.col("logins") > 1)
            .select("actor_id", "logins",
                    F.array_join(F.transform("path", lambda x: x["actor_login"]), " | ").alias("login_path"),
                    F.col("path")[1]["first_at"].alias("first_change_at")))


def repo_activity_by_hour_of_week(fact_wide: DataFrame) -> DataFrame:
    """Per repository id: fact events by ISO weekday (Monday = 1) and UTC hour."""
    f = fact_wide.where(F.col("repo_key").isNotNull() & F.col("event_timestamp").isNotNull())
    return f.groupBy("repo_id", (F.weekday("event_timestamp") + 1).cast("int").alias("day_of_week"),
                     F.hour("event_timestamp").cast("int").alias("hour_of_day")) \
        .agg(F.count("*").alias("events"))


def newcomers_per_repo_day(fact_wide: DataFrame) -> DataFrame:
    """Per repository id and day: actors whose first event on that repository falls on that day.

    First contributions are one partial minimum per (actor, repository) and
    task before the shuffle, so a hot repository or actor is combined early.
    """
    f = fact_wide.where(F.col("repo_key").isNotNull() & F.col("actor_key").isNotNull()
                        & F.col("event_timestamp").isNotNull())
    firsts = f.groupBy("repo_id", "actor_key").agg(F.min("event_timestamp").alias("first_at"))
    return (firsts.groupBy("repo_id", utc_date("first_at").alias("first_date"))
            .agg(F.count("*").alias("newcomers")))
