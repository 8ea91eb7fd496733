"""Learned and statistical models over warehouse activity, trained with Spark ML.

Features are aggregates per actor or per pull request computed on the
cluster; the estimators are Spark ML's distributed ones, so no table is
gathered onto one machine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourvault.functions import payload as P
from hourvault.functions.times import hour_of

# event types whose share of an actor's activity is a feature
BEHAVIOUR_TYPES = ["PushEvent", "PullRequestEvent", "IssueCommentEvent", "WatchEvent", "CreateEvent",
                   "DeleteEvent", "IssuesEvent", "ForkEvent", "PullRequestReviewEvent", "ReleaseEvent"]


def actor_behaviour(staged: DataFrame) -> DataFrame:
    """Per actor: volume, type mix, spread over the day and week, repositories touched.

    Built from counts per (actor, hour of day) and per (actor, type), each an
    aggregate combined on the map side; login text is never used.
    """
    s = staged.where(F.col("actor_id").isNotNull())
    per_hour = (s.where(F.col("created_at").isNotNull())
                .groupBy("actor_id", F.hour("created_at").alias("h")).agg(F.count("*").alias("c")))
    tot_h = per_hour.groupBy("actor_id").agg(F.sum("c").alias("_t"))
    spread = (per_hour.join(tot_h, "actor_id")
              .withColumn("p", F.col("c") / F.col("_t"))
              .groupBy("actor_id").agg(
                  (-F.sum(F.col("p") * F.log2("p")) / F.log2(F.lit(24.0))).alias("hour_entropy"),
                  (F.count("*") / F.lit(24.0)).alias("hours_covered"),
                  F.sum(F.when(F.col("h") < 6, F.col("p")).otherwise(0.0)).alias("night_share"),
                  F.max("p").alias("peak_hour_share")))
    n = F.count("*")
    base = s.groupBy("actor_id").agg(
        F.log1p(n).alias("log_events"),
        F.log1p(F.count_distinct("repo_id")).alias("log_repos"),
        (F.count_distinct("repo_id") / n).alias("repos_per_event"),
        F.count_distinct(F.to_date("created_at")).alias("active_days"),
        F.coalesce(F.avg("push_commit_count"), F.lit(0.0)).alias("commits_per_push"),
        (F.count_distinct(hour_of("created_at")) / n).alias("hours_per_event"),
        *[(F.count_if(F.col("event_type") == t) / n).alias(f"share_{t}") for t in BEHAVIOUR_TYPES])
    return base.join(spread, "actor_id", "left").na.fill(0.0)


def _features(df: DataFrame, exclude: set[str]) -> list[str]:
    return [c for c, t in df.dtypes if c not in exclude and t in ("double", "float", "bigint", "int")]


def bot_scores(staged: DataFrame, actors: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Score every actor for automation from behaviour; trained on actors whose login marks bots.

    Actors with ``actor_id % holdout_mod == 0`` are held out from training so
    the score can be evaluated on them; every actor is scored.
    """
    feats = actor_behaviour(staged)
    data = actors.select("actor_id", F.col("is_bot").cast("double").alias("label")).join(feats, "actor_id", "left") \
        .na.fill(0.0, subset=[c for c in feats.columns if c != "actor_id"])
    cols = _features(feats, {"actor_id"})
    train = data.where(F.col("label").isNotNull() & (F.pmod("actor_id", F.lit(holdout_mod)) != 0))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        GBTClassifier(featuresCol="raw", labelCol="label", maxIter=40, maxDepth=4, seed=7),
    ]).fit(train)
    scored = model.transform(data)
    return scored.select("actor_id", vector_to_array("probability")[1].alias("bot_score"))


def _earlier(hourly: DataFrame, key: str, names: dict[str, str]) -> DataFrame:
    """Per key and hour, the logarithm of what was counted in all earlier hours."""
    before = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return hourly.select(key, "hour", *(F.log1p(F.coalesce(F.sum(count).over(before), F.lit(0))).alias(name)
                                        for count, name in names.items()))


def pr_openings(staged: DataFrame, actors: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """One row per pull request with features at its first opening and whether it closed in time.

    The label is NULL when the data ends before the horizon, also if the pull
    request has closed by then: with those that stayed open left out, late
    openings would look as if most of them closed.  Activity of the
    repository and the actor counts up to the hour before the opening.
    """
    prs = staged.where((F.col("event_type") == "PullRequestEvent") & F.col("repo_id").isNotNull()
                       & F.col("pr_number").isNotNull() & F.col("created_at").isNotNull())
    opened_first = F.min(F.when(F.col("pr_action") == "opened",
                                F.struct("created_at", "actor_id",
                                         F.length(P.field_text("payload_json", "$.pull_request.title"))
                                         .alias("title_length"))))
    per_pr = prs.groupBy("repo_id", "pr_number").agg(
        opened_first.alias("o"),
        F.min(F.when(F.col("pr_action") == "closed", F.col("created_at"))).alias("closed_at"))
    per_pr = per_pr.where(F.col("o").isNotNull()).select(
        "repo_id", "pr_number", F.col("o.created_at").alias("opened_at"), F.col("o.actor_id").alias("actor_id"),
        F.coalesce(F.col("o.title_length"), F.lit(0)).cast("double").alias("title_length"), "closed_at")
    data_end = staged.agg(F.max("created_at")).first()[0]
    timed = staged.where("created_at IS NOT NULL").withColumn("hour", hour_of("created_at"))
    newcomers = (timed.where("repo_id IS NOT NULL AND actor_id IS NOT NULL").groupBy("repo_id", "actor_id")
                 .agg(F.min("hour").alias("hour")).groupBy("repo_id", "hour").agg(F.count("*").alias("actors")))
    repo = _earlier(timed.where("repo_id IS NOT NULL").groupBy("repo_id", "hour").agg(
        F.count("*").alias("events"), F.count_if(F.col("event_type") == "PullRequestEvent").alias("prs"))
        .join(newcomers, ["repo_id", "hour"], "left"), "repo_id",
        {"events": "repo_log_events", "actors": "repo_log_actors", "prs": "repo_log_pr_events"})
    actor = _earlier(timed.where("actor_id IS NOT NULL").groupBy("actor_id", "hour").agg(
        F.count("*").alias("events"), F.count_if(F.col("pr_action") == "opened").alias("opens")), "actor_id",
        {"events": "actor_log_events", "opens": "actor_log_opens"})
    bots = actors.select("actor_id", F.coalesce(F.col("is_bot").cast("double"), F.lit(0.0)).alias("actor_is_bot"))
    horizon = F.timestamp_add("HOUR", F.lit(horizon_hours), "opened_at")
    closed_in_time = F.col("closed_at").isNotNull() & (F.col("closed_at") >= F.col("opened_at")) \
        & (F.col("closed_at") <= horizon)
    label = F.when(horizon <= F.lit(data_end), closed_in_time.cast("double"))
    return (per_pr.withColumn("hour", hour_of("opened_at"))
            .join(repo, ["repo_id", "hour"], "left").join(actor, ["actor_id", "hour"], "left").drop("hour").join(bots, "actor_id", "left")
            .withColumn("label", label)
            .withColumn("open_hour", F.hour("opened_at").cast("double"))
            .withColumn("open_weekday", F.weekday("opened_at").cast("double"))
            .na.fill(0.0, subset=["repo_log_events", "repo_log_actors", "repo_log_pr_events",
                                                "actor_log_events", "actor_log_opens", "actor_is_bot"]))


PR_FEATURES = ["title_length", "repo_log_events", "repo_log_actors", "repo_log_pr_events", "actor_log_events",
               "actor_log_opens", "actor_is_bot", "open_hour", "open_weekday"]


def pr_close_within_day(openings: DataFrame, train_before: str) -> DataFrame:
    """Probability that each pull request closes within the horizon, trained on earlier openings."""
    train = openings.where(F.col("label").isNotNull()
                           & (F.col("opened_at") < F.lit(train_before).cast("timestamp")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=PR_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]).fit(train)
    scored = model.transform(openings)
    p = vector_to_array("probability")[1]
    return scored.select("repo_id", "pr_number", "opened_at", p.alias("p_close_within_day"),
                         (p >= 0.5).alias("predicted_close_within_day"),
                         F.col("label").cast("boolean").alias("closed_within_day"),
                         (F.col("opened_at") >= F.lit(train_before).cast("timestamp")).alias("held_out"))


def hourly_forecast(staged: DataFrame, start: str, end: str) -> DataFrame:
    """Next day's volume per hour: the median of the same hour over past days of the same kind.

    Weekends carry markedly less activity than weekdays, so the history used
    for each hour is the past days of the target day's kind (weekday or
    weekend), or all past days when there is none of that kind.  The history
    is the complete hour series of [start, end), missing hours counted as 0,
    so a missing file widens the range instead of vanishing; the median keeps
    one bad hour from moving the forecast.
    """
    spark = staged.sparkSession
    s, e = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    n_hours = int((e - s).total_seconds() // 3600)
    target_weekend = e.weekday() >= 5
    spine = spark.range(n_hours).select(
        F.timestamp_add("HOUR", F.col("id"), F.lit(start).cast("timestamp")).alias("event_hour"))
    counts = staged.groupBy(hour_of("created_at").alias("event_hour")).agg(F.count("*").alias("events"))
    series = spine.join(counts, "event_hour", "left").select(
        "event_hour", F.coalesce("events", F.lit(0)).cast("double").alias("events"),
        (F.weekday("event_hour") >= 5).alias("weekend"))
    same_kind = series.where(F.col("weekend") == F.lit(target_weekend))
    history = same_kind if same_kind.limit(1).count() else series
    per_hod = history.groupBy(F.hour("event_hour").alias("hour_of_day")).agg(
        F.percentile("events", 0.5).alias("forecast_events"),
        F.percentile("events", 0.1).alias("low"), F.percentile("events", 0.9).alias("high"),
        F.count("*").alias("history_days"))
    return per_hod.select(
        F.timestamp_add("HOUR", F.col("hour_of_day"), F.lit(end).cast("timestamp")).alias("forecast_hour"),
        F.col("hour_of_day").cast("int"), "forecast_events", "low", "high", "history_days")
