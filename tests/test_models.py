"""Models evaluated on data they were not trained on."""

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from hourvault.operators import models
from hourvault.plans import model_fit_jobs
from hourvault.plans.warehouse import shared_warehouse
from tests.conftest import data_root


def test_bot_scores_separate_held_out_actors(spark):
    root = data_root("sf0.1")
    wh = shared_warehouse(spark, root)
    scores = model_fit_jobs.bot_actor_classifier(spark, root)
    assert scores.count() == wh.dim_actor.count()
    rows = wh.staged_snapshot.groupBy("actor_id").count()
    held_out = (scores.join(wh.dim_actor.select("actor_id", "is_bot"), "actor_id").join(rows, "actor_id")
                .where("actor_id % 5 = 0 AND is_bot IS NOT NULL AND count >= 10")
                .withColumn("label", F.col("is_bot").cast("double")))
    assert held_out.where("is_bot").count() >= 5 and held_out.where("NOT is_bot").count() >= 5
    assert scores.where("bot_score < 0 OR bot_score > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="bot_score", labelCol="label").evaluate(held_out)
    assert auc >= 0.9


def test_pr_model_learns_a_planted_pattern(spark):
    # made-up openings: bots' pull requests and those of new repositories close within the day, nine times out of ten
    rng = random.Random(8)
    rows = []
    for n in range(1200):
        features = {f: float(rng.randrange(5)) for f in models.PR_FEATURES} | {"actor_is_bot": float(rng.randrange(2))}
        quick = features["actor_is_bot"] == 1 or features["repo_log_events"] == 0
        rows.append((n % 40, n, f"2025-02-1{n % 6}", float(quick == (rng.random() < 0.9)), *features.values()))
    names = ", ".join(f"{f} double" for f in models.PR_FEATURES)
    openings = (spark.createDataFrame(rows, f"repo_id long, pr_number long, day string, label double, {names}")
                .withColumn("opened_at", F.col("day").cast("timestamp")))
    held_out = (models.pr_close_within_day(openings, "2025-02-14").where("held_out")
                .withColumn("label", F.col("closed_within_day").cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_close_within_day", labelCol="label").evaluate(held_out)
    assert held_out.count() > 300 and auc > 0.8


def test_pr_model_is_no_worse_than_the_base_rate_where_nothing_can_be_learned(spark):
    scored = model_fit_jobs.pr_close_within_day_model(spark, data_root("sf0.1")).where("closed_within_day IS NOT NULL")
    rate = scored.where("NOT held_out").agg(F.avg(F.col("closed_within_day").cast("double"))).first()[0]

    def loss(p):
        return F.avg(-F.log(F.when(F.col("closed_within_day"), p).otherwise(1 - p)))

    model, base, late = scored.where("held_out").agg(loss(F.col("p_close_within_day")), loss(F.lit(rate)),
                                                     F.max("opened_at").cast("string")).first()
    assert model < base + 0.05
    assert late <= "2025-02-16 00:00:00"  # later openings have no whole day after them


def test_later_events_leave_an_opening_unchanged(spark):
    wh = shared_warehouse(spark, data_root("sf0.01"))
    columns = ["repo_id", "pr_number", "opened_at", *models.PR_FEATURES]

    def openings(staged):
        return {tuple(r) for r in models.pr_openings(staged, wh.dim_actor).where("opened_at < '2025-02-13'")
                .select(columns).collect()}

    known_then = openings(wh.staged.where("created_at < '2025-02-13'"))
    assert known_then and known_then == openings(wh.staged)


def test_forecast_of_a_held_out_day_is_close(spark):
    root = data_root("sf0.1")
    staged = shared_warehouse(spark, root).staged_snapshot
    forecast = models.hourly_forecast(staged, "2025-02-10", "2025-02-16")
    actual = (staged.where("created_at >= '2025-02-16' AND created_at < '2025-02-17'")
              .groupBy(F.hour("created_at").alias("hour_of_day")).count())
    errors = (forecast.join(actual, "hour_of_day")
              .select((F.abs(F.col("forecast_events") - F.col("count")) / F.col("count")).alias("e")))
    median_error = errors.agg(F.percentile("e", 0.5)).first()[0]
    assert forecast.count() == 24
    assert median_error < 0.25
