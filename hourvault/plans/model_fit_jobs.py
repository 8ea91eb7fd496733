"""Model jobs: bot scoring, pull-request closing and volume forecasting, as ``job(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourvault.operators import models
from hourvault.plans import settings
from hourvault.plans.warehouse import shared_warehouse

PR_TRAIN_BEFORE = "2025-02-14"


def bot_actor_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Score every actor for being automated from behaviour alone (logins only label the training set)."""
    wh = shared_warehouse(spark, root)
    return models.bot_scores(wh.staged_snapshot, wh.dim_actor)


def pr_close_within_day_model(spark: SparkSession, root: str, train_before: str = PR_TRAIN_BEFORE) -> DataFrame:
    """For each opened pull request, the probability it is closed within 24 hours."""
    wh = shared_warehouse(spark, root)
    return models.pr_close_within_day(models.pr_openings(wh.staged, wh.dim_actor), train_before)


def hourly_volume_forecast(spark: SparkSession, root: str, start: str = settings.CALENDAR_START,
                           end: str = settings.CALENDAR_END) -> DataFrame:
    """Forecast each hour of the day after the week from the same hour of the past days."""
    return models.hourly_forecast(shared_warehouse(spark, root).staged_snapshot, start, end)
