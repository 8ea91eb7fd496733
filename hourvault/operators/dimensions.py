"""Calendar and actor dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.operators.keys import add_dense_key

BOT_SUFFIX = "[bot]"


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def dim_date(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day of ``[start, end)``.

    ``day_of_week_num`` is the ISO weekday (Monday = 1) and ``week_number`` the
    ISO week, which sits beside the calendar ``year`` (2024-12-30 is week 1 of
    year 2024).
    """
    s, e = _as_date(start), _as_date(end)
    days = max(0, (e - s).days)
    d = F.date_add(F.lit(s), F.col("id").cast("int"))
    return (spark.range(days)
            .select(d.alias("full_date"))
            .select(
                F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_key"),
                "full_date",
                F.date_format("full_date", "EEEE").alias("day_of_week"),
                (F.weekday("full_date") + 1).cast("long").alias("day_of_week_num"),
                F.weekofyear("full_date").cast("long").alias("week_number"),
                F.date_format("full_date", "MMMM").alias("month_name"),
                F.month("full_date").cast("long").alias("month_number"),
                F.year("full_date").cast("long").alias("year"),
                (F.weekday("full_date") >= 5).alias("is_weekend")))


def latest_actor_logins(staged: DataFrame) -> DataFrame:
    """Latest login per non-NULL actor id.

    A hash aggregate (partial on the map side, so a hot actor is combined
    before the shuffle) reduces the rows to each login's latest time; only
    these few are compared per actor.  The maximum of (created_at, login)
    wins: NULL times rank below every timed row, and ties on time go to the
    greatest login, NULL logins last.
    """
    latest = F.max(F.struct(F.col("created_at"), F.col("actor_login")))
    return (staged.where(F.col("actor_id").isNotNull())
            .groupBy("actor_id", "actor_login").agg(F.max("created_at").alias("created_at"))
            .groupBy("actor_id")
            .agg(latest.alias("m"))
            .select("actor_id", F.col("m.actor_login").alias("actor_login")))


def dim_actor(staged: DataFrame) -> DataFrame:
    """Type-1 actor dimension: one row per actor id with key 1..N in actor_id order."""
    actors = latest_actor_logins(staged).withColumn(
        "is_bot", F.col("actor_login").endswith(BOT_SUFFIX))
    keyed = add_dense_key(actors, "actor_key", [F.col("actor_id").asc_nulls_first()], "actor_id")
    return keyed.select("actor_key", "actor_id", "actor_login", "is_bot")
