"""Profiles of raw event lines: type mix, reproducible samples and payload structure.

Malformed lines are skipped, never fatal; a missing type is profiled as
``UNKNOWN``.  Samples are chosen by a total order (file hour, event time, id,
line) so the same input always yields the same sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourvault.functions import payload as P
from hourvault.functions.times import file_hour, parse_event_time

UNKNOWN = "UNKNOWN"


def parsed_lines(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("corrupt_record").isNull())


def type_distribution(raw: DataFrame) -> DataFrame:
    return (parsed_lines(raw)
            .groupBy(F.coalesce(F.col("type"), F.lit(UNKNOWN)).alias("event_type"))
            .agg(F.count("*").alias("event_count"))
            .orderBy(F.col("event_count").desc(), F.col("event_type").asc()))


def top_types(distribution: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("event_count").desc(), F.col("event_type").asc()]
    top = distribution.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "event_type", "event_count")


def first_sample_per_type(raw: DataFrame, types: list[str]) -> DataFrame:
    """The first whole line of each wanted type by (file hour, valid time, id, line_no).

    The lines are compared without their payload; it is fetched for the chosen ones, one per wanted type.
    """
    lines = parsed_lines(raw).where(F.col("type").isin(types))
    ts = parse_event_time("created_at")
    order = F.struct(
        file_hour("source_file").isNull().alias("a"), file_hour("source_file").alias("b"),
        ts.isNull().alias("c"), ts.alias("d"), F.col("id").isNull().alias("e"), F.col("id").alias("f"),
        F.col("line_no").alias("g"), F.col("source_file").alias("h"))
    first = (lines.groupBy(F.col("type").alias("event_type")).agg(F.min(order).alias("m"))
             .select("event_type", F.col("m.h").alias("source_file"), F.col("m.g").alias("line_no")))
    return (lines.withColumnRenamed("type", "event_type")
            .join(F.broadcast(first), ["event_type", "source_file", "line_no"])
            .dropDuplicates(["event_type"])  # a line can be there twice
            .select("event_type", "source_file", "line_no", "id", "created_at", "payload"))


def payload_field_presence(raw: DataFrame, type_a: str, type_b: str) -> DataFrame:
    """Top-level payload keys of two types: rows of each type carrying the key, and who shares it."""
    lines = parsed_lines(raw).where(F.col("type").isin(type_a, type_b))
    keys = lines.select("type", F.explode(F.array_distinct(P.top_level_keys("payload"))).alias("field"))
    per = keys.groupBy("field").agg(F.count_if(F.col("type") == type_a).alias("rows_a"),
                                    F.count_if(F.col("type") == type_b).alias("rows_b"))
    presence = (F.when((F.col("rows_a") > 0) & (F.col("rows_b") > 0), F.lit("shared"))
                .when(F.col("rows_a") > 0, F.lit("only_a")).otherwise(F.lit("only_b")))
    return per.select("field", "rows_a", "rows_b", presence.alias("presence"))


def files_of_day(raw: DataFrame, day: str) -> DataFrame:
    return raw.where(F.col("source_file").startswith(f"{day}-"))


def sampled_type_distribution(raw: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Type mix estimated from a Bernoulli sample of lines.

    Each line is kept by a hash of its (file, line) identity and the seed, so
    a retried task keeps exactly the same lines.
    """
    scale = 1_000_000
    bucket = F.pmod(F.xxhash64(F.col("source_file"), F.col("line_no"), F.lit(seed)), F.lit(scale))
    kept = parsed_lines(raw).where(bucket < F.lit(int(round(fraction * scale))))
    return (kept.groupBy(F.coalesce(F.col("type"), F.lit(UNKNOWN)).alias("event_type"))
            .agg(F.count("*").alias("sampled_lines"))
            .withColumn("est_count", F.round(F.col("sampled_lines") / F.lit(fraction)).cast("long")))


def payload_schema_drift(staged: DataFrame) -> DataFrame:
    """Per date and type: pushes without commits / pull requests without pull_request; empty lists."""
    s = staged.where(F.col("event_type").isin("PushEvent", "PullRequestEvent"))
    keys = P.top_level_keys("payload_json")
    wanted = F.when(F.col("event_type") == "PushEvent", F.lit("commits")).otherwise(F.lit("pull_request"))
    has_key = F.coalesce(F.array_contains(keys, wanted), F.lit(False))
    empty = (F.col("event_type") == "PushEvent") & (F.coalesce(P.array_length("payload_json", "$.commits"), F.lit(-1)) == 0)
    return s.groupBy("source_date", "event_type").agg(
        F.count("*").alias("rows"), F.count_if(~has_key).alias("missing_field"),
        F.count_if(empty).alias("empty_list"))


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    ts = parse_event_time("created_at")
    lines = parsed_lines(raw).where(ts.isNotNull())
    fh = file_hour("source_file")
    lag = F.timestamp_diff("HOUR", F.date_trunc("hour", ts), fh)
    return lines.groupBy(fh.alias("file_hour"), lag.cast("long").alias("lag_hours")) \
        .agg(F.count("*").alias("lines"))
