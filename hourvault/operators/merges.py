"""Incremental maintenance of published dimensions and the fact.

Parquet tables take no row-level updates, so every merge computes the whole
new table with joins and writes it as a new version; keys of rows that
already exist are kept and new rows are numbered after the greatest key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourvault.operators.keys import add_dense_key
from hourvault.operators.scd2 import name_runs, name_versions, scd2_from_versions
from hourvault.session import snapshot


def max_key(df: DataFrame, key: str) -> int:
    """The greatest key given so far, 0 if there is none."""
    return int(df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])


def actor_dim_upsert(published: DataFrame, built: DataFrame) -> DataFrame:
    """Type-1 upsert of a fresh actor dimension into the published one.

    Each published id keeps the row with its smallest key (exact repeats
    collapse); logins and bot flags come from the fresh build where it has the
    id; ids new to the dimension are numbered after the greatest published key.
    """
    kept = (published.groupBy("actor_id")
            .agg(F.min(F.struct("actor_key", "actor_login", "is_bot")).alias("k"))
            .select("actor_id", F.col("k.actor_key").alias("p_key"), F.col("k.actor_login").alias("p_login"),
                    F.col("k.is_bot").alias("p_bot")))
    b = built.select("actor_id", F.col("actor_login").alias("b_login"), F.col("is_bot").alias("b_bot"),
                     F.lit(True).alias("_built"))
    both = kept.join(b, "actor_id", "full")
    offset = max_key(published, "actor_key")
    new_ids = both.where(F.col("p_key").isNull()).select("actor_id")
    numbered = add_dense_key(new_ids, "_rank", [F.col("actor_id").asc()], "actor_id") \
        .select("actor_id", (F.col("_rank") + F.lit(offset)).alias("n_key"))
    merged = both.join(numbered, "actor_id", "left")
    in_built = F.col("_built").isNotNull()
    change = (F.when(F.col("p_key").isNull(), F.lit("inserted"))
              .when(~in_built, F.lit("retained"))
              .when(F.col("p_login").eqNullSafe(F.col("b_login")), F.lit("unchanged"))
              .otherwise(F.lit("updated")))
    return merged.select(
        F.coalesce("p_key", "n_key").alias("actor_key"), "actor_id",
        F.when(in_built, F.col("b_login")).otherwise(F.col("p_login")).alias("actor_login"),
        F.when(in_built, F.col("b_bot")).otherwise(F.col("p_bot")).alias("is_bot"),
        change.alias("change"))


def actor_dim_diff(published: DataFrame, built: DataFrame) -> DataFrame:
    """How each actor id differs between the published dimension and a fresh build."""
    pub = published.groupBy("actor_id").agg(
        F.count("*").alias("published_rows"),
        F.min(F.struct("actor_key", "actor_login")).alias("_first"))
    b = built.select("actor_id", F.col("actor_login").alias("built_login"), F.lit(True).alias("_built"))
    j = pub.join(b, "actor_id", "full")
    rows = F.coalesce(F.col("published_rows"), F.lit(0))
    status = (F.when(F.col("published_rows").isNull(), F.lit("new"))
              .when(F.col("_built").isNull(), F.lit("gone"))
              .when(rows > 1, F.lit("duplicated"))
              .when(~F.col("_first.actor_login").eqNullSafe(F.col("built_login")), F.lit("login_changed"))
              .otherwise(F.lit("same")))
    return j.select("actor_id", status.alias("status"), rows.cast("long").alias("published_rows"),
                    "built_login")


def repo_dim_scd2_merge(published: DataFrame, observations: DataFrame, last_key: int | None = None) -> DataFrame:
    """Extend a type-2 repository dimension with newly staged name observations, late ones included.

    A published row says that its repository had its name at ``valid_from``; that is all that is taken from it.
    Versions are built over these and the staged observations together, so the order of arrival doesn't matter.
    A version keeps the smallest published key whose rows all belong to it; versions
    without such a key are numbered after the greatest published one, or after ``last_key`` where ``published`` is only
    a part of the dimension.
    """
    seen = published.select("repo_key", "repo_id", "repo_name", F.col("valid_from").alias("created_at"))
    columns = ["repo_id", "repo_name", "created_at"]
    runs = snapshot(name_runs(observations.select(columns).unionByName(seen.select(columns))))
    version = F.struct("repo_id", "run", "repo_name")
    placed = seen.withColumnsRenamed({c: f"_{c}" for c in columns}).join(
        runs, (F.col("_repo_id") == F.col("repo_id")) & (F.col("_created_at") == F.col("created_at"))
        & F.col("_repo_name").eqNullSafe(F.col("repo_name")))
    keys = (placed.groupBy("repo_key").agg(F.min(version).alias("version"), F.max(version).alias("last"))
            .where(F.col("version") == F.col("last"))
            .groupBy("version").agg(F.min("repo_key").alias("repo_key"))
            .select(F.col("version.repo_id").alias("_repo_id"), F.col("version.run").alias("_run"),
                    F.col("version.repo_name").alias("_repo_name"), "repo_key"))
    versions = snapshot(scd2_from_versions(name_versions(runs)).join(
        keys, (F.col("_repo_id") == F.col("repo_id")) & (F.col("_run") == F.col("run"))
        & F.col("_repo_name").eqNullSafe(F.col("repo_name")), "left"))
    numbered = add_dense_key(versions.where("repo_key IS NULL"), "_rank",
                             [F.col("repo_id").asc(), F.col("valid_from").asc(), F.col("run").asc(),
                              F.col("repo_name").asc_nulls_last()], "repo_id")
    fresh = numbered.withColumn("repo_key", F.col("_rank") + F.lit(max_key(published, "repo_key") if last_key is None else last_key))
    rest = ["repo_key", "repo_id", "repo_name", "valid_from", "valid_to", "is_current"]
    return versions.where("repo_key IS NOT NULL").select(rest).unionByName(fresh.select(rest))
