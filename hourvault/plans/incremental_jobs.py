"""Incremental maintenance jobs: dimension upserts and merges, and appending landed files to the fact."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.functions.times import file_date
from hourvault.operators import fact as fact_ops
from hourvault.operators import merges, staging
from hourvault.operators.quarantine import exclude_hours
from hourvault.plans.model_jobs import DIM_ACTOR_SQL_CTE, DIM_REPO_SQL_CTE, STAGED_SQL, model_sql, with_ctes
from hourvault.plans.publishing import fresh_folder
from hourvault.plans.warehouse import MODEL_COLUMNS, shared_warehouse
from hourvault.session import has_data, snapshot, snapshot_counted, use_utc
from hourvault.sources import tables
from hourvault.sources.published import PublishedTable

ACTOR_DIM_UPSERT_SQL = with_ctes(STAGED_SQL, DIM_ACTOR_SQL_CTE, query="""
SELECT coalesce(k.actor_key, (SELECT coalesce(max(actor_key), 0) FROM actor_dim_published)
                + row_number() OVER (PARTITION BY k.actor_key IS NULL ORDER BY coalesce(k.actor_id, b.actor_id)))
         AS actor_key,
       coalesce(k.actor_id, b.actor_id) AS actor_id,
       CASE WHEN b.actor_id IS NOT NULL THEN b.actor_login ELSE k.actor_login END AS actor_login,
       CASE WHEN b.actor_id IS NOT NULL THEN b.is_bot ELSE k.is_bot END AS is_bot,
       CASE WHEN k.actor_id IS NULL THEN 'inserted' WHEN b.actor_id IS NULL THEN 'retained'
            WHEN k.actor_login IS NOT DISTINCT FROM b.actor_login THEN 'unchanged' ELSE 'updated' END AS change
FROM (SELECT actor_id, arg_min(actor_key, (actor_key, actor_login, is_bot)) AS actor_key,
             arg_min(actor_login, (actor_key, actor_login, is_bot)) AS actor_login,
             arg_min(is_bot, (actor_key, actor_login, is_bot)) AS is_bot
      FROM actor_dim_published GROUP BY 1) k
FULL JOIN dim_actor b ON k.actor_id = b.actor_id""")


def _merged_actors(spark: SparkSession, root: str) -> DataFrame:
    return merges.actor_dim_upsert(tables.actor_dim_published(spark, root), shared_warehouse(spark, root).dim_actor)


def publish_actor_dim(spark: SparkSession, root: str, dims_root: str) -> int:
    """Merge the fresh actor dimension into the published one and commit it as a new version."""
    return PublishedTable(spark, dims_root, "dim_actor").publish(_merged_actors(spark, root).drop("change"))


def actor_dim_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 upsert of the fresh actor dimension into the published one, keeping existing keys.

    The result is published as a new version; returned are its rows, each with what changed.
    """
    merged = snapshot(_merged_actors(spark, root))
    PublishedTable(spark, fresh_folder(spark, "dimensions"), "dim_actor").publish(merged.drop("change"))
    return merged


PUBLISHED_ACTOR_DIM_DIFF_SQL = with_ctes(STAGED_SQL, DIM_ACTOR_SQL_CTE, query="""
SELECT coalesce(p.actor_id, b.actor_id) AS actor_id,
       CASE WHEN p.actor_id IS NULL THEN 'new' WHEN b.actor_id IS NULL THEN 'gone'
            WHEN p.n > 1 THEN 'duplicated'
            WHEN p.login IS DISTINCT FROM b.actor_login THEN 'login_changed' ELSE 'same' END AS status,
       coalesce(p.n, 0) AS published_rows, b.actor_login AS built_login
FROM (SELECT actor_id, count(*) AS n, arg_min(actor_login, (actor_key, actor_login)) AS login
      FROM actor_dim_published GROUP BY 1) p
FULL JOIN dim_actor b ON p.actor_id = b.actor_id""")


def published_actor_dim_diff(spark: SparkSession, root: str) -> DataFrame:
    """What republishing the actor dimension would change, per actor id."""
    published = tables.actor_dim_published(spark, root)
    return merges.actor_dim_diff(published, shared_warehouse(spark, root).dim_actor)


REPO_DIM_SCD2_MERGE_SQL = with_ctes(STAGED_SQL, """
seen_names AS (
  SELECT repo_id, repo_name, created_at FROM staged
  UNION ALL SELECT repo_id, repo_name, valid_from FROM repo_dim_published)""",
                                    DIM_REPO_SQL_CTE.replace("FROM staged", "FROM seen_names"), """
placed AS (
  SELECT DISTINCT p.repo_key, r.repo_id, r.repo_name, r.run FROM repo_dim_published p
  JOIN repo_runs r ON p.repo_id = r.repo_id AND p.valid_from = r.created_at
                      AND p.repo_name IS NOT DISTINCT FROM r.repo_name),
kept_keys AS (
  SELECT repo_id, repo_name, run, min(repo_key) AS repo_key FROM placed
  WHERE repo_key IN (SELECT repo_key FROM placed GROUP BY 1 HAVING count(*) = 1) GROUP BY 1, 2, 3)""", query="""
SELECT coalesce(k.repo_key, (SELECT coalesce(max(repo_key), 0) FROM repo_dim_published)
                + row_number() OVER (PARTITION BY k.repo_key IS NULL
                                     ORDER BY n.repo_id, n.valid_from, n.run, n.repo_name NULLS LAST)) AS repo_key,
       n.repo_id, n.repo_name, n.valid_from,
       coalesce(n.next_from, TIMESTAMP '9999-12-31 00:00:00') AS valid_to, n.next_from IS NULL AS is_current
FROM repo_next n LEFT JOIN kept_keys k
  ON n.repo_id = k.repo_id AND n.run = k.run AND n.repo_name IS NOT DISTINCT FROM k.repo_name""")


def publish_repo_dim(spark: SparkSession, root: str, dims_root: str) -> int:
    """Extend the published repository dimension by the names in the landed lines and commit it as a new version."""
    merged = merges.repo_dim_scd2_merge(tables.repo_dim_published(spark, root), shared_warehouse(spark, root).staged_snapshot)
    return PublishedTable(spark, dims_root, "dim_repo").publish(merged)


def repo_dim_scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """The published type-2 repository dimension extended with the names seen in the landed lines, as published anew."""
    folder = fresh_folder(spark, "dimensions")
    publish_repo_dim(spark, root, folder)
    return PublishedTable(spark, folder, "dim_repo").read()


# --- appending fact hours exactly once -------------------------------------------------

def _record_load(files: DataFrame, load: str, ledger_path: str) -> None:
    # one file, so the whole load is recorded or none of it
    files.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(ledger_path)


def append_fact_files(spark: SparkSession, warehouse: str, raw: DataFrame, actors: DataFrame, repos: DataFrame,
                      dates: DataFrame) -> int:
    """Append the fact rows of landed hourly files that are not in the fact yet; returns the number of files.

    Rows go to a folder of their own.  They count from the moment the ledger names that folder together with
    its files, so a stop before it leaves nothing behind that readers see, and the files are appended again.

    Keys are looked up once and stored.  So the dimensions must know the new files' actors and repositories already,
    and keep their keys for good, as merged ones do (``operators.merges``).  Where late events change the
    history of a repository whose events are stored, ``upkeep.update_model`` writes the dates concerned again; this job doesn't.
    """
    ledger_path = f"{warehouse}/fact_ledger"
    landed = raw.select("source_file").distinct()
    if has_data(spark, ledger_path):
        landed = landed.join(spark.read.parquet(ledger_path), "source_file", "left_anti")
    files, count = snapshot_counted(landed)
    if count:
        load = f"load-{uuid.uuid4().hex}"
        rows = staging.stage_events(raw.join(files, "source_file", "left_semi")).select(MODEL_COLUMNS)
        (fact_ops.attach_keys(rows, actors, repos, dates).withColumnRenamed("created_at", "event_timestamp")
         .select(fact_ops.FACT_COLUMNS).write.parquet(f"{warehouse}/fact_rows/load={load}"))
        _record_load(files, load, ledger_path)
    return count


def read_appended_fact(spark: SparkSession, warehouse: str, quarantined: DataFrame) -> DataFrame:
    """The appended fact without the hours that are quarantined now; no key is looked up."""
    loads = spark.read.parquet(f"{warehouse}/fact_ledger").select("load").distinct()
    rows = spark.read.parquet(f"{warehouse}/fact_rows").join(loads, "load", "left_semi")
    return exclude_hours(rows, quarantined, ts="event_timestamp").select(fact_ops.FACT_COLUMNS)


INCREMENTAL_FACT_APPEND_SQL = model_sql("SELECT * FROM fact")


def incremental_fact_append(spark: SparkSession, root: str, split_day: str = "2025-02-13") -> DataFrame:
    """Append the week's fact hours in two loads (and a repeated one) and read the result.

    Keys are those of the landing folder's model. Quarantined hours are applied when reading, since the insert-only log may
    list an hour only after its first rows were appended.
    """
    use_utc(spark)
    wh = shared_warehouse(spark, root)
    warehouse = fresh_folder(spark, "fact-append")
    raw = tables.raw_events(spark, root)
    first = raw.where(file_date("source_file") <= F.lit(split_day).cast("date"))
    for landed in (first, raw, raw):
        append_fact_files(spark, warehouse, landed, wh.dim_actor, wh.dim_repo, wh.dim_date)
    return read_appended_fact(spark, warehouse, wh.quarantined_hours)
