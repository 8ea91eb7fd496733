"""Behavioural and approximate analytics jobs as ``job(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.functions.times import utc_date, week_start
from hourvault.operators import behaviour, serving
from hourvault.operators.overlap import most_similar_sets
from hourvault.plans import settings
from hourvault.plans.model_jobs import DIM_REPO_SQL_CTE, STAGED_SQL, with_ctes
from hourvault.plans.warehouse import shared_warehouse

AS_OF = "2025-02-14 12:00:00"

ACTOR_SESSIONS_SQL = with_ctes(STAGED_SQL, query="""
SELECT actor_id, CAST(sum(is_new) OVER (PARTITION BY actor_id ORDER BY session_start
                                          ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_no,
       session_start, session_end, events FROM (
  SELECT actor_id, session, min(created_at) AS session_start, max(created_at) AS session_end,
         count(*) AS events, 1 AS is_new
  FROM (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(created_at) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
                    OVER (PARTITION BY actor_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session
        FROM (SELECT *, lag(created_at) OVER (PARTITION BY actor_id ORDER BY created_at) AS prev
              FROM (SELECT DISTINCT actor_id, event_id, created_at FROM staged
                    WHERE actor_id IS NOT NULL AND created_at IS NOT NULL)))
  GROUP BY 1, 2)""")


def actor_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each actor's activity cut into sessions at gaps longer than ``gap_minutes``."""
    staged = shared_warehouse(spark, root).staged_snapshot
    events = (staged.where(F.col("actor_id").isNotNull() & F.col("created_at").isNotNull())
              .select("actor_id", "event_id", "created_at").distinct())
    return behaviour.sessions(events, gap_minutes=gap_minutes)


_COHORT_CTES = (f"""
days AS (SELECT DISTINCT actor_id, CAST(created_at AS DATE) AS day FROM staged
         WHERE actor_id IS NOT NULL AND created_at >= TIMESTAMP '{settings.CALENDAR_START}'
           AND created_at < TIMESTAMP '{settings.CALENDAR_END}')""",
                 """
firsts AS (SELECT actor_id, min(day) AS cohort_date FROM days GROUP BY 1)""")

DAILY_COHORT_RETENTION_SQL = with_ctes(STAGED_SQL, *_COHORT_CTES, query=f"""
SELECT g.cohort_date, CAST(g.day_offset AS INTEGER) AS day_offset, z.cohort_size,
       coalesce(a.active_actors, 0) AS active_actors
FROM (SELECT cohort_date, unnest(range(0, date_diff('day', cohort_date, DATE '{settings.WEEK_LAST_DAY}') + 1))
             AS day_offset
      FROM (SELECT DISTINCT cohort_date FROM firsts)) g
JOIN (SELECT cohort_date, count(*) AS cohort_size FROM firsts GROUP BY 1) z ON z.cohort_date = g.cohort_date
LEFT JOIN (SELECT f.cohort_date, date_diff('day', f.cohort_date, d.day) AS day_offset, count(*) AS active_actors
           FROM days d JOIN firsts f ON f.actor_id = d.actor_id GROUP BY 1, 2) a
  ON a.cohort_date = g.cohort_date AND a.day_offset = g.day_offset""")


def daily_cohort_retention(spark: SparkSession, root: str, start: str = settings.CALENDAR_START,
                           end: str = settings.CALENDAR_END) -> DataFrame:
    """Actors grouped by first active day of the week, and how many return on each later day."""
    staged = shared_warehouse(spark, root).staged_snapshot
    return behaviour.cohort_retention(staged, start, end)


HOURLY_VOLUME_ANOMALIES_SQL = with_ctes(STAGED_SQL, query=f"""
SELECT event_hour, events, median_events, mad,
       CASE WHEN mad <> 0 THEN (events - median_events) / (1.4826 * mad) END AS robust_z,
       CASE WHEN mad <> 0 THEN abs((events - median_events) / (1.4826 * mad)) > 3
            ELSE events <> median_events END AS is_anomaly
FROM (SELECT *, CAST(quantile_cont(abs(events - median_events), 0.5) OVER () AS DOUBLE) AS mad
      FROM (SELECT *, CAST(quantile_cont(events, 0.5) OVER () AS DOUBLE) AS median_events
            FROM (SELECT h.event_hour, coalesce(c.n, 0) AS events
                  FROM range(TIMESTAMP '{settings.CALENDAR_START}', TIMESTAMP '{settings.CALENDAR_END}',
                             INTERVAL 1 HOUR) h(event_hour)
                  LEFT JOIN (SELECT date_trunc('hour', created_at) AS event_hour, count(*) AS n
                             FROM staged GROUP BY 1) c ON c.event_hour = h.event_hour)))""")


def hourly_volume_anomalies(spark: SparkSession, root: str, start: str = settings.CALENDAR_START,
                            end: str = settings.CALENDAR_END) -> DataFrame:
    """Hours of the week whose staged volume is far from typical (median/MAD robust score)."""
    staged = shared_warehouse(spark, root).staged_snapshot
    return behaviour.hourly_volume_anomalies(staged, start, end)


REPO_NAME_AS_OF_SQL = with_ctes(STAGED_SQL, DIM_REPO_SQL_CTE, query=f"""
SELECT repo_id, repo_key, repo_name FROM dim_repo
WHERE valid_from <= TIMESTAMP '{AS_OF}' AND TIMESTAMP '{AS_OF}' < valid_to""")


def repo_name_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Every repository's name at a chosen moment, from the type-2 history."""
    dim = shared_warehouse(spark, root).dim_repo
    t = F.lit(as_of).cast("timestamp")
    return dim.where((F.col("valid_from") <= t) & (t < F.col("valid_to"))).select("repo_id", "repo_key", "repo_name")


def approx_weekly_active_repos(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active repository ids per week (HyperLogLog++, about 1% error)."""
    wide = shared_warehouse(spark, root).fact_snapshot.where(F.col("repo_key").isNotNull())
    return (behaviour.approx_distinct_per(wide, week_start("event_timestamp").alias("week_start"),
                                          "repo_id", "est_active_repos")
            .orderBy("week_start"))


def approx_daily_distinct_actors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct actors per UTC day (HyperLogLog++, about 1% error)."""
    staged = shared_warehouse(spark, root).staged_snapshot
    s = staged.where(F.col("actor_id").isNotNull() & F.col("created_at").isNotNull())
    return behaviour.approx_distinct_per(s, utc_date("created_at").alias("event_date"), "actor_id", "est_actors")


def approx_pr_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of pull-request latency with bounded rank error."""
    latency = serving.pr_merge_latency(shared_warehouse(spark, root).fact)
    return behaviour.approx_latency_quantiles(latency)


APPROX_HEAVY_HITTER_REPOS_SQL = with_ctes(STAGED_SQL, query="""
SELECT repo_id, count(*) AS est_events FROM staged WHERE repo_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM staged WHERE repo_id IS NOT NULL)""")


def approx_heavy_hitter_repos(spark: SparkSession, root: str) -> DataFrame:
    """Repositories holding at least one percent of all staged events."""
    staged = shared_warehouse(spark, root).staged_snapshot
    return behaviour.heavy_hitters(staged.where(F.col("repo_id").isNotNull()), "repo_id")


RELATED_REPOS_SQL = with_ctes(STAGED_SQL, """
stars AS (SELECT DISTINCT actor_id, repo_id FROM staged
          WHERE event_type = 'WatchEvent' AND actor_id IS NOT NULL AND repo_id IS NOT NULL),
audience AS (SELECT repo_id, count(*) AS n FROM stars GROUP BY 1),
shared AS (SELECT a.repo_id, b.repo_id AS related_repo_id, count(*) AS shared_actors
           FROM stars a JOIN stars b ON a.actor_id = b.actor_id AND a.repo_id <> b.repo_id GROUP BY 1, 2),
scored AS (SELECT s.*, s.shared_actors / (a.n + b.n - s.shared_actors) AS similarity
           FROM shared s JOIN audience a ON s.repo_id = a.repo_id JOIN audience b ON s.related_repo_id = b.repo_id)""", query="""
SELECT repo_id, CAST(row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, shared_actors DESC, related_repo_id)
                     AS INTEGER) AS rank, related_repo_id, shared_actors, similarity
FROM scored QUALIFY rank <= 5""")


def related_repos(spark: SparkSession, root: str) -> DataFrame:
    """For each repository the five others whose stargazers overlap most with its own, as recommendations."""
    stars = shared_warehouse(spark, root).staged_snapshot.where(F.col("event_type") == "WatchEvent")
    return (most_similar_sets(stars, k=5)
            .withColumnsRenamed({"other": "related_repo_id", "shared": "shared_actors"}))
