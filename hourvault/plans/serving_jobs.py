"""Serving and activity-report jobs, each as ``job(spark, root)``.

The SQL constants state the same results over the landed tables; the test
suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.operators import reports, serving
from hourvault.plans.model_jobs import (DIM_REPO_SQL_CTE, STAGED_SQL, model_sql, with_ctes)
from hourvault.plans.warehouse import shared_warehouse

# fact rows joined to their repository version (repo_id through repo_key)
_FACT_REPO = "(SELECT f.*, r.repo_id FROM fact f JOIN dim_repo r ON f.repo_key = r.repo_key)"

# --- the four published tables ------------------------------------------------

WEEKLY_ACTIVE_REPOS_SQL = model_sql("""
SELECT date_trunc('week', event_timestamp) AS week_start, count(DISTINCT repo_key) AS active_repo_count
FROM fact WHERE repo_key IS NOT NULL GROUP BY 1 ORDER BY 1""")


def weekly_active_repos(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active repository versions per Monday-based week."""
    return serving.weekly_active(shared_warehouse(spark, root).fact)


PR_MERGE_LATENCY_SQL = model_sql("""
SELECT repo_key, pr_number, opened_at, closed_at, date_diff('hour', opened_at, closed_at) AS latency_hours
FROM (SELECT repo_key, pr_number,
             min(event_timestamp) FILTER (WHERE pr_action = 'opened') AS opened_at,
             min(event_timestamp) FILTER (WHERE pr_action = 'closed') AS closed_at
      FROM fact WHERE repo_key IS NOT NULL AND pr_number IS NOT NULL GROUP BY 1, 2)
WHERE opened_at IS NOT NULL AND closed_at IS NOT NULL AND closed_at >= opened_at""")


def pr_merge_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hours from a pull request's first opening to its first closing, per repository version."""
    return serving.pr_merge_latency(shared_warehouse(spark, root).fact)


TOP_EVENT_TYPES_SQL = model_sql("""
SELECT event_type, count(*) AS event_count FROM fact GROUP BY 1
ORDER BY event_count DESC, event_type ASC NULLS LAST""")


def top_event_types(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per event type, largest first, no limit."""
    return serving.top_event_types(shared_warehouse(spark, root).fact_rows)


STARS_PER_DAY_SQL = model_sql("""
SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS star_count
FROM fact WHERE event_type = 'WatchEvent' GROUP BY 1 ORDER BY 1 NULLS LAST""")


def stars_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily WatchEvent rows in the fact; days without stars are absent."""
    return serving.stars_per_day(shared_warehouse(spark, root).fact_rows)


# --- variants keyed by repository id ----------------------------------------------

WEEKLY_ACTIVE_REPOS_BY_REPO_ID_SQL = model_sql(f"""
SELECT date_trunc('week', event_timestamp) AS week_start, count(DISTINCT repo_id) AS active_repo_count
FROM {_FACT_REPO} GROUP BY 1 ORDER BY 1""")


def weekly_active_repos_by_repo_id(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active repositories per week by id, so a renamed repository counts once."""
    wide = shared_warehouse(spark, root).fact_snapshot.where(F.col("repo_key").isNotNull())
    return serving.weekly_active(wide, key="repo_id")


PR_MERGE_LATENCY_BY_REPO_ID_SQL = model_sql(f"""
SELECT repo_id, pr_number, opened_at, closed_at, date_diff('hour', opened_at, closed_at) AS latency_hours
FROM (SELECT repo_id, pr_number,
             min(event_timestamp) FILTER (WHERE pr_action = 'opened') AS opened_at,
             min(event_timestamp) FILTER (WHERE pr_action = 'closed') AS closed_at
      FROM {_FACT_REPO} WHERE pr_number IS NOT NULL GROUP BY 1, 2)
WHERE opened_at IS NOT NULL AND closed_at IS NOT NULL AND closed_at >= opened_at""")


def pr_merge_latency_by_repo_id(spark: SparkSession, root: str) -> DataFrame:
    """Pull-request latency by repository id, keeping pull requests that span a rename."""
    wide = shared_warehouse(spark, root).fact_snapshot.where(F.col("repo_key").isNotNull())
    return serving.pr_merge_latency(wide, key="repo_id")


# --- activity reports ---------------------------------------------------------------

DAILY_EVENT_TYPE_COUNTS_SQL = model_sql("""
SELECT CAST(event_timestamp AS DATE) AS event_date, event_type, count(*) AS event_count
FROM fact GROUP BY 1, 2""")


def daily_event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per UTC day and event type."""
    return reports.daily_event_type_counts(shared_warehouse(spark, root).fact_rows)


HOURLY_EVENT_VOLUME_SQL = model_sql("""
SELECT date_trunc('hour', event_timestamp) AS event_hour, count(*) AS events,
       count(DISTINCT actor_key) AS actors, count(DISTINCT repo_key) AS repos
FROM fact WHERE event_timestamp IS NOT NULL GROUP BY 1""")


def hourly_event_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per event hour: fact rows, distinct actors and distinct repository versions."""
    return reports.hourly_event_volume(shared_warehouse(spark, root).fact)


REPO_DAILY_ACTIVITY_SQL = model_sql(f"""
SELECT repo_id, CAST(event_timestamp AS DATE) AS activity_date, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'PushEvent') AS pushes,
       CAST(coalesce(sum(push_commit_count), 0) AS BIGINT) AS commits,
       count(*) FILTER (WHERE event_type = 'WatchEvent') AS stars,
       count(DISTINCT actor_key) AS actors
FROM {_FACT_REPO} WHERE event_timestamp IS NOT NULL GROUP BY 1, 2""")


def repo_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per repository id and day: events, pushes, commits, stars and distinct actors."""
    return reports.repo_daily_activity(shared_warehouse(spark, root).fact_snapshot)


ACTOR_ACTIVITY_SUMMARY_SQL = model_sql("""
SELECT f.actor_key, a.actor_id, a.actor_login, a.is_bot, count(*) AS events,
       min(f.event_timestamp) AS first_seen, max(f.event_timestamp) AS last_seen,
       count(DISTINCT r.repo_id) AS repos, count(DISTINCT CAST(f.event_timestamp AS DATE)) AS active_days
FROM fact f JOIN dim_actor a ON f.actor_key = a.actor_key
LEFT JOIN dim_repo r ON f.repo_key = r.repo_key
WHERE f.actor_key IS NOT NULL GROUP BY 1, 2, 3, 4""")


def actor_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per actor: volume, first and last activity, distinct repositories and active days."""
    wh = shared_warehouse(spark, root)
    return reports.actor_activity_summary(wh.fact_snapshot, wh.dim_actor)


TOP_STARRED_REPOS_SQL = model_sql(f"""
SELECT CAST(row_number() OVER (ORDER BY stars DESC, repo_id) AS INTEGER) AS rank, repo_id,
       (SELECT repo_name FROM dim_repo c WHERE c.repo_id = t.repo_id AND c.is_current) AS current_name,
       stars
FROM (SELECT repo_id, count(*) AS stars FROM {_FACT_REPO} WHERE event_type = 'WatchEvent'
      GROUP BY 1 ORDER BY stars DESC, repo_id LIMIT 10) t""")


def top_starred_repos(spark: SparkSession, root: str) -> DataFrame:
    """The ten most starred repository ids, under their current name."""
    wh = shared_warehouse(spark, root)
    return reports.top_starred_repos(wh.fact_snapshot, wh.dim_repo)


TOP_COMMITTERS_SQL = model_sql("""
SELECT CAST(row_number() OVER (ORDER BY commits DESC, actor_id) AS INTEGER) AS rank,
       actor_id, actor_login, commits
FROM (SELECT a.actor_id, a.actor_login, CAST(coalesce(sum(f.push_commit_count), 0) AS BIGINT) AS commits
      FROM fact f JOIN dim_actor a ON f.actor_key = a.actor_key
      WHERE f.event_type = 'PushEvent' AND NOT coalesce(a.is_bot, false)
      GROUP BY 1, 2 ORDER BY commits DESC, actor_id LIMIT 10)""")


def top_committers(spark: SparkSession, root: str) -> DataFrame:
    """The ten non-bot actors who pushed the most commits."""
    wh = shared_warehouse(spark, root)
    return reports.top_committers(wh.fact_snapshot, wh.dim_actor)


BOT_ACTIVITY_SHARE_SQL = model_sql("""
SELECT CAST(f.event_timestamp AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE a.is_bot) AS bot_events,
       CAST(count(*) FILTER (WHERE a.is_bot) AS DOUBLE) / count(*) AS bot_share
FROM fact f JOIN dim_actor a ON f.actor_key = a.actor_key
WHERE f.event_timestamp IS NOT NULL GROUP BY 1""")


def bot_activity_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's fact events made by bot accounts."""
    wh = shared_warehouse(spark, root)
    return reports.bot_activity_share(wh.fact_snapshot, wh.dim_actor)


COMMIT_VOLUME_PER_DAY_SQL = model_sql("""
SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS pushes,
       CAST(coalesce(sum(push_commit_count), 0) AS BIGINT) AS commits,
       count(*) FILTER (WHERE push_commit_count IS NULL) AS pushes_without_list,
       count(*) FILTER (WHERE push_commit_count = 0) AS empty_pushes
FROM fact WHERE event_type = 'PushEvent' AND event_timestamp IS NOT NULL GROUP BY 1""")


def commit_volume_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily pushes and commits, and pushes that arrived without a commit list."""
    return reports.commit_volume_per_day(shared_warehouse(spark, root).fact_rows)


EVENT_TYPE_MIX_BY_HOUR_OF_DAY_SQL = model_sql("""
SELECT hour_of_day, event_type, events, CAST(events AS DOUBLE) / sum(events) OVER (PARTITION BY hour_of_day) AS share
FROM (SELECT CAST(hour(event_timestamp) AS INTEGER) AS hour_of_day, event_type, count(*) AS events
      FROM fact WHERE event_timestamp IS NOT NULL GROUP BY 1, 2)""")


def event_type_mix_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Mix of event types per UTC hour of the day, pooled over the week."""
    return reports.event_type_mix_by_hour_of_day(shared_warehouse(spark, root).fact_rows)


REPO_STAR_RUNNING_TOTAL_SQL = model_sql(f"""
SELECT repo_id, star_date, stars,
       CAST(sum(stars) OVER (PARTITION BY repo_id ORDER BY star_date ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS total_stars
FROM (SELECT repo_id, CAST(event_timestamp AS DATE) AS star_date, count(*) AS stars
      FROM {_FACT_REPO} WHERE event_type = 'WatchEvent' AND event_timestamp IS NOT NULL GROUP BY 1, 2)""")


def repo_star_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Per repository id: stars each day and the running total."""
    return reports.repo_star_running_total(shared_warehouse(spark, root).fact_snapshot)


# --- reports over staged rows -------------------------------------------------------------

PR_LIFECYCLE_SUMMARY_SQL = with_ctes(STAGED_SQL, query="""
SELECT repo_id, pr_number,
       count(*) FILTER (WHERE pr_action = 'opened') AS opens,
       count(*) FILTER (WHERE pr_action = 'closed') AS closes,
       count(*) FILTER (WHERE pr_action = 'reopened') AS reopens,
       min(created_at) FILTER (WHERE pr_action = 'opened') AS first_opened_at,
       max(created_at) FILTER (WHERE pr_action = 'closed') AS last_closed_at,
       arg_max(pr_action, (created_at, event_id)) AS final_action,
       coalesce(arg_max(pr_action, (created_at, event_id)) IN ('opened', 'reopened'), false) AS is_open
FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_id, pr_number, event_id
                                     ORDER BY created_at, pr_action NULLS FIRST) AS rn
        FROM staged WHERE event_type = 'PullRequestEvent' AND repo_id IS NOT NULL
          AND pr_number IS NOT NULL AND created_at IS NOT NULL) WHERE rn = 1)
GROUP BY 1, 2""")


def pr_lifecycle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per pull request: openings, closings, reopenings and its state at the end of the data."""
    return reports.pr_lifecycle_summary(shared_warehouse(spark, root).staged)


ISSUE_CLOSE_LATENCY_SQL = with_ctes(STAGED_SQL, query=r"""
SELECT repo_id, issue_number, opened_at, closed_at, date_diff('hour', opened_at, closed_at) AS latency_hours
FROM (SELECT repo_id, issue_number,
             min(created_at) FILTER (WHERE action = 'opened') AS opened_at,
             min(created_at) FILTER (WHERE action = 'closed') AS closed_at
      FROM (SELECT repo_id, created_at, json_extract_string(payload_json, '$.action') AS action,
                   CASE WHEN regexp_full_match(json_extract_string(payload_json, '$.issue.number'), '-?\d+')
                        THEN TRY_CAST(json_extract_string(payload_json, '$.issue.number') AS BIGINT) END
                     AS issue_number
            FROM staged WHERE event_type = 'IssuesEvent' AND repo_id IS NOT NULL AND created_at IS NOT NULL)
      WHERE issue_number IS NOT NULL GROUP BY 1, 2)
WHERE opened_at IS NOT NULL AND closed_at IS NOT NULL AND closed_at >= opened_at""")


def issue_close_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hours from an issue's first opening to its first closing, per repository and issue."""
    return reports.issue_close_latency(shared_warehouse(spark, root).staged)


NEW_REPOS_PER_DAY_SQL = with_ctes(STAGED_SQL, query="""
SELECT CAST(created_at AS DATE) AS event_date,
       count(DISTINCT repo_id) FILTER (WHERE ref_type = 'repository') AS new_repos,
       count(DISTINCT event_id) FILTER (WHERE ref_type = 'branch') AS new_branches,
       count(DISTINCT event_id) FILTER (WHERE ref_type = 'tag') AS new_tags
FROM (SELECT *, json_extract_string(payload_json, '$.ref_type') AS ref_type FROM staged
      WHERE event_type = 'CreateEvent' AND created_at IS NOT NULL)
GROUP BY 1""")


def new_repos_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily creations of repositories, branches and tags."""
    return reports.new_repos_per_day(shared_warehouse(spark, root).staged)


FORK_COUNTS_PER_REPO_SQL = with_ctes(STAGED_SQL, query="""
SELECT repo_id, count(DISTINCT event_id) AS forks, count(DISTINCT actor_id) AS forkers,
       max(created_at) AS last_fork_at
FROM staged WHERE event_type = 'ForkEvent' AND repo_id IS NOT NULL GROUP BY 1""")


def fork_counts_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: forks during the week and distinct forking actors."""
    return reports.fork_counts_per_repo(shared_warehouse(spark, root).staged)


REPO_RENAME_HISTORY_SQL = with_ctes(STAGED_SQL, DIM_REPO_SQL_CTE, query="""
SELECT repo_id, count(*) AS versions,
       string_agg(coalesce(repo_name, '<null>'), ' -> ' ORDER BY repo_key) AS name_path,
       min(valid_from) AS first_valid_from,
       max(repo_name) FILTER (WHERE is_current) AS current_name
FROM dim_repo GROUP BY 1 HAVING count(*) > 1""")


def repo_rename_history(spark: SparkSession, root: str) -> DataFrame:
    """Repositories that changed name, with their name sequence and current name."""
    return reports.repo_rename_history(shared_warehouse(spark, root).dim_repo)


ACTOR_LOGIN_CHANGES_SQL = with_ctes(STAGED_SQL, query="""
SELECT actor_id, count(*) AS logins,
       string_agg(actor_login, ' | ' ORDER BY first_at, actor_login) AS login_path,
       list(first_at ORDER BY first_at, actor_login)[2] AS first_change_at
FROM (SELECT actor_id, actor_login, min(created_at) AS first_at FROM staged
      WHERE actor_id IS NOT NULL AND actor_login IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2)
GROUP BY 1 HAVING count(*) > 1""")


def actor_login_changes(spark: SparkSession, root: str) -> DataFrame:
    """Actors seen under more than one login, logins in order of first appearance."""
    return reports.actor_login_changes(shared_warehouse(spark, root).staged)


# --- further activity reports ---------------------------------------------------------

REPO_ACTIVITY_BY_HOUR_OF_WEEK_SQL = model_sql(f"""
SELECT repo_id, CAST(isodow(event_timestamp) AS INTEGER) AS day_of_week,
       CAST(hour(event_timestamp) AS INTEGER) AS hour_of_day, count(*) AS events
FROM {_FACT_REPO} WHERE event_timestamp IS NOT NULL GROUP BY 1, 2, 3""")


def repo_activity_by_hour_of_week(spark: SparkSession, root: str) -> DataFrame:
    """When each repository is active: fact events by weekday and hour, by repository id."""
    return reports.repo_activity_by_hour_of_week(shared_warehouse(spark, root).fact_snapshot)


NEWCOMERS_PER_REPO_DAY_SQL = model_sql(f"""
SELECT repo_id, CAST(first_at AS DATE) AS first_date, count(*) AS newcomers
FROM (SELECT repo_id, actor_key, min(event_timestamp) AS first_at FROM {_FACT_REPO}
      WHERE actor_key IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2""")


def newcomers_per_repo_day(spark: SparkSession, root: str) -> DataFrame:
    """Actors making their first event on a repository, per repository id and day."""
    return reports.newcomers_per_repo_day(shared_warehouse(spark, root).fact_snapshot)
