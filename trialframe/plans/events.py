"""Jobs over the raw event log: cleaning, windows, sessions and user tables.

Every job takes a session and the folder holding the experiment tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import cleaning, sessions
from trialframe.plans import features
from trialframe.settings import experiment_settings
from trialframe.sources import tables


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required event columns absent from the log (none for a complete log)."""
    return cleaning.missing_columns_table(spark, tables.events(spark, data_dir))


def parse_event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text landing feed with its timestamps parsed to UTC (bad text → null)."""
    raw = tables.read_table(spark, data_dir, "exp_events_raw")
    return cleaning.parse_event_timestamps(raw).select(*cleaning.REQUIRED_EVENT_COLUMNS, "parsed_ok")


def drop_incomplete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete_events(tables.events(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_events(tables.events(spark, data_dir))


def filter_known_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_known_arms(tables.events(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_events(tables.events(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(tables.events(spark, data_dir))


def experiment_window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = cleaning.clean_events(tables.events(spark, data_dir))
    return cleaning.window_events(ev, tables.experiments(spark, data_dir))


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_rollup(experiment_window_events(spark, data_dir))


def drop_contaminated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.drop_contaminated_sessions(experiment_window_events(spark, data_dir))


def _winsorised(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    sess = drop_contaminated_sessions(spark, data_dir)
    settings = experiment_settings(tables.experiments(spark, data_dir))
    return sessions.winsorise_sessions(sess, settings, exact=exact)


def winsorise_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _winsorised(spark, data_dir, exact=True).select(
        "experiment_id", "user_id", "session_id", "variant", "session_duration_sec", "clip_lower", "clip_upper"
    )


def winsorise_session_duration_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _winsorised(spark, data_dir, exact=False).select(
        "experiment_id", "user_id", "session_id", "variant", "session_duration_sec", "clip_lower", "clip_upper"
    )


def user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.user_rollup(_winsorised(spark, data_dir, exact=True))


def users_from_events(spark: SparkSession, data_dir: str, median: bool = False) -> DataFrame:
    """Per-experiment user table built from the raw log, before the sample-ratio gate."""
    return features.build_users(tables.events(spark, data_dir), tables.experiments(spark, data_dir), median=median)


def pre_period_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-window users with their pre-period behaviour, both built in one pass over the log."""
    return features.users_with_pre_period(tables.events(spark, data_dir), tables.experiments(spark, data_dir))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names).
# Each statement states what the job above of the same name returns.

EVENT_COLUMNS_SQL = "event_id, user_id, session_id, timestamp, event_type, variant, experiment_id, ingested_at, props"

REQUIRED_COLUMNS_CHECK_SQL = "SELECT CAST(NULL AS VARCHAR) AS missing_column WHERE false"

DROP_INCOMPLETE_EVENTS_SQL = f"""
SELECT {EVENT_COLUMNS_SQL} FROM exp_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND timestamp IS NOT NULL AND variant IS NOT NULL
"""

DEDUPE_EVENTS_SQL = f"""
SELECT {EVENT_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY timestamp NULLS LAST, ingested_at NULLS LAST, variant NULLS LAST, event_type NULLS LAST,
             user_id NULLS LAST, session_id NULLS LAST, props NULLS LAST, experiment_id NULLS LAST) AS rn
  FROM exp_events)
WHERE rn = 1
"""

FILTER_KNOWN_ARMS_SQL = f"SELECT {EVENT_COLUMNS_SQL} FROM exp_events WHERE variant IN ('control', 'treatment')"

CLEAN_EVENTS_CTE_SQL = f"""
complete AS ({DROP_INCOMPLETE_EVENTS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY timestamp NULLS LAST, ingested_at NULLS LAST, variant NULLS LAST, event_type NULLS LAST,
             user_id NULLS LAST, session_id NULLS LAST, props NULLS LAST, experiment_id NULLS LAST) AS rn
  FROM complete),
clean AS (SELECT {EVENT_COLUMNS_SQL} FROM ranked WHERE rn = 1 AND variant IN ('control', 'treatment'))
"""

CLEAN_EVENTS_SQL = f"WITH {CLEAN_EVENTS_CTE_SQL} SELECT * FROM clean"

ORDERED_EVENT_LOG_SQL = f"""
SELECT *, row_number() OVER (ORDER BY user_id, session_id, timestamp, event_id) AS position FROM ({CLEAN_EVENTS_SQL})
"""

CLEANING_AUDIT_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL},
kept AS (SELECT * FROM ranked WHERE rn = 1),
inputs AS (
  SELECT experiment_id, count(*) AS rows_in,
         count(*) FILTER (WHERE user_id IS NULL OR session_id IS NULL OR timestamp IS NULL OR variant IS NULL) AS dropped_incomplete,
         count(*) FILTER (WHERE NOT (user_id IS NULL OR session_id IS NULL OR timestamp IS NULL OR variant IS NULL)) AS n_complete
  FROM exp_events GROUP BY experiment_id),
outputs AS (
  SELECT experiment_id, count(*) AS n_kept,
         count(*) FILTER (WHERE variant NOT IN ('control', 'treatment')) AS dropped_arm,
         count(*) FILTER (WHERE variant IN ('control', 'treatment')) AS events_out,
         count(DISTINCT user_id) FILTER (WHERE variant IN ('control', 'treatment')) AS users_out,
         count(DISTINCT (user_id, session_id)) FILTER (WHERE variant IN ('control', 'treatment')) AS sessions_out
  FROM kept GROUP BY experiment_id)
SELECT i.experiment_id, i.rows_in, i.dropped_incomplete, i.n_complete - coalesce(o.n_kept, 0) AS dropped_duplicate,
       coalesce(o.dropped_arm, 0) AS dropped_arm, coalesce(o.events_out, 0) AS events_out,
       coalesce(o.users_out, 0) AS users_out, coalesce(o.sessions_out, 0) AS sessions_out
FROM inputs i LEFT JOIN outputs o USING (experiment_id)
"""

WINDOW_CTE_SQL = f"""{CLEAN_EVENTS_CTE_SQL},
bounds AS (
  SELECT experiment_id, timezone('UTC', CAST(start_date AS TIMESTAMP)) AS w_start,
         timezone('UTC', CAST(end_date AS TIMESTAMP)) AS w_end
  FROM exp_experiments),
windowed AS (
  SELECT c.* FROM clean c JOIN bounds b USING (experiment_id)
  WHERE c.timestamp BETWEEN b.w_start AND b.w_end)
"""

EXPERIMENT_WINDOW_EVENTS_SQL = f"WITH {WINDOW_CTE_SQL} SELECT * FROM windowed"

SESSIONS_CTE_SQL = f"""{WINDOW_CTE_SQL},
sessions AS (
  SELECT experiment_id, user_id, session_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
         count(event_id) AS n_events, count(DISTINCT event_type) AS n_pages,
         arg_min(variant, (timestamp, variant)) AS variant,
         (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS session_duration_sec,
         min(variant) AS arm_min, max(variant) AS arm_max
  FROM windowed GROUP BY experiment_id, user_id, session_id),
contaminated AS (
  SELECT experiment_id, session_id FROM sessions GROUP BY experiment_id, session_id HAVING min(arm_min) <> max(arm_max)),
clean_sessions AS (
  SELECT s.* EXCLUDE (arm_min, arm_max) FROM sessions s
  WHERE NOT EXISTS (SELECT 1 FROM contaminated c WHERE c.experiment_id = s.experiment_id AND c.session_id = s.session_id)),
settings AS (
  SELECT experiment_id, coalesce(winsor_lower, 0.01) AS lo_q, coalesce(winsor_upper, 0.99) AS hi_q FROM exp_experiments),
ordered AS (
  SELECT experiment_id, session_duration_sec AS x,
         row_number() OVER (PARTITION BY experiment_id ORDER BY session_duration_sec) - 1 AS r,
         count(*) OVER (PARTITION BY experiment_id) AS n
  FROM clean_sessions WHERE session_duration_sec IS NOT NULL),
qpos AS (
  SELECT g.experiment_id, t.lo_q * (g.n - 1) AS plo, t.hi_q * (g.n - 1) AS phi
  FROM (SELECT DISTINCT experiment_id, n FROM ordered) g JOIN settings t USING (experiment_id)),
clip_bounds AS (
  SELECT q.experiment_id,
         max(o.x) FILTER (WHERE o.r = floor(q.plo))
           + (q.plo - floor(q.plo)) * (coalesce(max(o.x) FILTER (WHERE o.r = floor(q.plo) + 1), max(o.x) FILTER (WHERE o.r = floor(q.plo)))
                                      - max(o.x) FILTER (WHERE o.r = floor(q.plo))) AS clip_lower,
         max(o.x) FILTER (WHERE o.r = floor(q.phi))
           + (q.phi - floor(q.phi)) * (coalesce(max(o.x) FILTER (WHERE o.r = floor(q.phi) + 1), max(o.x) FILTER (WHERE o.r = floor(q.phi)))
                                      - max(o.x) FILTER (WHERE o.r = floor(q.phi))) AS clip_upper
  FROM qpos q JOIN ordered o USING (experiment_id) GROUP BY q.experiment_id, q.plo, q.phi),
clipped AS (
  SELECT s.* REPLACE (least(greatest(s.session_duration_sec, b.clip_lower), b.clip_upper) AS session_duration_sec),
         b.clip_lower, b.clip_upper
  FROM clean_sessions s JOIN clip_bounds b USING (experiment_id)),
users AS (
  SELECT experiment_id, user_id, variant, count(*) AS total_sessions,
         avg(session_duration_sec) AS avg_session_dur, median(session_duration_sec) AS median_session_dur,
         sum(session_duration_sec) AS total_session_dur, avg(n_pages) AS avg_pages_per_sess,
         avg(n_events) AS avg_events_per_sess, min(session_start) AS first_seen, max(session_end) AS last_seen,
         (epoch_us(max(session_end)) - epoch_us(min(session_start))) / 1e6 / 86400.0 AS tenure_days,
         ln(1 + avg(session_duration_sec)) AS log_avg_session_dur
  FROM clipped GROUP BY experiment_id, user_id, variant)
"""

SESSION_ROLLUP_SQL = f"WITH {SESSIONS_CTE_SQL} SELECT * EXCLUDE (arm_min, arm_max) FROM sessions"

DROP_CONTAMINATED_SESSIONS_SQL = f"WITH {SESSIONS_CTE_SQL} SELECT * FROM clean_sessions"

WINSORISE_SESSION_DURATION_SQL = f"""WITH {SESSIONS_CTE_SQL}
SELECT experiment_id, user_id, session_id, variant, session_duration_sec, clip_lower, clip_upper FROM clipped"""

USER_ROLLUP_SQL = f"WITH {SESSIONS_CTE_SQL} SELECT * FROM users"

PERIOD_USERS_CTE_SQL = f"""{CLEAN_EVENTS_CTE_SQL},
bounds AS (
  SELECT experiment_id, timezone('UTC', CAST(start_date AS TIMESTAMP)) AS w_start,
         timezone('UTC', CAST(end_date AS TIMESTAMP)) AS w_end
  FROM exp_experiments),
tagged AS (
  SELECT c.*, CASE WHEN c.timestamp < b.w_start THEN 'pre' WHEN c.timestamp <= b.w_end THEN 'window' END AS period
  FROM clean c JOIN bounds b USING (experiment_id)),
p_sessions AS (
  SELECT experiment_id, period, user_id, session_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
         count(event_id) AS n_events, count(DISTINCT event_type) AS n_pages,
         arg_min(variant, (timestamp, variant)) AS variant,
         (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS session_duration_sec,
         min(variant) AS arm_min, max(variant) AS arm_max
  FROM tagged WHERE period IS NOT NULL GROUP BY experiment_id, period, user_id, session_id),
p_clean_sessions AS (
  SELECT s.* FROM p_sessions s
  WHERE NOT EXISTS (
    SELECT 1 FROM p_sessions o WHERE o.experiment_id = s.experiment_id AND o.period = s.period AND o.session_id = s.session_id
    GROUP BY o.experiment_id, o.period, o.session_id HAVING min(o.arm_min) <> max(o.arm_max))),
p_settings AS (
  SELECT experiment_id, coalesce(winsor_lower, 0.01) AS lo_q, coalesce(winsor_upper, 0.99) AS hi_q FROM exp_experiments),
p_ordered AS (
  SELECT experiment_id, period, session_duration_sec AS x,
         row_number() OVER (PARTITION BY experiment_id, period ORDER BY session_duration_sec) - 1 AS r,
         count(*) OVER (PARTITION BY experiment_id, period) AS n
  FROM p_clean_sessions WHERE session_duration_sec IS NOT NULL),
p_qpos AS (
  SELECT g.experiment_id, g.period, t.lo_q * (g.n - 1) AS plo, t.hi_q * (g.n - 1) AS phi
  FROM (SELECT DISTINCT experiment_id, period, n FROM p_ordered) g JOIN p_settings t USING (experiment_id)),
p_bounds AS (
  SELECT q.experiment_id, q.period,
         max(o.x) FILTER (WHERE o.r = floor(q.plo))
           + (q.plo - floor(q.plo)) * (coalesce(max(o.x) FILTER (WHERE o.r = floor(q.plo) + 1), max(o.x) FILTER (WHERE o.r = floor(q.plo)))
                                      - max(o.x) FILTER (WHERE o.r = floor(q.plo))) AS clip_lower,
         max(o.x) FILTER (WHERE o.r = floor(q.phi))
           + (q.phi - floor(q.phi)) * (coalesce(max(o.x) FILTER (WHERE o.r = floor(q.phi) + 1), max(o.x) FILTER (WHERE o.r = floor(q.phi)))
                                      - max(o.x) FILTER (WHERE o.r = floor(q.phi))) AS clip_upper
  FROM p_qpos q JOIN p_ordered o USING (experiment_id, period) GROUP BY q.experiment_id, q.period, q.plo, q.phi),
p_clipped AS (
  SELECT s.* REPLACE (least(greatest(s.session_duration_sec, b.clip_lower), b.clip_upper) AS session_duration_sec)
  FROM p_clean_sessions s JOIN p_bounds b USING (experiment_id, period)),
p_users AS (
  SELECT experiment_id, period, user_id, variant, count(*) AS total_sessions,
         avg(session_duration_sec) AS avg_session_dur, median(session_duration_sec) AS median_session_dur,
         sum(session_duration_sec) AS total_session_dur, avg(n_pages) AS avg_pages_per_sess,
         avg(n_events) AS avg_events_per_sess,
         (epoch_us(max(session_end)) - epoch_us(min(session_start))) / 1e6 / 86400.0 AS tenure_days,
         ln(1 + avg(session_duration_sec)) AS log_avg_session_dur
  FROM p_clipped GROUP BY experiment_id, period, user_id, variant),
with_pre AS (
  SELECT w.experiment_id, w.user_id, w.variant, w.total_sessions, w.avg_session_dur, w.avg_pages_per_sess,
         w.avg_events_per_sess, w.tenure_days, p.total_sessions AS pre_total_sessions,
         p.avg_session_dur AS pre_avg_session_dur, p.avg_pages_per_sess AS pre_avg_pages_per_sess,
         p.avg_events_per_sess AS pre_avg_events_per_sess
  FROM p_users w LEFT JOIN p_users p
    ON p.period = 'pre' AND p.experiment_id = w.experiment_id AND p.user_id = w.user_id AND p.variant = w.variant
  WHERE w.period = 'window')
"""

PRE_PERIOD_USER_FEATURES_SQL = f"WITH {PERIOD_USERS_CTE_SQL} SELECT * FROM with_pre"
