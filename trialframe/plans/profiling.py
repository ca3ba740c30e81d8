"""Profiling jobs: log profile, frequencies, daily volume, summaries, histograms, mixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import cleaning, profiling
from trialframe.plans import events as event_jobs
from trialframe.plans import matching as matching_jobs
from trialframe.plans.events import CLEAN_EVENTS_CTE_SQL, SESSIONS_CTE_SQL
from trialframe.sources import tables

USER_MEASURES = (
    "total_sessions", "tenure_days", "avg_pages_per_sess", "avg_events_per_sess", "avg_session_dur", "pre_avg_session_dur",
)
OUTCOME_BINS = 60
SCORE_BINS = 50


def event_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, distinct counts, nulls per column and time range of the raw log, per experiment."""
    return profiling.log_profile(tables.events(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, shares and ranks of arm labels and event types in the clean log."""
    clean = cleaning.clean_events(tables.events(spark, data_dir))
    return profiling.value_frequencies(clean, ["variant", "event_type"])


def daily_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events per experiment, UTC day and arm (all days, not only the window)."""
    return profiling.daily_volume(cleaning.clean_events(tables.events(spark, data_dir)))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of the user measures per experiment and arm."""
    return profiling.numeric_summary(tables.user_panel(spark, data_dir), ["experiment_id", "variant"], USER_MEASURES)


def arm_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-bin histogram of each arm's average session duration, with its mean and median."""
    panel = tables.user_panel(spark, data_dir)
    return profiling.histogram(panel, ["experiment_id", "variant"], "avg_session_dur", OUTCOME_BINS, with_stats=True).select(
        "experiment_id", "variant", "bin", "bin_low", "bin_high", "count", "density", "arm_mean", "arm_median"
    )


def propensity_overlap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin density of untrimmed propensity scores per arm, to judge overlap."""
    scores = matching_jobs.propensity_scores(spark, data_dir)
    return profiling.histogram(scores, ["experiment_id", "variant"], "propensity_score", SCORE_BINS).select(
        "experiment_id", "variant", "bin", "bin_low", "bin_high", "count", "density"
    )


def attribute_mix_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-user share and device and region mix of enrolled users in each arm."""
    users = tables.read_table(spark, data_dir, "exp_users")
    return profiling.attribute_mix(users, ["is_power_user"], ["device", "region"])


def sessions_per_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of sessions per user in each arm, from the contamination-free sessions."""
    sessions = event_jobs.drop_contaminated_sessions(spark, data_dir)
    per_user = sessions.groupBy("experiment_id", "variant", "user_id").agg(F.count(F.lit(1)).alias("sessions"))
    s = profiling.numeric_summary(per_user, ["experiment_id", "variant"], ["sessions"])
    return s.select(
        "experiment_id", "variant", F.col("count").alias("n_users"), "mean", "std", "min", "q25", "median", "q75", "max"
    )


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names).

EVENT_LOG_PROFILE_SQL = """
SELECT experiment_id, count(*) AS n_rows, count(DISTINCT event_id) AS n_events, count(DISTINCT user_id) AS n_users,
       count(DISTINCT (user_id, session_id)) FILTER (WHERE user_id IS NOT NULL AND session_id IS NOT NULL) AS n_sessions,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_id, count(*) FILTER (WHERE session_id IS NULL) AS null_session_id,
       count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp, count(*) FILTER (WHERE event_type IS NULL) AS null_event_type,
       count(*) FILTER (WHERE variant IS NULL) AS null_variant, min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp
FROM exp_events GROUP BY experiment_id
"""


VALUE_FREQUENCIES_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL},
long AS (
  SELECT experiment_id, 'variant' AS "column", variant AS value FROM clean
  UNION ALL SELECT experiment_id, 'event_type', event_type FROM clean),
counts AS (SELECT experiment_id, "column", value, count(*) AS n FROM long GROUP BY ALL),
totals AS (SELECT experiment_id, count(*) AS rows FROM clean GROUP BY experiment_id)
SELECT c.experiment_id, c."column", c.value, c.n, c.n / t.rows AS share,
       CAST(row_number() OVER (PARTITION BY c.experiment_id, c."column" ORDER BY c.n DESC, c.value ASC NULLS LAST) AS INTEGER) AS rank
FROM counts c JOIN totals t USING (experiment_id)
"""

DAILY_EVENT_VOLUME_SQL = f"""
WITH {CLEAN_EVENTS_CTE_SQL}
SELECT experiment_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, variant, count(*) AS n_events
FROM clean GROUP BY ALL
"""

NUMERIC_SUMMARY_SQL = """
WITH long AS (
  SELECT experiment_id, variant, 'total_sessions' AS "column", CAST(total_sessions AS DOUBLE) AS value FROM exp_user_panel
  UNION ALL SELECT experiment_id, variant, 'tenure_days' AS "column", CAST(tenure_days AS DOUBLE) AS value FROM exp_user_panel
  UNION ALL SELECT experiment_id, variant, 'avg_pages_per_sess' AS "column", CAST(avg_pages_per_sess AS DOUBLE) AS value FROM exp_user_panel
  UNION ALL SELECT experiment_id, variant, 'avg_events_per_sess' AS "column", CAST(avg_events_per_sess AS DOUBLE) AS value FROM exp_user_panel
  UNION ALL SELECT experiment_id, variant, 'avg_session_dur' AS "column", CAST(avg_session_dur AS DOUBLE) AS value FROM exp_user_panel
  UNION ALL SELECT experiment_id, variant, 'pre_avg_session_dur' AS "column", CAST(pre_avg_session_dur AS DOUBLE) AS value FROM exp_user_panel)
SELECT experiment_id, variant, "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY ALL
"""

ATTRIBUTE_MIX_BY_ARM_SQL = """
WITH arms AS (
  SELECT experiment_id, variant, count(*) AS rows, avg(CAST(is_power_user AS INTEGER)) AS power_share
  FROM exp_users GROUP BY ALL),
long AS (
  SELECT experiment_id, variant, 'device' AS attribute, coalesce(device, '(null)') AS level FROM exp_users
  UNION ALL SELECT experiment_id, variant, 'region', coalesce(region, '(null)') FROM exp_users),
counts AS (SELECT experiment_id, variant, attribute, level, count(*) AS k FROM long GROUP BY ALL),
levels AS (SELECT DISTINCT experiment_id, attribute, level FROM counts)
SELECT experiment_id, variant, 'is_power_user' AS attribute, 'true' AS level, power_share AS share FROM arms
UNION ALL
SELECT l.experiment_id, a.variant, l.attribute, l.level, coalesce(c.k, 0) / a.rows AS share
FROM levels l JOIN arms a USING (experiment_id)
LEFT JOIN counts c ON c.experiment_id = l.experiment_id AND c.variant = a.variant AND c.attribute = l.attribute AND c.level = l.level
"""

ARM_HISTOGRAM_SQL = """
WITH v AS (SELECT experiment_id, variant, avg_session_dur AS x FROM exp_user_panel WHERE avg_session_dur IS NOT NULL AND NOT isnan(avg_session_dur)),
r AS (SELECT experiment_id, variant, min(x) AS lo, max(x) AS hi, count(*) AS n, avg(x) AS arm_mean, median(x) AS arm_median,
             (max(x) - min(x)) / 60.0 AS w FROM v GROUP BY ALL),
b AS (SELECT v.experiment_id, v.variant,
             CASE WHEN r.w > 0 THEN least(CAST(floor((v.x - r.lo) / r.w) AS INTEGER), 59) ELSE 0 END AS bin, count(*) AS k
      FROM v JOIN r USING (experiment_id, variant) GROUP BY ALL),
grid AS (SELECT r.*, CAST(g.bin AS INTEGER) AS bin FROM r, range(60) g(bin))
SELECT grid.experiment_id, grid.variant, grid.bin, grid.lo + grid.bin * grid.w AS bin_low, grid.lo + (grid.bin + 1) * grid.w AS bin_high,
       coalesce(b.k, 0) AS count, CASE WHEN grid.w > 0 THEN coalesce(b.k, 0) / (grid.n * grid.w) END AS density,
       grid.arm_mean, grid.arm_median
FROM grid LEFT JOIN b USING (experiment_id, variant, bin)
"""


SESSIONS_PER_USER_SUMMARY_SQL = f"""
WITH {SESSIONS_CTE_SQL},
per_user AS (SELECT experiment_id, variant, user_id, CAST(count(*) AS DOUBLE) AS k FROM clean_sessions GROUP BY ALL)
SELECT experiment_id, variant, count(*) AS n_users, avg(k) AS mean, stddev_samp(k) AS std, min(k) AS min,
       quantile_cont(k, 0.25) AS q25, quantile_cont(k, 0.5) AS median, quantile_cont(k, 0.75) AS q75, max(k) AS max
FROM per_user GROUP BY ALL
"""
