"""Experiment health jobs: sample ratio, covariate balance, hashed arms, session audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import diagnostics, sessions
from trialframe.operators.assignment import hash_assign
from trialframe.plans import events as event_jobs
from trialframe.plans.events import PERIOD_USERS_CTE_SQL
from trialframe.settings import experiment_settings
from trialframe.sources import tables

SRM_COLUMNS = ("experiment_id", "n_control", "n_treatment", "expected_split", "chi2", "p_value", "alpha", "mismatch")
BALANCE_COLUMNS = ("experiment_id", "covariate", "mean_control", "mean_treatment", "smd", "imbalanced")


def _settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_settings(tables.experiments(spark, data_dir))


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of each experiment's enrolled arm counts against its planned split."""
    users = tables.read_table(spark, data_dir, "exp_users")
    exps = tables.experiments(spark, data_dir)
    return diagnostics.sample_ratio_check(users, exps).select(*SRM_COLUMNS)


def sample_ratio_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same test on the users actually seen in each experiment's clean, windowed log."""
    users = event_jobs.users_from_events(spark, data_dir)
    return diagnostics.sample_ratio_check(users, tables.experiments(spark, data_dir)).select(*SRM_COLUMNS)


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised mean differences of each experiment's covariates on the user panel."""
    panel = tables.user_panel(spark, data_dir)
    return diagnostics.covariate_balance(panel, _settings(spark, data_dir)).select(*BALANCE_COLUMNS)


def balance_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariate balance of the users built from the raw log."""
    users = event_jobs.users_from_events(spark, data_dir, median=True)
    return diagnostics.covariate_balance(users, _settings(spark, data_dir)).select(*BALANCE_COLUMNS)


def session_lift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-arm raw session durations and a pooled t-test treating sessions as independent."""
    return diagnostics.session_lift_audit(event_jobs.drop_contaminated_sessions(spark, data_dir))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per experiment before the contamination drop, and how many were dropped."""
    return sessions.contamination_report(event_jobs.experiment_window_events(spark, data_dir))


HASH_SALT = "trialframe"


def hash_arm_assignment(spark: SparkSession, data_dir: str, salt: str = HASH_SALT) -> DataFrame:
    """Re-assign every enrolled user to an arm by a salted MD5 bucket of experiment and user."""
    users = tables.read_table(spark, data_dir, "exp_users")
    exps = tables.experiments(spark, data_dir).select(
        "experiment_id", (F.lit(1.0) - F.col("expected_split")).alias("_share")
    )
    j = users.join(F.broadcast(exps), "experiment_id", "left")
    return hash_assign(j, salt, F.col("_share")).select("experiment_id", "user_id", "bucket", "assigned_variant")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names).

PANEL_COVARIATES_SQL = """
covs AS (
  SELECT experiment_id, unnest(CASE WHEN covariates IS NULL OR len(covariates) = 0
                                    THEN ['tenure_days', 'avg_pages_per_sess'] ELSE covariates END) AS covariate
  FROM exp_experiments),
panel_long AS (
  SELECT experiment_id, user_id, variant, 'total_sessions' AS covariate, CAST(total_sessions AS DOUBLE) AS value FROM exp_user_panel
  UNION ALL SELECT experiment_id, user_id, variant, 'tenure_days', CAST(tenure_days AS DOUBLE) FROM exp_user_panel
  UNION ALL SELECT experiment_id, user_id, variant, 'avg_pages_per_sess', avg_pages_per_sess FROM exp_user_panel
  UNION ALL SELECT experiment_id, user_id, variant, 'avg_events_per_sess', avg_events_per_sess FROM exp_user_panel
  UNION ALL SELECT experiment_id, user_id, variant, 'avg_session_dur', avg_session_dur FROM exp_user_panel
  UNION ALL SELECT experiment_id, user_id, variant, 'pre_avg_session_dur', pre_avg_session_dur FROM exp_user_panel
  UNION ALL SELECT experiment_id, user_id, variant, 'is_power_user', CAST(CAST(is_power_user AS INTEGER) AS DOUBLE) FROM exp_user_panel),
used AS (SELECT p.* FROM panel_long p JOIN (SELECT DISTINCT experiment_id, covariate FROM covs) c USING (experiment_id, covariate))
"""

COVARIATE_BALANCE_SQL = f"""
WITH {PANEL_COVARIATES_SQL},
m AS (
  SELECT experiment_id, covariate,
         avg(value) FILTER (WHERE variant = 'control') AS mean_control,
         avg(value) FILTER (WHERE variant = 'treatment') AS mean_treatment,
         var_samp(value) FILTER (WHERE variant = 'control') AS vc,
         var_samp(value) FILTER (WHERE variant = 'treatment') AS vt
  FROM used GROUP BY ALL)
SELECT experiment_id, covariate, mean_control, mean_treatment,
       CASE WHEN sqrt((vc + vt) / 2) > 0 THEN (mean_treatment - mean_control) / sqrt((vc + vt) / 2) END AS smd,
       abs(CASE WHEN sqrt((vc + vt) / 2) > 0 THEN (mean_treatment - mean_control) / sqrt((vc + vt) / 2) END) > 0.1 AS imbalanced
FROM m
"""

HASH_ARM_ASSIGNMENT_SQL = f"""
SELECT u.experiment_id, u.user_id,
       CAST(('0x' || substr(md5('{HASH_SALT}' || u.experiment_id || ':' || u.user_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS bucket,
       CASE WHEN CAST(('0x' || substr(md5('{HASH_SALT}' || u.experiment_id || ':' || u.user_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0
                 < 1 - e.expected_split THEN 'treatment' ELSE 'control' END AS assigned_variant
FROM exp_users u LEFT JOIN exp_experiments e USING (experiment_id)
"""


BALANCE_FROM_EVENTS_SQL = f"""
WITH {PERIOD_USERS_CTE_SQL},
covs AS (
  SELECT experiment_id, unnest(CASE WHEN covariates IS NULL OR len(covariates) = 0
                                    THEN ['tenure_days', 'avg_pages_per_sess'] ELSE covariates END) AS covariate
  FROM exp_experiments),
w AS (SELECT * FROM p_users WHERE period = 'window'),
users_long AS (
  SELECT experiment_id, variant, 'total_sessions' AS covariate, CAST(total_sessions AS DOUBLE) AS value FROM w
  UNION ALL SELECT experiment_id, variant, 'avg_session_dur', avg_session_dur FROM w
  UNION ALL SELECT experiment_id, variant, 'median_session_dur', median_session_dur FROM w
  UNION ALL SELECT experiment_id, variant, 'total_session_dur', total_session_dur FROM w
  UNION ALL SELECT experiment_id, variant, 'avg_pages_per_sess', avg_pages_per_sess FROM w
  UNION ALL SELECT experiment_id, variant, 'avg_events_per_sess', avg_events_per_sess FROM w
  UNION ALL SELECT experiment_id, variant, 'tenure_days', tenure_days FROM w
  UNION ALL SELECT experiment_id, variant, 'log_avg_session_dur', log_avg_session_dur FROM w),
used AS (SELECT u.* FROM users_long u JOIN (SELECT DISTINCT experiment_id, covariate FROM covs) c USING (experiment_id, covariate)),
m AS (
  SELECT experiment_id, covariate,
         avg(value) FILTER (WHERE variant = 'control') AS mean_control,
         avg(value) FILTER (WHERE variant = 'treatment') AS mean_treatment,
         var_samp(value) FILTER (WHERE variant = 'control') AS vc,
         var_samp(value) FILTER (WHERE variant = 'treatment') AS vt
  FROM used GROUP BY ALL)
SELECT experiment_id, covariate, mean_control, mean_treatment,
       CASE WHEN sqrt((vc + vt) / 2) > 0 THEN (mean_treatment - mean_control) / sqrt((vc + vt) / 2) END AS smd,
       abs(CASE WHEN sqrt((vc + vt) / 2) > 0 THEN (mean_treatment - mean_control) / sqrt((vc + vt) / 2) END) > 0.1 AS imbalanced
FROM m
"""
