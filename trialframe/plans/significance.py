"""Significance-test jobs over user tables, metric samples and p-value families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import battery, bootstrap, by_day, cleaning, funnel, inference, sessions
from trialframe.plans import events as event_jobs
from trialframe.plans import features
from trialframe.session import materialize
from trialframe.settings import TEST_ALPHA, experiment_settings
from trialframe.sources import tables


def session_duration_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did treatment change average session duration? One Welch test per experiment."""
    users = event_jobs.users_from_events(spark, data_dir)
    levels = tables.experiments(spark, data_dir).select("experiment_id", F.col("alpha").alias("_alpha"))
    alpha = F.coalesce(F.col("_alpha"), F.lit(TEST_ALPHA))
    res = inference.welch_ttest(users, ["experiment_id"], "avg_session_dur", alpha=alpha, settings=levels)
    return res.select(
        "experiment_id", "n_control", "n_treatment", "mean_control", "mean_treatment", "mean_diff", "pct_lift",
        "t_stat", "df", "p_value", "ci_low", "ci_high", "cohens_d", "alpha", "significant",
    )


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.samples(spark, data_dir)


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch test per experiment and metric of the metric samples (alpha 0.01)."""
    res = inference.welch_ttest(_samples(spark, data_dir), ["experiment_id", "metric"], "value", alpha=0.01)
    return res.select("experiment_id", "metric", *inference.WELCH_COLUMNS)


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.mann_whitney(_samples(spark, data_dir), ["experiment_id", "metric"], "value", alpha=0.01)


def bootstrap_mean_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap.bootstrap_mean_diff(_samples(spark, data_dir), ["experiment_id", "metric"], "value")


def cuped_adjusted_test(spark: SparkSession, data_dir: str) -> DataFrame:
    res = inference.cuped(tables.user_panel(spark, data_dir), ["experiment_id"], "avg_session_dur", "pre_avg_session_dur")
    return res.select(*CUPED_COLUMNS)


CUPED_COLUMNS = (
    "experiment_id", "n_used", "theta", "raw_pct_lift", "raw_p_value", "pct_lift", "p_value", "ci_low", "ci_high",
    "variance_reduction", "significant",
)


def benjamini_hochberg(spark: SparkSession, data_dir: str) -> DataFrame:
    hyp = tables.read_table(spark, data_dir, "exp_hypotheses")
    return inference.benjamini_hochberg(hyp, "family_id", alpha=0.05).select(
        "hypothesis_id", "family_id", "p_value", "m", "threshold", "reject"
    )


def significance_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch, rank, bootstrap and CUPED rows per experiment on the user panel."""
    panel = tables.user_panel(spark, data_dir)
    return battery.significance_battery(panel, ["experiment_id"], "avg_session_dur", pre_col="pre_avg_session_dur")


def effect_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = tables.user_panel(spark, data_dir)
    bat = battery.significance_battery(panel, ["experiment_id"], "avg_session_dur", pre_col="pre_avg_session_dur")
    return battery.effect_comparison(bat, panel, ["experiment_id"], "avg_session_dur")


SEGMENT_DIMENSIONS = ("region", "device", "is_power_user")


def welch_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch test of session duration within each region, device and power-user segment."""
    panel = tables.user_panel(spark, data_dir)
    long = panel.select(
        "experiment_id", "variant", "avg_session_dur",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.lower(F.col(d).cast("string")).alias("segment") if d == "is_power_user" else F.col(d).cast("string").alias("segment")) for d in SEGMENT_DIMENSIONS])).alias("_s"),
    ).select("experiment_id", "variant", "avg_session_dur", "_s.dimension", "_s.segment")
    res = inference.welch_ttest(long, ["experiment_id", "dimension", "segment"], "avg_session_dur", alpha=0.01)
    return res.select(
        "experiment_id", "dimension", "segment", "n_control", "n_treatment", "mean_control", "mean_treatment",
        "pct_lift", "t_stat", "p_value", "ci_low", "ci_high", "significant",
    )


def multi_metric_fdr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch per experiment and metric, then Benjamini-Hochberg within each experiment."""
    res = inference.welch_ttest(_samples(spark, data_dir), ["experiment_id", "metric"], "value", alpha=0.01)
    return inference.benjamini_hochberg(res, "experiment_id", alpha=0.05).select(
        "experiment_id", "metric", "pct_lift", "p_value", "m", "reject"
    )


def cuped_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """CUPED test of session duration with each user's pre-period built from the raw log."""
    users = event_jobs.pre_period_user_features(spark, data_dir)
    res = inference.cuped(users, ["experiment_id"], "avg_session_dur", "pre_avg_session_dur")
    return res.select(*CUPED_COLUMNS)


def cumulative_effect_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session-duration test on everything gathered up to each date of an experiment."""
    catalogue = tables.experiments(spark, data_dir)
    clipped = sessions.winsorise_sessions(features.clean_sessions(tables.events(spark, data_dir), catalogue), experiment_settings(catalogue))
    return by_day.effect_by_day(clipped, experiment_settings(catalogue)).select(
        "experiment_id", "day", "n_control", "n_treatment", "mean_control", "mean_treatment", "pct_lift", "t_stat", "p_value", "ci_low", "ci_high", "significant"
    )


def conversion_funnel_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who get from page view to purchase, step by step, compared between the arms."""
    clean = cleaning.clean_events(tables.events(spark, data_dir))
    windowed = materialize(cleaning.window_events(clean, tables.experiments(spark, data_dir)).select("experiment_id", "user_id", "session_id", "variant", "event_type", "timestamp"))
    return funnel.funnel_test(sessions.kept_session_events(windowed)).select(
        "experiment_id", "step", "event_type", "n_control", "n_treatment", "reached_control", "reached_treatment", "rate_control", "rate_treatment", "z", "p_value"
    )


SCORECARD_METRICS = ("total_sessions", "avg_session_dur", "avg_pages_per_sess", "avg_events_per_sess")


def segment_scorecard(users: DataFrame, attributes: DataFrame) -> DataFrame:
    """Welch tests of every measure, overall and by segment, with false discoveries controlled per experiment."""
    text = {d: F.coalesce(F.col(d).cast("string"), F.lit("(null)")) for d in SEGMENT_DIMENSIONS}
    parts = F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("segment")) for d, v in {"all": F.lit("all"), **text}.items()])
    rows = users.join(attributes.select("user_id", *SEGMENT_DIMENSIONS), "user_id", "left").select("experiment_id", "variant", *SCORECARD_METRICS, F.inline(parts))
    keys = ["experiment_id", "metric", "dimension", "segment"]
    long = rows.select("experiment_id", "variant", "dimension", "segment", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in SCORECARD_METRICS])))
    tested = materialize(inference.welch_ttest(long, keys, "value", alpha=0.05))
    return inference.benjamini_hochberg(tested, "experiment_id", alpha=0.05).select(
        *keys, "n_control", "n_treatment", "mean_control", "mean_treatment", "pct_lift", "t_stat", "p_value", "m", "reject"
    )


def segment_scorecard_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard of all experiments, from the raw log."""
    return segment_scorecard(event_jobs.users_from_events(spark, data_dir), tables.read_table(spark, data_dir, "exp_users"))


def users_welch(users: DataFrame, alpha: float = TEST_ALPHA, by=()) -> DataFrame:
    """Welch test of ``avg_session_dur`` on a user table, per ``by`` group (one row when empty)."""
    by = list(by)
    res = inference.welch_ttest(users, by, "avg_session_dur", alpha=alpha)
    return res.select(*by, "n_control", "n_treatment", "mean_control", "mean_treatment", "pct_lift", "t_stat", "df", "p_value", "ci_low", "ci_high", "significant")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names).

BENJAMINI_HOCHBERG_SQL = """
WITH ranked AS (
  SELECT family_id, p_value,
         row_number() OVER (PARTITION BY family_id ORDER BY p_value) AS rk,
         count(*) OVER (PARTITION BY family_id) AS m
  FROM exp_hypotheses WHERE p_value IS NOT NULL AND NOT isnan(p_value)),
k AS (SELECT family_id, any_value(m) AS m, max(rk) FILTER (WHERE p_value <= rk * 0.05 / m) AS kmax FROM ranked GROUP BY family_id)
SELECT h.hypothesis_id, h.family_id, h.p_value, coalesce(k.m, 0) AS m, k.kmax * 0.05 / k.m AS threshold,
       coalesce(h.p_value <= k.kmax * 0.05 / k.m, false) AS reject
FROM exp_hypotheses h LEFT JOIN k USING (family_id)
"""
