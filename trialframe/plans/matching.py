"""Propensity-matching jobs and the reports built on matched users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import battery, candidates, causal, diagnostics, matching
from trialframe.session import materialize
from trialframe.settings import experiment_settings
from trialframe.sources import tables

MATCH_CALIPER = 0.05


def _inputs(spark: SparkSession, data_dir: str):
    return tables.user_panel(spark, data_dir), experiment_settings(tables.experiments(spark, data_dir))


def covariate_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    panel, settings = _inputs(spark, data_dir)
    return matching.standardise_covariates(panel, settings).select("experiment_id", "user_id", "covariate", "value", "filled", "z")


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    panel, settings = _inputs(spark, data_dir)
    return matching.propensity_scores(panel, settings)


def common_support_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.common_support(propensity_scores(spark, data_dir))


def nearest_neighbour_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs, checkpointed: later passes reuse them without refitting the scores."""
    return materialize(matching.nearest_neighbour_match(common_support_trim(spark, data_dir), caliper=MATCH_CALIPER))


def psm_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = materialize(propensity_scores(spark, data_dir))
    trimmed = matching.common_support(scores)
    pairs = matching.nearest_neighbour_match(trimmed, caliper=MATCH_CALIPER)
    return matching.match_summary(scores, trimmed, pairs)


def matched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of the users in a matched pair."""
    panel, _ = _inputs(spark, data_dir)
    return matching.matched_units(panel, nearest_neighbour_match(spark, data_dir))


def balance_before_after_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    panel, settings = _inputs(spark, data_dir)
    before = diagnostics.covariate_balance(panel, settings)
    after = diagnostics.covariate_balance(matched_users(spark, data_dir), settings)
    keys = ["experiment_id", "covariate"]
    b = before.select(*keys, *[F.col(c).alias(f"{c}_before") for c in ("mean_control", "mean_treatment", "smd")])
    a = after.select(*keys, *[F.col(c).alias(f"{c}_after") for c in ("mean_control", "mean_treatment", "smd")])
    return b.join(a, keys).select(
        *keys, "mean_control_before", "mean_treatment_before", "smd_before", "mean_control_after", "mean_treatment_after", "smd_after"
    )


def model_term_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated term of the log ANCOVA fitted on the matched users."""
    _, settings = _inputs(spark, data_dir)
    fit = causal.ancova(matched_users(spark, data_dir), settings, log_outcome=True)
    return causal.model_term_summary(fit, ["experiment_id"], "ancova_log")


def matched_significance_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    return battery.significance_battery(
        matched_users(spark, data_dir), ["experiment_id"], "avg_session_dur", pre_col="pre_avg_session_dur"
    )


CANDIDATES = 5


def compare_designs(users: DataFrame, trimmed: DataFrame, settings: DataFrame, outcome: str = "avg_session_dur") -> DataFrame:
    """Pairs, distance, balance and effect of three matching designs, for every experiment of ``users``."""
    near = {n: materialize(candidates.nearest_controls(trimmed, n, MATCH_CALIPER)) for n in (1, CANDIDATES)}
    designs = {"one_candidate": candidates.first_free_pairs(near[1]), "five_candidates": candidates.first_free_pairs(near[CANDIDATES]), "reuse": candidates.nearest_pairs(near[1])}
    pairs = None
    for name, found in designs.items():
        found = found.withColumn("design", F.lit(name))
        pairs = found if pairs is None else pairs.unionByName(found)
    pairs = materialize(pairs)
    sides = pairs.select("experiment_id", "design", F.explode(F.array("match_id", "control_id")).alias("user_id"))
    matched = users.join(sides, ["experiment_id", "user_id"]).withColumn("group", F.struct("experiment_id", "design"))
    names = F.explode(F.array(*map(F.lit, designs))).alias("design")
    groups = settings.select("experiment_id", "covariates", names).select(F.struct("experiment_id", "design").alias("group"), "covariates")
    balance = diagnostics.covariate_balance(matched, groups, by="group").groupBy("group").agg(F.max(F.abs("smd")).alias("max_abs_smd"))
    arm = lambda name: F.avg(F.when(F.col("variant") == name, F.col(outcome)))
    effect = matched.groupBy("group").agg((arm("treatment") - arm("control")).alias("att"))
    counted = pairs.groupBy("experiment_id", "design").agg(F.count("*").alias("n_pairs"), F.count_distinct("control_id").alias("n_controls"), F.avg("distance").alias("mean_distance"))
    keys, none = ["experiment_id", "design"], F.lit(0).cast("long")
    both = balance.join(effect, "group").select("group.*", "max_abs_smd", "att")
    rows = users.select("experiment_id").distinct().select("experiment_id", names)
    return rows.join(counted, keys, "left").join(both, keys, "left").select(
        *keys, F.coalesce("n_pairs", none).alias("n_pairs"), F.coalesce("n_controls", none).alias("n_controls"), "mean_distance", "max_abs_smd", "att"
    )


def matching_design_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """One candidate, five candidates, or nearest control with reuse: what each design finds in the panel."""
    panel, settings = _inputs(spark, data_dir)
    return compare_designs(panel, materialize(common_support_trim(spark, data_dir)), settings)
