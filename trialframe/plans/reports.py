"""Per-experiment reports on the propensity-matched sample, and the ship decision.

Both jobs fit the propensity model and match once, checkpoint the matched
users, and build every table of the report from that one sample.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import battery, causal, diagnostics, matching, planning
from trialframe.plans import loads
from trialframe.plans import matching as matching_jobs
from trialframe.session import materialize
from trialframe.settings import experiment_settings
from trialframe.sources import tables

BALANCE_LIMIT = 0.1


def _matched(spark: SparkSession, data_dir: str):
    panel = tables.user_panel(spark, data_dir)
    settings = experiment_settings(tables.experiments(spark, data_dir))
    pairs = matching_jobs.nearest_neighbour_match(spark, data_dir)
    matched = materialize(matching.matched_units(panel, pairs))
    return panel, settings, pairs, matched


def _balance_summary(balance: DataFrame, suffix: str) -> DataFrame:
    return balance.groupBy("experiment_id").agg(
        F.max(F.abs("smd")).alias(f"max_abs_smd_{suffix}"),
        F.count_if(F.col("imbalanced")).alias(f"n_imbalanced_{suffix}"),
    )


def _battery_wide(bat: DataFrame) -> DataFrame:
    tests = ("welch", "mann_whitney", "bootstrap", "cuped")
    aggs = []
    for t in tests:
        row = F.col("test") == t
        aggs += [
            F.max(F.when(row, F.col("pct_lift"))).alias(f"{t}_pct_lift"),
            F.max(F.when(row, F.col("p_value"))).alias(f"{t}_p_value"),
            F.max(F.when(row, F.col("significant").cast("int"))).cast("boolean").alias(f"{t}_significant"),
        ]
    aggs.append(F.max(F.when(F.col("test") == "mann_whitney", F.col("effect_size"))).alias("rank_biserial"))
    return bat.groupBy("experiment_id").agg(*aggs)


def matched_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per experiment: balance before and after matching, the matched log-ANCOVA
    effect and the significance battery on the matched users."""
    panel, settings, pairs, matched = _matched(spark, data_dir)
    before = _balance_summary(diagnostics.covariate_balance(panel, settings), "before")
    after = _balance_summary(diagnostics.covariate_balance(matched, settings), "after")
    n_pairs = pairs.groupBy("experiment_id").agg((F.count(F.lit(1)) / 2).cast("long").alias("n_pairs"))
    fit = causal.model_term_summary(causal.ancova(matched, settings, log_outcome=True), ["experiment_id"], "ancova_log").select(
        "experiment_id", F.col("coef").alias("ancova_coef"), F.col("pct_lift").alias("ancova_pct_lift"),
        F.col("ci_low").alias("ancova_ci_low"), F.col("ci_high").alias("ancova_ci_high"),
        F.col("p_value").alias("ancova_p_value"), F.col("n_obs").alias("n_matched_users"), F.col("r_squared").alias("ancova_r_squared"),
    )
    bat = battery.significance_battery(matched, ["experiment_id"], "avg_session_dur", pre_col="pre_avg_session_dur")
    out = n_pairs.join(before, "experiment_id", "left").join(after, "experiment_id", "left")
    return out.join(fit, "experiment_id", "left").join(_battery_wide(bat), "experiment_id", "left")


def causal_analysis(units: DataFrame, settings: DataFrame, out_dir: str) -> DataFrame:
    """Matching, balance, adjusted effect and required sizes of every experiment in ``units``, one row each.

    A user seen in both arms is two units. The balance before and after
    matching, the tests on matched units and the sizes over a grid of effects
    and significance levels are written under ``out_dir``. Fit values are null
    without pairs, with linearly dependent terms, or with no more units than terms.
    """
    by = "experiment_id"
    # The arm follows the id behind a character that sorts before all others, so units keep the order of user ids.
    units = materialize(units.withColumn("user_id", F.concat_ws("\x01", "user_id", "variant")))
    trimmed = matching.common_support(matching.propensity_scores(units, settings))
    pairs = materialize(matching.nearest_neighbour_match(trimmed, caliper=matching_jobs.MATCH_CALIPER))
    matched = materialize(matching.matched_units(units, pairs))
    balance = None
    for sample, rows in (("all", units), ("matched", matched)):
        found = diagnostics.covariate_balance(rows, settings).withColumn("sample", F.lit(sample))
        balance = found if balance is None else balance.unionByName(found)
    balance.write.parquet(f"{out_dir}/balance")
    battery.significance_battery(matched, [by], "avg_session_dur").write.parquet(f"{out_dir}/battery")

    largest = lambda sample: F.max(F.when(F.col("sample") == sample, F.abs("smd")))
    smd = units.sparkSession.read.parquet(f"{out_dir}/balance").groupBy(by).agg(largest("all").alias("max_smd_before"), largest("matched").alias("max_smd_after"))
    fit = causal.ancova(matched, settings, log_outcome=True)
    terms = fit.groupBy(by).agg(F.count("*").alias("_terms"))
    usable = F.col("full_rank") & (F.col("n_obs") > F.col("_terms"))
    values = [F.when(usable, F.col(c)).alias(c) for c in ("coef", "pct_lift", "ci_low", "ci_high", "p_value", "r_squared")]
    effect = fit.where(F.col("term") == "treated").join(terms, by).select(by, "n_obs", *values)

    cfg = settings.select(by, "alpha", "power", "mde_pct")
    d = planning.effect_size(F.col("baseline_mean"), F.col("baseline_std"), F.col("mde_pct"))
    base = planning.control_baselines(units, [by], "avg_session_dur").join(F.broadcast(cfg), by).join(effect.select(by, "r_squared"), by, "left")

    def sized(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("n_ttest", planning.sample_size(d, F.col("alpha"), F.col("power")))
        rows = rows.withColumn("n_ancova", planning.adjusted_size(F.col("n_ttest"), F.col("r_squared")))
        return rows.withColumn("pct_reduction", F.lit(1.0) - F.try_divide("n_ancova", "n_ttest"))

    cells = base.drop("alpha", "mde_pct").select("*", planning.grid(planning.MDE_GRID, "mde_pct")).select("*", planning.grid(planning.ALPHA_GRID, "alpha"))
    sized(cells).write.parquet(f"{out_dir}/required_sizes")
    counted = pairs.groupBy(by).agg(F.count_distinct("match_id").alias("n_pairs"))
    rows = units.groupBy(by).agg(F.count("*").alias("n_units")).join(counted, by, "left").join(smd, by, "left").join(effect, by, "left")
    none = F.lit(0).cast("long")
    return rows.join(sized(base).select(by, "n_ttest", "n_ancova", "pct_reduction"), by, "left").select(
        by, "n_units", F.coalesce("n_pairs", none).alias("n_pairs"), "max_smd_before", "max_smd_after", "coef", "pct_lift", "ci_low", "ci_high",
        "p_value", F.coalesce("n_obs", none).alias("n_obs"), "r_squared", "n_ttest", "n_ancova", "pct_reduction",
    )


def causal_analysis_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw log to the adjusted effect and the sizes it asks for, for experiments that pass the sample-ratio gate."""
    users = loads.experiment_user_features(spark, data_dir)
    return causal_analysis(users, experiment_settings(tables.experiments(spark, data_dir)), f"{loads.output_dir(spark, 'causal_analysis', data_dir)}/run={uuid.uuid4().hex}")


def _agrees(significant: str, effect: str) -> Column:
    """The test is significant and points the way of the matched effect."""
    return F.coalesce(F.col(significant) & (F.signum(F.col(effect)) == F.signum(F.col("pct_lift"))), F.lit(False))


def experiment_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship, do-not-ship or keep-running verdict for every experiment in the settings.

    Ship needs a significant matched log-ANCOVA effect with a positive lift,
    agreement of the Welch and rank tests with it in sign and significance,
    balance after matching (every ``|smd| <= 0.1``) and at least the required
    arm size for the planned effect. A significant negative effect is
    ``do_not_ship``; anything else, also an experiment without matched users or
    of unknown balance, is ``keep_running``.
    """
    panel, settings, pairs, matched = _matched(spark, data_dir)
    alpha = settings.select("experiment_id", F.col("alpha").alias("_alpha"), F.col("power").alias("_power"), F.col("mde_pct").alias("_mde"))
    fit = causal.model_term_summary(causal.ancova(matched, settings, log_outcome=True), ["experiment_id"], "ancova_log")
    bat = _battery_wide(battery.significance_battery(matched, ["experiment_id"], "avg_session_dur", pre_col="pre_avg_session_dur"))
    after = _balance_summary(diagnostics.covariate_balance(matched, settings), "after")
    base = planning.control_baselines(panel, ["experiment_id"], "avg_session_dur").join(F.broadcast(alpha), "experiment_id")
    d = planning.effect_size(F.col("baseline_mean"), F.col("baseline_std"), F.col("_mde"))
    plan = base.select("experiment_id", planning.sample_size(d, F.col("_alpha"), F.col("_power")).alias("required_n_per_group"))
    j = (
        alpha.join(fit.select("experiment_id", "pct_lift", "ci_low", "ci_high", "p_value", "n_obs"), "experiment_id", "left")
        .join(bat, "experiment_id", "left")
        .join(after, "experiment_id", "left")
        .join(plan, "experiment_id", "left")
    )
    significant = F.coalesce(F.col("p_value") < F.col("_alpha"), F.lit(False))
    positive = F.col("pct_lift") > 0
    agree = _agrees("welch_significant", "welch_pct_lift") & _agrees("mann_whitney_significant", "rank_biserial")
    balanced = F.coalesce(F.col("max_abs_smd_after") <= BALANCE_LIMIT, F.lit(False))
    n_per_arm = (F.col("n_obs") / 2).cast("long")
    powered = F.coalesce(n_per_arm >= F.col("required_n_per_group"), F.lit(False))
    verdict = (
        F.when(significant & positive & agree & balanced & powered, F.lit("ship"))
        .when(significant & ~positive, F.lit("do_not_ship"))
        .otherwise(F.lit("keep_running"))
    )
    return j.select(
        "experiment_id",
        F.col("pct_lift").alias("lift"), "ci_low", "ci_high", "p_value", F.col("_alpha").alias("alpha"),
        significant.alias("significant"), F.coalesce("n_obs", F.lit(0)).cast("long").alias("users_analysed"),
        agree.alias("tests_agree"), balanced.alias("balanced"), "max_abs_smd_after",
        "required_n_per_group", powered.alias("sufficiently_powered"), verdict.alias("verdict"),
    )
