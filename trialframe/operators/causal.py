"""Difference-in-differences and covariate-adjusted effect estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.operators import regression
from trialframe.operators.adjusted import adjusted_ols
from trialframe.operators.diagnostics import numeric_columns
from trialframe.operators.inference import CONTROL, TREATMENT, finite


def diff_in_diff_means(df: DataFrame, by: Sequence[str], outcome: str = "avg_session_dur", pre_col: str = "pre_avg_session_dur", variant: str = "variant") -> DataFrame:
    """``att = (post_t - pre_t) - (post_c - pre_c)`` on means; each mean skips its own nulls."""
    if pre_col not in df.columns:
        raise ValueError(f"pre-period column {pre_col!r} is missing")
    y, x = finite(F.col(outcome)), finite(F.col(pre_col))
    c, t = F.col(variant) == CONTROL, F.col(variant) == TREATMENT
    m = df.groupBy(*by).agg(
        F.avg(F.when(c, x)).alias("pre_control"), F.avg(F.when(c, y)).alias("post_control"),
        F.avg(F.when(t, x)).alias("pre_treatment"), F.avg(F.when(t, y)).alias("post_treatment"),
    )
    m = m.withColumns({
        "delta_control": F.col("post_control") - F.col("pre_control"),
        "delta_treatment": F.col("post_treatment") - F.col("pre_treatment"),
    })
    m = m.withColumn("att", F.col("delta_treatment") - F.col("delta_control"))
    return m.withColumn("pct_lift", F.when(F.col("pre_control") != 0, F.try_divide(F.col("att"), F.col("pre_control"))))


def did_panel(df: DataFrame, keys: Sequence[str] = ("experiment_id", "user_id", "variant"), outcome: str = "avg_session_dur", pre_col: str = "pre_avg_session_dur", variant: str = "variant") -> DataFrame:
    """Two rows per unit: ``post = 0`` with the pre value, ``post = 1`` with the outcome."""
    if pre_col not in df.columns:
        raise ValueError(f"pre-period column {pre_col!r} is missing")
    base = df.select(*keys, F.col(pre_col).cast("double").alias("p0"), F.col(outcome).cast("double").alias("p1"))
    long = base.unpivot(list(keys), ["p0", "p1"], "_period", "y")
    treated = F.when(F.col(variant) == TREATMENT, 1).otherwise(0)
    post = F.when(F.col("_period") == "p1", 1).otherwise(0)
    return long.select(*keys, post.alias("post"), treated.alias("treated"), (post * treated).alias("did_interact"), "y")


DID_TERMS = ("Intercept", "post", "treated", "did_interact")


def did_regression(panel: DataFrame, by: Sequence[str], cluster: str = "user_id") -> DataFrame:
    """OLS of y on post, treated and their interaction with errors clustered by ``cluster``."""
    terms = [("Intercept", F.lit(1.0)), ("post", F.col("post")), ("treated", F.col("treated")), ("did_interact", F.col("did_interact"))]
    return regression.robust_ols(panel, by, F.col("y"), terms, cov_type="cluster", cluster=cluster)


def ancova(
    df: DataFrame,
    settings: DataFrame,
    by: str = "experiment_id",
    outcome: str = "avg_session_dur",
    log_outcome: bool = True,
    variant: str = "variant",
) -> DataFrame:
    """OLS of ``log1p(y)`` (or ``y``) on treatment and each group's covariates, HC3 errors.

    ``settings`` lists each group's ``covariates``; names that are not numeric
    columns are skipped. ``pct_lift`` on the treated row is ``exp(coef) - 1``
    with the log, else ``coef`` over the fitted control mean.
    """
    listed = {r[0] for r in settings.select(F.explode("covariates")).distinct().collect()}
    names = sorted(listed & set(numeric_columns(df)))
    j = df.join(F.broadcast(settings.select(by, "covariates")), by)
    y = F.col(outcome).cast("double")
    y = F.when(y > -1, F.log1p(y)) if log_outcome else y
    terms = [("Intercept", F.lit(1.0)), ("treated", F.when(F.col(variant) == TREATMENT, 1.0).otherwise(0.0))]
    terms += [(c, F.col(c)) for c in names]
    active = [F.lit(True), F.lit(True)] + [F.array_contains(F.col("covariates"), c) for c in names]
    fit = regression.robust_ols(j, [by], y, terms, active=active, cov_type="HC3")
    treated = F.col("term") == "treated"
    lift = F.exp(F.col("coef")) - 1 if log_outcome else F.try_divide(F.col("coef"), F.col("control_mean"))
    return fit.withColumn("pct_lift", F.when(treated, lift)).drop("control_mean")


def adjusted_effects(
    users: DataFrame, numbers: Sequence[str], texts: Sequence[str], by: str = "experiment_id", unit: str = "user_id",
    outcome: str = "avg_session_dur", pre_col: str = "pre_avg_session_dur", variant: str = "variant",
) -> DataFrame:
    """The treatment effect adjusted for number and text covariates, by two models.

    ``ancova_log`` fits the log outcome with HC3 errors; ``pct_lift`` on its treated
    row is ``exp(coef) - 1``. ``did`` fits both periods of each user, with errors
    clustered by user.
    """
    y = F.col(outcome).cast("double")
    treated = [("treated", F.when(F.col(variant) == TREATMENT, 1.0).otherwise(0.0))]
    given = [(c, F.col(c)) for c in numbers]
    log = adjusted_ols(users, by, F.when(y > -1, F.log1p(y)), treated + given, texts)
    panel = did_panel(users, (by, unit, variant, *numbers, *texts), outcome, pre_col, variant)
    did = adjusted_ols(panel, by, F.col("y"), [(c, F.col(c)) for c in DID_TERMS[1:]] + given, texts, cluster=unit)
    lift = F.when((F.col("model") == "ancova_log") & (F.col("term") == "treated"), F.exp("coef") - 1)
    both = log.withColumn("model", F.lit("ancova_log")).unionByName(did.withColumn("model", F.lit("did")))
    return both.withColumn("pct_lift", lift).select(by, "model", *MODEL_COLUMNS)


MODEL_COLUMNS = ("term", "coef", "std_err", "p_value", "ci_low", "ci_high", "pct_lift", "n_obs", "r_squared")


def model_term_summary(fit: DataFrame, by: Sequence[str], estimator: str, term: str = "treated") -> DataFrame:
    """One line per group for ``term`` of a fitted model table."""
    return fit.filter(F.col("term") == term).select(
        *by, F.lit(estimator).alias("estimator"), "term", "coef", "pct_lift", "ci_low", "ci_high", "p_value", "n_obs", "r_squared"
    )
