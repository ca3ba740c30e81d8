"""Experiment health checks: sample ratio, covariate balance, session-level audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.functions import udfs
from trialframe.operators.inference import CONTROL, TREATMENT, finite


class SampleRatioMismatchError(RuntimeError):
    """Arm counts of the named experiments do not match their planned split."""

    def __init__(self, experiments: Sequence[str]):
        self.experiments = list(experiments)
        super().__init__(f"sample-ratio mismatch in: {', '.join(self.experiments)}")


def sample_ratio_check(users: DataFrame, settings: DataFrame, by: str = "experiment_id", variant: str = "variant", default_alpha: float = 0.01) -> DataFrame:
    """Chi-square goodness of fit (1 df, no continuity correction) of arm counts.

    ``settings`` gives ``expected_split`` (the control share) and ``alpha`` per
    group. ``mismatch`` is true when ``p_value < alpha`` or an arm is empty.
    """
    counts = users.groupBy(by).agg(
        F.count_if(F.col(variant) == CONTROL).alias("n_control"),
        F.count_if(F.col(variant) == TREATMENT).alias("n_treatment"),
    )
    cfg = settings.select(by, "expected_split", F.col("alpha").alias("_alpha"))
    j = counts.join(F.broadcast(cfg), by, "left")
    n = F.col("n_control") + F.col("n_treatment")
    e_c = n * F.col("expected_split")
    e_t = n * (F.lit(1.0) - F.col("expected_split"))
    both = (F.col("n_control") > 0) & (F.col("n_treatment") > 0)
    chi2 = F.when(both, F.try_divide((F.col("n_control") - e_c) ** 2, e_c) + F.try_divide((F.col("n_treatment") - e_t) ** 2, e_t))
    out = j.withColumns({"chi2": chi2, "alpha": F.coalesce(F.col("_alpha"), F.lit(default_alpha)).cast("double")})
    out = out.withColumn("p_value", udfs.chi2_1df_sf(F.col("chi2")))
    return out.select(
        by, "n_control", "n_treatment", "expected_split", "chi2", "p_value", "alpha",
        ((~both) | F.coalesce(F.col("p_value") < F.col("alpha"), F.lit(False))).alias("mismatch"),
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType | T.BooleanType)]


def long_covariates(users: DataFrame, settings: DataFrame, by: str = "experiment_id", keep: Sequence[str] = ("variant",)) -> DataFrame:
    """Users unpivoted to (group, keep..., covariate, value) over each group's own covariate list.

    ``settings`` has one row per group with an array column ``covariates``.
    Names that are not numeric columns of ``users`` are skipped.
    """
    wanted = settings.select(by, F.explode("covariates").alias("covariate"))
    names = sorted({r[0] for r in wanted.select("covariate").distinct().collect()} & set(numeric_columns(users)))
    if not names:
        schema = T.StructType([users.schema[by], *[users.schema[k] for k in keep], T.StructField("covariate", T.StringType()), T.StructField("value", T.DoubleType())])
        return users.sparkSession.createDataFrame([], schema)
    base = users.select(by, *keep, *[F.col(c).cast("double").alias(c) for c in names])
    long = base.unpivot([by, *keep], names, "covariate", "value")
    return long.join(F.broadcast(wanted.filter(F.col("covariate").isin(*names))), [by, "covariate"])


def balance_from_long(long: DataFrame, by: Sequence[str] = ("experiment_id", "covariate"), variant: str = "variant", threshold: float = 0.1) -> DataFrame:
    """Standardised mean differences from (group, covariate, variant, value) rows."""
    x = finite(F.col("value"))
    c = F.when(F.col(variant) == CONTROL, x)
    t = F.when(F.col(variant) == TREATMENT, x)
    m = long.groupBy(*by).agg(
        F.avg(c).alias("mean_control"),
        F.avg(t).alias("mean_treatment"),
        F.var_samp(c).alias("_vc"),
        F.var_samp(t).alias("_vt"),
    )
    denom = F.sqrt((F.col("_vc") + F.col("_vt")) / 2)
    smd = F.when(denom > 0, F.try_divide(F.col("mean_treatment") - F.col("mean_control"), denom))
    return m.select(*by, "mean_control", "mean_treatment", smd.alias("smd"), (F.abs(smd) > threshold).alias("imbalanced"))


def covariate_balance(users: DataFrame, settings: DataFrame, by: str = "experiment_id", threshold: float = 0.1) -> DataFrame:
    """SMD of each group's covariates between arms; ``imbalanced`` when ``|smd| > threshold``."""
    return balance_from_long(long_covariates(users, settings, by), (by, "covariate"), threshold=threshold)


def session_lift_audit(session_rows: DataFrame, by: str = "experiment_id", value: str = "session_duration_sec") -> DataFrame:
    """Per-arm session means and a pooled-variance Student t-test (sessions as independent units)."""
    x = finite(F.col(value))
    c = F.when(F.col("variant") == CONTROL, x)
    t = F.when(F.col("variant") == TREATMENT, x)
    m = session_rows.groupBy(by).agg(
        F.count(c).alias("n_control"), F.count(t).alias("n_treatment"),
        F.avg(c).alias("mean_control"), F.avg(t).alias("mean_treatment"),
        F.stddev_samp(c).alias("std_control"), F.stddev_samp(t).alias("std_treatment"),
    )
    nc, nt = F.col("n_control"), F.col("n_treatment")
    sp = F.sqrt(F.try_divide((nc - 1) * F.col("std_control") ** 2 + (nt - 1) * F.col("std_treatment") ** 2, nc + nt - 2))
    ok = (nc >= 2) & (nt >= 2) & (sp > 0)
    diff = F.col("mean_treatment") - F.col("mean_control")
    tstat = F.when(ok, diff / (sp * F.sqrt(F.lit(1.0) / nc + F.lit(1.0) / nt)))
    dof = F.when(ok, (nc + nt - 2).cast("double"))
    out = m.withColumns({
        "pct_lift": F.when(F.col("mean_control") != 0, F.try_divide(diff, F.col("mean_control"))),
        "t_stat": tstat,
        "df": dof,
    })
    return out.withColumn("p_value", udfs.t_two_sided_p(F.col("t_stat"), F.col("df"))).select(
        by, "n_control", "n_treatment", "mean_control", "mean_treatment", "std_control", "std_treatment",
        "pct_lift", "t_stat", "df", "p_value",
    )
