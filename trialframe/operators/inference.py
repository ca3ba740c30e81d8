"""Two-sample significance tests as grouped Spark aggregates.

Each test first reduces its groups to sufficient statistics with one
aggregate (map-side combined, so a hot group costs nothing extra), then
applies tail probabilities to the aggregated rows only.

Sign convention: ``mean_diff``, ``pct_lift``, intervals and Cohen's d are
treatment minus control; ``t_stat`` is control minus treatment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions import udfs
from trialframe.functions.ranking import cumulative_below

CONTROL, TREATMENT = "control", "treatment"


def finite(c: Column) -> Column:
    """``c`` as a double with NaN turned into null."""
    c = c.cast("double")
    return F.when(~F.isnan(c), c)


def nonneg(c: Column) -> Column:
    """``max(c, 0)`` that keeps null as null (``greatest`` alone skips nulls)."""
    return F.when(c.isNotNull(), F.greatest(c, F.lit(0.0)))


def arm_moments(df: DataFrame, by: Sequence[str], value: str, variant: str = "variant") -> DataFrame:
    """Per group: count, mean and sample variance of non-null values in each arm."""
    x = finite(F.col(value))
    c = F.when(F.col(variant) == CONTROL, x)
    t = F.when(F.col(variant) == TREATMENT, x)
    return df.groupBy(*by).agg(
        F.count(c).alias("n_control"),
        F.avg(c).alias("mean_control"),
        F.var_samp(c).alias("var_control"),
        F.count(t).alias("n_treatment"),
        F.avg(t).alias("mean_treatment"),
        F.var_samp(t).alias("var_treatment"),
    )


def welch_from_moments(m: DataFrame, alpha: Column | float = 0.01) -> DataFrame:
    """Welch statistics from :func:`arm_moments` rows (keeps the group columns)."""
    alpha = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    nc, nt = F.col("n_control"), F.col("n_treatment")
    vc, vt = F.col("var_control"), F.col("var_treatment")
    both = (nc >= 2) & (nt >= 2)
    some = (nc >= 1) & (nt >= 1)
    a = F.try_divide(vc, nc)
    b = F.try_divide(vt, nt)
    se = F.sqrt(a + b)
    diff = F.when(some, F.col("mean_treatment") - F.col("mean_control"))
    ok = both & (se > 0)
    dof = F.try_divide((a + b) * (a + b), a * a / (nc - 1) + b * b / (nt - 1))
    pooled = F.sqrt(F.try_divide((nc - 1) * vc + (nt - 1) * vt, nc + nt - 2))
    out = m.withColumns(
        {
            "alpha": alpha.cast("double"),
            "mean_diff": diff,
            "pct_lift": F.when(F.col("mean_control") != 0, F.try_divide(diff, F.col("mean_control"))),
            "se": F.when(ok, se),
            "t_stat": F.when(ok, -diff / se),
            "df": F.when(ok, dof),
            "cohens_d": F.when(both & (pooled > 0), F.try_divide(diff, pooled)),
        }
    )
    out = out.withColumns(
        {
            "p_value": udfs.t_two_sided_p(F.col("t_stat"), F.col("df")),
            "_crit": udfs.t_quantile(F.lit(1.0) - F.col("alpha") / 2, F.col("df")),
        }
    )
    return out.withColumns(
        {
            "ci_low": F.col("mean_diff") - F.col("_crit") * F.col("se"),
            "ci_high": F.col("mean_diff") + F.col("_crit") * F.col("se"),
            "significant": F.coalesce(F.col("p_value") < F.col("alpha"), F.lit(False)),
        }
    ).drop("_crit")


WELCH_COLUMNS = (
    "n_control", "n_treatment", "mean_control", "mean_treatment", "mean_diff", "pct_lift", "t_stat", "df",
    "p_value", "ci_low", "ci_high", "cohens_d", "significant",
)


def welch_ttest(df: DataFrame, by: Sequence[str], value: str, alpha: float | Column = 0.01, variant: str = "variant", settings: DataFrame | None = None) -> DataFrame:
    """Two-sided unequal-variance t-test per group.

    ``alpha`` may be a column of ``settings`` (joined on ``by``) so each group
    uses its own level.
    """
    m = arm_moments(df, by, value, variant)
    if settings is not None:
        m = m.join(F.broadcast(settings), list(by), "left")
    return welch_from_moments(m, alpha)


def mann_whitney(df: DataFrame, by: Sequence[str], value: str, alpha: float = 0.01, variant: str = "variant") -> DataFrame:
    """Two-sided rank-sum test (normal approximation with tie and continuity corrections).

    ``u_stat`` is U of the control arm: over control values, the number of
    treatment values below plus half of those equal. The data is first reduced
    to counts per distinct value and arm, so only distinct values are ranked.
    ``rank_biserial = 1 - 2U / (n_c n_t)`` is positive when treatment is higher.
    """
    x = finite(F.col(value))
    rows = df.filter(x.isNotNull() & F.col(variant).isin(CONTROL, TREATMENT))
    dv = rows.groupBy(*by, x.alias("_v")).agg(
        F.count_if(F.col(variant) == CONTROL).alias("_c"),
        F.count_if(F.col(variant) == TREATMENT).alias("_t"),
    )
    dv = cumulative_below(dv, by, "_v", ["_t"])
    m = (F.col("_c") + F.col("_t")).cast("double")
    agg = dv.groupBy(*by).agg(
        F.sum("_c").alias("n_control"),
        F.sum("_t").alias("n_treatment"),
        F.sum(F.col("_c") * (F.col("_t_below") + F.col("_t") / 2.0)).alias("u_stat"),
        F.sum(m * m * m - m).alias("_ties"),
    )
    nc, nt = F.col("n_control").cast("double"), F.col("n_treatment").cast("double")
    n = nc + nt
    sigma = F.sqrt(nc * nt / 12.0 * ((n + 1) - F.try_divide(F.col("_ties"), n * (n - 1))))
    ok = (nc > 0) & (nt > 0) & (sigma > 0)
    z = F.when(ok, (F.abs(F.col("u_stat") - nc * nt / 2.0) - 0.5) / sigma)
    out = agg.withColumns({"z": z, "rank_biserial": F.when((nc > 0) & (nt > 0), 1.0 - 2.0 * F.col("u_stat") / (nc * nt))})
    p = udfs.normal_two_sided_p(F.col("z"))
    out = out.withColumn("p_value", F.when(p.isNotNull(), F.least(F.lit(1.0), p)))
    return out.select(
        *by, "n_control", "n_treatment", F.when(ok, F.col("u_stat")).alias("u_stat"), "z", "p_value",
        F.when(ok, F.col("rank_biserial")).alias("rank_biserial"),
        F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)).alias("significant"),
    )


def cuped_moments(df: DataFrame, by: Sequence[str], y: str, x: str, variant: str = "variant") -> DataFrame:
    """Per group: pooled and per-arm first and second moments of (Y, X) on complete rows."""
    yy, xx = finite(F.col(y)), finite(F.col(x))
    rows = df.filter(yy.isNotNull() & xx.isNotNull() & F.col(variant).isin(CONTROL, TREATMENT)).select(
        *by, F.col(variant).alias("_arm"), yy.alias("_y"), xx.alias("_x")
    )
    aggs = [
        F.count(F.lit(1)).alias("n_used"),
        F.covar_samp("_y", "_x").alias("_cov"),
        F.var_samp("_x").alias("_var_x"),
        F.avg("_x").alias("_mean_x"),
    ]
    for arm, tag in ((CONTROL, "c"), (TREATMENT, "t")):
        ya, xa = F.when(F.col("_arm") == arm, F.col("_y")), F.when(F.col("_arm") == arm, F.col("_x"))
        aggs += [
            F.count(ya).alias(f"_n_{tag}"), F.avg(ya).alias(f"_my_{tag}"), F.avg(xa).alias(f"_mx_{tag}"),
            F.var_samp(ya).alias(f"_vy_{tag}"), F.var_samp(xa).alias(f"_vx_{tag}"), F.covar_samp(ya, xa).alias(f"_cyx_{tag}"),
        ]
    return rows.groupBy(*by).agg(*aggs)


def cuped(df: DataFrame, by: Sequence[str], y: str, x: str, alpha: float = 0.01, variant: str = "variant") -> DataFrame:
    """CUPED: Welch on ``Y' = Y - theta (X - mean X)`` with pooled ``theta = cov(Y, X) / var(X)``.

    One aggregate supplies every moment: the adjusted arm means and variances
    follow algebraically from the per-arm moments of Y and X, so the data is
    read once. ``variance_reduction`` is ``1 - var(Y') / var(Y)`` in control.
    """
    m = cuped_moments(df, by, y, x, variant)
    theta = F.when(F.col("_var_x") > 0, F.try_divide(F.col("_cov"), F.col("_var_x")))
    m = m.withColumn("theta", theta)
    th = F.col("theta")

    def adj_var(tag: str):
        return F.col(f"_vy_{tag}") - 2 * th * F.col(f"_cyx_{tag}") + th * th * F.col(f"_vx_{tag}")

    raw = m.select(
        *by, "n_used", "theta",
        F.col("_n_c").alias("n_control"), F.col("_my_c").alias("mean_control"), F.col("_vy_c").alias("var_control"),
        F.col("_n_t").alias("n_treatment"), F.col("_my_t").alias("mean_treatment"), F.col("_vy_t").alias("var_treatment"),
        nonneg(adj_var("c")).alias("_avar_c"), nonneg(adj_var("t")).alias("_avar_t"),
        (F.col("_my_c") - th * (F.col("_mx_c") - F.col("_mean_x"))).alias("_amean_c"),
        (F.col("_my_t") - th * (F.col("_mx_t") - F.col("_mean_x"))).alias("_amean_t"),
    )
    raw_res = welch_from_moments(raw, alpha).select(
        *by, "n_used", "theta", "_avar_c", "_avar_t", "_amean_c", "_amean_t", "n_control", "n_treatment",
        F.col("var_control").alias("_raw_var_c"),
        F.col("pct_lift").alias("raw_pct_lift"), F.col("p_value").alias("raw_p_value"),
    )
    adj = raw_res.select(
        *by, "n_used", "theta", "raw_pct_lift", "raw_p_value", "n_control", "n_treatment", "_raw_var_c",
        F.col("_amean_c").alias("mean_control"), F.col("_avar_c").alias("var_control"),
        F.col("_amean_t").alias("mean_treatment"), F.col("_avar_t").alias("var_treatment"),
    )
    res = welch_from_moments(adj, alpha)
    ok = F.col("theta").isNotNull()
    return res.select(
        *by, "n_used", "theta", "raw_pct_lift", "raw_p_value",
        F.when(ok, F.col("pct_lift")).alias("pct_lift"),
        F.when(ok, F.col("p_value")).alias("p_value"),
        F.when(ok, F.col("ci_low")).alias("ci_low"),
        F.when(ok, F.col("ci_high")).alias("ci_high"),
        F.when(ok & (F.col("_raw_var_c") > 0), 1.0 - F.try_divide(F.col("var_control"), F.col("_raw_var_c"))).alias("variance_reduction"),
        (ok & F.col("significant")).alias("significant"),
        F.when(ok, F.col("cohens_d")).alias("cohens_d"),
        F.when(ok, F.col("mean_diff")).alias("mean_diff"),
        F.when(ok, F.col("mean_control")).alias("mean_control"),
    )


def benjamini_hochberg(df: DataFrame, family: str | Sequence[str], p_col: str = "p_value", alpha: float = 0.05) -> DataFrame:
    """Benjamini-Hochberg step-up per family; adds ``m``, ``threshold`` and ``reject``.

    ``m`` counts non-null p-values. With ``k`` the largest rank such that
    ``p_(k) <= k alpha / m``, every p-value at or below ``p_(k)`` is rejected,
    which equals ``p <= k alpha / m``; ties cannot straddle ``k``. Null
    p-values are never rejected.
    """
    fam = [family] if isinstance(family, str) else list(family)
    p = finite(F.col(p_col))
    counts = df.filter(p.isNotNull()).groupBy(*fam, p.alias("_p")).agg(F.count(F.lit(1)).alias("_k"))
    ranked = cumulative_below(counts, fam, "_p", ["_k"]).withColumn("_le", F.col("_k_below") + F.col("_k"))
    sizes = counts.groupBy(*fam).agg(F.sum("_k").alias("_m"))
    ranked = ranked.join(sizes, fam)
    per_family = ranked.groupBy(*fam).agg(
        F.first("_m").alias("m"),
        F.max(F.when(F.col("_p") <= F.col("_le") * F.lit(alpha) / F.col("_m"), F.col("_le"))).alias("_kmax"),
    )
    thr = per_family.select(*fam, "m", (F.col("_kmax") * F.lit(alpha) / F.col("m")).alias("threshold"))
    out = df.join(thr, fam, "left")
    return out.withColumns({
        "m": F.coalesce(F.col("m"), F.lit(0).cast("long")),
        "reject": F.coalesce(p <= F.col("threshold"), F.lit(False)),
    })
