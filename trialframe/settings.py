"""Per-experiment settings from the experiment catalogue, with defaults.

The catalogue (one row per experiment) is a dimension table whose size does
not grow with the event volume, so joining it is always a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_COVARIATES = ("tenure_days", "avg_pages_per_sess")
DEFAULT_WINSOR = (0.01, 0.99)
TEST_ALPHA = 0.01


def covariates_col(default=DEFAULT_COVARIATES) -> Column:
    """The experiment's covariate list, or the default when null or empty."""
    c = F.col("covariates")
    return F.when(c.isNull() | (F.size(c) == 0), F.array(*[F.lit(x) for x in default])).otherwise(c)


def experiment_settings(
    experiments: DataFrame,
    alpha: float = TEST_ALPHA,
    power: float = 0.95,
    mde_pct: float = 0.10,
    winsor: tuple[float, float] = DEFAULT_WINSOR,
    covariates=DEFAULT_COVARIATES,
) -> DataFrame:
    """One row per experiment with every setting resolved to a value."""
    return experiments.select(
        "experiment_id",
        "start_date",
        "end_date",
        "expected_split",
        F.coalesce(F.col("alpha"), F.lit(alpha)).alias("alpha"),
        F.coalesce(F.col("power"), F.lit(power)).alias("power"),
        F.coalesce(F.col("mde_pct"), F.lit(mde_pct)).alias("mde_pct"),
        F.coalesce(F.col("winsor_lower"), F.lit(winsor[0])).alias("winsor_lower"),
        F.coalesce(F.col("winsor_upper"), F.lit(winsor[1])).alias("winsor_upper"),
        covariates_col(covariates).alias("covariates"),
    )
