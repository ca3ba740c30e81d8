"""Bootstrap interval for a difference in means, per group.

The interval's ends are quantiles of the bootstrap distribution itself, which
drawing resamples only estimates. A resampled mean is a mean of independent
draws from the arm's values, so its characteristic function is a power of the
values' own; the product over both arms, inverted, is the distribution of the
difference. The same method serves arms of every size and gives the same
result on every run.

Spark reduces each arm to counts and means of value ranges that widen with the
distance from the arm's mean. An arm of any size has a few thousand of them at most,
and they change the standard error by less than one part in ten thousand.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.operators.inference import CONTROL, TREATMENT, arm_moments, finite

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Width of a value range relative to its distance from the mean, and the distance in standard deviations below which all share one.
_RANGE_WIDTH = 0.01
_NEAREST = 1e-6
#: Span of the inverted distribution in standard errors, its number of points, and the smoothing that keeps steps from ringing.
_SPAN = 64.0
_POINTS = 1 << 14
_SMOOTHING = 0.01


def _mean_characteristic(deviation: np.ndarray, count: np.ndarray, step: float) -> np.ndarray:
    """Characteristic function of a resampled mean around the observed one, at ``_POINTS / 2`` multiples of ``step``."""
    n = count.sum()
    angle = step * deviation / n
    inner = 64
    coarse = np.exp(1j * np.outer(np.arange(_POINTS // 2 // inner) * inner, angle))
    fine = np.exp(1j * np.outer(angle, np.arange(inner))) * (count / n)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.nan_to_num(np.exp(n * np.log((coarse @ fine).ravel())))


def difference_quantiles(control: tuple[np.ndarray, np.ndarray], treatment: tuple[np.ndarray, np.ndarray], levels: Sequence[float]) -> np.ndarray:
    """Quantiles of resampled minus observed difference; each arm is given as deviations from its mean and their counts."""
    se = np.sqrt(sum((d * d * c).sum() / c.sum() ** 2 for d, c in (control, treatment)))
    if not se > 0:
        return np.zeros(len(levels))
    step = 2 * np.pi / (_SPAN * se)
    both = _mean_characteristic(*treatment, step) * _mean_characteristic(*control, step).conj()
    both *= np.exp(-0.5 * (np.arange(len(both)) * step * _SMOOTHING * se) ** 2)
    mass = np.fft.fftshift(np.fft.irfft(both.conj(), _POINTS))
    ends = (np.arange(_POINTS) - _POINTS // 2 + 0.5) * (_SPAN * se / _POINTS)
    return np.interp(levels, np.maximum.accumulate(np.cumsum(mass)), ends)


def _intervals(by: list[str], alpha: float):
    def run(ranges: pd.DataFrame) -> pd.DataFrame:
        arms = [ranges[ranges["_arm"] == arm] for arm in (CONTROL, TREATMENT)]
        out = ranges[by].head(1).copy()
        if any(a.empty for a in arms):
            return out.assign(_low=np.nan, _high=np.nan).head(0)
        low, high = difference_quantiles(*[(a["_d"].to_numpy(float), a["_c"].to_numpy(float)) for a in arms], [alpha / 2, 1 - alpha / 2])
        return out.assign(_low=low, _high=high)

    return run


def bootstrap_mean_diff(df: DataFrame, by: Sequence[str], value: str, alpha: float = 0.01, variant: str = "variant") -> DataFrame:
    """Percentile interval of resampled ``mean_t - mean_c``; each arm resampled on its own.

    The observed difference and lift are exact. ``significant`` means the
    interval excludes zero. No p-value. Groups with an empty arm have no interval.
    """
    by = list(by)
    x = finite(F.col(value))
    obs = arm_moments(df, by, value, variant)
    arm = F.col(variant)
    rows = df.filter(x.isNotNull() & arm.isin(CONTROL, TREATMENT)).select(*by, arm.alias("_arm"), x.alias("_y"))
    # One row per group and arm.
    centres = rows.groupBy(*by, "_arm").agg(F.avg("_y").alias("_mean"), F.stddev_pop("_y").alias("_sd"))
    deviation = F.col("_y") - F.col("_mean")
    distance = F.greatest(F.abs(deviation) / F.col("_sd") / F.lit(_NEAREST), F.lit(1.0))
    place = F.when(F.col("_sd") > 0, F.signum(deviation) * F.ceil(F.log(distance) / F.lit(_RANGE_WIDTH))).otherwise(F.lit(0.0))
    ranges = rows.join(F.broadcast(centres), [*by, "_arm"]).groupBy(*by, "_arm", place.cast("int").alias("_range")).agg(
        F.avg(deviation).alias("_d"), F.count(F.lit(1)).alias("_c")
    )
    schema = T.StructType([*[df.schema[c] for c in by], T.StructField("_low", T.DoubleType()), T.StructField("_high", T.DoubleType())])
    ci = ranges.groupBy(*by).applyInPandas(_intervals(by, alpha), schema)
    both = (F.col("n_control") > 0) & (F.col("n_treatment") > 0)
    mean_diff = F.when(both, F.col("mean_treatment") - F.col("mean_control"))
    res = obs.join(ci, by, "left").select(
        *by, "n_control", "n_treatment", mean_diff.alias("mean_diff"),
        F.when(both & (F.col("mean_control") != 0), F.try_divide(mean_diff, F.col("mean_control"))).alias("pct_lift"),
        (mean_diff + F.col("_low")).alias("ci_low"), (mean_diff + F.col("_high")).alias("ci_high"),
    )
    return res.withColumn("significant", F.coalesce((F.col("ci_low") > 0) | (F.col("ci_high") < 0), F.lit(False)))
