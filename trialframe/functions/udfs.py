"""Arrow-batched pandas UDFs over the NumPy distribution helpers.

They are applied only to aggregated rows (one per group), so Python never
touches fact rows. The helper modules are pickled by value, so executors do
not need this package installed.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from trialframe.functions import distributions as _dist

cloudpickle.register_pickle_by_value(_dist)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _series(values) -> pd.Series:
    return pd.Series(values, dtype="float64")


def _np(s: pd.Series):
    return s.to_numpy(dtype=float, na_value=float("nan"))


@pandas_udf(DoubleType())
def _t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return _series(_dist.t_two_sided_p(_np(t), _np(df)))


@pandas_udf(DoubleType())
def _t_ppf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _series(_dist.t_ppf(_np(p), _np(df)))


@pandas_udf(DoubleType())
def _norm_two_sided_p(z: pd.Series) -> pd.Series:
    return _series(_dist.norm_two_sided_p(_np(z)))


@pandas_udf(DoubleType())
def _chi2_1df_sf(x: pd.Series) -> pd.Series:
    return _series(_dist.chi2_1df_sf(_np(x)))


@pandas_udf(DoubleType())
def _ttest_power(d: pd.Series, n: pd.Series, alpha: pd.Series) -> pd.Series:
    return _series(_dist.ttest_power(_np(d), _np(n), _np(alpha)))


@pandas_udf(DoubleType())
def _required_n(d: pd.Series, alpha: pd.Series, power: pd.Series) -> pd.Series:
    return _series(_dist.required_n(_np(d), _np(alpha), _np(power)))


@pandas_udf(DoubleType())
def _required_n_one_sided(d: pd.Series, alpha: pd.Series, power: pd.Series) -> pd.Series:
    return _series(_dist.required_n(_np(d), _np(alpha), _np(power), two_sided=False))


@pandas_udf(DoubleType())
def _mde(n: pd.Series, alpha: pd.Series, power: pd.Series) -> pd.Series:
    return _series(_dist.minimum_detectable_d(_np(n), _np(alpha), _np(power)))


def _nan_to_null(c: Column) -> Column:
    from pyspark.sql import functions as F

    return F.when(~F.isnan(c), c)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value; null when undefined."""
    return _nan_to_null(_t_two_sided_p(t.cast("double"), df.cast("double")))


def t_quantile(p: Column, df: Column) -> Column:
    return _nan_to_null(_t_ppf(p.cast("double"), df.cast("double")))


def normal_two_sided_p(z: Column) -> Column:
    return _nan_to_null(_norm_two_sided_p(z.cast("double")))


def chi2_1df_sf(x: Column) -> Column:
    return _nan_to_null(_chi2_1df_sf(x.cast("double")))


def ttest_power(d: Column, n: Column, alpha: Column) -> Column:
    """Two-sided power of the equal-arm two-sample t-test at ``n`` per arm."""
    return _nan_to_null(_ttest_power(d.cast("double"), n.cast("double"), alpha.cast("double")))


def required_n(d: Column, alpha: Column, power: Column, two_sided: bool = True) -> Column:
    """Smallest equal arm size reaching ``power``, as a long."""
    size = _required_n if two_sided else _required_n_one_sided
    return _nan_to_null(size(d.cast("double"), alpha.cast("double"), power.cast("double"))).cast("long")


def minimum_detectable_d(n: Column, alpha: Column, power: Column) -> Column:
    return _nan_to_null(_mde(n.cast("double"), alpha.cast("double"), power.cast("double")))
