"""Grouped quantiles: exact, without holding a whole group in one buffer.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
task, which a hot experiment (a third of all rows) cannot afford. The exact
quantile here works in three distributed passes instead:

1. ``percentile_approx`` per group gives, for each level, a bracket
   ``[lo, hi]`` whose rank error bound is known, plus the group size ``n``;
2. one join-aggregate over the rows counts values below ``lo`` and the
   multiplicity of each distinct value inside the bracket (partial
   aggregation makes a heavily tied value cost one row per task);
3. a running sum over the few distinct in-bracket values locates the order
   statistics at ranks ``floor(q (n - 1))`` and the next one, which are
   interpolated linearly.

The sketch's rank error is at most ``n / accuracy``, so a bracket of three
times that width around the target always contains it; groups smaller than
``accuracy`` skip the sketch and bracket their whole range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def _finite(c: Column) -> Column:
    c = c.cast("double")
    return F.when(~F.isnan(c), c)


def _levels(settings: DataFrame, level_cols: Sequence[str]) -> list[float]:
    # The settings table has one row per experiment (a fixed, tiny dimension).
    rows = settings.select(F.array(*[F.col(c).cast("double") for c in level_cols]).alias("q")).distinct().collect()
    return sorted({float(q) for r in rows for q in r["q"] if q is not None})


def pick(levels: list[float], values: Column, level: Column) -> Column:
    """Element of ``values`` (aligned with ``levels``) whose level equals ``level``."""
    idx = F.array_position(F.array(*[F.lit(q) for q in levels]), level.cast("double"))
    return F.when(idx > 0, F.element_at(values, F.greatest(idx, F.lit(1)).cast("int")))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    levels: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Per group: ``n`` and ``quantiles``, an array aligned with ``levels``.

    Quantiles interpolate linearly at position ``q (n - 1)`` of the sorted
    non-null values (NaN counts as null). Groups without values are absent.
    The bracket of a group with at least ``accuracy`` values is the sketch's
    ``q -/+ 3 / accuracy`` quantiles, whose ranks are guaranteed to lie at
    least two places either side of the target; smaller groups use their
    whole range.
    """
    keys = list(keys)
    levels = [float(q) for q in levels]
    x = _finite(F.col(value) if isinstance(value, str) else value)
    rows = df.select(*keys, x.alias("_x")).filter(F.col("_x").isNotNull())
    eps = 3.0 / accuracy
    lows = [max(0.0, q - eps) for q in levels]
    highs = [min(1.0, q + eps) for q in levels]
    sketch = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_x", F.array(*[F.lit(v) for v in lows + highs]), accuracy).alias("_b"),
    )
    m = len(levels)
    small = F.col("n") < F.lit(accuracy)
    brackets = sketch.select(
        *keys, "n",
        F.posexplode(F.array(*[
            F.struct(
                F.lit(q).alias("q"),
                F.when(small, F.lit(float("-inf"))).otherwise(F.col("_b")[i]).alias("lo"),
                F.when(small, F.lit(float("inf"))).otherwise(F.col("_b")[m + i]).alias("hi"),
            )
            for i, q in enumerate(levels)
        ])).alias("_lvl", "_s"),
    )
    pos = F.col("_s.q") * (F.col("n") - 1)
    brackets = brackets.select(
        *keys, "n", "_lvl", pos.alias("_pos"), F.floor(pos).cast("long").alias("_r"),
        F.col("_s.lo").alias("_lo"), F.col("_s.hi").alias("_hi"),
    )
    # Values above the bracket are dropped, values below it collapse into one
    # null-valued count per group and level, values inside keep their multiplicity.
    # There are a few brackets per group, and groups are experiments, metrics or columns: without the hint
    # a hot group's rows would all be shuffled to one task.
    j = rows.join(F.broadcast(brackets), keys).filter(F.col("_x") <= F.col("_hi"))
    inside = F.when(F.col("_x") >= F.col("_lo"), F.col("_x"))
    counted = j.groupBy(*keys, "n", "_lvl", "_pos", "_r", inside.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys, "_lvl").orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = counted.withColumn("_cum", F.sum("_c").over(w))
    # The value at 0-based rank r is the first distinct value whose cumulative count exceeds r.
    picked = counted.filter(F.col("_v").isNotNull()).groupBy(*keys, "n", "_lvl", "_pos", "_r").agg(
        F.min_by("_v", F.when(F.col("_cum") > F.col("_r"), F.col("_cum"))).alias("_v0"),
        F.min_by("_v", F.when(F.col("_cum") > F.col("_r") + 1, F.col("_cum"))).alias("_v1"),
    )
    need_next = F.col("_pos") > F.col("_r")
    interp = F.when(need_next, F.col("_v0") + (F.col("_pos") - F.col("_r")) * (F.col("_v1") - F.col("_v0"))).otherwise(F.col("_v0"))
    per_level = picked.select(*keys, "n", "_lvl", interp.alias("_q"))
    out = per_level.groupBy(*keys, "n").agg(F.sort_array(F.collect_list(F.struct("_lvl", "_q"))).alias("_qs"))
    return out.select(*keys, "n", F.transform("_qs", lambda s: s["_q"]).alias("quantiles"))


def grouped_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    settings: DataFrame,
    lower_col: str,
    upper_col: str,
    exact: bool = True,
    accuracy: int = 100_000,
    settings_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Per group: the ``lower_col`` and ``upper_col`` quantiles of ``value``.

    ``settings`` holds the levels, one row per ``settings_keys`` value (by
    default ``keys``), which must be among ``keys``.
    Exact quantiles interpolate linearly at position ``q (n - 1)``; approximate
    ones have a rank error of at most ``n / accuracy``.
    """
    keys = list(keys)
    levels = _levels(settings, [lower_col, upper_col])
    if not levels:
        return settings.select(*keys, F.lit(None).cast("double").alias("clip_lower"), F.lit(None).cast("double").alias("clip_upper")).limit(0)
    if exact:
        stats = exact_quantiles(df, keys, value, levels).select(*keys, F.col("quantiles").alias("_q"))
    else:
        x = _finite(F.col(value))
        qs = F.array(*[F.lit(q) for q in levels])
        stats = df.groupBy(*keys).agg(F.percentile_approx(x, qs, accuracy).cast("array<double>").alias("_q"))
    skeys = list(settings_keys) if settings_keys is not None else keys
    # The settings table is the experiment catalogue: one row per experiment.
    return stats.join(F.broadcast(settings.select(*skeys, lower_col, upper_col)), skeys).select(
        *keys,
        pick(levels, F.col("_q"), F.col(lower_col)).alias("clip_lower"),
        pick(levels, F.col("_q"), F.col(upper_col)).alias("clip_upper"),
    )


def clip(x: Column, lower: Column, upper: Column) -> Column:
    """``min(max(x, lower), upper)`` that keeps null as null."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, lower), upper))
