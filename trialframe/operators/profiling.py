"""Descriptive tables over event logs and user tables: profiles, frequencies,
daily volumes, numeric summaries, histograms and attribute mixes.

All of them are grouped aggregates; quantiles use the distributed exact
selection of :mod:`trialframe.functions.quantiles`, and histograms reduce to
one count per group and bin before empty bins are filled from a tiny
per-group bin grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialframe.functions.quantiles import exact_quantiles
from trialframe.operators.inference import finite

PROFILED_NULLS = ("user_id", "session_id", "timestamp", "event_type", "variant")


def log_profile(events: DataFrame, by: str = "experiment_id") -> DataFrame:
    """Per group: rows, distinct events, users and (user, session) pairs, nulls per column, time range."""
    pair = F.when(F.col("user_id").isNotNull() & F.col("session_id").isNotNull(), F.struct("user_id", "session_id"))
    return events.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("event_id").alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct(pair).alias("n_sessions"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in PROFILED_NULLS],
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def value_frequencies(df: DataFrame, columns: Sequence[str], by: str = "experiment_id") -> DataFrame:
    """Per group, column and value (null is a value): count, share of the group's rows, rank.

    Rank orders by count descending, then value ascending with null last.
    """
    long = df.select(
        by, F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_c")
    ).select(by, "_c.column", "_c.value")
    counts = long.groupBy(by, "column", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = df.groupBy(by).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy(by, "column").orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    return counts.join(F.broadcast(totals), by).select(
        by, "column", "value", "n", (F.col("n") / F.col("_rows")).alias("share"), F.row_number().over(w).alias("rank")
    )


def daily_volume(events: DataFrame, by: str = "experiment_id") -> DataFrame:
    """Events per group, UTC date and arm."""
    return events.groupBy(by, F.to_date("timestamp").alias("day"), "variant").agg(F.count(F.lit(1)).alias("n_events"))


SUMMARY_LEVELS = (0.25, 0.5, 0.75)


def numeric_summary(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group and column: count, mean, sample std, min, exact quartiles, max of non-null values."""
    keys = list(keys)
    present = [c for c in columns if c in df.columns]
    long = df.select(*keys, *[finite(F.col(c)).alias(c) for c in present]).unpivot(keys, present, "column", "value")
    moments = long.groupBy(*keys, "column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_quantiles(long, [*keys, "column"], "value", SUMMARY_LEVELS)
    out = moments.join(qs, [*keys, "column"], "left")
    return out.select(
        *keys, "column", "count", "mean", "std", "min",
        F.col("quantiles")[0].alias("q25"), F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q75"),
        "max",
    )


def histogram(df: DataFrame, keys: Sequence[str], value: str, bins: int, with_stats: bool = False) -> DataFrame:
    """Equal-width histogram per group over the group's own range; every bin is listed.

    Bin ``b`` holds ``[low + b w, low + (b + 1) w)``; the maximum goes to the
    last bin. ``density = count / (n w)``, null when ``w`` is 0 (all values
    equal, all in bin 0). With ``with_stats`` each row repeats the group's
    mean and exact median as ``arm_mean`` and ``arm_median``.
    """
    keys = list(keys)
    x = finite(F.col(value))
    rows = df.select(*keys, x.alias("_x")).filter(F.col("_x").isNotNull())
    rng = rows.groupBy(*keys).agg(
        F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.count(F.lit(1)).alias("_n"), F.avg("_x").alias("arm_mean")
    )
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    rng = rng.withColumn("_w", w)
    raw_bin = F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")).cast("int")
    b = F.when(F.col("_w") > 0, F.least(raw_bin, F.lit(bins - 1))).otherwise(F.lit(0))
    # One row per group: the range table is as small as the number of groups.
    counts = rows.join(F.broadcast(rng.select(*keys, "_lo", "_w")), keys).groupBy(*keys, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = rng.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0).cast("long")))
    out = out.select(
        *keys, "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_low"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_high"),
        "count",
        F.when(F.col("_w") > 0, F.col("count") / (F.col("_n") * F.col("_w"))).alias("density"),
        "arm_mean",
    )
    if not with_stats:
        return out.drop("arm_mean")
    med = exact_quantiles(rows, keys, "_x", [0.5]).select(*keys, F.col("quantiles")[0].alias("arm_median"))
    return out.join(med, keys, "left")


NULL_LEVEL = "(null)"


def attribute_mix(
    users: DataFrame,
    flags: Sequence[str],
    categories: Sequence[str],
    by: str = "experiment_id",
    variant: str = "variant",
) -> DataFrame:
    """Per group and arm: share of each flag being true, and the row-normalised mix of each category.

    Category levels are those present anywhere in the group (null as
    ``(null)``); a level absent from an arm has share 0.
    """
    arm_rows = users.groupBy(by, variant).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.avg(F.col(f).cast("int").cast("double")).alias(f"_flag_{f}") for f in flags]
    )
    flag_rows = arm_rows.select(
        by, variant, F.explode(F.array(*[F.struct(F.lit(f).alias("attribute"), F.lit("true").alias("level"), F.col(f"_flag_{f}").alias("share")) for f in flags])).alias("_a")
    ).select(by, variant, "_a.attribute", "_a.level", "_a.share")
    long = users.select(
        by, variant,
        F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.coalesce(F.col(c).cast("string"), F.lit(NULL_LEVEL)).alias("level")) for c in categories])).alias("_a"),
    ).select(by, variant, "_a.attribute", "_a.level")
    counts = long.groupBy(by, variant, "attribute", "level").agg(F.count(F.lit(1)).alias("_k"))
    levels = counts.select(by, "attribute", "level").distinct()
    arms = arm_rows.select(by, variant, "_rows")
    grid = levels.join(arms, by)
    mix = grid.join(counts, [by, variant, "attribute", "level"], "left").select(
        by, variant, "attribute", "level", (F.coalesce(F.col("_k"), F.lit(0)) / F.col("_rows")).alias("share")
    )
    return flag_rows.unionByName(mix)
