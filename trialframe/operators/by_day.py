"""An experiment's effect as it was known on each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialframe.operators.inference import CONTROL, TREATMENT, welch_from_moments


def effect_by_day(sessions: DataFrame, settings: DataFrame, by: str = "experiment_id", value: str = "session_duration_sec") -> DataFrame:
    """Welch test of the users' average ``value`` over all sessions begun up to each date.

    One row for every date from ``start_date`` to ``end_date`` of each group in
    ``settings`` that has sessions, at the group's ``alpha``. A user counts from the
    first session on and is weighed again only on days with sessions: each
    such day sends by how much it changes the sums of the averages, and adding
    up these changes by date gives every day's moments.
    """
    user = [by, "user_id", "variant"]
    daily = sessions.groupBy(*user, F.to_date("session_start").alias("day")).agg(F.count(value).alias("n"), F.sum(value).alias("sum")).where("n > 0")
    # Averages are taken from the group's own level, which keeps the squares small.
    level = daily.groupBy(by).agg((F.sum("sum") / F.sum("n")).alias("level"))
    so_far = Window.partitionBy(*user).orderBy("day")
    average = F.sum("sum").over(so_far) / F.sum("n").over(so_far) - F.col("level")
    changed = daily.join(F.broadcast(level), by).withColumn("now", average).withColumn("before", F.lag("now").over(so_far))
    before, now = F.coalesce("before", F.lit(0.0)), F.col("now")
    parts = {"n": F.col("before").isNull().cast("long"), "x": now - before, "xx": now * now - before * before}
    arms = {"control": CONTROL, "treatment": TREATMENT}
    changes = changed.groupBy(by, "day").agg(*[F.sum(F.when(F.col("variant") == arm, part)).alias(f"{k}_{name}") for name, arm in arms.items() for k, part in parts.items()])
    dates = settings.select(by, "alpha", F.explode(F.sequence("start_date", "end_date")).alias("day")).join(F.broadcast(level), by)
    until = Window.partitionBy(by).orderBy("day")
    total = dates.join(changes, [by, "day"], "left").select(by, "day", "alpha", "level", *[F.coalesce(F.sum(f"{k}_{name}").over(until), F.lit(0)).alias(f"{k}_{name}") for name in arms for k in parts])
    return welch_from_moments(total.select(by, "day", F.col("alpha").alias("_alpha"), *[c for name in arms for c in _moments(name)]), F.col("_alpha"))


def _moments(arm: str) -> list[Column]:
    n, x, xx = (F.col(f"{k}_{arm}") for k in ("n", "x", "xx"))
    spread = xx - F.try_divide(x * x, n)
    # what rounding leaves of equal averages is no spread
    variance = F.when(n > 1, F.when(spread > 1e-12 * xx, spread).otherwise(0.0) / (n - 1))
    return [n.cast("long").alias(f"n_{arm}"), F.when(n > 0, F.col("level") + F.try_divide(x, n)).alias(f"mean_{arm}"), variance.alias(f"var_{arm}")]
