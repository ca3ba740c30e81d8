"""Matching with several candidate controls, with or without using a control again.

Controls stand in one order per experiment, by score and id, and every treated
unit knows its place in it. Its nearest controls are then found at a few places
around its own, wherever the windows that numbered them ended.

Taking treated units by ascending id, each its first free candidate, gives the
same pairs as rounds of proposals: all units ask for their next candidate at
once, and a control keeps the smallest id that ever asked for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialframe.operators.inference import TREATMENT
from trialframe.operators.matching import BUCKET_WIDTH, SCORE_SCALE
from trialframe.session import materialize


def nearest_controls(trimmed: DataFrame, count: int, caliper: float = 0.05, by: str = "experiment_id", unit: str = "user_id", variant: str = "variant") -> DataFrame:
    """The ``count`` controls nearest to each treated unit, of those at most ``caliper`` away.

    Scores and distances have 6 decimals; equal distances go by control id.
    Returns ``by``, the treated unit and ``near``, an array of ``(gap, id)`` in that
    order, ``gap`` in millionths; units without a control in reach are absent.
    """
    score = F.round(F.col("propensity_score") * SCORE_SCALE).cast("long")
    rows = trimmed.select(by, F.col(unit).alias("unit"), (F.col(variant) == TREATMENT).alias("treated"), score.alias("score"))
    same = Window.partitionBy(by, "score").orderBy("unit")
    # More controls of one score than candidates are never needed.
    controls = rows.where("not treated").withColumn("n", F.row_number().over(same)).where(F.col("n") <= count).drop("n")
    points = rows.where("treated").select(by, F.lit(None).cast("string").alias("unit"), "treated", "score").distinct().unionByName(controls)
    points = points.withColumn("bucket", F.floor(F.col("score") / BUCKET_WIDTH))
    buckets = points.groupBy(by, "bucket").agg(F.count("unit").alias("n"))
    earlier = buckets.select(by, "bucket", (F.sum("n").over(Window.partitionBy(by).orderBy("bucket")) - F.col("n")).alias("earlier"))
    # A treated score comes before the controls of the same score: it counts those below.
    inside = F.count("unit").over(Window.partitionBy(by, "bucket").orderBy("score", F.col("unit").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = materialize(points.withColumn("inside", inside).join(earlier, [by, "bucket"]).select(by, "unit", "score", (F.col("earlier") + F.col("inside")).alias("place")))
    # Below, ties stand in the wrong order, so all of the last one are looked at.
    around = placed.where("unit is null").select(by, F.col("score").alias("own"), F.explode(F.sequence(F.col("place") - (2 * count - 2), F.col("place") + count)).alias("place"))
    found = around.join(placed.where("unit is not null"), [by, "place"]).withColumn("gap", F.abs(F.col("score") - F.col("own")))
    found = found.where(F.col("gap") <= round(caliper * SCORE_SCALE)).groupBy(by, F.col("own").alias("score")).agg(F.array_sort(F.collect_list(F.struct("gap", F.col("unit").alias("id")))).alias("near"))
    return rows.where("treated").join(found, [by, "score"]).select(by, F.col("unit").alias(unit), F.slice("near", 1, count).alias("near"))


def first_free_pairs(near: DataFrame, by: str = "experiment_id", unit: str = "user_id") -> DataFrame:
    """Pairs without using a control twice: units by ascending id each take their first free candidate.

    Returns ``by``, ``match_id`` (the treated unit), ``control_id`` and ``distance``.
    """
    asking = materialize(near.select(by, F.col(unit).alias("match_id"), "near", F.lit(1).alias("next")))
    while True:
        wish = asking.where(F.col("next") <= F.size("near")).withColumn("wish", F.element_at("near", F.col("next")))
        wish = wish.withColumn("control_id", F.col("wish.id"))
        kept = wish.groupBy(by, "control_id").agg(F.min("match_id").alias("keeps"))
        answered = wish.join(kept, [by, "control_id"]).withColumn("lost", F.col("match_id") != F.col("keeps"))
        answered = materialize(answered.select(by, "match_id", "near", "next", "control_id", (F.col("wish.gap") / float(SCORE_SCALE)).alias("distance"), "lost"))
        if answered.where("lost").isEmpty():
            return answered.select(by, "match_id", "control_id", "distance")
        asking = answered.select(by, "match_id", "near", (F.col("next") + F.col("lost").cast("int")).alias("next"))


def nearest_pairs(near: DataFrame, by: str = "experiment_id", unit: str = "user_id") -> DataFrame:
    """Pairs of each treated unit with its nearest control, however often that is used."""
    first = F.element_at("near", 1)
    return near.select(by, F.col(unit).alias("match_id"), first["id"].alias("control_id"), (first["gap"] / float(SCORE_SCALE)).alias("distance"))
