"""How many users of each arm pass a series of steps in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.functions import udfs
from trialframe.operators.inference import CONTROL, TREATMENT

PURCHASE_STEPS = ("page_view", "add_to_cart", "checkout_start", "purchase")


def funnel_test(events: DataFrame, steps: Sequence[str] = PURCHASE_STEPS, by: str = "experiment_id") -> DataFrame:
    """Test each step's share of users between the arms.

    A user reaches a step with events of all steps up to it, none earlier than
    the one before. The earliest such chain decides, so a user is reduced to
    the time of the last step: the next is the first event of its type from
    then on. Users in both arms count in each. One row per group and step.
    """
    user, moves = [by, "user_id", "variant"], events.where(F.col("event_type").isin(*steps))
    reached = events.groupBy(*user).agg(F.min(F.when(F.col("event_type") == steps[0], F.col("timestamp"))).alias("t0"))
    for i, step in enumerate(steps[1:], 1):
        last = reached.where(F.col(f"t{i - 1}").isNotNull()).select(*user, f"t{i - 1}")
        later = moves.where(F.col("event_type") == step).join(last, user).where(F.col("timestamp") >= F.col(f"t{i - 1}"))
        reached = reached.join(later.groupBy(*user).agg(F.min("timestamp").alias(f"t{i}")), user, "left")
    row = [F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("event_type"), F.col(f"t{i}").isNotNull().alias("reached")) for i, s in enumerate(steps)]
    long = reached.select(by, "variant", F.inline(F.array(*row)))
    control, treatment = F.col("variant") == CONTROL, F.col("variant") == TREATMENT
    counts = long.groupBy(by, "step", "event_type").agg(
        F.count_if(control).alias("n_control"), F.count_if(treatment).alias("n_treatment"),
        F.count_if(control & F.col("reached")).alias("reached_control"), F.count_if(treatment & F.col("reached")).alias("reached_treatment"),
    )
    n_c, n_t = F.col("n_control"), F.col("n_treatment")
    share = (F.col("reached_control") + F.col("reached_treatment")) / (n_c + n_t)
    error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1.0), n_c) + F.try_divide(F.lit(1.0), n_t)))
    rates = counts.withColumns({"rate_control": F.try_divide("reached_control", n_c), "rate_treatment": F.try_divide("reached_treatment", n_t)})
    tested = rates.withColumn("z", F.when(error > 0, (F.col("rate_treatment") - F.col("rate_control")) / error))
    return tested.withColumn("p_value", udfs.normal_two_sided_p(F.col("z")))
