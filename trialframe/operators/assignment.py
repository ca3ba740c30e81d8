"""Repeatable arm assignment by a salted hash of the unit key.

The bucket depends only on the salt and the key, never on row order or
partitioning, so any executor can assign any user without coordination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.operators.inference import CONTROL, TREATMENT


def hash_bucket(salt: str, *keys: Column, sep: str = ":") -> Column:
    """Uniform value in [0, 1): first 8 hex digits of MD5(salt + keys joined by ``sep``) / 2^32."""
    text = F.concat(F.lit(salt), F.concat_ws(sep, *keys))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def hash_assign(
    df: DataFrame,
    salt: str,
    treatment_share: Column | float,
    group: str = "experiment_id",
    unit: str = "user_id",
) -> DataFrame:
    """Add ``bucket`` and ``assigned_variant`` (treatment when ``bucket < treatment_share``)."""
    share = treatment_share if isinstance(treatment_share, Column) else F.lit(float(treatment_share))
    out = df.withColumn("bucket", hash_bucket(salt, F.col(group), F.col(unit)))
    return out.withColumn("assigned_variant", F.when(F.col("bucket") < share, F.lit(TREATMENT)).otherwise(F.lit(CONTROL)))
