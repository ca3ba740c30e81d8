"""Cleaning of raw event logs: required columns, timestamps, nulls, repeats, arms.

The steps of :func:`clean_events` run in a fixed order, because the order
changes the result: a copy dropped for a null arm cannot win deduplication,
while a holdout copy that wins deduplication removes its event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.session import materialize

# The six columns every event log must carry, in declared order.
REQUIRED_EVENT_COLUMNS = ("event_id", "user_id", "session_id", "timestamp", "event_type", "variant")
# The two analysed arms; matching is exact and case-sensitive.
ARMS = ("control", "treatment")
# Columns that must be present for an event to be placed in a session.
PLACEMENT_COLUMNS = ("user_id", "session_id", "timestamp", "variant")
# Which delivered copy of an event id is kept: earliest event time, then
# earliest arrival, then the smallest texts; nulls sort last everywhere.
DEDUPE_ORDER = ("timestamp", "ingested_at", "variant", "event_type", "user_id", "session_id", "props")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("props", T.StringType()),
    ]
)


class MissingColumnsError(ValueError):
    """An input lacks required columns; ``missing`` lists them."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"missing required columns: {', '.join(self.missing)}")


def missing_columns(df: DataFrame, required: Sequence[str] = REQUIRED_EVENT_COLUMNS) -> list[str]:
    """Required names absent from ``df`` (exact, case-sensitive); reads no rows."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_EVENT_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`MissingColumnsError`."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing)
    return df


def missing_columns_table(spark: SparkSession, df: DataFrame, required: Sequence[str] = REQUIRED_EVENT_COLUMNS) -> DataFrame:
    """One row per required column that ``df`` lacks (schema check only)."""
    missing = missing_columns(df, required)
    return spark.createDataFrame([(c,) for c in missing], "missing_column string")


# Accepted text timestamps: a bare date, or date and time separated by a space
# or 'T', with up to six fraction digits and an optional 'Z' or +HH:mm offset.
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def parse_timestamp_text(c: Column) -> Column:
    """Parse text into a UTC timestamp; anything not in the accepted forms is null.

    Text without a zone is UTC. Impossible dates (such as 2024-02-30) are null.
    """
    s = F.trim(c)
    with_time = F.regexp_replace(s, "T", " ")
    zoned = F.when(s.rlike(r"(Z|[+-]\d{2}:\d{2})$"), with_time).otherwise(F.concat(with_time, F.lit("Z")))
    normalised = (
        F.when(s.rlike(_DATE_ONLY), F.concat(s, F.lit(" 00:00:00Z")))
        .when(s.rlike(_DATE_TIME), zoned)
    )
    return F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))


def parse_event_timestamps(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace a text timestamp column by its parsed value and add ``parsed_ok``.

    A column that already holds timestamps is kept as is (read as UTC).
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        parsed = parse_timestamp_text(F.col(column))
    elif isinstance(dtype, T.TimestampNTZType):
        parsed = F.to_utc_timestamp(F.col(column).cast("timestamp"), "UTC")
    else:
        parsed = F.col(column).cast("timestamp")
    return df.withColumn(column, parsed).withColumn("parsed_ok", F.col(column).isNotNull())


def drop_incomplete_events(df: DataFrame, subset: Sequence[str] = PLACEMENT_COLUMNS) -> DataFrame:
    """Drop rows with a null user, session, time or arm; repeats are kept."""
    cond = F.lit(True)
    for c in subset:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def is_complete(subset: Sequence[str] = PLACEMENT_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in subset:
        cond = cond & F.col(c).isNotNull()
    return cond


def dedupe_events(df: DataFrame, key: str = "event_id", order: Sequence[str] = DEDUPE_ORDER) -> DataFrame:
    """Keep one row per ``key``; all null keys count as one key.

    The kept copy is the smallest by ``order`` (nulls last), remaining columns
    breaking any leftover tie. This is a grouped ``min`` over a struct, so a
    key with many copies is combined map-side instead of landing whole in one
    window partition.
    """
    order = [c for c in order if c in df.columns and c != key]
    rest = [c for c in df.columns if c != key and c not in order]
    ranked = []
    for c in order:
        ranked += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}")]
    ranked += [F.col(c).alias(f"_v_{c}") for c in rest]
    best = df.groupBy(key).agg(F.min(F.struct(*ranked)).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best._v_{c}").alias(c) for c in df.columns])


def filter_known_arms(df: DataFrame, arms: Sequence[str] = ARMS, column: str = "variant") -> DataFrame:
    """Keep rows whose arm is exactly one of ``arms`` (no trimming, case-sensitive)."""
    return df.filter(F.col(column).isin(*arms))


def clean_events(df: DataFrame, arms: Sequence[str] = ARMS, order: Sequence[str] = DEDUPE_ORDER) -> DataFrame:
    """Required columns, then null filter, deduplication and the arm filter, in that order."""
    require_columns(df)
    return filter_known_arms(dedupe_events(drop_incomplete_events(df), order=order), arms)


def sort_events(df: DataFrame) -> DataFrame:
    """``df`` in order of user, session, time and event id, with each row's ``position`` in it from 1.

    The sort deals out ranges of the whole order, so the events of one user may
    fill many tasks; only a count for each range passes through the driver.
    """
    ordered = materialize(df.orderBy("user_id", "session_id", "timestamp", "event_id"))
    part = F.spark_partition_id()
    before, offsets = 0, []
    for r in sorted(ordered.groupBy(part.alias("part")).count().collect()):
        offsets.append((r["part"], before))
        before += r["count"]
    starts = F.broadcast(df.sparkSession.createDataFrame(offsets, "_part int, _before long"))
    # The lower 33 bits of the id count the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    placed = ordered.select("*", part.alias("_part"), place.alias("_place")).join(starts, "_part")
    return placed.select(*df.columns, (F.col("_before") + F.col("_place")).alias("position"))


def cleaning_audit(df: DataFrame, by: str = "experiment_id", arms: Sequence[str] = ARMS, order: Sequence[str] = DEDUPE_ORDER) -> DataFrame:
    """Rows removed by each cleaning rule, and what is left, per ``by`` value.

    ``rows_in = dropped_incomplete + dropped_duplicate + dropped_arm + events_out``.
    Deduplication spans groups; a dropped copy is counted in its own group.
    """
    require_columns(df)
    complete = is_complete()
    inputs = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~complete).alias("dropped_incomplete"),
        F.count_if(complete).alias("_complete"),
    )
    kept = dedupe_events(df.filter(complete), order=order)
    in_arm = F.col("variant").isin(*arms)
    outputs = kept.groupBy(by).agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(~in_arm).alias("dropped_arm"),
        F.count_if(in_arm).alias("events_out"),
        F.count_distinct(F.when(in_arm, F.col("user_id"))).alias("users_out"),
        F.count_distinct(F.when(in_arm, F.col("user_id")), F.when(in_arm, F.col("session_id"))).alias("sessions_out"),
    )
    zero = F.lit(0).cast("long")
    return inputs.join(outputs, by, "left").select(
        by,
        "rows_in",
        "dropped_incomplete",
        (F.col("_complete") - F.coalesce("_kept", zero)).alias("dropped_duplicate"),
        F.coalesce("dropped_arm", zero).alias("dropped_arm"),
        F.coalesce("events_out", zero).alias("events_out"),
        F.coalesce("users_out", zero).alias("users_out"),
        F.coalesce("sessions_out", zero).alias("sessions_out"),
    )


def window_events(events: DataFrame, experiments: DataFrame, start_col: str = "start_date", end_col: str = "end_date") -> DataFrame:
    """Keep events of catalogued experiments with ``start <= timestamp <= end``.

    Both bounds are midnight UTC of the catalogue dates (or full timestamps),
    inclusive, so the end date itself is excluded except at exactly midnight.
    Events of unknown experiments are dropped.
    """
    bounds = experiments.select(
        "experiment_id",
        F.col(start_col).cast("timestamp").alias("_start"),
        F.col(end_col).cast("timestamp").alias("_end"),
    )
    return (
        events.join(F.broadcast(bounds), "experiment_id")
        .filter(F.col("timestamp").between(F.col("_start"), F.col("_end")))
        .select(*events.columns)
    )


def pre_period_events(events: DataFrame, experiments: DataFrame, start_col: str = "start_date") -> DataFrame:
    """Events of catalogued experiments strictly before the experiment start."""
    bounds = experiments.select("experiment_id", F.col(start_col).cast("timestamp").alias("_start"))
    return events.join(F.broadcast(bounds), "experiment_id").filter(F.col("timestamp") < F.col("_start")).select(*events.columns)
