"""Continuous cleaning of an arriving event log, and the tables kept from it.

Of all copies of an event id the smallest by the order of the batch
deduplication is kept. A copy that arrives can only take the place of the one
kept so far, so a micro-batch needs two sets of rows to state what it changed:

* ``kept``: its copies that are now the kept ones of their event ids;
* ``replaced``: copies kept by earlier batches that lost to one of these.

Most event ids arrive once. A count over hashed ids finds the others, and only
their rows are compared. The other tables follow from the two sets:

* clean events: all kept copies that were not replaced, in a known arm;
* ``tally``: signed event counts by session, day and arm, for the audit;
* ``volume``: the daily counts, written anew by each batch from the last ones;
* ``sessions``: rollups of the new events, added to those of earlier batches.
  A session that lost an event is rolled up again from all its events;
* ``quarantine``: the rows that each cleaning rule dropped.

Each micro-batch writes partitions of its own (``batch_id``) and reads only
those of earlier ones, so a batch replayed after a restart writes the same
rows: no loss and no duplicates. The stream's progress is in the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.operators import cleaning, sessions
from trialframe.sources import tables

COLUMNS = [f.name for f in cleaning.EVENT_SCHEMA.fields]
#: Keys that every task may hold to look rows up; more than these are joined by a shuffle.
HELD_KEYS = 1_000_000

KEPT = cleaning.EVENT_SCHEMA
REPLACED = T.StructType([*KEPT.fields, T.StructField("kept_by", T.LongType())])
RAW_COUNTS = "experiment_id string, rows_in long, dropped_incomplete long, n_complete long"
TALLY = "experiment_id string, user_id string, session_id string, day date, variant string, n_events long"
VOLUME = "experiment_id string, day date, variant string, n_events long"
SESSIONS = (
    "experiment_id string, user_id string, session_id string, session_start timestamp, session_end timestamp, n_events long, "
    "event_types array<string>, first_event struct<timestamp: timestamp, variant: string>, _arm_min string, _arm_max string, whole boolean"
)


def _store(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write ``rows`` as the partition of one batch; a replay rewrites it."""
    # Written by its own path, the rows need no sort by partition and no second move of each file.
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _together(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run steps that don't need each other at the same time: most are too small to fill a cluster."""
    with ThreadPool(len(steps)) as pool:
        pool.map(lambda step: step(), map(inheritable_thread_target(spark), steps))


def _load(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of all batches with their ``batch_id``; none if no batch has written yet."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    stored = T.StructType([*fields, T.StructField("batch_id", T.LongType())])
    # Joins with a table that is known to be empty are left out of the plan.
    return spark.read.schema(stored).parquet(path) if tables.path_exists(spark, path) else spark.createDataFrame([], stored).where(F.lit(False))


def _lookup(keys: DataFrame) -> DataFrame:
    """``keys`` with a broadcast hint if every task can hold them."""
    return F.broadcast(keys) if keys.count() <= HELD_KEYS else keys


def _seen_before(earlier: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows of ``earlier`` batches whose hashed id arrived again, as hash and batch."""
    # Earlier ids grow with the log, so they are only shuffled if the new ones are too many to hold.
    return earlier.select("_hash", "batch_id").join(_lookup(hashes.select("_hash")), "_hash", "left_semi")


def _of_batches(rows: DataFrame, touched: DataFrame, *more: int) -> DataFrame:
    """The ``rows`` of the batches named in ``touched`` and ``more``; the files of all others are not read."""
    batches = [r[0] for r in touched.select("batch_id").distinct().collect()]
    return rows.where(F.col("batch_id").isin(*batches, *more))


def _with_event_ids(rows: DataFrame, others: DataFrame) -> DataFrame:
    """The ``rows`` whose event id is in ``others``; null counts as an id."""
    ids = _lookup(others.select(F.col("event_id").alias("_id")))
    return rows.join(ids, F.col("event_id").eqNullSafe(F.col("_id")), "left_semi")


def _in_arm() -> F.Column:
    return F.col("variant").isin(*cleaning.ARMS)


# ---------------------------------------------------------------- read views


def _current(kept: DataFrame, replaced: DataFrame) -> DataFrame:
    """The kept copy of each event id, any arm: the ``kept`` rows of all batches without those replaced later."""
    gone = replaced.select(F.col("event_id").alias("_id"), "kept_by")
    return kept.join(_lookup(gone), F.col("event_id").eqNullSafe(F.col("_id")) & (F.col("batch_id") == F.col("kept_by")), "left_anti")


def read_clean(spark: SparkSession, root: str) -> DataFrame:
    current = _current(_load(spark, f"{root}/kept", KEPT), _load(spark, f"{root}/replaced", REPLACED))
    return current.where(_in_arm()).select(*COLUMNS)


def read_volume(spark: SparkSession, root: str) -> DataFrame:
    volume = _load(spark, f"{root}/volume", VOLUME)
    last = volume.agg(F.max("batch_id")).first()[0]
    return volume.where((F.col("batch_id") == F.lit(last)) & (F.col("n_events") > 0)).drop("batch_id")


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    keys = sessions.SESSION_KEYS
    rebuilt = F.max(F.when(F.col("whole"), F.col("batch_id"))).over(Window.partitionBy(*keys))
    parts = _load(spark, f"{root}/sessions", SESSIONS).withColumn("_rebuilt", rebuilt)
    valid = parts.where((F.col("_rebuilt").isNull() | (F.col("batch_id") >= F.col("_rebuilt"))) & F.col("session_start").isNotNull())
    merged = valid.groupBy(*keys).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_events").alias("n_events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("event_types")))).cast("long").alias("n_pages"),
        F.min("first_event").getField("variant").alias("variant"),
        F.min("_arm_min").alias("_arm_min"),
        F.max("_arm_max").alias("_arm_max"),
    )
    flagged = sessions.flag_contaminated_sessions(merged).where(~F.col("contaminated"))
    return flagged.withColumn(
        "session_duration_sec", sessions.seconds_between(F.col("session_start"), F.col("session_end"))
    ).select(*sessions.SESSION_COLUMNS)


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = _load(spark, f"{root}/raw_counts", RAW_COUNTS).groupBy("experiment_id").agg(
        F.sum("rows_in").alias("rows_in"), F.sum("dropped_incomplete").alias("dropped_incomplete"), F.sum("n_complete").alias("n_complete")
    )
    by_session = _load(spark, f"{root}/tally", TALLY).groupBy(*sessions.SESSION_KEYS).agg(
        F.sum("n_events").alias("n_kept"), F.sum(F.when(_in_arm(), F.col("n_events")).otherwise(0)).alias("n_out")
    )
    out = by_session.groupBy("experiment_id").agg(
        F.sum("n_kept").alias("n_kept"),
        F.sum("n_out").alias("events_out"),
        F.count_distinct(F.when(F.col("n_out") > 0, F.col("user_id"))).alias("users_out"),
        F.count_if(F.col("n_out") > 0).alias("sessions_out"),
    )
    zero = F.lit(0).cast("long")
    return raw.join(out, "experiment_id", "left").select(
        "experiment_id", "rows_in", "dropped_incomplete",
        (F.col("n_complete") - F.coalesce("n_kept", zero)).alias("dropped_duplicate"),
        F.coalesce(F.col("n_kept") - F.col("events_out"), zero).alias("dropped_arm"), F.coalesce("events_out", zero).alias("events_out"),
        F.coalesce("users_out", zero).alias("users_out"), F.coalesce("sessions_out", zero).alias("sessions_out"),
    )


# ------------------------------------------------------ per-batch maintenance


def _keep_copies(arrived: DataFrame, root: str, batch_id: int) -> None:
    """Write which of the complete rows that ``arrived`` are kept, which earlier copies they replace, and which are dropped."""
    spark = arrived.sparkSession
    earlier = _load(spark, f"{root}/kept", KEPT).where(F.col("batch_id") < batch_id)
    # Equal hashes of different ids only send a few more rows to the comparison.
    arrived, earlier = (df.withColumn("_hash", F.xxhash64("event_id")) for df in (arrived.withColumn("batch_id", F.lit(batch_id).cast("long")), earlier))
    hashes = arrived.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).persist()
    seen = _seen_before(earlier, hashes).persist()
    several = hashes.where("_n > 1").select("_hash").unionAll(seen.select("_hash")).persist()
    compared = _lookup(several)
    columns = [*COLUMNS, "batch_id"]
    before = cleaning.dedupe_events(_of_batches(earlier, seen).join(compared, "_hash", "left_semi").select(*columns)).persist()
    rivals = arrived.join(compared, "_hash", "left_semi").select(*columns)
    # Of equal copies the one of the earlier batch stays.
    won = cleaning.dedupe_events(before.unionAll(rivals)).where(F.col("batch_id") == batch_id).persist()
    single = arrived.join(compared, "_hash", "left_anti")
    replaced = _with_event_ids(before, won).withColumnRenamed("batch_id", "kept_by")
    _together(
        spark,
        lambda: _store(replaced, f"{root}/replaced", batch_id),
        lambda: _store(rivals.select(*COLUMNS).exceptAll(won.select(*COLUMNS)), f"{root}/quarantine/duplicate", batch_id),
    )
    # Last, because this write makes Spark drop what it caches from the table.
    _store(single.select(*COLUMNS).unionAll(won.select(*COLUMNS)), f"{root}/kept", batch_id)
    for df in (hashes, seen, several, before, won):
        df.unpersist()


def _count_events(kept: DataFrame, replaced: DataFrame, root: str, batch_id: int) -> None:
    """Add the batch's changes to the tally, and write the daily volume as it is now."""
    spark = kept.sparkSession
    keys = [*sessions.SESSION_KEYS, F.to_date("timestamp").alias("day"), "variant"]
    signed = kept.select(*keys, F.lit(1).alias("_sign")).unionAll(replaced.select(*keys, F.lit(-1).alias("_sign")))
    _store(signed.groupBy(*sessions.SESSION_KEYS, "day", "variant").agg(F.sum("_sign").alias("n_events")), f"{root}/tally", batch_id)
    tally = _load(spark, f"{root}/tally", TALLY).where((F.col("batch_id") == batch_id) & _in_arm())
    volume = _load(spark, f"{root}/volume", VOLUME).where(F.col("batch_id") == batch_id - 1)
    # Days that fell to zero stay in the table, so that it never seems to have no newer state.
    columns = ["experiment_id", "day", "variant", "n_events"]
    now = volume.select(*columns).unionAll(tally.select(*columns)).groupBy(*columns[:3]).agg(F.sum("n_events").alias("n_events"))
    _store(now, f"{root}/volume", batch_id)


def _roll_up(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Mergeable session rollups of the events in a known arm and inside their experiment's window."""
    return cleaning.window_events(events.where(_in_arm()), experiments).groupBy(*sessions.SESSION_KEYS).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count("event_id").alias("n_events"),
        F.collect_set("event_type").alias("event_types"),
        F.min(F.struct("timestamp", "variant")).alias("first_event"),
        F.min("variant").alias("_arm_min"),
        F.max("variant").alias("_arm_max"),
    )


def _update_sessions(kept: DataFrame, replaced: DataFrame, experiments: DataFrame, root: str, batch_id: int) -> None:
    """Write rollups of the new events, and whole ones of the sessions that lost an event."""
    spark, keys = kept.sparkSession, list(sessions.SESSION_KEYS)
    lost = replaced.select(*keys).distinct().persist()
    if lost.isEmpty():
        parts = _roll_up(kept, experiments).withColumn("whole", F.lit(False))
    else:
        held = _lookup(lost)
        # The tally has a row for each session that a batch changed, and far fewer rows than the log.
        changes = _load(spark, f"{root}/tally", TALLY).where(F.col("batch_id") < batch_id).join(held, keys, "left_semi")
        log = _of_batches(_load(spark, f"{root}/kept", KEPT), changes, batch_id).join(held, keys, "left_semi")
        left = _current(log, _load(spark, f"{root}/replaced", REPLACED).where(F.col("batch_id") <= batch_id))
        # A session without any event left gets a row without a start.
        whole = lost.join(_roll_up(left, experiments), keys, "left").withColumn("whole", F.lit(True))
        parts = _roll_up(kept.join(held, keys, "left_anti"), experiments).withColumn("whole", F.lit(False)).unionByName(whole)
    _store(parts, f"{root}/sessions", batch_id)
    lost.unpersist()


def _maintain(root: str, experiments: DataFrame):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The arrived rows are read several times below.
        batch = batch.select(*COLUMNS).persist()
        complete = cleaning.is_complete()
        counts = batch.groupBy("experiment_id").agg(
            F.count(F.lit(1)).alias("rows_in"), F.count_if(~complete).alias("dropped_incomplete"), F.count_if(complete).alias("n_complete")
        )
        _store(counts, f"{root}/raw_counts", batch_id)
        _together(
            spark,
            lambda: _store(batch.where(~complete), f"{root}/quarantine/incomplete", batch_id),
            lambda: _keep_copies(cleaning.drop_incomplete_events(batch), root, batch_id),
        )
        batch.unpersist()
        kept = _load(spark, f"{root}/kept", KEPT).where(F.col("batch_id") == batch_id)
        replaced = _load(spark, f"{root}/replaced", REPLACED).where(F.col("batch_id") == batch_id)
        _together(
            spark,
            lambda: _store(kept.where(~_in_arm()), f"{root}/quarantine/unknown_arm", batch_id),
            lambda: _count_events(kept, replaced, root, batch_id),
            lambda: _update_sessions(kept, replaced, experiments, root, batch_id),
        )

    return write


def run_cleaning_stream(raw_stream: DataFrame, experiments: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the streaming query that keeps all tables under ``root``; return it.

    With ``available_now`` it processes everything that has arrived and stops.
    """
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        raw_stream.writeStream.foreachBatch(_maintain(root, experiments))
        .option("checkpointLocation", checkpoint).trigger(**trig).start()
    )
