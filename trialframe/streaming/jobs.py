"""Streaming jobs over an event log that arrives as Parquet files in a landing folder.

Each job starts (or resumes, from its checkpoint) the cleaning stream over
everything that has landed, waits for it to finish, and returns the table it
maintains. Output and checkpoint folders are arguments, so one deployment can
run the stream continuously while readers call the ``read_*`` views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialframe.operators import cleaning
from trialframe.streaming import cleaning as stream

FILES_PER_BATCH = 4


def arriving_events(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The landing folder as a stream with the declared event schema, oldest files first."""
    return (
        spark.readStream.schema(cleaning.EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def process_arrivals(spark: SparkSession, landing_dir: str, experiments: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Run the cleaning stream over everything landed so far and wait for it."""
    stream.run_cleaning_stream(arriving_events(spark, landing_dir), experiments, out_dir, checkpoint_dir, available_now=True).awaitTermination()


def streamed_clean_events(spark, landing_dir, experiments, out_dir, checkpoint_dir) -> DataFrame:
    process_arrivals(spark, landing_dir, experiments, out_dir, checkpoint_dir)
    return stream.read_clean(spark, out_dir)


def streamed_daily_event_volume(spark, landing_dir, experiments, out_dir, checkpoint_dir) -> DataFrame:
    process_arrivals(spark, landing_dir, experiments, out_dir, checkpoint_dir)
    return stream.read_volume(spark, out_dir)


def streamed_session_rollup(spark, landing_dir, experiments, out_dir, checkpoint_dir) -> DataFrame:
    process_arrivals(spark, landing_dir, experiments, out_dir, checkpoint_dir)
    return stream.read_sessions(spark, out_dir)


def streamed_cleaning_audit(spark, landing_dir, experiments, out_dir, checkpoint_dir) -> DataFrame:
    process_arrivals(spark, landing_dir, experiments, out_dir, checkpoint_dir)
    return stream.read_audit(spark, out_dir)
