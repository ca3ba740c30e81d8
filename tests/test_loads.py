"""Published tables: typed feed, event folders, the gated user table and its restartable cache."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from trialframe.operators import cleaning
from trialframe.plans import loads
from trialframe.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cache_restart_finishes_only_missing_experiments(spark, small_dir):
    events = tables.events(spark, small_dir)
    exps = tables.experiments(spark, small_dir).filter(F.col("experiment_id") != "dark_mode_default")
    fresh = loads.publish_user_features(spark, events, exps, tempfile.mkdtemp(prefix="fresh-"), reuse=False)
    out = tempfile.mkdtemp(prefix="cache-")
    first_two = exps.filter(F.col("experiment_id").isin("onboarding_tour_v2", "feed_density"))
    part = loads.publish_user_features(spark, events, first_two, out)
    assert {r[0] for r in part.select("experiment_id").distinct().collect()} <= {"onboarding_tour_v2", "feed_density"}
    # Finished experiments are not computed again: give the rerun a log without them.
    rest = events.filter(~F.col("experiment_id").isin("onboarding_tour_v2", "feed_density"))
    done = loads.publish_user_features(spark, rest, exps, out)
    assert _rows(done) == _rows(fresh)
    again = loads.publish_user_features(spark, events.limit(0), exps, out)
    assert _rows(again) == _rows(fresh)


def test_cache_restart_sees_copies_in_finished_experiments(spark, small_dir):
    events = tables.events(spark, small_dir)
    exps = tables.experiments(spark, small_dir).filter(F.col("experiment_id").isin("onboarding_tour_v2", "feed_density"))
    # Made-up earlier copies, in the other experiment, of some events: they win the deduplication.
    copied = events.filter((F.col("experiment_id") == "feed_density") & (F.crc32(F.col("event_id").cast("binary")) % 5 == 0))
    copies = copied.withColumn("experiment_id", F.lit("onboarding_tour_v2")).withColumn("timestamp", F.col("timestamp") - F.expr("INTERVAL 1 SECOND"))
    events = events.unionByName(copies)
    fresh = loads.publish_user_features(spark, events, exps, tempfile.mkdtemp(prefix="fresh-"), reuse=False, strict=False)
    out = tempfile.mkdtemp(prefix="cache-")
    loads.publish_user_features(spark, events, exps.filter(F.col("experiment_id") == "onboarding_tour_v2"), out, strict=False)
    again = loads.publish_user_features(spark, events, exps, out, strict=False)
    assert {r[0] for r in fresh.select("experiment_id").distinct().collect()} == {"onboarding_tour_v2", "feed_density"}
    assert _rows(again) == _rows(fresh)


def test_gate_names_mismatched_experiment_and_writes_the_others(spark, small_dir):
    from trialframe.operators.diagnostics import SampleRatioMismatchError

    events = tables.events(spark, small_dir)
    exps = tables.experiments(spark, small_dir)
    users = tables.read_table(spark, small_dir, "exp_users")
    out = tempfile.mkdtemp(prefix="gate-")
    # A made-up experiment whose only users are all control fails the gate.
    fake = users.limit(30).select(
        F.concat(F.lit("e"), F.col("user_id")).alias("event_id"), "user_id", F.concat(F.col("user_id"), F.lit("-s")).alias("session_id"),
        F.lit("2024-02-10 10:00:00").cast("timestamp").alias("timestamp"), F.lit("click").alias("event_type"),
        F.lit("control").alias("variant"), F.lit("all_control").alias("experiment_id"),
        F.lit("2024-02-10 10:00:00").cast("timestamp").alias("ingested_at"), F.lit(None).cast("string").alias("props"),
    )
    cat = exps.filter(F.col("experiment_id") == "feed_density").unionByName(
        exps.filter(F.col("experiment_id") == "feed_density").withColumn("experiment_id", F.lit("all_control"))
    )
    with pytest.raises(SampleRatioMismatchError) as err:
        loads.publish_user_features(spark, events.unionByName(fake), cat, out)
    assert err.value.experiments == ["all_control"]
    stored = spark.read.parquet(os.path.join(out, "users"))
    assert {r[0] for r in stored.select("experiment_id").distinct().collect()} == {"feed_density"}


def test_finished_experiments_are_not_read_again(spark, small_dir):
    events, exps = tables.events(spark, small_dir), tables.experiments(spark, small_dir)
    first = exps.filter(F.col("experiment_id").isin("feed_density", "dark_mode_default"))  # the second one fails the gate
    unreadable = events.withColumn("user_id", F.raise_error(F.lit("the log was read")).cast("string"))
    out = tempfile.mkdtemp(prefix="record-")
    assert {r[0] for r in loads.publish_user_features(spark, events, first, out, strict=False, log_version="a").select("experiment_id").distinct().collect()} == {"feed_density"}
    again = loads.publish_user_features(spark, unreadable, first, out, strict=False, log_version="a")
    assert {r[0] for r in again.select("experiment_id").distinct().collect()} == {"feed_density"}
    # experiments added later are built from the stored clean log
    more = loads.publish_user_features(spark, unreadable, exps, out, strict=False, log_version="a")
    fresh = loads.publish_user_features(spark, events, exps, tempfile.mkdtemp(prefix="fresh-"), strict=False)
    assert _rows(more) == _rows(fresh)
    with pytest.raises(Exception, match="the log was read"):
        loads.publish_user_features(spark, unreadable, exps, tempfile.mkdtemp(prefix="other-"), strict=False)


def test_new_failure_removes_rows_and_a_stopped_run_changes_nothing(spark, small_dir):
    events = tables.events(spark, small_dir)
    exps = tables.experiments(spark, small_dir).filter(F.col("experiment_id").isin("feed_density", "onboarding_tour_v2"))
    out = tempfile.mkdtemp(prefix="switch-")
    before = _rows(loads.publish_user_features(spark, events, exps, out, reuse=False, strict=False))
    # a run that stopped before its record: its rows are there, but nothing names them
    spark.read.parquet(f"{out}/users").drop("run").write.partitionBy("experiment_id").parquet(f"{out}/users/run=stopped")
    assert _rows(loads.published_users(spark, out)) == before
    one_arm = events.filter((F.col("experiment_id") != "feed_density") | (F.col("variant") == "control"))
    after = loads.publish_user_features(spark, one_arm, exps, out, reuse=False, strict=False)
    assert {r[0] for r in after.select("experiment_id").distinct().collect()} == {"onboarding_tour_v2"}


def test_missing_required_column_is_named(spark, small_dir):
    events = tables.events(spark, small_dir).drop("variant", "session_id")
    with pytest.raises(cleaning.MissingColumnsError) as err:
        loads.publish_user_features(spark, events, tables.experiments(spark, small_dir), tempfile.mkdtemp())
    assert err.value.missing == ["session_id", "variant"]


def test_unknown_format_and_missing_folder_are_rejected(spark, small_dir):
    with pytest.raises(tables.UnknownFormatError):
        tables.load_events(spark, __file__)
    with pytest.raises(FileNotFoundError):
        loads.load_event_directory(spark, os.path.join(small_dir, "no_such_folder"))


def test_text_files_return_every_value_unchanged(spark):
    # Made-up texts that a delimited file can easily damage.
    texts = [None, "", " a ", "x,y", 'q"q', '"', "l1\nl2", "c\r\nd", "\\", 'a\\"b', "é☃", "null", "#c", "\t", '"a",']
    schema = "id string, note string, at timestamp, n long"
    rows = spark.range(0, 60).select(
        F.col("id").cast("string"), F.array(*[F.lit(t) for t in texts])[(F.col("id") % len(texts)).cast("int")].alias("note"),
        F.when(F.col("id") % 7 > 0, F.timestamp_micros(F.lit(1704067200123456) + F.col("id"))).alias("at"), F.when(F.col("id") % 5 > 0, F.col("id")).alias("n"),
    )
    folder = os.path.join(tempfile.mkdtemp(prefix="text-"), "log")
    written = rows.withColumn("at", F.date_format("at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    for half, compression in (("id < 30", "none"), ("id >= 30", "gzip")):
        written.where(half).write.mode("append").csv(folder, header=True, escape='"', nullValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, compression=compression)
    got = tables.load_text_events(spark, folder, spark.createDataFrame([], schema).schema)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, rows.collect()))
    open(os.path.join(folder, "notes.xlsx"), "w").close()
    with pytest.raises(tables.UnknownFormatError, match="notes.xlsx"):
        tables.load_text_events(spark, folder, rows.schema)


def test_text_feed_is_typed_and_clean(spark, small_dir):
    out = tempfile.mkdtemp(prefix="feed-")
    df = loads.load_text_feed(spark, os.path.join(small_dir, "exp_events_raw.parquet"), out)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "string", "string", "timestamp", "string", "string"]
    rows = df.collect()
    assert len({r["event_id"] for r in rows}) == len(rows)
    assert all(r["variant"] in ("control", "treatment") and r["timestamp"] is not None for r in rows)
    assert spark.read.parquet(os.path.join(out, "cleaning_audit")).count() == 1
