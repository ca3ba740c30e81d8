"""Tables kept from an arriving event log, against the batch operators over all of its rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from threading import Barrier

import pytest

from trialframe.operators import cleaning, profiling, sessions
from trialframe.streaming import cleaning as stream
from trialframe.streaming import jobs

START = datetime(2024, 1, 10)


def event(event_id, session, hours, variant="control", kind="view", user=None, late=0, experiment="e1"):
    at = START + timedelta(hours=hours)
    return (event_id, user or f"u-{session}", session, at, kind, variant, experiment, at + timedelta(days=late), None)


# Made up for the test: copies that win or lose against earlier ones, and sessions that change, vanish or mix arms.
ARRIVALS = [
    [
        event("a", "s1", 1), event("b", "s1", 30, kind="click"), event("c", "s2", 2, "treatment"), event("d", "s3", 3), event("d", "s3", 3),
        event("g", "s5", 5, "holdout"), event("h", None, 1, user="u"), event("i", "s6", 4), event("n", "s7", 4, "treatment"),
        *[event(f"x{i}", f"many-{i}", i % 200, experiment=f"e{i % 4}") for i in range(300)],
    ],
    [
        event("a", "s1", 1), event("b", "s1", 29, kind="view", late=3), event("d", "s3", 2, "holdout", late=9), event("g", "s5", 4, "treatment"),
        event("k", "s2", 6, "control", user="other"), event("i", "s6", 5), event("l", "s1", -1, late=10), event("m", "s8", 2000),
    ],
    [event("b", "s9", 20, "treatment", late=5), event("c", "s2", 1, "control", late=8), event("n", "s7", 3, "treatment", experiment="e2"), event("o", "s1", 7)],
]


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """The folder of the stream's tables, all rows, and the experiments; every arrival is read by a restarted stream."""
    base = tmp_path_factory.mktemp("stream")
    experiments = spark.createDataFrame([(f"e{i}", START.date(), (START + timedelta(days=30)).date()) for i in range(4)], "experiment_id string, start_date date, end_date date")
    for rows in ARRIVALS:
        spark.createDataFrame(rows, cleaning.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        jobs.process_arrivals(spark, f"{base}/landing", experiments, f"{base}/out", f"{base}/checkpoint")
    return f"{base}/out", spark.createDataFrame([r for rows in ARRIVALS for r in rows], cleaning.EVENT_SCHEMA), experiments


def same_rows(got, expected):
    rows = sorted(map(str, expected.select(*got.columns).collect()))
    assert rows and sorted(map(str, got.collect())) == rows


def test_clean_events(spark, streamed):
    root, log, _ = streamed
    same_rows(stream.read_clean(spark, root), cleaning.clean_events(log))


def test_every_dropped_row_is_set_aside(spark, streamed):
    root, log, _ = streamed
    dropped = [spark.read.parquet(f"{root}/{t}").select(*stream.COLUMNS) for t in ("quarantine/incomplete", "quarantine/duplicate", "replaced")]
    kept = cleaning.dedupe_events(cleaning.drop_incomplete_events(log))
    same_rows(dropped[0].unionAll(dropped[1]).unionAll(dropped[2]), log.exceptAll(kept.select(*log.columns)))
    assert {r[0] for r in spark.read.parquet(f"{root}/quarantine/unknown_arm").select("event_id").collect()} == {"g", "d"}


def test_cleaning_audit(spark, streamed):
    root, log, _ = streamed
    same_rows(stream.read_audit(spark, root), cleaning.cleaning_audit(log))


def test_daily_volume(spark, streamed):
    root, log, _ = streamed
    same_rows(stream.read_volume(spark, root), profiling.daily_volume(cleaning.clean_events(log)))


def test_sessions(spark, streamed):
    root, log, experiments = streamed
    windowed = cleaning.window_events(cleaning.clean_events(log), experiments)
    same_rows(stream.read_sessions(spark, root), sessions.drop_contaminated_sessions(windowed))


def test_files_of_a_batch_do_not_grow_with_its_sessions(streamed):
    # Small files cost far more time than their rows.
    assert len(list(Path(streamed[0]).rglob("part-*.parquet"))) < 60 * len(ARRIVALS)


def test_steps_of_a_batch_run_at_the_same_time(spark):
    both = Barrier(2, timeout=20)
    stream._together(spark, both.wait, both.wait)

    def fails():
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        stream._together(spark, fails, lambda: None)


def test_a_table_without_batches_costs_no_join(spark, tmp_path):
    none = stream._load(spark, f"{tmp_path}/none", stream.VOLUME)
    left = spark.range(3).join(none.withColumnRenamed("n_events", "id"), "id", "left_anti")
    assert "Join" not in left._jdf.queryExecution().optimizedPlan().toString() and left.count() == 3


def test_a_replayed_batch_rewrites_only_its_own_rows(spark, tmp_path):
    for batch, n in ((0, 3), (1, 5), (1, 2)):
        stream._store(spark.range(n), f"{tmp_path}/t", batch)
    assert sorted(map(tuple, stream._load(spark, f"{tmp_path}/t", "id long").collect())) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)]


@pytest.mark.parametrize("held", [0, 1_000_000])
def test_earlier_ids_are_only_shuffled_if_the_new_ones_are_too_many(spark, monkeypatch, held):
    monkeypatch.setattr(stream, "HELD_KEYS", held)
    earlier = spark.range(1000, numPartitions=3).selectExpr("id % 500 AS _hash", "id % 4 AS batch_id")
    seen = stream._seen_before(earlier, spark.range(499, 502).withColumnRenamed("id", "_hash"))
    assert sorted(map(tuple, seen.collect())) == [(499, 3), (499, 3)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = stream._seen_before(earlier, spark.range(2).withColumnRenamed("id", "_hash"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ("hashpartitioning" in plan) == (held == 0)


def test_a_rebuilt_session_is_read_from_its_own_batches(spark, tmp_path):
    root = str(tmp_path)
    moved, stays = event("a", "s1", 1), event("b", "s1", 2)
    log = lambda *rows: spark.createDataFrame(rows, stream.KEPT)
    tally = lambda *names: spark.createDataFrame([("e1", f"u-{n}", n, START.date(), "control", 1) for n in names], stream.TALLY)
    stream._store(tally("other"), f"{root}/tally", 0)
    stream._store(log(event("z", "other", 1)), f"{root}/kept", 0)
    for file in Path(root, "kept/batch_id=0").glob("*part-*"):
        file.write_bytes(b"made up for the test: reading this file fails")
    stream._store(tally("s1"), f"{root}/tally", 1)
    stream._store(log(moved, stays), f"{root}/kept", 1)
    stream._store(log(event("a", "s2", 0)), f"{root}/kept", 2)
    stream._store(spark.createDataFrame([(*moved, 1)], stream.REPLACED), f"{root}/replaced", 2)
    kept, replaced = (stream._load(spark, f"{root}/{t}", schema).where("batch_id = 2") for t, schema in (("kept", stream.KEPT), ("replaced", stream.REPLACED)))
    experiments = spark.createDataFrame([("e1", START.date(), (START + timedelta(days=30)).date())], "experiment_id string, start_date date, end_date date")
    stream._update_sessions(kept, replaced, experiments, root, 2)
    assert sorted((r.session_id, r.n_events, r.session_start) for r in stream.read_sessions(spark, root).collect()) == [("s1", 1, stays[3]), ("s2", 1, START)]
