"""Cleaning rules on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trialframe.operators import cleaning

UTC = dt.timezone.utc


def test_timestamp_text_forms(spark):
    cases = {
        "2024-01-15 10:00:00.123456": dt.datetime(2024, 1, 15, 10, 0, 0, 123456),
        " 2024-01-15 10:00:00 ": dt.datetime(2024, 1, 15, 10, 0, 0),
        "2024-01-15T10:00:00Z": dt.datetime(2024, 1, 15, 10, 0, 0),
        "2024-01-15T11:00:00+01:00": dt.datetime(2024, 1, 15, 10, 0, 0),
        "2024-01-15 08:30:00.5-02:00": dt.datetime(2024, 1, 15, 10, 30, 0, 500000),
        "2024-01-15": dt.datetime(2024, 1, 15),
        "15/01/2024 10:00": None,
        "2024-02-30 10:00:00": None,
        "2024-13-01": None,
        "": None,
        "n/a": None,
        "null": None,
        "yesterday": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "timestamp string")
    out = cleaning.parse_event_timestamps(df.withColumn("raw", F.col("timestamp")))
    got = {r["raw"]: (r["timestamp"], r["parsed_ok"]) for r in out.collect()}
    for text, want in cases.items():
        ts, ok = got[text]
        assert ts == want, text
        assert ok == (want is not None)


def test_clean_order_holdout_copy_wins_then_removes_event(spark):
    t0 = dt.datetime(2024, 1, 20, 10, 0)
    rows = [
        # the earliest copy is holdout: it wins deduplication, then the arm filter drops the event
        ("e1", "u1", "s1", t0, "click", "holdout"),
        ("e1", "u1", "s1", t0 + dt.timedelta(seconds=5), "click", "control"),
        # a null-arm copy is dropped before deduplication, so the later complete copy survives
        ("e2", "u1", "s1", t0, "click", None),
        ("e2", "u1", "s1", t0 + dt.timedelta(seconds=3), "click", "treatment"),
        # 'Control' and 'treatment ' are not known arms
        ("e3", "u2", "s2", t0, "click", "Control"),
        ("e4", "u2", "s2", t0, "click", "treatment "),
        # null event ids count as one id
        (None, "u3", "s3", t0, "scroll", "control"),
        (None, "u3", "s3", t0 + dt.timedelta(seconds=1), "scroll", "control"),
        # an empty event type is a value
        ("e5", "u3", "s3", t0, "", "control"),
    ]
    df = spark.createDataFrame(rows, "event_id string, user_id string, session_id string, timestamp timestamp, event_type string, variant string")
    got = sorted((r["event_id"] or "", r["variant"]) for r in cleaning.clean_events(df).collect())
    assert got == [("", "control"), ("e2", "treatment"), ("e5", "control")]
