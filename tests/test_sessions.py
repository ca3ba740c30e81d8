"""User rollups on sessions made up for the tests."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from trialframe.operators import sessions


@pytest.mark.parametrize("held", [100_000, 50])
def test_medians_are_exact_for_a_user_with_most_sessions(spark, held):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("e", f"u{i % 40}" if i % 3 == 0 else "monitor", f"s{i}", start, start, 1, 1, "control", None if i % 17 == 0 else float(i * 7919 % 1009) / 3) for i in range(3000)]
    table = spark.createDataFrame(rows, "experiment_id string, user_id string, session_id string, session_start timestamp, session_end timestamp, n_events long, n_pages long, variant string, session_duration_sec double")
    got = {r.user_id: (r.total_sessions, r.median_session_dur) for r in sessions.user_rollup(table, held=held).collect()}
    for user in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == user]
        assert got[user] == (len(own), pytest.approx(statistics.median(r[-1] for r in own if r[-1] is not None)))
    assert "median_session_dur" not in sessions.user_rollup(table, median=False).columns
