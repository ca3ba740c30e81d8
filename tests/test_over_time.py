"""Effect by day, funnel, scorecard and segment plans; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialframe.operators import by_day, funnel, inference
from trialframe.plans import significance

DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_effect_by_day_equals_a_test_for_each_date(spark):
    rng, rows = np.random.default_rng(3), []
    for i in range(400):
        user, level = int(rng.integers(0, 40)), 1e6 if i % 2 else 0.0
        rows.append(("a" if i % 2 else "b", f"u{user}", "control" if user % 2 or i % 50 == 0 else "treatment", DAY + dt.timedelta(hours=int(rng.integers(30, 200))), level + float(rng.exponential(9))))
    rows += [("same", f"u{i}", "control" if i % 2 else "treatment", DAY, 0.1) for i in range(9)]
    sessions = spark.createDataFrame(rows, "experiment_id string, user_id string, variant string, session_start timestamp, session_duration_sec double")
    span = (DAY.date(), DAY.date() + dt.timedelta(days=9))
    settings = spark.createDataFrame([(e, *span, 0.05) for e in ("a", "b", "same", "no sessions")], "experiment_id string, start_date date, end_date date, alpha double")
    got = {(r.experiment_id, r.day): r for r in by_day.effect_by_day(sessions, settings).collect()}
    assert set(got) == {(e, span[0] + dt.timedelta(days=i)) for e in ("a", "b", "same") for i in range(10)}
    for i in range(10):
        day = span[0] + dt.timedelta(days=i)
        users = sessions.where(F.to_date("session_start") <= F.lit(day)).groupBy("experiment_id", "user_id", "variant").agg(F.avg("session_duration_sec").alias("x"))
        want = {r.experiment_id: r for r in inference.welch_ttest(users, ["experiment_id"], "x", alpha=0.05).collect()}
        for e in ("a", "b", "same"):
            r, w = got[e, day], want.get(e)
            for c in ("n_control", "n_treatment", "mean_control", "mean_treatment", "t_stat", "p_value", "ci_low"):
                expected = getattr(w, c) if w else 0 if c[0] == "n" else None
                assert getattr(r, c) == (expected if expected is None else pytest.approx(expected, rel=1e-6, abs=1e-9)), (e, day, c)


def test_funnel_equals_a_search_over_each_users_events(spark):
    rng, kinds = np.random.default_rng(5), [*funnel.PURCHASE_STEPS, "click", "Purchase", None]
    rows = [("e", f"u{rng.integers(0, 60)}", str(rng.choice(["control", "treatment"])), kinds[rng.integers(0, 7)], DAY + dt.timedelta(minutes=int(rng.integers(0, 30)))) for _ in range(700)]
    rows += [("empty arm", "x", "control", "click", DAY)]
    got = {(r.experiment_id, r.step): r for r in funnel.funnel_test(spark.createDataFrame(rows, "experiment_id string, user_id string, variant string, event_type string, timestamp timestamp")).collect()}
    users: dict = {}
    for e, u, arm, kind, at in rows:
        users.setdefault((e, arm, u), {}).setdefault(kind, []).append(at)
    for (e, step), r in got.items():
        steps = funnel.PURCHASE_STEPS[:step]
        assert r.event_type == steps[-1]
        for arm in ("control", "treatment"):
            own = [seen for (g, a, _), seen in users.items() if (g, a) == (e, arm)]
            chains = sum(any(list(c) == sorted(c) for c in itertools.product(*(seen.get(s, []) for s in steps))) for seen in own)
            assert (r[f"n_{arm}"], r[f"reached_{arm}"]) == (len(own), chains)
    r = got["e", 2]
    share = (r.reached_control + r.reached_treatment) / (r.n_control + r.n_treatment)
    assert r.z == pytest.approx((r.rate_treatment - r.rate_control) / (share * (1 - share) * (1 / r.n_control + 1 / r.n_treatment)) ** 0.5)
    assert len(got) == 8 and got["empty arm", 1].rate_treatment is None and got["empty arm", 1].p_value is None


def test_last_day_equals_the_whole_test(spark, small_dir):
    last = {r.experiment_id: r for r in significance.cumulative_effect_by_day(spark, small_dir).groupBy("experiment_id").agg(F.max_by(F.struct("n_control", "mean_treatment", "t_stat", "significant"), "day").alias("r")).select("experiment_id", "r.*").collect()}
    whole = {r.experiment_id: r for r in significance.session_duration_welch(spark, small_dir).collect()}
    assert set(last) == set(whole)
    for e, r in last.items():
        assert (r.n_control, r.significant) == (whole[e].n_control, whole[e].significant)
        assert r.t_stat == (None if whole[e].t_stat is None else pytest.approx(whole[e].t_stat, rel=1e-6))
