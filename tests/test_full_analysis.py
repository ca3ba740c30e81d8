"""Jobs from the raw log to a plan or an analysis; users and events are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from trialframe.functions import distributions
from trialframe.operators import cleaning
from trialframe.plans import reports


def one_sided_power(d, n, alpha):
    """P(T > c) by integrating over the pooled deviation; c comes from the same integral without an effect."""
    df = 2 * n - 2
    s = np.linspace(1e-6, 6, 40_001)
    weight = np.exp((df - 1) * np.log(s) - df * s * s / 2)
    weight /= weight.sum()
    tail = np.vectorize(lambda z: math.erfc(z / math.sqrt(2)) / 2)
    above = lambda c, shift: float(weight @ tail(c * s - shift))
    low, high = 0.0, 50.0
    for _ in range(45):
        mid = (low + high) / 2
        low, high = (mid, high) if above(mid, 0) > alpha else (low, mid)
    return above(low, d * math.sqrt(n / 2))


@pytest.mark.parametrize("d, alpha, power", [(0.8, 0.05, 0.8), (1.5, 0.01, 0.95)])
def test_one_sided_size_is_the_smallest_that_reaches_the_power(d, alpha, power):
    n = int(distributions.required_n(d, alpha, power, two_sided=False))
    assert one_sided_power(d, n, alpha) >= power > one_sided_power(d, n - 1, alpha)
    assert n <= distributions.required_n(d, alpha, power)


def test_positions_run_through_all_tasks(spark):
    rows = [(f"u{i % 3}", f"s{i % 7}", i % 5, f"e{i}") for i in range(500)]
    table = spark.createDataFrame(rows, "user_id string, session_id string, timestamp long, event_id string").repartition(6)
    got = cleaning.sort_events(table).collect()
    assert [tuple(r) for r in got] == [(*r, i + 1) for i, r in enumerate(sorted(rows))]
    assert cleaning.sort_events(table.limit(0)).count() == 0


def test_causal_analysis_counts_a_user_in_both_arms_twice(spark, tmp_path):
    rng, rows = np.random.default_rng(5), []
    for i in range(120):
        arms = ["control", "treatment"] if i % 20 == 0 else [str(rng.choice(["control", "treatment"]))]
        x = float(rng.normal())
        rows += [("a", f"u{i}", arm, x, float(np.exp(3 + x / 4 + 0.3 * (arm == "treatment") + rng.normal() / 50))) for arm in arms]
    rows += [("one arm", f"v{i}", "control", float(i), 9.0 + i) for i in range(5)]
    rows += [("tiny", "w", "control", 1.0, 9.0), ("tiny", "w", "treatment", 1.0, 8.0)]
    units = spark.createDataFrame(rows, "experiment_id string, user_id string, variant string, x double, avg_session_dur double")
    settings = spark.createDataFrame([(e, 0.01, 0.95, 0.1, ["x"]) for e in ("a", "one arm", "tiny", "unseen")], "experiment_id string, alpha double, power double, mde_pct double, covariates array<string>")
    got = {r.experiment_id: r for r in reports.causal_analysis(units, settings, f"{tmp_path}/out").collect()}
    assert got.keys() == {"a", "one arm", "tiny"}
    a = got["a"]
    assert a.n_units == 126 and a.n_obs == 2 * a.n_pairs > 20 and a.coef == pytest.approx(0.3, abs=0.05)
    control = np.array([r[4] for r in rows if r[0] == "a" and r[2] == "control"])
    assert a.n_ttest == distributions.required_n(control.mean() * 0.1 / control.std(ddof=1), 0.01, 0.95)
    assert a.n_ancova == math.ceil(a.n_ttest * (1 - a.r_squared)) and a.pct_reduction == pytest.approx(1 - a.n_ancova / a.n_ttest)
    for e in ("one arm", "tiny"):
        assert got[e].coef is None and got[e].r_squared is None and got[e].n_ancova is None
    assert (got["one arm"].n_units, got["one arm"].n_pairs, got["one arm"].n_obs) == (5, 0, 0)
    assert {r.sample for r in spark.read.parquet(f"{tmp_path}/out/balance").select("sample").distinct().collect()} == {"all", "matched"}
