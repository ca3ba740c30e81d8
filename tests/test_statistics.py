"""Statistical operators against brute-force NumPy versions on small hand-built rows.

Rows include ties, nulls, NaN and repeated values on purpose.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from trialframe.functions import distributions as dist
from trialframe.functions.quantiles import exact_quantiles
from trialframe.operators import bootstrap, inference


def test_t_distribution_known_values():
    assert dist.t_two_sided_p(np.array([2.0]), np.array([10.0]))[0] == pytest.approx(0.0733880, abs=1e-6)
    assert dist.t_ppf(np.array([0.975]), np.array([10.0]))[0] == pytest.approx(2.2281389, abs=1e-6)
    assert dist.norm_two_sided_p(np.array([1.959963984540054]))[0] == pytest.approx(0.05, abs=1e-12)
    assert dist.chi2_1df_sf(np.array([3.841458820694124]))[0] == pytest.approx(0.05, abs=1e-9)


def test_power_examples():
    assert dist.required_n(np.array([0.25]), np.array([0.01]), np.array([0.95]))[0] == 572
    assert dist.minimum_detectable_d(np.array([500.0]), np.array([0.05]), np.array([0.95]))[0] == pytest.approx(0.228208, abs=1e-6)
    p = dist.ttest_power(np.array([0.25]), np.array([572.0]), np.array([0.01]))[0]
    assert p >= 0.95 and dist.ttest_power(np.array([0.25]), np.array([571.0]), np.array([0.01]))[0] < 0.95


def _samples(spark, rng, n=400):
    rows = []
    for g in ("a", "b"):
        for i in range(n):
            arm = "control" if i % 2 else "treatment"
            v = float(rng.integers(0, 30)) + (0.5 if arm == "treatment" and g == "a" else 0.0)
            if i % 37 == 0:
                v = None
            elif i % 53 == 0:
                v = float("nan")
            rows.append((g, arm, v))
    rows.append(("a", "holdout", 1.0))
    return rows, spark.createDataFrame(rows, "g string, variant string, value double")


def _arms(rows, g):
    c = np.array([v for gg, a, v in rows if gg == g and a == "control" and v is not None and not math.isnan(v)])
    t = np.array([v for gg, a, v in rows if gg == g and a == "treatment" and v is not None and not math.isnan(v)])
    return c, t


def test_welch_matches_formula(spark):
    rows, df = _samples(spark, np.random.default_rng(1))
    res = {r["g"]: r for r in inference.welch_ttest(df, ["g"], "value", 0.01).collect()}
    for g in ("a", "b"):
        c, t = _arms(rows, g)
        a, b = c.var(ddof=1) / len(c), t.var(ddof=1) / len(t)
        diff = t.mean() - c.mean()
        dof = (a + b) ** 2 / (a * a / (len(c) - 1) + b * b / (len(t) - 1))
        r = res[g]
        assert r["n_control"] == len(c) and r["n_treatment"] == len(t)
        assert r["t_stat"] == pytest.approx(-diff / math.sqrt(a + b), rel=1e-9)
        assert r["df"] == pytest.approx(dof, rel=1e-9)
        assert r["p_value"] == pytest.approx(dist.t_two_sided_p(np.array([diff / math.sqrt(a + b)]), np.array([dof]))[0], rel=1e-9)
        crit = dist.t_ppf(np.array([0.995]), np.array([dof]))[0]
        assert r["ci_low"] == pytest.approx(diff - crit * math.sqrt(a + b), rel=1e-9)


def test_mann_whitney_matches_brute_force(spark):
    rows, df = _samples(spark, np.random.default_rng(2))
    res = {r["g"]: r for r in inference.mann_whitney(df, ["g"], "value").collect()}
    for g in ("a", "b"):
        c, t = _arms(rows, g)
        u = sum((t < x).sum() + 0.5 * (t == x).sum() for x in c)
        allv = np.concatenate([c, t])
        _, m = np.unique(allv, return_counts=True)
        n = len(allv)
        sigma = math.sqrt(len(c) * len(t) / 12.0 * ((n + 1) - (m**3 - m).sum() / (n * (n - 1))))
        z = (abs(u - len(c) * len(t) / 2) - 0.5) / sigma
        r = res[g]
        assert r["u_stat"] == pytest.approx(u)
        assert r["z"] == pytest.approx(z, rel=1e-9)
        assert r["rank_biserial"] == pytest.approx(1 - 2 * u / (len(c) * len(t)), rel=1e-9)
        assert r["p_value"] == pytest.approx(min(1.0, math.erfc(z / math.sqrt(2))), rel=1e-9)


def test_exact_quantiles_through_the_sketch(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), rng.exponential(size=1500)])
    df = spark.createDataFrame([("g", float(v)) for v in x] + [("g", None), ("h", 1.0), ("h", 3.0)], "k string, v double")
    levels = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", levels, accuracy=200).collect()}
    assert got["g"]["n"] == len(x)
    assert got["g"]["quantiles"] == pytest.approx(list(np.quantile(x, levels)), rel=1e-12)
    assert got["h"]["quantiles"] == pytest.approx([1.0, 1.02, 1.5, 2.0, 2.98, 3.0])


def test_benjamini_hochberg_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for f in range(4):
        for i in range(40):
            p = float(rng.choice([rng.uniform(0, 0.01), rng.uniform(0, 1), 0.0, 1.0, 0.02]))
            rows.append((len(rows), f"f{f}", None if i == 7 else p))
    df = spark.createDataFrame(rows, "hypothesis_id long, family_id string, p_value double")
    got = {r["hypothesis_id"]: r for r in inference.benjamini_hochberg(df, "family_id").collect()}
    for f in range(4):
        fam = [(h, p) for h, ff, p in rows if ff == f"f{f}" and p is not None]
        ps = np.sort([p for _, p in fam])
        m = len(ps)
        ok = [k + 1 for k in range(m) if ps[k] <= (k + 1) * 0.05 / m]
        thr = max(ok) * 0.05 / m if ok else None
        for h, p in fam:
            assert got[h]["m"] == m
            assert got[h]["reject"] == (thr is not None and p <= thr)


def _greedy_match(rows, caliper):
    """The sequential definition: treated in ascending id take their nearest control if still free."""
    controls = sorted((s, cid) for cid, arm, s in rows if arm == "control")
    used, pairs = set(), {}
    for tid, arm, s in sorted(rows):
        if arm != "treatment" or not controls:
            continue
        best = min(controls, key=lambda c: (abs(c[0] - s), c[1]))
        if best[1] not in used and abs(best[0] - s) <= caliper + 1e-12:
            used.add(best[1])
            pairs[tid] = best[1]
    return pairs


def test_bootstrap_interval_is_that_of_a_million_resamples(spark):
    """Small, tied and heavy-tailed arms; drawn counts per distinct value stand for whole resamples."""
    rng = np.random.default_rng(3)
    arms = {
        "small": (np.array([1.0, 2.5, 4.0, 9.0, 3.2, 7.7]), np.array([2.0, 8.1, 5.5, 6.4, 11.0])),
        "tied": (rng.integers(0, 4, 300).astype(float), rng.integers(0, 5, 200).astype(float)),
        "heavy": (np.r_[np.zeros(150), np.round(rng.lognormal(3, 1.5, 50), 1), 9000.0], np.r_[np.zeros(100), np.round(rng.lognormal(3, 1.5, 40), 1)]),
        "constant": (np.full(5, 2.0), np.full(4, 3.0)),
    }
    rows = [(g, v, float(y)) for g, pair in arms.items() for v, ys in zip(("control", "treatment"), pair) for y in ys]
    rows += [("one arm", "control", 1.0), ("small", "control", None), ("small", "treatment", float("nan")), ("small", "holdout", 50.0)]
    table = spark.createDataFrame(rows, "g string, variant string, y double")
    got = {r["g"]: r for r in bootstrap.bootstrap_mean_diff(table, ["g"], "y").collect()}
    assert got["one arm"]["ci_low"] is None and got["one arm"]["mean_diff"] is None
    assert (got["constant"]["ci_low"], got["constant"]["ci_high"], got["constant"]["significant"]) == (1.0, 1.0, True)
    for g in ("small", "tied", "heavy"):
        means = []
        for ys in arms[g]:
            values, counts = np.unique(ys, return_counts=True)
            means.append(np.concatenate([rng.multinomial(len(ys), counts / len(ys), 100_000) @ values / len(ys) for _ in range(10)]))
        low, high = np.quantile(means[1] - means[0], [0.005, 0.995])
        se = np.sqrt(sum(ys.var(ddof=1) / len(ys) for ys in arms[g]))
        assert abs(got[g]["ci_low"] - low) < 0.05 * se and abs(got[g]["ci_high"] - high) < 0.05 * se
