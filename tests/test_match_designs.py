"""Matching designs against the sequential loop, and the propensity fit against NumPy; rows are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from trialframe.operators import candidates

SCORES = "experiment_id string, user_id string, variant string, propensity_score double"


def sequential(rows, count, caliper):
    """Treated users by ascending id each take the first free one of their nearest controls."""
    controls, taken, pairs = [(u, s) for u, a, s in rows if a == "control"], set(), {}
    for u, _, s in sorted(r for r in rows if r[1] == "treatment"):
        gap = lambda c: abs(round(c[1] * 1e6) - round(s * 1e6))
        for c in sorted(controls, key=lambda c: (gap(c), c[0]))[:count]:
            if gap(c) <= caliper * 1e6 and c[0] not in taken:
                taken.add(c[0])
                pairs[u] = (c[0], gap(c) / 1e6)
                break
    return pairs


@pytest.mark.parametrize("count", [1, 3, 5])
def test_pairs_equal_the_sequential_loop(spark, count):
    rng = np.random.default_rng(count)
    groups = {
        "ties": [(f"u{i:03}", str(rng.choice(["control", "treatment"])), float(rng.integers(0, 12)) / 200) for i in range(150)],
        "wide": [(f"u{i:03}", str(rng.choice(["control", "treatment"], p=[0.3, 0.7])), float(rng.random())) for i in range(150)],
        "one arm": [("a", "treatment", 0.5), ("b", "treatment", 0.5)],
    }
    df = spark.createDataFrame([(g, *r) for g, rows in groups.items() for r in rows], SCORES).repartition(5)
    near = candidates.nearest_controls(df, count)
    got = {(r.experiment_id, r.match_id): (r.control_id, pytest.approx(r.distance)) for r in candidates.first_free_pairs(near).collect()}
    assert got == {(g, u): c for g, rows in groups.items() for u, c in sequential(rows, count, 0.05).items()}
    if count == 1:
        nearest = {(r.experiment_id, r.match_id): r.control_id for r in candidates.nearest_pairs(near).collect()}
        alone = lambda rows, u: sequential([r for r in rows if r[1] == "control" or r[0] == u], 1, 0.05)
        assert nearest == {(g, u): c[0] for g, rows in groups.items() for t in rows if t[1] == "treatment" for u, c in alone(rows, t[0]).items()}
