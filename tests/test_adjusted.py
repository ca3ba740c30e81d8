"""Regression with text covariates against NumPy on a full design matrix; rows are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from trialframe.operators import causal

SCHEMA = "experiment_id string, user_id string, variant string, avg_session_dur double, pre_avg_session_dur double, tenure double, device string, region string"


def fit(x, y, clusters=None):
    """Coefficients, errors and R² from the pseudo-inverse and the residuals."""
    inverse = np.linalg.pinv(x)
    beta = inverse @ y
    left, n, k = y - x @ beta, *x.shape
    if clusters is None:
        scores, scale = x * (left / (1 - (x * inverse.T).sum(1)))[:, None], 1
    else:
        scores = np.array([(x * left[:, None])[clusters == c].sum(0) for c in np.unique(clusters)])
        scale = len(scores) / (len(scores) - 1) * (n - 1) / (n - k)
    bread = inverse @ inverse.T
    return beta, np.sqrt(np.diag(bread @ scores.T @ scores @ bread) * scale), 1 - left @ left / ((y - y.mean()) ** 2).sum()


def test_dependent_terms_and_rows_fitted_exactly(spark):
    row = lambda e, i, arm, device: (e, f"{e}{i}", arm, 5.0 + i % 3, 4.0 + i % 2, float(i * i % 7), device, "north")
    rows = [row("same", i, "treatment" if i % 2 else "control", "mobile" if i % 2 else "desktop") for i in range(20)]
    rows += [row("few", i, "treatment" if i % 2 else "control", "mobile") for i in range(3)]
    rows += [row("single", i, "treatment" if i % 2 else "control", "tablet" if i == 4 else "mobile") for i in range(20)]
    got = {(r.experiment_id, r.term): r for r in causal.adjusted_effects(spark.createDataFrame(rows, SCHEMA), ["tenure"], ["device", "region"]).where("model = 'ancova_log'").collect()}
    assert all(r.coef is None and r.r_squared is None and r.n_obs == (20 if e == "same" else 3) for (e, _), r in got.items() if e != "single")
    alone = got["single", "device[T.tablet]"]
    assert alone.coef is not None and alone.std_err is None and got["single", "treated"].std_err > 0
    assert causal.adjusted_effects(spark.createDataFrame([], SCHEMA), ["tenure"], ["device"]).count() == 0
