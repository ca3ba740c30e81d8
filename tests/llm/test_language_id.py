"""The byte network: derivatives against differences, predictions on unseen texts and on rows made up for the test."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from tests.conftest import data_root
from trialframe.llm import language_id
from trialframe.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, score string, held_out string"


def test_derivatives_equal_differences():
    rng = np.random.default_rng(2)
    network = language_id.ByteNetwork(["a", "b", "c"], 3)
    network.weights = [w.astype(float) for w in network.weights]
    windows, language = rng.integers(0, 5, (6, 4)), np.array([0, 1, 2, 0])
    windows[4:, 1] = language_id._PAD
    _, found = network.gradients(windows, language)
    for w, slope in zip(network.weights, found):
        for _ in range(8):
            i, sides = tuple(rng.integers(0, min(d, 5)) for d in w.shape), []
            for step in (1e-2, -2e-2, 1e-2):
                w[i] += step
                sides.append(network.gradients(windows, language)[0])
            assert slope[i] == pytest.approx((sides[0] - sides[1]) / 2e-2, rel=1e-2, abs=1e-7)


def test_names_the_language_of_unseen_texts(spark):
    docs = read_table(spark, os.path.join(data_root(), "sf0.01"), "documents")
    got = language_id.identify(docs).withColumnRenamed("lang_pred", "found").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert len(got) == docs.count() and got.score.between(0, 1).all()
    assert (got.held_out == [zlib.crc32(str(i).encode()) % 4 == 2 for i in got.doc_id]).all()
    unseen = got[got.held_out & (got.found != "und")]
    assert len(unseen) > 200 and (unseen.found == unseen.lang).mean() > 0.97


def test_odd_rows(spark):
    rows = [(i, "Guten Tag, schöne Größe" if i % 2 else "the weather this morning", "de" if i % 2 else "en") for i in range(80)]
    odd = [(None, None, None), (None, "123 -- 4", "de"), (900, "", "en"), (901, "the weather " * 200_000, None), (901, "the weather " * 200_000, None), (902, "é", None)]
    got = language_id.identify(spark.createDataFrame([(*r, "clash", None) for r in rows + odd], SCHEMA)).collect()
    assert len(got) == len(rows + odd)
    found = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert [r.lang_pred for r in got if r.doc_id == 901] == ["en", "en"] and found[901][1] > 0.5
    assert found[None] == found[900] == ("und", 0.0) and found[902][0] in ("de", "en")
    assert all(found[i][0] == lang for i, _, lang in rows)


def test_no_rows_and_no_labels(spark):
    assert language_id.identify(spark.createDataFrame([], SCHEMA)).count() == 0
    got = language_id.identify(spark.createDataFrame([(1, "some words", None, None, None)], SCHEMA)).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)]
