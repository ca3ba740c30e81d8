"""Reading disguised words, and weighing the words that tell toxic texts.

All words, disguises and labels here are made up for the tests.
"""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from trialframe.llm import toxicity


@pytest.fixture(scope="module")
def model():
    text = " ".join(random.Random(2).choices(["dreadful", "river", "stone", "garden", "been", "little"], k=3000)).encode()
    code = np.frombuffer(b"\0\0" + text.translate(toxicity._LETTER) + b"\0", np.uint8).astype(int)
    return toxicity.trigram_model(np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27**3))


def all_readings(word):
    """Every reading of ``word`` with the log probability of its channel."""
    options = []
    for i, c in enumerate(word):
        if c.isalpha():
            options.append([(c, 0.0), *([("", toxicity.REPEATED)] if i and word[i - 1] == c else [])])
        else:
            dropped = toxicity.LOST if c in toxicity.LOOKALIKES or c.isdigit() else toxicity.DROPPED
            options.append([*((x, toxicity.LOOKALIKE) for x in toxicity.LOOKALIKES.get(c, "")), ("", dropped)])
    for way in product(*options):
        yield "".join(x for x, _ in way), sum(cost for _, cost in way)


def test_restored_word_is_the_likeliest_of_all_readings(model):
    def total(reading, cost):
        code = [0, 0, *(ord(c) - 96 for c in reading), 0]
        return cost + sum(model[a, b, c] for a, b, c in zip(code, code[1:], code[2:]))

    rng = random.Random(4)
    for _ in range(200):
        word = "".join(rng.choices("dreaful013457!|$.-", k=rng.randrange(1, 8)))
        if toxicity._STRETCHED.search(word):
            continue
        scores = {}
        for reading, cost in all_readings(word):
            scores[reading] = max(total(reading, cost), scores.get(reading, -np.inf))
        assert scores[toxicity.restore(word, model)] == pytest.approx(max(scores.values()))


@pytest.mark.parametrize("written", ["dr3adful", "ddrreeaaddffuull", "dreadfuul", "dr€adful", "dréadfül", "dre@dfu1.", "d r e a d f u l.", "(d  r  e  a  d  f  u  l)", "drеadful", "d.r.e.a.d.f.u.l"])
def test_disguises_are_seen_through(model, written):
    assert "dreadful" in toxicity.Restorer(model).text_features(f"river {written} stone".encode())


def test_doubled_letters_are_settled_as_by_the_full_search(model):
    restorer, rng = toxicity.Restorer(model), random.Random(6)
    for _ in range(2000):
        word = "".join(rng.choices("dreadfulitn", k=rng.randrange(3, 9)))
        word = "".join(c * rng.choice([1, 1, 2]) for c in word)
        if not toxicity._STRETCHED.search(word):
            assert restorer.read(word).split()[-1] == toxicity.restore(word, model)


def test_plain_words_and_numbers_stay_as_written(model):
    found = toxicity.Restorer(model).text_features("been little 2024 a I straße".encode())
    assert {"been", "little", "2024", "straße"} <= found and "dreadful" not in found


def test_words_that_occur_together_all_keep_their_weight():
    rng = random.Random(3)
    bad = ["w1", "w2", "w3", "w4"]
    docs = [(set(rng.sample(bad, 3)) | {"beside"}, True) for _ in range(40)] + [({"beside"}, False)] * 8
    weights, constant = toxicity.telling_features(docs, 960, 40)
    score = lambda *words: 1 - np.exp(-constant - sum(weights.get(w, 0) for w in words))
    assert all(score(w) > 0.5 for w in bad)
    assert score("beside") < 0.5 and score() < 0.1
    assert toxicity.telling_features([], 0, 0)[0] == {}
