"""Ranked search against scores worked out for every pair, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from trialframe.llm import ranked_search

DOCS = "doc_id long, text string, rank string, score string, query string"
ITEMS = "item_id string, text string, rank string, row string"


def words(text):
    kept = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c < "\x7f" else c for c in w) for w in kept]


def expected(docs, items, top):
    counts = [(i, Counter(words(t))) for i, t in docs]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    weight = lambda w: math.floor(1000 * math.log((2 * total + 2) / (2 * held[w] + 1)))
    for item, text in items:
        found = []
        for i, c in counts:
            m = 75 + 25 * c.total() * total // max(length, 1)
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in words(text))
            if score > 0:
                found.append((-score, i is not None, i or 0, i))
        yield from ((item, rank, f[3], -f[0]) for rank, f in enumerate(sorted(found)[:top], 1))


@pytest.mark.parametrize("query_bytes", [1 << 24, 60])
def test_equals_scores_of_all_pairs(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["red", "Blue", "É1", "été", "green-tea", "the", "THE", "x_y", "7", "rare"][: rng.randrange(1, 11)]) for _ in range(n))
    texts = [some(rng.randrange(12)) for _ in range(120)]
    docs = [(i * 37 % 1009, rng.choice(texts)) for i in range(900)]
    docs += [(None, "rare red"), (None, None), (-4, ""), (5, "rare rare red"), (5, "rare rare red"), (6, "the " * 400_000 + "rare")]
    items = [(f"q{i}", some(9)) for i in range(12)] + [("none", None), (None, "rare"), ("twice", "rare the"), ("twice", "rare the"), ("unseen", "zebra")]
    got = ranked_search.search(spark.createDataFrame([(*d, "clash", None, None) for d in docs], DOCS), spark.createDataFrame([(*i, "clash", None) for i in items], ITEMS), top=7)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected(docs, items, 7)))


def test_no_rows(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([(1, "red", None, None, None)], DOCS), spark.createDataFrame([("a", "red", None, None)], ITEMS)
    assert ranked_search.search(docs, some[1]).count() == ranked_search.search(some[0], items).count() == 0
