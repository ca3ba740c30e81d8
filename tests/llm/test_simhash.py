"""SimHash groups against brute force over rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from trialframe.llm import simhash
from trialframe.llm.graph import connected_components

SCHEMA = "doc_id long, text string, fp string"


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    votes = Counter(bit for g in grams for bit in range(64) if xxhash.xxh64_intdigest(g, seed=42) >> bit & 1)
    return sum(1 << bit for bit, n in votes.items() if n > len(grams) / 2)


def plain_groups(values: list[int], max_bits: int = 3) -> list[int]:
    """For each value the position of the first value it is connected to."""
    root = list(range(len(values)))
    for _ in values:
        before = list(root)
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= max_bits:
                    root[i] = min(root[i], root[j])
        if root == before:
            break
    return root


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "one two", "x " * 20_000]
    for _ in range(25):
        base = rng.choices(words, k=150)
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            near = list(base)
            near[rng.randrange(150)] = "other"
            texts.append(" ".join(near).upper())
    return texts


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fp % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(prints)


@pytest.mark.parametrize("cell_rows", [4096, 20])
def test_links_of_crowded_cells(spark, cell_rows):
    """Clouds around a few centres, so that cells hold many fingerprints; finer cells lose no link."""
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(60)})
    points = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fp long")
    roots = {r.vertex: r.root for r in connected_components(simhash.close_links(points, cell_rows=cell_rows)).collect()}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    want = plain_groups(values)
    label = [roots.get(s, s) for s in signed]
    assert [label.index(x) for x in label] == want


def test_manhattan_distance_bounds_hamming(spark):
    rng = random.Random(7)
    pairs = [(a, a ^ sum(1 << b for b in rng.sample(range(64), 5))) for a in (rng.getrandbits(64) for _ in range(200))]
    df = spark.createDataFrame([tuple(int(np.uint64(v).astype(np.int64)) for v in p) for p in pairs], "a long, b long")
    lower = F.bit_count(simhash.segment_counts(F.col("a")).bitwiseXOR(simhash.segment_counts(F.col("b"))))
    counts = lambda v: [(v >> s & 3).bit_count() for s in range(0, 64, 2)]
    for r, (a, b) in zip(df.select(lower.alias("d")).collect(), pairs):
        assert r.d == sum(abs(x - y) for x, y in zip(counts(a), counts(b))) <= 5


def test_one_row_of_each_group_stays(spark):
    rows = [(5, "a b c d", "x"), (3, "a b c d", "y"), (3, "a b c d", "z"), (None, "a b c d", "n"), (None, "q r s t u", None), (9, None, "e")]
    got = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.text) for r in got if r.doc_id is not None) == [(False, 3, "a b c d"), (False, 9, None)]
    assert [r.text for r in got if r.doc_id is None] == ["q r s t u"]
    assert simhash.drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.vertex: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
