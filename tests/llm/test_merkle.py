"""The manifest against a tree built level by level, on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from trialframe.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, now string, tree string, size string"
FIELDS = ("doc_id", "source", "lang", "n_chars")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def changed(row):
    """The text as it is now: every third one was written over."""
    return "other" if row[3] is not None and row[3] % 3 == 0 else row[4]


def proofs(docs):
    digests = {"leaf": merkle.row_digest(*map(F.col, FIELDS), F.col("text")), "now_leaf": merkle.row_digest(*map(F.col, FIELDS), F.col("now"))}
    checked = merkle.check_rows(docs.withColumns(digests), "leaf", "now_leaf", "lang", "doc_id")
    return checked.select("doc_id", "leaf", "subroot", "root", merkle.witness_digest(F.col("witness")), "folded_root", "verified")


def tree(nodes):
    """Root and, for each node, the siblings on its way up as (before, after)."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            first, at = own[i] // 8 * 8, own[i]
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 8])))
            own[i] //= 8
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    langs = sorted(groups, key=lambda v: (v is not None, (v or "").encode()))
    trees = {v: tree([leaf(r) for r in sorted(groups[v], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]) for v in langs}
    root, tops = tree([trees[v][0] for v in langs])
    for v, top in zip(langs, tops):
        for r, path in zip(sorted(groups[v], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))), trees[v][1]):
            folded = leaf((*r[:4], changed(r)))
            for before, after in path + top:
                folded = sha(before + folded + after)
            yield r[0], leaf(r), trees[v][0], root, sha("".join(b + a for b, a in path + top)), folded, folded == root


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 9}, {"en": 4500, "fr": 65, "é": 1, "": 2, "z": 8, **{f"l{i}": 1 for i in range(9)}}])
def test_proofs_equal_a_tree_built_level_by_level(spark, sizes):
    rows = [(i * 7 % 5003 - 9, None if i % 5 else "web", lang, i, None if i % 11 == 0 else f"Text É {i}" * (i % 4)) for lang, n in sizes.items() for i in range(n)]
    if len(sizes) == 2:
        rows += [(None, None, None, None, None)] * 3 + [(5, "a", "en", 1, "Long " * 300_000)] * 2
    got = proofs(spark.createDataFrame([(*r, changed(r), "clash", None) for r in rows], SCHEMA)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected(rows)))


def test_no_rows(spark):
    assert proofs(spark.createDataFrame([], SCHEMA)).count() == 0
