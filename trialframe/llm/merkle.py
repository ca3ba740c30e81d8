"""Merkle manifest of a table: one digest for all rows, and a witness for each.

Rows form a tree for each value of a column, and the roots of these trees form
the top tree. Every run of eight nodes has one parent, the digest of their
digests. Nodes are appended in order: a new node starts with its earlier
siblings as witness, and each sibling that is completed later extends the
witnesses of the open run. Tasks append blocks of rows whose borders are
aligned with the runs; the roots of the blocks are then appended like rows, in
blocks of their own, until one root is left.

A witness lists the digests before and after the path from a row to the root,
level by level, so folding a row's digest with it gives the root again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.session import materialize

RUN = 8
#: A task appends blocks of RUN**BLOCK_LEVELS nodes.
BLOCK_LEVELS = 4
_WITNESS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


class Block:
    """Nodes appended to a subtree of ``levels`` levels; ``sides`` holds the witness step of every node, by level."""

    def __init__(self, levels: int):
        self.open: list[list[str]] = [[] for _ in range(levels)]
        self.sides: list[list[list[str]]] = [[] for _ in range(levels)]
        self.root = ""

    def append(self, digest: str, level: int = 0) -> None:
        if level == len(self.open):
            self.root = digest
            return
        run, sides = self.open[level], self.sides[level]
        for side in sides[len(sides) - len(run) :]:
            side[1] += digest
        sides.append(["".join(run), ""])
        run.append(digest)
        if len(run) == RUN:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        self.append(hashlib.sha256("".join(run).encode()).hexdigest(), level + 1)

    def end(self) -> None:
        """Close the last runs, which may be shorter."""
        for level, run in enumerate(self.open):
            if run:
                self._close(level)

    def witnesses(self, above: list[dict]) -> pa.Array:
        """The witness of every node at the bottom, followed by the steps ``above`` the block."""
        steps = [side for sides in self.sides for side in sides] + [[s["before"], s["after"]] for s in above]
        n, first, places = len(self.sides[0]) if self.sides else 1, 0, []
        for level, sides in enumerate(self.sides):
            places.append(first + np.arange(n) // RUN**level)
            first += len(sides)
        places += [np.full(n, first + i) for i in range(len(above))]
        taken = np.stack(places, axis=1).ravel() if places else np.zeros(0, np.int64)
        before, after = (pa.array([s[i] for s in steps], pa.string()).take(pa.array(taken)) for i in (0, 1))
        return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(places), pa.int32()), pa.StructArray.from_arrays([before, after], ["before", "after"]))


def _appended(nodes: pa.Table) -> Block:
    size, levels = nodes["size"][0].as_py(), 0
    while levels < BLOCK_LEVELS and RUN**levels < size:
        levels += 1
    block = Block(levels)
    for digest in nodes["digest"].to_pylist():
        block.append(digest)
    block.end()
    return block


def _in_order(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Store ``rows`` sorted by ``tree`` and ``order``; adds ``place`` in the tree, from 0, and its ``size``."""
    rows = materialize(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", F.sum("n").over(tree).alias("size"), (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _in_blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"place div {RUN**BLOCK_LEVELS}").alias("block"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of those and so on, up to one root for each tree."""

    def root(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
        size = -(-nodes["size"][0].as_py() // RUN**BLOCK_LEVELS)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [size], "digest": [_appended(nodes.sort_by("place")).root]})

    levels = [nodes]
    while True:
        levels.append(materialize(_in_blocks(levels[-1].select("tree", "place", "size", "digest")).applyInArrow(root, "tree string, place long, size long, digest string")))
        if levels[-1].where("size > 1").isEmpty():
            return levels


def _extended(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carry the witnesses ``above`` the trees down to their lowest nodes, with all other columns of both."""
    carried = [f for f in above.schema if f.name not in ("tree", "place", "witness")]
    for nodes in levels[-2::-1]:

        def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
            nodes, above = nodes.sort_by("place"), above.slice(0, 1)
            for f in carried:
                nodes = nodes.append_column(f.name, pa.repeat(above[f.name][0], len(nodes)))
            return nodes.append_column("witness", _appended(nodes).witnesses(above["witness"][0].as_py()))

        schema = T.StructType([*nodes.schema, *carried, T.StructField("witness", _WITNESS)])
        own = above.select("tree", "place", *[f.name for f in carried], "witness")
        above = _in_blocks(nodes).cogroup(own.groupBy("tree", "place")).applyInArrow(extend, schema)
    return above


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each led by its length in bytes; ``-`` stands for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def manifest(rows: DataFrame, digest: str, by: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness`` to every row.

    ``digest`` names the column with the rows' digests. There is a tree for
    each value of ``by``, with its rows ascending by ``order`` (nulls first);
    equal ones ascend by digest, so the result doesn't depend on the order of
    the input. The top tree ascends by ``by``: null first, then by bytes.
    Repeated rows are leaves of their own. No rows give no rows.
    """
    kept = {f"c{i}": c for i, c in enumerate(rows.columns)}
    tree = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("at"), F.col(digest).alias("digest"), *[F.col(c).alias(k) for k, c in kept.items()])
    trees = _levels(_in_order(leaves, ["at", "digest"]))
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("own"), "digest")
    top = _levels(_in_order(subroots, ["own"]))
    empty = F.array().cast(_WITNESS)
    proved = _extended(top, top[-1].select("tree", "place", F.col("digest").alias("root"), empty.alias("witness")))
    above = proved.select(F.col("own").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "witness")
    return _extended(trees, above).select(*[F.col(k).alias(c) for k, c in kept.items()], "subroot", "root", "witness")


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all digests in a witness, from the row up, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(digest: Column, witness: Column) -> Column:
    """The root that follows from a row's digest and its witness."""
    return F.aggregate(witness, digest, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def check_rows(rows: DataFrame, recorded: str, now: str, by: str, order: str) -> DataFrame:
    """Build the manifest of the ``recorded`` digests and check the rows' digests of ``now`` against it.

    Adds, beside what :func:`manifest` adds, ``folded_root``, the root that
    follows from ``now``, and ``verified``, whether it is the root.
    """
    proved = manifest(rows, recorded, by, order)
    folded = proved.withColumn("folded_root", fold(F.col(now), F.col("witness")))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
