"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are embedded by cutting their 64 bits into segments and keeping
only how many bits each segment has set. The Manhattan distance between two
such count vectors never exceeds the Hamming distance between the
fingerprints, so a range join over the vectors finds every close pair; the
fingerprints then decide. Counts are written in unary (a segment's set bits
pushed to one end), which makes their Manhattan distance the popcount of an
exclusive or.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.graph import connected_components
from trialframe.llm.texts import text_bytes, with_row_id, word_lists
from trialframe.session import materialize
from trialframe.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Segments are two bits wide; a grid cell fixes the segments of this many of the blocks.
BLOCKS = 6
#: Cells with more fingerprints than this are cut again by further segments.
CELL_ROWS = 4096

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote of the bits of the shingles' XXH64 values; 0 for a text without words."""
    votes, n, words, seen = np.zeros(64, np.int64), 0, [], 0
    for part in word_lists(text):
        words, seen = words[len(words) - shingle_words + 1 :] + part if seen else part, seen + len(part)
        hashes = np.fromiter(map(_hash, map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))), np.uint64)
        for i in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes += bits.sum(0, dtype=np.int64)
        n += len(hashes)
    if not n:
        return _hash(b" ".join(words)) if words else 0
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns and ``fp``, the fingerprint as a signed long."""
    source = docs.select(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keep)], text_bytes(text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in b.column("text")), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(found.view(np.int64))], names=[*b.schema.names[:-1], "fp"])

    schema = ", ".join(f"k{i} {docs.schema[k].dataType.simpleString()}" for i, k in enumerate(keep)) + ", fp long"
    return source.mapInArrow(run, schema).toDF(*keep, "fp")


def segment_counts(fp: Column) -> Column:
    """Set bits of each two-bit segment in unary: 00, 01 or 11."""
    odd = F.lit(0x5555555555555555)
    upper = F.shiftrightunsigned(fp, 1)
    return fp.bitwiseOR(upper).bitwiseAND(odd).bitwiseOR(F.shiftleft(fp.bitwiseAND(upper).bitwiseAND(odd), 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _cut(segments: list[int], parts: int) -> list[int]:
    """Bit masks of the segments dealt into ``parts`` groups."""
    return [sum(3 << (2 * s) for s in segments[i::parts]) for i in range(parts)]


def grid_masks(max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> list[int]:
    """Masks of the grids that together hold every pair within ``max_bits`` in one common cell.

    At most ``max_bits`` blocks of segments differ between two such vectors, so
    they agree on all segments of some choice of the other blocks.
    """
    cut = _cut(list(range(32)), blocks)
    return [sum(c) for c in combinations(cut, blocks - max_bits)]


def _finer(mask: int, max_bits: int) -> list[int]:
    """Masks that add, to the segments fixed by ``mask``, one of ``max_bits + 1`` parts of the others."""
    free = [s for s in range(32) if not mask >> (2 * s) & 1]
    return [mask | part for part in _cut(free, max_bits + 1)]


def _cells(points: DataFrame, masks: list[int], first: int) -> DataFrame:
    grids = F.array(*[F.struct(F.lit(first + i).alias("grid"), F.col("counts").bitwiseAND(F.lit(_signed(m))).alias("cell")) for i, m in enumerate(masks)])
    return points.select("fp", "counts", F.inline(grids))


def _close(a: np.ndarray, b: np.ndarray, ca: np.ndarray, cb: np.ndarray, max_bits: int) -> np.ndarray:
    near = np.bitwise_count(ca ^ cb) <= max_bits
    near[near] = np.bitwise_count((a ^ b)[near]) <= max_bits
    return near


def _spanning_links(fp: np.ndarray, counts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a spanning forest of the close fingerprints of one cell."""
    left, a, b = np.arange(len(fp)), [], []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            i = front.pop()
            near = _close(fp[i], fp[left], counts[i], counts[left], max_bits)
            if near.any():
                met = left[near]
                a.append(np.full(len(met), fp[i]))
                b.append(fp[met])
                front.extend(met)
                left = left[~near]
    none = np.empty(0, fp.dtype)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _link_cells(batches: Iterator[pa.RecordBatch], max_bits: int, short: int = 16) -> Iterator[pa.RecordBatch]:
    """Links within each cell; the batches hold whole tasks sorted by grid and cell."""

    def links(grid, cell, fp, counts):
        starts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (grid[1:] != grid[:-1])])
        sizes = np.diff(np.r_[starts, len(cell)])
        run = np.repeat(np.arange(len(sizes)), sizes)
        small = sizes[run] <= short
        found = []
        for step in range(1, min(short, sizes.max())):
            i = np.flatnonzero(small[:-step] & (run[:-step] == run[step:]))
            i = i[_close(fp[i], fp[i + step], counts[i], counts[i + step], max_bits)]
            found.append((fp[i], fp[i + step]))
        for s, n in zip(starts[sizes > short], sizes[sizes > short]):
            found.append(_spanning_links(fp[s : s + n], counts[s : s + n], max_bits))
        for a, b in found:
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    held: list[np.ndarray] = []
    for batch_ in batches:
        part = [batch_.column(n).to_numpy(zero_copy_only=False) for n in ("grid", "cell", "fp", "counts")]
        part[2], part[3] = part[2].view(np.uint64), part[3].view(np.uint64)
        held = [np.concatenate(x) for x in zip(held, part)] if held else part
        if not len(held[0]):
            continue
        last = (held[0] == held[0][-1]) & (held[1] == held[1][-1])
        open_from = int(np.argmax(last))
        if open_from:
            yield from links(*[x[:open_from] for x in held])
            held = [x[open_from:] for x in held]
    if held and len(held[0]):
        yield from links(*held)


def close_links(points: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``points`` holds distinct fingerprints (``fp``). A cell returns a spanning
    forest instead of all its pairs. Cells beyond ``cell_rows`` are first cut
    into finer overlapping cells, which again miss no close pair.
    """
    points = points.select("fp", segment_counts(F.col("fp")).alias("counts"))
    masks = grid_masks(max_bits)
    cells = _cells(points, masks, 0)
    crowded = materialize(cells.groupBy("grid", "cell").count().where(F.col("count") > cell_rows).drop("count"))
    if not crowded.isEmpty():
        full = F.broadcast(crowded) if crowded.count() <= 100_000 else crowded
        finer = [(i, m) for i, mask in enumerate(masks) for m in _finer(mask, max_bits)]
        parts = max_bits + 1
        again = cells.join(full, ["grid", "cell"], "left_semi").select(
            "fp",
            "counts",
            F.posexplode(F.element_at(F.array(*[F.array(*[F.lit(_signed(m)) for _, m in finer[i * parts : (i + 1) * parts]]) for i in range(len(masks))]), F.col("grid") + 1)).alias("part", "mask"),
            "grid",
        )
        again = again.select("fp", "counts", (F.lit(len(masks)) + F.col("grid") * parts + F.col("part")).alias("grid"), F.col("counts").bitwiseAND(F.col("mask")).alias("cell"))
        cells = cells.join(full, ["grid", "cell"], "left_anti").select("fp", "counts", "grid", "cell").unionByName(again)
    dealt = cells.repartition("grid", "cell").sortWithinPartitions("grid", "cell")
    return dealt.mapInArrow(lambda it: _link_cells(it, max_bits), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Returns ``_row`` (the row's number), the id column, ``fp`` (signed
    fingerprint) and ``component_id``: the smallest id reachable over
    fingerprints that differ in at most ``max_bits`` bits. Null texts count as
    empty; texts without words share fingerprint 0 and are linked like any
    other. Repeated rows share a group. A group whose ids are all null has a null
    ``component_id``. Other columns of ``docs`` are ignored; no rows give no rows.
    """
    prints = materialize(fingerprints(with_row_id(docs), text_col, ("_row", id_col), shingle_words))
    distinct = materialize(prints.groupBy("fp").agg(F.min(id_col).alias("first")))
    roots = connected_components(close_links(distinct.select("fp"), max_bits))
    named = distinct.join(roots.withColumnRenamed("vertex", "fp"), "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    named = named.join(named.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fp", "component_id", F.col("root").alias("_root"))
    return prints.join(named, "fp").select("_row", id_col, "fp", "component_id", "_root")


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id (nulls last)."""
    groups = near_duplicate_groups(docs, text_col, id_col, shingle_words, max_bits)
    kept = groups.groupBy("_root").agg(F.min_by("_row", F.struct(F.col(id_col).isNull(), id_col, "_row")).alias("_row"))
    return with_row_id(docs).join(kept.select("_row"), "_row", "left_semi").select(*docs.columns)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
