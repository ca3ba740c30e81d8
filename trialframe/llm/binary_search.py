"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are cut into segments, each with a hash index. If two codes differ in
few bits, some segment differs in very few: once all segments have been tried
up to radius r - 1 and the first a + 1 of m also at radius r, every code within
m*r + a bits of the query has been seen. The search grows the radius segment
by segment until that bound reaches the distance of the k-th neighbour found.

The codes lie in blocks of bounded size. Each task indexes a block and
streams all queries past it; the best of each block are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.session import materialize
from trialframe.sources.tables import read_table

BITS = 64
NEIGHBOURS = 10
#: Codes that one task indexes at a time.
BLOCK_CODES = 1 << 18
#: Probes and candidates that are looked at together.
_STEP = 1 << 20
#: A neighbour is held as one number: its distance above this many bits of its position in the block.
_PLACE_BITS = np.uint64(40)
_NONE = np.uint64(2**64 - 1)


def sign_code(vector: Column) -> Column:
    """64 signs of a vector as a long: bit i is set if component i is positive. Vectors may have up to 64 components."""
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(vector) > 0, F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))


@lru_cache(maxsize=None)
def _masks(width: int, radius: int) -> np.ndarray:
    """All numbers of ``width`` bits with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(width), radius)], np.int64)


class SegmentIndex:
    """Hash indexes over the segments of 64-bit codes; ``owners`` numbers the ids that the codes belong to."""

    def __init__(self, codes: np.ndarray, owners: np.ndarray):
        self.codes, self.owners = codes, owners
        # About one code for each segment value.
        count = -(-BITS // min(16, max(4, len(codes).bit_length())))
        edges = [BITS * i // count for i in range(count + 1)]
        self.segments = []
        for low, high in zip(edges, edges[1:]):
            values = self._values(codes, low, high - low)
            starts = np.r_[0, np.cumsum(np.bincount(values, minlength=1 << high - low))]
            self.segments.append((low, high - low, np.argsort(values, kind="stable"), starts))

    @staticmethod
    def _values(codes: np.ndarray, low: int, width: int) -> np.ndarray:
        return (codes >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """Per query its ``k`` nearest codes as distance and position in one number, without those of owner ``own`` (-1: none)."""
        best = np.full((len(queries), k), _NONE)
        active = np.arange(len(queries))
        for radius in range(max(width for _, width, _, _ in self.segments) + 1):
            for number, (low, width, order, starts) in enumerate(self.segments):
                masks = _masks(width, radius)
                rows = max(1, _STEP // max(1, len(masks)))
                for i in range(0, len(active) if len(masks) else 0, rows):
                    part = active[i : i + rows]
                    probes = self._values(queries[part], low, width)[:, None] ^ masks
                    self._verify(queries, own, best, part, starts[probes], starts[probes + 1], order)
                covered = np.uint64(len(self.segments) * radius + number)
                active = active[best[active, -1] >> _PLACE_BITS > covered]
                if not len(active):
                    return best
        return best

    def _verify(self, queries, own, best, part, first, last, order) -> None:
        """Measure the codes between ``first`` and ``last`` of each query's probes and keep the nearest."""
        sizes = (last - first).sum(axis=1)
        groups = np.cumsum(sizes) // _STEP
        for group in np.unique(groups[sizes > 0]):
            at = np.flatnonzero((groups == group) & (sizes > 0))
            begin, length = first[at].ravel(), (last[at] - first[at]).ravel()
            places = order[np.repeat(begin - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum())]
            query = np.repeat(part[at], sizes[at])
            found = np.bitwise_count(self.codes[places] ^ queries[query]).astype(np.uint64) << _PLACE_BITS | places.astype(np.uint64)
            closer = (found < best[query, -1]) & (self.owners[places] != own[query])
            if not closer.any():
                continue
            touched = np.unique(query[closer])
            query = np.r_[query[closer], np.repeat(touched, best.shape[1])]
            found = np.r_[found[closer], best[touched].ravel()]
            by_distance = np.lexsort((found, query))
            query, found = query[by_distance], found[by_distance]
            # Several segments may lead to the same code.
            new = np.r_[True, (query[1:] != query[:-1]) | (found[1:] != found[:-1])] | (found == _NONE)
            query, found = query[new], found[new]
            heads = np.searchsorted(query, touched)
            rank = np.arange(len(query)) - np.repeat(heads, np.diff(np.r_[heads, len(query)]))
            kept = rank < best.shape[1]
            best[touched] = _NONE
            best[query[kept], rank[kept]] = found[kept]


def _search_blocks(k: int):
    """Tasks' search: rows come by block, each block's codes in order of their ids before the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, index = None, [], None
        for b in batches:
            turns = b.column("block").to_numpy() * 2 + b.column("is_query").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(turns)) + 1).tolist(), len(turns)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                rows, is_query = b.slice(start, stop - start), turns[start] % 2
                if turns[start] // 2 != block:
                    block, parts, index = turns[start] // 2, [], None
                if not is_query:
                    parts.append(rows)
                    continue
                if not parts:
                    continue
                if index is None:
                    codes = pa.Table.from_batches(parts)
                    ids = codes.column("id").combine_chunks()
                    index = SegmentIndex(codes.column("code").to_numpy().view(np.uint64), pc.index_in(ids, ids).to_numpy())
                own = pc.index_in(rows.column("id"), ids).fill_null(-1).to_numpy(zero_copy_only=False)
                best = index.nearest(rows.column("code").to_numpy().view(np.uint64), own, k)
                query, rank = np.nonzero(best != _NONE)
                found = best[query, rank]
                places = (found & np.uint64((1 << 40) - 1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(query)), rows.column("code").take(pa.array(query)), ids.take(pa.array(places)), pa.array((found >> _PLACE_BITS).astype(np.int32))],
                    names=["query_id", "query", "neighbour_id", "distance"],
                )

    return run


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "id", code_col: str = "code", block_codes: int = BLOCK_CODES) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries`` in Hamming distance.

    Both tables have an id and a 64-bit code. Returns ``query_id``, ``rank``
    (from 1), ``neighbour_id`` and ``distance``; ties go to the smaller id. A row is
    no neighbour of its own id. Null ids and codes are left out, repeated rows
    count once. With fewer than ``k`` other rows, all of them are returned.
    """
    columns = [F.col(id_col).alias("id"), F.col(code_col).cast("long").alias("code")]
    codes, queries = codes.select(*columns).dropna().distinct(), queries.select(*columns).dropna().distinct()
    # Of equal codes, more than the k + 1 smallest ids could never be among k neighbours.
    kept = materialize(codes.withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("n") <= k + 1).drop("n"))
    blocks = max(codes.sparkSession.sparkContext.defaultParallelism, -(-kept.count() // block_codes))
    # An id lies in one block, whatever its codes.
    placed = kept.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_query"), "id", "code")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_query"), "id", "code")
    dealt = placed.unionByName(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "is_query", "id", "code")
    kind = codes.schema["id"].dataType.simpleString()
    found = dealt.mapInArrow(_search_blocks(k), f"query_id {kind}, query long, neighbour_id {kind}, distance int")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy("distance", "neighbour_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest sign codes of every hundredth embedding, among all embeddings."""
    codes = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % 100 == 0))
