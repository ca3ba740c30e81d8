"""The best documents of a corpus for each query text, by a saturating term weight.

Only words of the queries can score, so a document is reduced to how often it
has each of them, and to its length class ``m``. Many documents then look the
same: copies, texts of one template, short texts. Equal ones form a class,
found by a hash and verified by comparing all counts. One member of each class
is scored; of the best classes, the members follow by ascending id.

All scores are whole numbers, so ties are exact and no order of summation matters.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.llm.texts import in_slices, plain_words, text_bytes, word_lists
from trialframe.session import materialize
from trialframe.sources.tables import read_table

TOP = 20
#: Queries are searched in blocks of about so many bytes of text, which bounds what a task is sent.
QUERY_BYTES = 1 << 24
#: Scores held at a time by a task: documents times queries.
_HELD = 1 << 18
_LEAST = -(1 << 63)
_WORDS = "id long, n long, terms array<int>, counts array<int>"


class Queries:
    """The words of some query texts, numbered, and for each word the queries that have it."""

    def __init__(self, texts: list[bytes]):
        self.codes: dict[bytes, int] = {}
        found = []
        for i, text in enumerate(texts):
            counts = Counter(w for part in word_lists(text, plain_words) for w in part)
            found += [(self.codes.setdefault(w, len(self.codes)), i, n) for w, n in counts.items()]
        term, self.query, self.repeats = np.array(sorted(found), np.int64).reshape(-1, 3).T
        self.size = len(texts)
        self.starts = np.searchsorted(term, np.arange(len(self.codes) + 1))

    def scores(self, weights: np.ndarray, doc: np.ndarray, terms: np.ndarray, counts: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Score of every document (row) for every query (column), from the documents' terms one after the other."""
        gain = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 12 * m[doc]))
        sizes = self.starts[terms + 1] - self.starts[terms]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes)
        total = np.zeros(len(m) * self.size, np.int64)
        np.add.at(total, np.repeat(doc * self.size, sizes) + self.query[at], np.repeat(gain, sizes) * self.repeats[at])
        return total.reshape(len(m), self.size)


class Best:
    """The ``top`` highest scores of each query so far; equal ones by ascending id, then row."""

    def __init__(self, queries: int, top: int):
        self.top, self.least = top, np.ones(queries, np.int64)
        self.query, self.score, self.id, self.row = (np.zeros(0, np.int64) for _ in range(4))

    def add(self, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        doc, query = np.nonzero(scores >= self.least)
        found = [np.r_[x, y] for x, y in ((self.query, query), (self.score, scores[doc, query]), (self.id, ids[doc]), (self.row, rows[doc]))]
        order = np.lexsort((found[3], found[2], -found[1], found[0]))
        query = found[0][order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.score, self.id, self.row = (x[order[rank < self.top]] for x in found)
        last = rank == self.top - 1
        self.least[query[last]] = found[1][order[last]]


def _query_counts(docs: DataFrame, shared) -> DataFrame:
    """For every row of ``docs`` (``id``, ``text``): all its words, and how often it has each query word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared.value.codes
        for b in batches:
            sizes, found = [], []
            for text in b.column("text"):
                counts, n = Counter(), 0
                for words in word_lists(text.as_py(), plain_words):
                    n += len(words)
                    counts.update(filter(codes.__contains__, words))
                sizes.append(n)
                found.append(sorted((codes[w], c) for w, c in counts.items()))
            offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            terms, counts = np.array([x for f in found for x in f], np.int32).reshape(-1, 2).T
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(x))) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(sizes, pa.int64()), *lists], names=["id", "n", "terms", "counts"])

    return docs.mapInArrow(run, _WORDS)


def _classes(found: DataFrame, top: int) -> DataFrame:
    """The first ``top`` members, by id, of each class of rows with equal counts and ``m``.

    ``place`` is a member's rank and ``class`` the number of the first one,
    which alone keeps the counts. Partitions drop members beyond the first
    ``top`` before the shuffle, so a class may hold any share of the rows.
    """
    same = Window.partitionBy("hash", "m", "terms", "counts").orderBy("id", "row")
    ranked = found.withColumn("hash", F.xxhash64("m", "terms", "counts")).withColumn("place", F.row_number().over(same)).where(F.col("place") <= top)
    first = F.col("place") == 1
    kept = ranked.select("id", "row", "place", "m", F.first("row").over(same).alias("class"), *[F.when(first, F.col(c)).alias(c) for c in ("terms", "counts")])
    return materialize(kept)


def _search(docs: DataFrame, rows: list[int], texts: list[bytes], top: int) -> DataFrame:
    """``query`` (its number in ``rows``), ``rank``, ``id`` and ``score`` of the best ``docs`` for each of ``texts``."""
    spark, queries = docs.sparkSession, Queries(texts)
    shared = spark.sparkContext.broadcast(queries)
    found = materialize(_query_counts(docs, shared).withColumn("row", F.monotonically_increasing_id()))
    total, words = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(queries.codes), np.int64)
    for r in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each query word
        holders[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    m = F.expr(f"75 + cast(n as decimal(19,0)) * {25 * total}BD div {max(words, 1)}BD")
    classes = _classes(found.where(F.size("terms") > 0).withColumn("m", m), top)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        found = Best(queries.size, top)
        for b in in_slices(batches, max(1, _HELD // max(1, queries.size))):
            terms, counts = (b.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            doc = np.repeat(np.arange(b.num_rows), b.column("terms").value_lengths().to_numpy())
            scores = queries.scores(weights, doc, terms, counts, b.column("m").to_numpy())
            found.add(scores, b.column("id").fill_null(_LEAST).to_numpy(), b.column("row").to_numpy())
        columns = [np.array(rows, np.int64)[found.query], found.score, found.id, found.row]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "score", "first", "class"])

    # The documents before a class's first member come from as many classes at least, so the first ``top`` classes hold the first ``top`` documents.
    scored = classes.where("place = 1").select("id", "row", "m", "terms", "counts").mapInArrow(best, "query long, score long, first long, class long")
    ahead = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first", "class"))
    members = scored.withColumn("ahead", ahead).where(F.col("ahead") <= top).join(classes.select("class", "id", "row"), "class")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id", "row"))
    return members.withColumn("rank", rank).where(F.col("rank") <= top).select("query", "rank", "id", "score")


def search(docs: DataFrame, queries: DataFrame, text_col: str = "text", id_col: str = "doc_id", query_col: str = "item_id", query_text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` rows of ``docs`` with the highest scores above 0 for every row of ``queries``.

    Returns the query's id, ``rank`` (from 1), the document's id (a whole
    number) and ``score``; equal scores ascend by id, nulls first. Null and
    empty texts have no words: such queries get no rows and such documents
    are never found. Repeated documents are ranked each, repeated queries
    answered each. Other columns are ignored.
    """
    wanted = queries.select(F.col(query_col).alias("name"), text_bytes(query_text_col)).withColumn("query", F.monotonically_increasing_id())
    wanted, docs = materialize(wanted), docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col))
    blocks = (wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    answers = None
    for block in range(blocks):
        own = wanted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").collect()
        found = _search(docs, [r.query for r in own], [bytes(r.text) for r in own], top)
        answers = found if answers is None else answers.unionByName(found)
    return answers.join(wanted.select("query", "name"), "query").select(F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
