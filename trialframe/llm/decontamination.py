"""Benchmark passages in training documents, found through a positional inverted index.

The index is stored in segments: each holds, for some consecutive documents,
every place of every word that the benchmark uses. A benchmark window is
looked up from its rarest word on: the places of that word, moved back by its
offset in the window, are the candidate starts, and each further word's
places thin them out. What is left is the exact phrase; allowing every word
to stand a few places off gives the proximity matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.texts import plain_words, text_bytes, with_row_id, word_lists
from trialframe.session import materialize
from trialframe.sources.tables import read_table

WINDOW_WORDS = 10
#: Places by which a word of a proximity match may be off.
SLOP = 2
#: Benchmark text searched at a time; what is beyond goes into further blocks.
BLOCK_BYTES = 64 << 20
#: Words of the documents of one index segment; a longer document has its own.
SEGMENT_WORDS = 200_000
#: Candidate starts examined at a time.
CANDIDATES = 1 << 20


class Windows:
    """The distinct word windows of some benchmark items, as arrays over a vocabulary."""

    def __init__(self, items: list[tuple[int, bytes]], length: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in plain_words(text)]
            for i in range(max(1, len(codes) - length + 1) if codes else 0):
                found.setdefault(tuple(codes[i : i + length]), set()).add(item)
        self.sizes = np.array([len(w) for w in found], np.int64)
        self.terms = np.array([[*w, *[-1] * (length - len(w))] for w in found], np.int64).reshape(-1, length)
        self.offsets = np.tile(np.arange(length), (len(found), 1))
        owners = [sorted(x) for x in found.values()]
        self.owner_counts = np.array([len(x) for x in owners], np.int64)
        self.owners = np.array([i for x in owners for i in x], np.int64)
        self.owner_starts = np.cumsum(self.owner_counts) - self.owner_counts

    def rarest_first(self, totals: np.ndarray) -> None:
        """Order each window's words by how often the index holds them; drop its padding to the end."""
        often = np.where(self.terms >= 0, totals[self.terms], np.iinfo(np.int64).max)
        order = np.argsort(often, axis=1, kind="stable")
        self.terms, self.offsets = np.take_along_axis(self.terms, order, 1), np.take_along_axis(self.offsets, order, 1)


def build_index(docs: DataFrame, vocabulary: dict[bytes, int], gap: int, text_col: str = "text") -> DataFrame:
    """Store the places of the vocabulary's words in ``docs`` (with ``_row``), one row per segment.

    Within a segment documents follow each other ``gap`` places apart:
    ``bases`` and ``sizes`` say where each starts and how many words it has.
    ``terms`` are the words present, ``counts`` their numbers of places and
    ``places`` these places, ascending for each word.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    code = np.min_scalar_type(len(vocabulary))

    def segment(rows: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts], np.int64)
        bases = np.cumsum(sizes + gap) - sizes - gap
        inside = [np.flatnonzero(t < len(vocabulary)) for t in texts]
        terms = np.concatenate([t[i] for t, i in zip(texts, inside)])
        places = np.concatenate([i + b for i, b in zip(inside, bases)])
        order = np.argsort(terms, kind="stable")
        terms, counts = np.unique(terms[order], return_counts=True)
        cells = [terms.astype("<i4").tobytes(), counts.astype("<i4").tobytes(), places[order].astype("<i4").tobytes()]
        lists = [pa.array([x.tolist()], pa.list_(pa.int64())) for x in (np.array(rows, np.int64), bases, sizes)]
        return pa.RecordBatch.from_arrays([*lists, *[pa.array([x], pa.binary()) for x in cells]], names=["rows", "bases", "sizes", "terms", "counts", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, absent, rows, texts, held = known.value.get, repeat(len(known.value)), [], [], 0
        for b in batches:
            for row, text in zip(b.column("_row").to_pylist(), b.column("text")):
                codes = [np.fromiter(map(find, words, absent), code, len(words)) for words in word_lists(text.as_py(), plain_words)]
                rows.append(row)
                texts.append(codes[0] if len(codes) == 1 else np.concatenate(codes))
                held += len(texts[-1]) + gap
                if held >= SEGMENT_WORDS:
                    yield segment(rows, texts)
                    rows, texts, held = [], [], 0
        if rows:
            yield segment(rows, texts)

    schema = "rows array<long>, bases array<long>, sizes array<long>, terms binary, counts binary, places binary"
    return materialize(docs.select("_row", text_bytes(text_col)).mapInArrow(run, schema))


def _totals(index: DataFrame, size: int) -> np.ndarray:
    """Places of each word in the whole index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for b in batches:
            for terms, counts in zip(b.column("terms"), b.column("counts")):
                totals[np.frombuffer(terms.as_py(), "<i4")] += np.frombuffer(counts.as_py(), "<i4")
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["term", "n"])

    out = np.zeros(size, np.int64)
    for r in index.select("terms", "counts").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        out[r.term] = r.n
    return out


def _search(windows: Windows, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(window, start, exact) of the matches in one segment."""
    ends = np.cumsum(counts)
    lists = np.repeat(terms, counts) << 32 | places  # ascending
    slot = np.minimum(np.searchsorted(terms, windows.terms[:, 0]), len(terms) - 1)
    number = np.where(terms[slot] == windows.terms[:, 0], counts[slot], 0)
    for part in np.split(np.arange(len(number)), np.flatnonzero(np.diff(np.cumsum(number) // CANDIDATES)) + 1):
        n = number[part]
        window = np.repeat(part, n)
        place = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(ends[slot[part]] - n, n)
        start = places[place] - windows.offsets[window, 0]
        exact = np.ones(len(window), bool)
        for k in range(1, windows.terms.shape[1]):
            term, at = windows.terms[window, k], start + windows.offsets[window, k]
            first = np.minimum(np.searchsorted(lists, (term << 32) + np.maximum(at - slop, 0)), len(lists) - 1)
            near = (term < 0) | (lists[first] >= (term << 32) + np.maximum(at - slop, 0)) & (lists[first] <= (term << 32) + at + slop)
            window, start, exact, term, at = (x[near] for x in (window, start, exact, term, at))
            there = np.minimum(np.searchsorted(lists, (term << 32) + np.maximum(at, 0)), len(lists) - 1)
            exact &= (term < 0) | (lists[there] == (term << 32) + at)
        if len(window):
            yield window, start, exact


def _passages(windows: Windows, found: list[tuple[np.ndarray, ...]], rows: np.ndarray, bases: np.ndarray, slop: int) -> pa.RecordBatch:
    """Matches of one segment as passages: overlapping windows of one item are joined."""
    window, start, exact = (np.concatenate(x) for x in zip(*found))
    n = windows.owner_counts[window]
    item = windows.owners[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(windows.owner_starts[window], n)]
    start, stop, exact = np.repeat(start, n), np.repeat(start + windows.sizes[window], n), np.repeat(exact, n)
    order = np.lexsort((start, exact, item))
    item, start, stop, exact = item[order], start[order], stop[order], exact[order]
    group = np.cumsum(np.r_[0, (item[1:] != item[:-1]) | (exact[1:] != exact[:-1])]) << 40
    at = np.flatnonzero(np.r_[True, start[1:] + group[1:] > np.maximum.accumulate(stop + group)[:-1]])
    first, stop = start[at], np.maximum.reduceat(stop, at)
    doc = np.maximum(np.searchsorted(bases, first + slop, "right") - 1, 0)
    first = np.maximum(first, bases[doc])
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (rows[doc], item[at], first - bases[doc], stop - bases[doc], exact[at])], names=["_row", "item", "first_word", "stop_word", "exact"])


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", window_words: int = WINDOW_WORDS, slop: int = SLOP) -> tuple[DataFrame, DataFrame]:
    """Search ``docs`` (with ``_row``) for all passages of ``benchmark``.

    Returns the documents' lengths (``_row``, ``n_words``) and the passages:
    ``_row``, the item column, ``first_word``, ``stop_word`` (words from 0, the
    end excluded) and ``exact``; passages that are not exact are proximity
    matches. An item shorter than ``window_words`` is one window; null and empty
    texts have no words and no windows.
    """
    spark, items = docs.sparkSession, benchmark.select(F.col(item_col).alias("id"), text_bytes(text_col))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, gap = total // BLOCK_BYTES + 1, 2 * slop + 2
    lengths, passages = None, []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect() if blocks > 1 else items.collect()
        windows = Windows([(i, r.text) for i, r in enumerate(own)], window_words)
        if lengths is not None and not len(windows.sizes):
            continue
        index = build_index(docs, windows.vocabulary, gap, text_col)
        if lengths is None:
            lengths = index.select(F.inline(F.arrays_zip("rows", "sizes"))).toDF("_row", "n_words")
        if len(windows.sizes):
            windows.rarest_first(_totals(index, len(windows.vocabulary)))
        shared = spark.sparkContext.broadcast(windows)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            windows = shared.value
            for b in batches:
                for r in b.to_pylist():
                    terms, counts, places = (np.frombuffer(r[k], "<i4").astype(np.int64) for k in ("terms", "counts", "places"))
                    found = list(_search(windows, terms, counts, places, slop)) if len(terms) and len(windows.sizes) else []
                    if found:
                        yield _passages(windows, found, np.array(r["rows"]), np.array(r["bases"]), slop)

        hits = index.drop("sizes").mapInArrow(run, "_row long, item long, first_word long, stop_word long, exact boolean")
        names = spark.createDataFrame([(i, r.id) for i, r in enumerate(own)], f"item long, `{item_col}` {benchmark.schema[item_col].dataType.simpleString()}")
        passages.append(hits.join(F.broadcast(names), "item").drop("item"))
    union = passages[0]
    for p in passages[1:]:
        union = union.unionByName(p)
    return lengths, union.select("_row", item_col, "first_word", "stop_word", "exact")


def contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "doc_id", item_col: str = "item_id", window_words: int = WINDOW_WORDS, slop: int = SLOP) -> DataFrame:
    """One row per row of ``docs``: how much of it benchmark windows cover, and which items.

    ``n_hit`` counts the words inside any exact window, ``n_items`` the distinct
    items with exact windows; their ids, sorted as text and comma-joined, are
    hashed (an item with a null id counts for ``n_hit`` only). ``n_near`` counts
    proximity passages. Repeated documents are judged each; other columns are
    ignored.
    """
    numbered = with_row_id(docs)
    lengths, passages = find_passages(numbered, benchmark, text_col, item_col, window_words, slop)
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.when(F.col("exact"), F.struct("first_word", "stop_word")))),
        F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["stop"], x["stop_word"]).alias("stop"),
            (s["n"] + F.greatest(F.lit(0), x["stop_word"] - F.greatest(s["stop"], x["first_word"]))).alias("n"),
        ),
        lambda s: s["n"],
    )
    found = passages.groupBy("_row").agg(
        covered.alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col(item_col).cast("string")))).alias("items"),
        F.count(F.when(~F.col("exact"), 1)).alias("n_near"),
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (
        numbered.select("_row", id_col)
        .join(lengths.join(found, "_row", "left"), "_row")
        .select(
            id_col,
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the rows that hold an exact benchmark window."""
    numbered = with_row_id(docs)
    _, passages = find_passages(numbered, benchmark, text_col, item_col, window_words, slop=0)
    return numbered.join(passages.where("exact").select("_row").distinct(), "_row", "left_anti").select(*docs.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark's ten-word windows."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
