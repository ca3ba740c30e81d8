"""Word rules and Arrow helpers shared by the text operators.

Texts travel to Python as UTF-8 bytes: both word rules only look at ASCII
characters, so the C methods of ``bytes`` apply them without decoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII letters and digits and every non-ASCII byte belong to words; A-Z is lower-cased.
_WORD_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

_SPACE = re.compile(rb"[\t-\r ]")
_SPLIT_FOR = "spark.sql.leafNodeDefaultParallelism"


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space."""
    return text.lower().split()


def spaced_word_lists(texts: pa.Array) -> pa.ListArray:
    """The ``spaced_words`` of each text of a binary column; white space at either end of a text adds an empty word there."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    return words.cast(pa.list_(pa.binary()))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_WORD_TABLE).split()


def word_lists(text: bytes, words=spaced_words, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of ``text`` in lists from pieces of about ``size`` bytes, which bounds memory for very long texts."""
    start = 0
    while len(text) - start > size:
        cut = _SPACE.search(text, start + size)
        if cut is None:
            break
        yield words(text[start : cut.start()])
        start = cut.end()
    yield words(text[start:] if start else text)


def text_bytes(name: str) -> Column:
    """The text column as UTF-8 bytes; null is an empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary").alias("text")


def with_row_id(docs: DataFrame) -> DataFrame:
    """Number the rows so that results can be joined back to rows whose ids repeat or are null.

    ``docs`` must come from stored tables: reading them again yields the same
    numbers. They follow from how files are split, which Spark fits to the
    cores present at each read; the session is therefore held to the number
    it has now, so that executors may come and go between two reads.
    """
    spark = docs.sparkSession
    if spark.conf.get(_SPLIT_FOR, None) is None:
        spark.conf.set(_SPLIT_FOR, spark.sparkContext.defaultParallelism)
    return docs.withColumn("_row", F.monotonically_increasing_id())


def batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for b in batches:
        for i in range(0, b.num_rows, rows):
            yield b.slice(i, rows)
