"""Token ids in binary files with Elias-Fano document boundaries.

A file holds the ids of consecutive documents, end ids included, as one array,
followed by where each document ends and by the documents' ids. Both of these
number sequences ascend and are stored in Elias-Fano form: the low bits of each
number packed as they are, the high parts as a bit vector with one set bit per
number. Finding the i-th number is a select on that vector, helped by a sample
of its positions; about two bits per number and its low bits are stored, and no
table of 64-bit offsets.

File: ``MAGIC``, id width in bytes, counts of documents, ids and null document
ids, smallest document id; the ids (little-endian); boundaries; document ids.
"""

from __future__ import annotations

import os
import re
import string
import struct
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.llm.storage import new_folder, read_file, write_file
from trialframe.llm.texts import text_bytes, with_row_id
from trialframe.session import materialize
from trialframe.sources.tables import read_table

MAGIC = b"IDSEF1\0\0"
HEADER = struct.Struct("<8sBQQQq")
END_ID = 2
#: Text bytes whose ids go into one file.
FILE_TEXT_BYTES = 48 << 20
SAMPLE = 256
#: Text whose different words are encoded once.
_GROUP_BYTES = 16 << 20
#: Words that the tokenizer gets as one text, and texts that it gets at a time; longer texts take it more time a word.
_JOINED_WORDS, _TEXTS = 100, 500
#: Latin letters that are a single character in either case.
_LETTERS = string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x130) if c not in (0xD7, 0xF7))
_PLAIN = f"^[{_LETTERS}]+[{re.escape(string.punctuation)}]*$"


class EliasFano:
    """An ascending sequence of non-negative integers."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values, n = values.astype(np.uint64), len(values)
        low_bits = max(0, int(values[-1]) // n).bit_length() - 1 if n else 0
        low_bits = max(0, low_bits)
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        packed = [np.packbits(x, bitorder="little").tobytes() for x in (low, high)]
        return cls(n, low_bits, *packed, places[::SAMPLE].astype("<u4"))

    def __getitem__(self, i: int) -> int:
        """The i-th number: select the i-th set bit from the nearest sample on, then add the low bits."""
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at >> 3
        left += (self.high[byte] & ((1 << (at & 7)) - 1)).bit_count()
        while (ones := self.high[byte].bit_count()) <= left:
            left, byte = left - ones, byte + 1
        bits = self.high[byte]
        for _ in range(left):
            bits &= bits - 1
        place = byte * 8 + (bits & -bits).bit_length() - 1
        start = i * self.low_bits
        window = int.from_bytes(self.low[start >> 3 : (start + self.low_bits + 7) >> 3], "little")
        return (place - i) << self.low_bits | window >> (start & 7) & ((1 << self.low_bits) - 1)

    def to_numpy(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[: self.count]
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.count * self.low_bits].reshape(self.count, self.low_bits)
        return (places - np.arange(self.count) << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def to_bytes(self) -> bytes:
        return struct.pack("<QBQQ", self.count, self.low_bits, len(self.low), len(self.high)) + self.low + self.high + self.samples.tobytes()

    @classmethod
    def read(cls, data: bytes, at: int) -> tuple[EliasFano, int]:
        count, low_bits, low, high = struct.unpack_from("<QBQQ", data, at)
        a = at + struct.calcsize("<QBQQ")
        b, c = a + low, a + low + high
        samples = np.frombuffer(data, "<u4", -(-count // SAMPLE), c)
        return cls(count, low_bits, data[a:b], data[b:c], samples), c + samples.nbytes


def file_parts(doc_ids: list[int | None], ids: list[bytes], width: int) -> list[bytes]:
    """A file's contents for documents in ascending order, null ids first."""
    ends = np.cumsum([len(x) // width for x in ids])
    known = np.array([d for d in doc_ids if d is not None], object)
    least = int(known[0]) if len(known) else 0
    above = np.array([int(d) - least for d in known], np.uint64)
    header = HEADER.pack(MAGIC, width, len(ids), int(ends[-1]) if len(ids) else 0, len(doc_ids) - len(known), least)
    return [header, *ids, EliasFano.of(ends).to_bytes(), EliasFano.of(above).to_bytes()]


def read_documents(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, ends of the documents, and the array of all ids."""
    magic, width, count, total, nulls, least = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    ids = np.frombuffer(data, f"<u{width}", total, HEADER.size)
    ends, at = EliasFano.read(data, HEADER.size + ids.nbytes)
    above, _ = EliasFano.read(data, at)
    return [None] * nulls + [int(x) + least for x in above.to_numpy()], ends.to_numpy(), ids


class WordEncoder:
    """Ids of white-space separated words.

    Right for tokenizers that drop white space, never join words across it and
    mark the last piece of a word with a suffix. Each different word of many
    texts is encoded once. Words of Latin letters, perhaps with punctuation
    after them, are given to the tokenizer many at a time and told apart by
    their last pieces.
    """

    def __init__(self, tokenizer_json: str, width: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.kind = Tokenizer.from_str(tokenizer_json), np.dtype(f"<u{width}")
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for piece, i in vocabulary.items() if suffix and piece.endswith(suffix)]] = True
        self.joined = bool(suffix)
        normalizer = self.tokenizer.normalizer
        self.any_case = normalizer is not None and normalizer.normalize_str("AÉ") == "aé"

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        ids, sizes = [np.zeros(0, self.kind)], [np.zeros(1, np.int64)]
        for i in range(0, len(texts), _TEXTS):
            some = [t.decode("utf-8", "replace") for t in texts[i : i + _TEXTS].view(pa.binary()).to_pylist()]
            # Without the places of the pieces in the text, which nothing here needs.
            found = [x.ids for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), self.kind, sizes[-1].sum()))
        return _lists(np.cumsum(np.concatenate(sizes)), np.concatenate(ids))

    def _ids_of_plain(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each of the different ``words``, which have letters only."""
        cuts = np.r_[np.arange(0, len(words), _JOINED_WORDS), len(words)]
        ids = self._ids(pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words), " ")).flatten().to_numpy()
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("the tokenizer doesn't mark the last piece of each word")
        return _lists(np.r_[0, ends], ids)

    def _ids_of_words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each of the different ``words``."""
        if not self.joined:
            return self._ids(words)
        plain = pc.match_substring_regex(words, _PLAIN)
        found, others = words.filter(plain), words.filter(pc.invert(plain))
        letters, marks = pc.utf8_rtrim(found, string.punctuation), pc.utf8_ltrim(found, _LETTERS).dictionary_encode()
        letters = (pc.utf8_lower(letters) if self.any_case else letters).dictionary_encode()
        parts = pa.concat_arrays([self._ids_of_plain(letters.dictionary), self._ids(marks.dictionary), self._ids(others)])
        # Each word has two parts: its letters and what follows them, or all of it and nothing.
        which, is_plain = np.full((len(words), 2), -1), plain.to_numpy(zero_copy_only=False)
        first_mark, first_other = len(letters.dictionary), len(letters.dictionary) + len(marks.dictionary)
        which[is_plain] = np.stack([letters.indices.to_numpy(), marks.indices.to_numpy() + first_mark], 1)
        which[~is_plain, 0] = np.arange(len(others)) + first_other
        both = parts.take(pa.array(which.ravel(), mask=which.ravel() < 0))
        return _lists(_offsets(both)[::2], both.flatten().to_numpy())

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each of the binary ``texts``, ``end_id`` after them, as bytes."""
        sizes, done, start = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), [], 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + _GROUP_BYTES)))
            done.append(self._encode_group(texts[start:stop], end_id))
            start = stop
        return pa.concat_arrays(done) if done else pa.array([], pa.binary())

    def _encode_group(self, texts: pa.Array, end_id: int) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        coded = words.flatten().dictionary_encode()
        spread = self._ids_of_words(coded.dictionary).take(coded.indices)
        ends = _offsets(spread)[_offsets(words)[1:]]
        ids = np.insert(spread.flatten().to_numpy(), ends, end_id).astype(self.kind, copy=False)
        offsets = np.r_[0, ends + np.arange(1, len(texts) + 1)] * ids.itemsize
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])


def _lists(cuts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values))


def _offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list starts in the flattened values, and the end of the last; null is an empty list."""
    return np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False), dtype=np.int64)]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, width: int) -> WordEncoder:
    """The encoder of this Python process, which serves all tasks it runs."""
    return WordEncoder(tokenizer_json, width)


def _bounds(docs: DataFrame, id_col: str, files: int) -> list[tuple]:
    """Ids and row numbers that cut ``docs`` into about ``files`` equal ranges; from a bounded sample of the ids."""
    if files < 2:
        return []
    total = docs.count()
    sample = docs.select(F.col(id_col).isNotNull(), F.coalesce(F.col(id_col).cast("long"), F.lit(0)), "_row").where(F.rand(7) < min(1.0, 200 * files / max(1, total))).collect()
    rows = sorted(tuple(r) for r in sample)
    return [rows[len(rows) * i // files] for i in range(1, files)] if rows else []


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, text_col: str = "text", id_col: str = "doc_id", file_text_bytes: int = FILE_TEXT_BYTES) -> DataFrame:
    """Encode ``docs`` into files in ascending order of the ids and return the list of files.

    The files follow each other in the order of ``file``; ``path``, ``documents`` and
    ``ids`` say where each is and what it holds, ``start`` how many ids all files
    before it hold. Documents end in ``end_id``; null and empty texts have that id
    only. Null document ids come first, equal ones in stored order.
    """
    spark, docs = docs.sparkSession, with_row_id(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = source.read()
    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    files = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // file_text_bytes) + 1
    shared, folder = spark.sparkContext.broadcast((definition, _bounds(docs, "id", files))), new_folder(spark, "token-files")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value[0], width)
        for b in batches:
            keys = zip(b.column("id").to_pylist(), b.column("_row").to_pylist())
            part = [bisect_right(shared.value[1], (d is not None, d or 0, row)) for d, row in keys]
            ids = encoder.encode(b.column("text"), end_id)
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), b.column("id"), b.column("_row"), ids], names=["file", "id", "_row", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, doc_ids, ids = None, [], []
        for file, doc, own in ((f, d, i) for b in batches for f, d, i in zip(*(b.column(c).to_pylist() for c in ("file", "id", "ids")))):
            if file != current and ids:
                yield written(current, doc_ids, ids)
                doc_ids, ids = [], []
            current = file
            doc_ids.append(doc)
            ids.append(own)
        if ids:
            yield written(current, doc_ids, ids)

    def written(file: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
        path = write_file(folder, f"ids-{file:06d}", file_parts(doc_ids, ids, width))
        return pa.RecordBatch.from_pylist([{"file": file, "path": path, "documents": len(ids), "ids": sum(map(len, ids)) // width}])

    encoded = docs.select("id", "_row", text_bytes("text")).mapInArrow(encode, "file long, id long, _row long, ids binary")
    ordered = encoded.repartition(files, "file").sortWithinPartitions("file", F.col("id").asc_nulls_first(), "_row")
    listed = materialize(ordered.select("file", "id", "ids").mapInArrow(write, "file long, path string, documents long, ids long"))
    return listed.withColumn("start", F.sum("ids").over(Window.orderBy("file")) - F.col("ids"))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of ``files``: ``doc_id``, ``start`` (ids before it in all files), and ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, first in ((p, s) for b in batches for p, s in zip(b.column("path").to_pylist(), b.column("start").to_pylist())):
            doc_ids, ends, ids = read_documents(read_file(path))
            starts = np.r_[0, ends[:-1]]
            for i in range(0, len(ends), 1000):
                own = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[i : i + 1000], ends[i : i + 1000])]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids[i : i + 1000], pa.int64()), pa.array(starts[i : i + 1000] + first), pa.array(own, pa.binary())], names=["doc_id", "start", "ids"])

    return files.select("path", "start").repartition(max(1, files.count()), "path").mapInArrow(run, "doc_id long, start long, ids binary")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids, read the files back, and return each document's place, length and checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read_table(spark, data_dir, "documents"), path)
    ids = F.col("ids")
    return read_token_files(files).select("doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))
