"""WARC archives of captured pages, and their merged capture history.

Every task writes one archive whose records are sorted by URL key and capture
time. Reading the archives back gives one sorted run of index rows for each;
a loser tree merges the runs of each key range, so the result is in global
order of URL key and time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.storage import new_folder, read_file, write_file
from trialframe.llm.texts import text_bytes, with_row_id
from trialframe.session import materialize
from trialframe.sources.tables import read_table

#: Payloads from this size on are stored once.
MIN_REVISIT_BYTES = 0
#: Compressed bytes of one archive.
ARCHIVE_BYTES = 32 << 20
CAPTURED_AT = "2024-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: Column) -> Column:
    """Sort key of a URL: host parts reversed, then path and query in lower case; empty for null."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#:]*)", 1)), r"^www\d*\.", "")
    rest = F.lower(F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*([^#]*)", 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def record(page: dict) -> bytes:
    """One WARC record, compressed by itself. A revisit has the headers of the payload it refers to and no payload."""
    body = b"" if page["refers"] else page["text"]
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if page['refers'] else 'response'}",
        f"WARC-Record-ID: <urn:page:{page['_row']}>",
        f"WARC-Date: {page['time']}",
        f"WARC-Target-URI: {re.sub(r'[\r\n]', ' ', page['url'] or '')}",
        f"WARC-Payload-Digest: sha1:{page['digest']}",
        f"X-Payload-Length: {page['size']}",
        f"X-URL-Key: {re.sub(r'[\r\n]', ' ', page['key'])}",
        *([f"X-Page-ID: {page['id']}"] if page["id"] is not None else []),
        *(["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if page["refers"] else []),
        *([f"WARC-Refers-To: <urn:page-id:{page['refers_to']}>"] if page["refers"] and page["refers_to"] is not None else []),
        f"Content-Length: {len(body)}",
    ]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 1, mtime=0)


def records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, block) of every record of an archive."""
    at, view = 0, memoryview(data)
    while at < len(data):
        start, member, parts = at, zlib.decompressobj(31), []
        while not member.eof:
            piece = view[at : at + (1 << 14)]
            if not piece:
                raise ValueError(f"the record at {start} is cut short")
            parts.append(member.decompress(piece))
            at += len(piece)
        at -= len(member.unused_data)
        text = b"".join(parts)
        end = text.index(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in text[:end].decode().split("\r\n")[1:] if ": " in line)
        yield start, headers, text[end + 4 : end + 4 + int(headers["Content-Length"])]


def with_first_capture(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``pages`` with each payload's digest, its size, and what it refers to if an earlier id has the same payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            payloads = [t.as_py() for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("_row"), b.column("id"), pa.array(map(payload_digest, payloads), pa.string()), pa.array(map(len, payloads), pa.int64())], names=["_row", "id", "digest", "size"])

    digests = materialize(pages.select("_row", "id", "text").mapInArrow(run, f"_row long, id {pages.schema['id'].dataType.simpleString()}, digest string, size long"))
    first = digests.where(F.col("size") >= min_bytes).groupBy("digest", "size").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "_row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    marked = digests.join(first.drop("n"), ["digest", "size"], "left")
    refers = F.col("first").isNotNull() & (F.col("first._row") != F.col("_row"))
    marked = marked.select("_row", "digest", "size", F.coalesce(refers, F.lit(False)).alias("refers"), F.when(refers, F.col("first.id")).alias("refers_to"))
    return pages.join(marked, "_row")


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", time_col: str | None = None, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write one record for each row of ``pages``; return the archives' paths.

    Of equal payloads of at least ``min_revisit_bytes`` the row with the smallest id
    is stored, the others refer to it. Null payloads are empty. Without
    ``time_col`` all captures have the same time.
    """
    time = F.date_format(F.col(time_col), "yyyy-MM-dd'T'HH:mm:ss'Z'") if time_col else F.lit(CAPTURED_AT)
    rows = with_row_id(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), text_bytes(payload_col), url_key(F.col(url_col)).alias("key"), F.coalesce(time, F.lit(CAPTURED_AT)).alias("time")))
    folder = new_folder(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for page in (p for b in batches for p in b.to_pylist()):
            held.append(record(page))
            size += len(held[-1])
            if size >= ARCHIVE_BYTES:
                yield pa.RecordBatch.from_pylist([{"path": write_file(folder, "pages.warc.gz", held)}])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist([{"path": write_file(folder, "pages.warc.gz", held)}])

    sorted_runs = with_first_capture(rows, min_revisit_bytes).sortWithinPartitions("key", "time", "_row")
    return materialize(sorted_runs.mapInArrow(write, "path string"))


def read_archives(archives: DataFrame) -> DataFrame:
    """An index row for each record, its payload checked against its digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            rows = []
            for offset, h, body in records(read_file(path)):
                digest = h["WARC-Payload-Digest"].removeprefix("sha1:")
                if h["WARC-Type"] == "response" and payload_digest(body) != digest:
                    raise ValueError(f"damaged record at {offset} of {path}")
                refers = h.get("WARC-Refers-To")
                rows.append((h["X-URL-Key"], h["WARC-Date"], int(h["WARC-Record-ID"][10:-1]), path, offset, h.get("X-Page-ID"), int(h["X-Payload-Length"]), digest, h["WARC-Type"], refers and refers[13:-1]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), KINDS)], names=NAMES)

    # The list is short (a path for each archive) and is dealt out evenly, a task for each archive.
    return archives.coalesce(1).repartition(max(archives.count(), 1)).mapInArrow(run, INDEX)


INDEX = "url_key string, time string, record long, archive string, offset long, page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
NAMES = [c.split()[0] for c in INDEX.split(", ")]
KINDS = [pa.int64() if c.endswith(" long") else pa.string() for c in INDEX.split(", ")]


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each row costs one comparison per level of the tree."""
    sources, k = [iter(r) for r in runs], len(runs)
    heads = [next(s, None) for s in sources]
    beats = lambda a, b: heads[b] is None or heads[a] is not None and (heads[a], a) < (heads[b], b)
    losers = [-1] * k  # losers[0] is the winner; inner node n has children 2n and 2n + 1, run i is leaf k + i
    for run in range(k):
        node = (k + run) // 2
        while node and losers[node] >= 0:
            if beats(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        losers[node] = run
    while k and heads[winner := losers[0]] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = (k + winner) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def capture_history(index: DataFrame) -> DataFrame:
    """``index`` in global order of URL key, time and record: partitions hold ascending key ranges.

    A range is dealt out with its runs (one per archive) whole and in order;
    the merge then goes through all of them at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                runs.setdefault(row[3], []).append(row)
        held = []
        for row in merge_runs(list(runs.values())):
            held.append(row)
            if len(held) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), KINDS)], names=NAMES)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), KINDS)], names=NAMES)

    ranges = materialize(index).repartitionByRange("url_key", "time", "record")
    return ranges.sortWithinPartitions("archive", "offset").mapInArrow(run, INDEX)


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return their capture history."""
    history = capture_history(read_archives(write_archives(read_table(spark, data_dir, "pages"))))
    ids = {c: F.col(c).cast("long") for c in ("page_id", "refers_to")}
    return history.withColumns(ids).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "time")
