"""Length buckets with least padding, and token-budget batches inside them.

The lengths of all documents form one histogram. Dynamic programming over it
chooses the bucket boundaries for which padding every document to its bucket's
boundary wastes the fewest tokens. Batches then take documents of one bucket
until the padded batch reaches the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.session import materialize
from trialframe.sources.tables import read_table

BUCKETS = 16
BATCH_TOKENS = 65_536
#: Lengths up to this have a histogram cell each; longer ones share cells at most 1/4096 of a length wide.
EXACT_LENGTHS = 65_536


def word_count(text_col: str = "text") -> Column:
    """White-space words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _cell(length: Column) -> Column:
    """Histogram cell of a length: the length itself, or beyond the exact range its first 13 binary digits."""
    width = F.pow(F.lit(2), F.greatest(F.lit(0), F.length(F.bin(length)) - 13)).cast("long")
    return F.when(length <= EXACT_LENGTHS, length).otherwise(length - length % width)


def bucket_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Upper boundaries (all of them lengths that occur) of at most ``buckets`` buckets with the least padding.

    ``lengths`` ascend. best[j] is the least number of padded tokens when the
    first j lengths fill k buckets. The best cut never moves left as j grows,
    so each k is solved by halving, level by level.
    """
    n = len(lengths)
    if n <= buckets:
        return lengths.tolist()
    before = np.r_[0, np.cumsum(counts)].astype(np.float64)
    best, cuts = np.r_[0.0, lengths * before[1:]], []
    for _ in range(buckets - 1):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        new[0] = 0
        spans = [(1, n, 0, n - 1)]
        while spans:
            lo, hi, left, right = spans.pop()
            j = (lo + hi) // 2
            i = np.arange(left, min(right, j - 1) + 1)
            cost = best[i] + lengths[j - 1] * (before[j] - before[i])
            k = int(np.argmin(cost))
            new[j], cut[j] = cost[k], i[k]
            if lo < j:
                spans.append((lo, j - 1, left, int(i[k])))
            if j < hi:
                spans.append((j + 1, hi, int(i[k]), right))
        best = new
        cuts.append(cut)
    out, j = [], n
    for cut in [*reversed(cuts), np.zeros(n + 1, np.int64)]:
        if j:
            out.append(int(lengths[j - 1]))
            j = int(cut[j])
    return out[::-1]


def pack(docs: DataFrame, length: Column | None = None, id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Assign every row of ``docs`` to a length bucket and a batch.

    ``length`` counts a row's tokens (default: white-space words). Returns the
    id column, ``n_tokens``, ``bucket`` (from 0, by length), ``padded_tokens`` (the
    bucket's boundary), ``batch`` (from 0 in each bucket) and ``slot`` (place in the
    batch). A batch holds as many rows as fit ``batch_tokens`` when padded; a
    row longer than that is a batch of its own, whole. Only the last batch of a
    bucket may be partly filled. Rows without tokens share the first bucket
    with boundary 0 if the least padding has it so. Repeated rows and null ids
    are placed like any other.
    """
    rows = docs.select(F.col(id_col).alias("id"), (word_count(text_col) if length is None else length.cast("long")).alias("n_tokens"))
    rows = materialize(rows)  # lengths only: the texts are read once
    cells = rows.groupBy(_cell(F.col("n_tokens")).alias("cell")).agg(F.max("n_tokens").alias("n_tokens"), F.count("*").alias("n"))
    histogram = np.array(sorted((r.n_tokens, r.n) for r in cells.collect()), np.int64).reshape(-1, 2)
    tops = bucket_boundaries(histogram[:, 0], histogram[:, 1], buckets) or [0]
    top = F.array(*[F.lit(t).cast("long") for t in tops])
    placed = rows.withColumn("bucket", F.size(F.filter(top, lambda t: t < F.col("n_tokens"))))
    placed = placed.withColumns({"padded_tokens": F.element_at(top, F.col("bucket") + 1), "row": F.monotonically_increasing_id()})
    # Rows are numbered per partition and bucket; what earlier partitions hold of a bucket comes on top.
    placed = placed.withColumn("part", F.shiftright("row", 33))
    sizes = placed.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    earlier = sizes.select("bucket", "part", (F.sum("n").over(Window.partitionBy("bucket").orderBy("part")) - F.col("n")).alias("earlier"))
    number = F.row_number().over(Window.partitionBy("bucket", "part").orderBy("row")) - 1
    numbered = placed.withColumn("number", number).join(earlier, ["bucket", "part"]).withColumn("number", F.col("number") + F.col("earlier"))
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest(F.lit(1), "padded_tokens")))
    return numbered.select(
        F.col("id").alias(id_col),
        "n_tokens",
        "bucket",
        "padded_tokens",
        F.floor(F.col("number") / room).alias("batch"),
        F.pmod("number", room).cast("int").alias("slot"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket and batch of every document."""
    return pack(read_table(spark, data_dir, "documents"))
