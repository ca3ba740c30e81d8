"""From a table of documents to packed training batches.

Each stage is a function of ``(spark, docs, data_dir)``; its result is written
as Parquet and read again as the next stage's ``docs``. The stages before the
last return the columns they were given.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from trialframe.llm import decontamination, packing, simhash, toxicity
from trialframe.session import build_session, storage_root
from trialframe.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the toxicity score, learned from ``labels``, doesn't reject."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def reject_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that share no ten-word window with ``benchmark``."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign the remaining documents to length buckets and batches."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", reject_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is kept in the shared folder."""
    docs, folder = read_table(spark, data_dir, "documents"), f"{storage_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
