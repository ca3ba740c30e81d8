"""Readers for the experiment tables and event logs.

Tables are Parquet named ``<name>.parquet`` in one folder. Event logs may also
arrive as a folder of Parquet files or as delimited text; the reader picks the
format from the path and rejects anything else, so a wrong file fails loudly
instead of being parsed as garbage.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARQUET_SUFFIXES = (".parquet",)
TEXT_SUFFIXES = (".csv", ".csv.gz", ".gz")


class UnknownFormatError(ValueError):
    """The input path has a suffix the loaders do not read."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exp_events")


def experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exp_experiments")


def user_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exp_user_panel")


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exp_samples")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def complete_folders(spark: SparkSession, folder: str, part: str = "") -> list[str]:
    """Names of the sub-folders of ``folder`` whose table (in ``part``) was written to its end, in order."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if path_exists(spark, f"{s.getPath()}/{part}/_SUCCESS"))


def files_version(spark: SparkSession, path: str) -> str:
    """A name for the present state of a file or folder: it changes with any file's name, size or time."""
    fs, p = _fs_path(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name with their declared types; absent ones are null."""
    present = set(df.columns)
    return df.select(
        *[(F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    )


def load_events(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Read an event log from a Parquet file, a folder of Parquet files or delimited text.

    * ``*.parquet`` file: read as is, reader ``options`` forwarded;
    * folder: every top-level ``*.parquet`` file, columns aligned by name
      (files may order columns differently or carry extra ones); other files
      in the folder are ignored;
    * ``*.csv`` / ``*.gz``: header row, every column read as text.

    With ``schema`` the result has exactly its columns, cast by name. A
    missing path raises ``FileNotFoundError``; any other suffix raises
    :class:`UnknownFormatError`.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no such event log: {path}")
    lower = path.rstrip("/").lower()
    if is_directory(spark, path) and not lower.endswith(PARQUET_SUFFIXES):
        df = (
            spark.read.option("mergeSchema", "true")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "false")
            .parquet(path)
        )
    elif lower.endswith(PARQUET_SUFFIXES):
        df = spark.read.options(**options).parquet(path)
    elif lower.endswith(TEXT_SUFFIXES):
        df = spark.read.options(**{"header": "true", **options}).csv(path)
    else:
        raise UnknownFormatError(f"unknown event log format: {path}")
    return conform(df, schema) if schema is not None else df


def load_text_events(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every ``.csv`` and ``.gz`` file of ``folder`` as one log, with each value as it was written.

    Files have a header with the columns of ``schema`` in its order. An empty
    field is null and ``""`` an empty text; quotes inside quoted texts are
    doubled, and line breaks belong to the text. Timestamps are read in the
    session's time zone. A file is read by one task, as a line break may lie
    inside a text. Names that begin with ``_`` or ``.`` are ignored; any other file
    raises :class:`UnknownFormatError`.
    """
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        raise FileNotFoundError(f"no such event folder: {folder}")
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    other = sorted(n for n in names if n[0] not in "._" and not n.lower().endswith(TEXT_SUFFIXES))
    if other:
        raise UnknownFormatError(f"unknown event log format: {folder}/{other[0]}")
    # Spark gives null and empty fields one value unless told otherwise; no text holds these.
    null, empty = f"null-{uuid.uuid4().hex}", f"empty-{uuid.uuid4().hex}"
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = spark.read.schema(texts).csv(folder, header=True, enforceSchema=False, multiLine=True, escape='"', nullValue=null, emptyValue=empty, mode="FAILFAST")
    return rows.select(*[F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input folder, used to keep outputs of different inputs apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
