"""Load and publish jobs: text feed to typed events, event folders, and the gated
per-experiment user table with its restartable cache.

Published tables live under the session's shared storage folder
(``spark.checkpoint.dir``), one sub-folder per input, so a rerun or a restart
on another machine finds them.
"""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.operators import cleaning, diagnostics, sessions
from trialframe.plans import features
from trialframe.session import materialize, storage_root
from trialframe.settings import experiment_settings
from trialframe.sources import tables

FEED_SCHEMA = T.StructType([f for f in cleaning.EVENT_SCHEMA.fields if f.name in cleaning.REQUIRED_EVENT_COLUMNS])

USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("total_sessions", T.LongType()),
        T.StructField("avg_session_dur", T.DoubleType()),
        T.StructField("median_session_dur", T.DoubleType()),
        T.StructField("total_session_dur", T.DoubleType()),
        T.StructField("avg_pages_per_sess", T.DoubleType()),
        T.StructField("avg_events_per_sess", T.DoubleType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("tenure_days", T.DoubleType()),
        T.StructField("log_avg_session_dur", T.DoubleType()),
        T.StructField("experiment_id", T.StringType()),
    ]
)


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where ``job`` publishes its tables for the input folder ``data_dir``."""
    return f"{storage_root(spark)}/{job}/{tables.dataset_tag(data_dir)}"


def ordered_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean log so that each user's history can be read in sequence; return the written table.

    Files by name, and the rows in each, follow the order of ``position``.
    """
    events = tables.events(spark, data_dir)
    cleaning.require_columns(events)
    folder = f"{output_dir(spark, 'ordered_events', data_dir)}/run={uuid.uuid4().hex}"
    cleaning.sort_events(cleaning.clean_events(events)).write.parquet(folder)
    return spark.read.parquet(folder)


# ---------------------------------------------------------------- text feed


def load_text_feed(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Typed, clean event table from a text landing feed; returns the written table.

    Timestamps are parsed (unreadable text becomes null), then the standard
    cleaning runs: null filter, one row per event id (earliest parsed time,
    then smallest arm, type, user and session), known arms only. The rows
    removed per rule are written beside the events as ``cleaning_audit``.
    """
    raw = tables.load_events(spark, path)
    cleaning.require_columns(raw)
    parsed = cleaning.parse_event_timestamps(raw).drop("parsed_ok")
    typed = tables.conform(parsed, FEED_SCHEMA)
    clean = cleaning.clean_events(typed)
    clean.write.mode("overwrite").parquet(f"{out_dir}/events")
    audit = cleaning.cleaning_audit(typed.withColumn("feed", F.lit(path)), by="feed")
    audit.write.mode("overwrite").parquet(f"{out_dir}/cleaning_audit")
    return spark.read.schema(FEED_SCHEMA).parquet(f"{out_dir}/events")


def csv_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text landing feed of ``data_dir`` loaded into a typed, clean event table."""
    path = f"{data_dir.rstrip('/')}/exp_events_raw.parquet"
    return load_text_feed(spark, path, output_dir(spark, "typed_feed", data_dir))


def load_event_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-level Parquet file of ``folder`` as one log with the declared event schema."""
    if not tables.is_directory(spark, folder):
        raise FileNotFoundError(f"no such event folder: {folder}")
    return tables.load_events(spark, folder, schema=cleaning.EVENT_SCHEMA)


# ------------------------------------------------------ gated user features


def _last_record(spark: SparkSession, out_dir: str) -> tuple[int, dict[str, tuple[str, bool]]]:
    """Number of the last record, and for each experiment in it the run that built it and whether it passed the gate."""
    names = tables.complete_folders(spark, f"{out_dir}/records")
    if not names:
        return 0, {}
    # A record has one row for each experiment of the catalogue.
    rows = spark.read.parquet(f"{out_dir}/records/{names[-1]}").collect()
    return int(names[-1].split("-")[0]), {r["experiment_id"]: (r["run"], r["passed"]) for r in rows}


def _stored_clean_log(spark: SparkSession, events: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The clean log and its audit, both stored by experiment under ``folder``; written if no earlier run ended that."""
    stored = tables.complete_folders(spark, folder, "events")
    if not stored:
        stored = [uuid.uuid4().hex]
        cleaning.cleaning_audit(events).write.parquet(f"{folder}/{stored[0]}/audit")
        cleaning.clean_events(events).write.partitionBy("experiment_id").parquet(f"{folder}/{stored[0]}/events")
    clean = spark.read.schema(events.schema).parquet(f"{folder}/{stored[0]}/events").select(*events.columns)
    return clean, spark.read.parquet(f"{folder}/{stored[0]}/audit")


def publish_user_features(
    spark: SparkSession,
    events: DataFrame,
    experiments: DataFrame,
    out_dir: str,
    reuse: bool = True,
    strict: bool = True,
    log_version: str | None = None,
) -> DataFrame:
    """Build, gate and write the per-experiment user table; return the published rows.

    Per experiment: clean, window, sessions, contamination drop, clipping and
    user rollup, then the sample-ratio gate. Each run writes the users of the
    experiments that pass, the covariate balance and the cleaning audit into
    folders of its own. Its last step is a small record that names the run and
    the gate's verdict for each experiment; readers follow the last complete
    record, so all experiments change at once and a run stopped before has no
    effect. Folders of earlier runs stay for those who still read them.

    With ``reuse`` an experiment in the last record, passed or failed, is not
    computed again. ``log_version`` names the state of the log: the clean log is
    then stored once by experiment, and later runs over the same state read
    only what they need of it. With ``strict`` the job ends in
    :class:`SampleRatioMismatchError` naming all failed experiments.
    """
    cleaning.require_columns(events)
    number, known = _last_record(spark, out_dir)
    # The experiment catalogue is a fixed dimension table (one row per experiment).
    catalogue = [r[0] for r in experiments.select("experiment_id").collect()]
    known = known if reuse else {}
    pending = [e for e in catalogue if e not in known]
    if pending:
        run, wanted = uuid.uuid4().hex, F.col("experiment_id").isin(*pending)
        pending_exps = experiments.where(wanted)
        # Copies of an event may lie in several experiments, so cleaning sees the whole log.
        if log_version:
            clean, audit = _stored_clean_log(spark, events, f"{out_dir}/clean_log/{log_version}")
        else:
            clean, audit = cleaning.clean_events(events), cleaning.cleaning_audit(events)
        users = materialize(features.build_users(clean.where(wanted), pending_exps, cleaned=True))
        srm = diagnostics.sample_ratio_check(users, pending_exps).select("experiment_id", "mismatch").collect()
        failed = [r["experiment_id"] for r in srm if r["mismatch"]]
        for name, table in (
            ("users", users.where(~F.col("experiment_id").isin(*failed)).select(*[f.name for f in USER_SCHEMA.fields])),
            ("balance", diagnostics.covariate_balance(users, experiment_settings(pending_exps))),
            ("cleaning_audit", audit.where(wanted)),
        ):
            table.write.partitionBy("experiment_id").parquet(f"{out_dir}/{name}/run={run}")
        known |= {e: (run, e not in failed) for e in pending}
        record = spark.createDataFrame([(e, *v) for e, v in known.items()], "experiment_id string, run string, passed boolean")
        record.coalesce(1).write.parquet(f"{out_dir}/records/{number + 1:09d}-{run}")
    mismatched = sorted(e for e in catalogue if not known[e][1])
    if strict and mismatched:
        raise diagnostics.SampleRatioMismatchError(mismatched)
    return published_users(spark, out_dir)


def published_users(spark: SparkSession, out_dir: str) -> DataFrame:
    """The user rows of every experiment that passed the gate, by the last complete record."""
    runs: dict[str, list[str]] = {}
    for experiment, (run, passed) in _last_record(spark, out_dir)[1].items():
        if passed:
            runs.setdefault(run, []).append(experiment)
    published = F.lit(False)
    for run, passed in runs.items():
        published |= (F.col("run") == run) & F.col("experiment_id").isin(*passed)
    if runs:
        stored = spark.read.schema(T.StructType([*USER_SCHEMA, T.StructField("run", T.StringType())])).parquet(f"{out_dir}/users")
    else:
        stored = spark.createDataFrame([], USER_SCHEMA)
    return stored.where(published).select("experiment_id", *sessions.USER_COLUMNS[1:])


def experiment_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated per-experiment user table, rebuilt from the raw log on every run.

    Returns the table as it stands after the run. Experiments that failed the
    gate have no rows in it; a warning names them.
    """
    out_dir = output_dir(spark, "user_features", data_dir)
    try:
        return publish_user_features(spark, tables.events(spark, data_dir), tables.experiments(spark, data_dir), out_dir, reuse=False)
    except diagnostics.SampleRatioMismatchError as error:
        warnings.warn(str(error), stacklevel=2)
        return published_users(spark, out_dir)


def user_feature_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated per-experiment user table, reusing every experiment already published; those that fail the gate have no rows."""
    return publish_user_features(
        spark, tables.events(spark, data_dir), tables.experiments(spark, data_dir),
        output_dir(spark, "user_feature_cache", data_dir), reuse=True, strict=False,
        log_version=tables.files_version(spark, f"{data_dir.rstrip('/')}/exp_events.parquet"),
    )
