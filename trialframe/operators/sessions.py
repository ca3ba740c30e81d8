"""Event → session → user rollups and session-level hygiene."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialframe.functions.quantiles import clip, exact_quantiles, grouped_bounds
from trialframe.session import materialize

SESSION_KEYS = ("experiment_id", "user_id", "session_id")
USER_KEYS = ("experiment_id", "user_id", "variant")
SESSION_COLUMNS = (
    "experiment_id", "user_id", "session_id", "session_start", "session_end",
    "n_events", "n_pages", "variant", "session_duration_sec",
)
#: Sessions of one user and arm that a task may hold to find their median.
HELD_SESSIONS = 100_000

USER_COLUMNS = (
    "experiment_id", "user_id", "variant", "total_sessions", "avg_session_dur", "median_session_dur",
    "total_session_dur", "avg_pages_per_sess", "avg_events_per_sess", "first_seen", "last_seen",
    "tenure_days", "log_avg_session_dur",
)


def seconds_between(start, end):
    """Elapsed seconds with microsecond fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def session_rollup(events: DataFrame, keys: Sequence[str] = SESSION_KEYS, with_arm_range: bool = False) -> DataFrame:
    """One row per session: span, event and distinct-type counts, and arm.

    ``n_events`` counts non-null event ids; ``n_pages`` counts distinct
    non-null event types as written. The arm is that of the earliest event,
    ties to the smaller label. With ``with_arm_range`` the smallest and largest
    arm label seen in the session are kept for contamination checks.
    """
    rolled = events.groupBy(*keys).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count("event_id").alias("n_events"),
        F.size(F.collect_set("event_type")).cast("long").alias("n_pages"),
        F.min(F.struct("timestamp", "variant")).getField("variant").alias("variant"),
        F.min("variant").alias("_arm_min"),
        F.max("variant").alias("_arm_max"),
    )
    out = rolled.withColumn("session_duration_sec", seconds_between(F.col("session_start"), F.col("session_end")))
    cols = [*keys, *SESSION_COLUMNS[3:]]
    if with_arm_range:
        cols += ["_arm_min", "_arm_max"]
    return out.select(*cols)


def flag_contaminated_sessions(sessions: DataFrame, group: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Add ``contaminated``: the session id carries more than one arm across all its users.

    ``sessions`` must come from ``session_rollup(..., with_arm_range=True)``.
    The window is keyed by (experiment, session id), a handful of rows each.
    """
    w = Window.partitionBy(*group, "session_id")
    return sessions.withColumn("contaminated", F.min("_arm_min").over(w) != F.max("_arm_max").over(w))


def drop_contaminated_sessions(events: DataFrame, group: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Sessions of windowed clean events, without session ids seen in both arms.

    ``group`` is the experiment-level key (for instance experiment and period);
    sessions are keyed by it plus user and session id.
    """
    group = list(group)
    keys = [*group, "user_id", "session_id"]
    flagged = flag_contaminated_sessions(session_rollup(events, keys=keys, with_arm_range=True), group)
    return flagged.filter(~F.col("contaminated")).select(*keys, *SESSION_COLUMNS[3:])


def kept_session_events(events: DataFrame, group: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """The events of the sessions that :func:`drop_contaminated_sessions` keeps."""
    keys = [*group, "session_id"]
    arms = events.groupBy(*keys).agg(F.min("variant").alias("_first"), F.max("variant").alias("_last"))
    return events.join(arms.where("_first <> _last").select(*keys), keys, "left_anti")


def contamination_report(events: DataFrame) -> DataFrame:
    """Per experiment: sessions before and after the drop, those dropped as contaminated, and their distinct ids."""
    flagged = flag_contaminated_sessions(session_rollup(events, with_arm_range=True))
    return flagged.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("sessions_before"),
        F.count_if("contaminated").alias("sessions_dropped"),
        F.count_distinct(F.when(F.col("contaminated"), F.col("session_id"))).alias("contaminated_ids"),
        F.count_if(~F.col("contaminated")).alias("sessions_after"),
    )


def winsorise_sessions(
    sessions: DataFrame,
    settings: DataFrame,
    exact: bool = True,
    value: str = "session_duration_sec",
    group: Sequence[str] = ("experiment_id",),
) -> DataFrame:
    """Clip ``value`` to each group's pooled quantile bounds; every row is kept.

    ``settings`` carries ``winsor_lower`` and ``winsor_upper`` per experiment;
    bounds are computed per ``group`` (experiment, or experiment and period).
    """
    group = list(group)
    # The sessions are read once for the bounds and once to clip them: cut their
    # lineage so neither pass recomputes cleaning and sessionisation.
    sessions = materialize(sessions)
    bounds = grouped_bounds(sessions, group, value, settings, "winsor_lower", "winsor_upper", exact=exact, settings_keys=["experiment_id"])
    return sessions.join(F.broadcast(bounds), group).withColumn(
        value, clip(F.col(value), F.col("clip_lower"), F.col("clip_upper"))
    )


def user_rollup(sessions: DataFrame, group: Sequence[str] = ("experiment_id",), median: bool = True, held: int = HELD_SESSIONS) -> DataFrame:
    """One row per experiment, user and arm; a user seen in both arms has two rows.

    The median of a user's sessions is exact. Tasks hold the sessions of users
    that have at most ``held``; medians of the others are selected over all
    tasks. Without ``median`` the column is left out, and no user's sessions are held.
    """
    keys = [*group, "user_id", "variant"]
    columns = {
        "total_sessions": F.count(F.lit(1)),
        "avg_session_dur": F.avg("session_duration_sec"),
        "total_session_dur": F.sum("session_duration_sec"),
        "avg_pages_per_sess": F.avg("n_pages"),
        "avg_events_per_sess": F.avg("n_events"),
        "first_seen": F.min("session_start"),
        "last_seen": F.max("session_end"),
    }
    if median:
        # Users with so many sessions are few: no more than all sessions over ``held``.
        busy = materialize(sessions.groupBy(*keys).count().where(F.col("count") > held).select(*keys, F.lit(True).alias("_busy")))
        if busy.isEmpty():
            columns["median_session_dur"] = F.median("session_duration_sec")
        else:
            sessions = sessions.join(F.broadcast(busy), keys, "left")
            selected = exact_quantiles(sessions.where("_busy"), keys, "session_duration_sec", [0.5])
            columns["_few"] = F.median(F.when(F.col("_busy").isNull(), F.col("session_duration_sec")))
    users = sessions.groupBy(*keys).agg(*[v.alias(k) for k, v in columns.items()])
    if "_few" in columns:
        users = users.join(F.broadcast(selected), keys, "left").withColumn("median_session_dur", F.coalesce("_few", F.col("quantiles")[0]))
    return users.select(
        *group, *[c for c in USER_COLUMNS[1:11] if median or c != "median_session_dur"],
        (seconds_between(F.col("first_seen"), F.col("last_seen")) / F.lit(86400.0)).alias("tenure_days"),
        F.log1p("avg_session_dur").alias("log_avg_session_dur"),
    )
