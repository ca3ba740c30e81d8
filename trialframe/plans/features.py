"""Event log → user table: the standard feature pipeline per experiment.

The in-window and pre-period user tables come out of one pass over the clean
log: every event is tagged with its period, and sessions, contamination,
clipping bounds and user rollups are keyed by experiment *and* period. A
session that straddles the experiment start is therefore split at the start,
exactly as if each period had been processed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.operators import cleaning, sessions
from trialframe.settings import experiment_settings

IN_WINDOW, PRE_PERIOD = "window", "pre"


def clean_sessions(events: DataFrame, experiments: DataFrame, cleaned: bool = False) -> DataFrame:
    """Clean (unless ``cleaned`` already), window and sessionise; contaminated session ids removed, unclipped."""
    windowed = cleaning.window_events(events if cleaned else cleaning.clean_events(events), experiments)
    return sessions.drop_contaminated_sessions(windowed)


def sessions_to_users(session_rows: DataFrame, experiments: DataFrame, exact: bool = True, group=("experiment_id",), median: bool = True) -> DataFrame:
    """Clip session durations per group and roll up to users."""
    clipped = sessions.winsorise_sessions(session_rows, experiment_settings(experiments), exact=exact, group=group)
    return sessions.user_rollup(clipped, group=group, median=median)


def build_users(events: DataFrame, experiments: DataFrame, exact: bool = True, cleaned: bool = False, median: bool = True) -> DataFrame:
    """One row per experiment, user and arm, built from the raw event log or the ``cleaned`` one (no gate)."""
    return sessions_to_users(clean_sessions(events, experiments, cleaned), experiments, exact=exact, median=median)


def period_events(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Clean events of catalogued experiments tagged ``period``: pre-period or in-window.

    Pre-period is strictly before the start; the window runs from start to end
    inclusive (midnight UTC). Events after the end are dropped.
    """
    clean = cleaning.clean_events(events)
    bounds = experiments.select(
        "experiment_id", F.col("start_date").cast("timestamp").alias("_start"), F.col("end_date").cast("timestamp").alias("_end")
    )
    ts = F.col("timestamp")
    period = F.when(ts < F.col("_start"), F.lit(PRE_PERIOD)).when(ts <= F.col("_end"), F.lit(IN_WINDOW))
    # The catalogue is a fixed dimension table: one row per experiment.
    tagged = clean.join(F.broadcast(bounds), "experiment_id").withColumn("period", period)
    return tagged.filter(F.col("period").isNotNull()).select(*clean.columns, "period")


def build_period_users(events: DataFrame, experiments: DataFrame, exact: bool = True) -> DataFrame:
    """User rows of both periods, keyed by experiment, period, user and arm; without medians."""
    group = ["experiment_id", "period"]
    sess = sessions.drop_contaminated_sessions(period_events(events, experiments), group=group)
    return sessions_to_users(sess, experiments, exact=exact, group=group, median=False)


PRE_COLUMNS = ("total_sessions", "avg_session_dur", "avg_pages_per_sess", "avg_events_per_sess")


def users_with_pre_period(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """In-window users with their pre-period values (prefixed ``pre_``) from one pass over the log.

    Every in-window row appears once; ``pre_`` columns are null when the user
    has no pre-period row in that arm.
    """
    keys = ["experiment_id", "user_id", "variant"]
    both = build_period_users(events, experiments)
    post = both.filter(F.col("period") == IN_WINDOW).select(*keys, *PRE_COLUMNS, "tenure_days")
    pre = both.filter(F.col("period") == PRE_PERIOD).select(*keys, *[F.col(c).alias(f"pre_{c}") for c in PRE_COLUMNS])
    return post.join(pre, keys, "left").select(*keys, *PRE_COLUMNS, "tenure_days", *[f"pre_{c}" for c in PRE_COLUMNS])
