"""Jobs that report one row per experiment, against the tables they rest on."""

from __future__ import annotations

from trialframe.plans import diagnostics, events, reports
from trialframe.sources import tables


def test_every_experiment_has_a_verdict(spark, small_dir):
    rows = {r["experiment_id"]: r for r in reports.experiment_decision(spark, small_dir).collect()}
    assert set(rows) == {r[0] for r in tables.experiments(spark, small_dir).select("experiment_id").collect()}
    for r in rows.values():
        if r["verdict"] == "ship":
            assert r["significant"] and r["tests_agree"] and r["balanced"] and r["sufficiently_powered"] and r["lift"] > 0
        if not r["users_analysed"]:
            assert r["verdict"] == "keep_running" and not r["balanced"]


def test_tests_agree_only_in_the_same_direction(spark):
    rows = [(True, 0.2, 0.1), (True, -0.2, 0.1), (False, 0.2, 0.1), (True, None, 0.1), (None, 0.2, 0.1)]
    table = spark.createDataFrame(rows, "s boolean, e double, pct_lift double")
    assert [r[0] for r in table.select(reports._agrees("s", "e")).collect()] == [True, False, False, False, False]


def test_contamination_report_adds_up(spark, small_dir):
    kept = {r[0]: r[1] for r in events.drop_contaminated_sessions(spark, small_dir).groupBy("experiment_id").count().collect()}
    report = diagnostics.contamination_report(spark, small_dir).collect()
    assert sum(r["sessions_dropped"] for r in report) > 0
    for r in report:
        assert r["sessions_before"] - r["sessions_dropped"] == r["sessions_after"] == kept.get(r["experiment_id"], 0)
        assert (r["contaminated_ids"] > 0) == (r["sessions_dropped"] > 0) and r["contaminated_ids"] <= r["sessions_dropped"]
