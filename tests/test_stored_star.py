"""Stored tables that are rewritten in part, and what loads report about themselves.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skyledger import jobs, model
from skyledger.plans import audits, merges
from skyledger.plans.star import Star, build_star
from tests.builders import T0, delivered, raw_page, write_landing

DAY = dt.timedelta(days=1)


def _fetch(fetch_id, run_id, endpoint, started):
    return {"fetch_id": fetch_id, "run_id": run_id, "endpoint": endpoint, "started_at": started,
            "landing_format": "parquet", "records_declared": 1}


def _launch(number, name="L", rocket="r1", **extra):
    return {"id": f"l{number}", "name": name, "rocket": rocket, "payloads": ["p1"], "launchpad": "s1",
            "date_utc": "2020-05-01T00:00:00.000Z", "upcoming": False, **extra}


@pytest.fixture()
def landing(spark, scratch):
    """Run 1 brings everything; run 2 changes launch 3, adds launch 100 and a bad page."""
    log = [_fetch(10, 1, "launches", T0), _fetch(1, 1, "rockets", T0), _fetch(2, 1, "launchpads", T0),
           _fetch(3, 1, "payloads", T0), _fetch(20, 2, "launches", T0 + DAY)]
    return write_landing(
        spark, os.path.join(scratch, "landing"), fetch_log=log,
        launch_feed=delivered([_launch(i) for i in range(60)], 10)
        + delivered([_launch(3, "renamed"), _launch(4), _launch(100, rocket=None)], 20, T0 + DAY),
        rocket_feed=delivered([{"id": "r1", "name": "Alpha"}], 1),
        launchpad_feed=delivered([{"id": "s1", "name": "North"}], 2),
        payload_feed=delivered([{"id": "p1", "name": "Sat", "customers": ["Acme"]}], 3),
        raw_responses=[raw_page(1, 20, "launches", "busy", status=502, fetched_at=T0 + DAY),
                       raw_page(2, 20, "launches", '[{"id": "l101", "flight_number": NaN}]', fetched_at=T0 + DAY),
                       raw_page(3, 20, "launches", [{"name": "no id"}, 7, {"id": ""}], page=2, fetched_at=T0 + DAY),
                       raw_page(4, 20, "launches", {"id": "l102"}, page=3, fetched_at=T0 + DAY)])


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_ledger_compares_each_delivery_with_the_newest_so_far(spark, landing, scratch):
    old = dt.timedelta(hours=-5)
    write_landing(spark, landing, launch_feed=delivered([_launch(1, "a"), _launch(2)], 10)
                  + delivered([_launch(1, "b"), _launch(2), _launch(3)], 11, T0 + DAY)
                  # Fetched first, landed last: its records are out of date.
                  + delivered([_launch(1, "a"), _launch(4), _launch(4)], 9, T0 + old, landed_at=T0 + 3 * DAY),
                  raw_responses=[raw_page(1, 11, "launches", "busy", status=502, fetched_at=T0 + DAY),
                                 raw_page(2, 30, "rockets", "busy", status=502)])
    found = {(r.endpoint, r.fetch_id): tuple(r)[2:]
             for r in audits.load_ledger(spark, landing, os.path.join(scratch, "out")).collect()}
    assert found == {("launches", 10): (2, 0, 0, 0, 0), ("launches", 11): (1, 1, 1, 0, 1),
                     ("launches", 9): (1, 0, 0, 1, 0), ("rockets", 30): (0, 0, 0, 0, 1)}


def test_restatements_follow_a_launch_into_its_new_year(spark, scratch):
    moved = _launch(1, date_utc="2021-01-02", success=True)
    folder = write_landing(spark, scratch, launch_feed=delivered([_launch(1), _launch(2, success=True)], 10)
                           + delivered([moved, _launch(2, success=True)], 11, T0 + DAY)
                           + delivered([moved], 12, T0 + 2 * DAY))
    found = audits.yearly_report_restatements(spark, folder).collect()
    assert {tuple(r) for r in found} == {(10, "2020", 0, 2, 0, 1), (11, "2020", 2, 1, 1, 1), (11, "2021", 0, 1, 0, 1)}


def test_profile_of_every_column(spark, landing):
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in audits.profile_star(build_star(spark, landing)).collect()}
    assert len(profile) == 34
    assert profile["FactLaunch", "name"] == (61, 0, 2, "L", "renamed", None, None)
    assert profile["FactLaunch", "rocket"] == (61, 1, 1, "r1", "r1", None, None)
    assert profile["FactLaunch", "success"] == (61, 61, 0, None, None, None, None)
    assert profile["DimPayload", "mass_kg"] == (1, 1, 0, None, None, None, None)


def test_profile_sorts_no_rows(spark):
    tables = [spark.createDataFrame([[None] * len(model.STAR_TABLES[t])], model.ddl(model.STAR_TABLES[t]))
              for t in ("FactLaunch", "DimRocket", "DimPayload", "DimLaunchpad")]
    profile = audits.profile_star(Star(*tables))
    assert "Sort [" not in profile._jdf.queryExecution().executedPlan().toString()


def test_field_inventory_opens_nested_objects(spark, scratch):
    deep = {"e": {"f": {"g": {"h": {"i": {"j": 1}}}}}}
    body = [{"id": "r1", "name": None, "a": {"b": 1, "c": None}, "a_b": "x", "list": [{"k": 1}], "empty": {}},
            {"id": "r2", "name": "R", "a": {"b": True}, **deep}]
    folder = write_landing(spark, scratch, raw_responses=[raw_page(1, 1, "rockets", body)])
    found = {r.field: tuple(r)[2:] for r in audits.raw_field_inventory(spark, folder).collect()}
    assert found["a_b"] == (False, 2, 2, 0, ["boolean", "number", "string"])
    assert found["a_c"] == (False, 2, 1, 1, [])
    assert found["name"] == (True, 2, 2, 1, ["string"])
    assert found["stages"] == (True, 2, 0, 0, [])
    assert found["list"] == (False, 2, 1, 0, ["array"])
    assert found["e_f_g_h_i_j"] == (False, 2, 1, 0, ["number"])
    assert not {"a", "e", "empty", "e_f"} & found.keys()


def test_batch_with_a_null_id_is_refused(spark, scratch):
    rows = delivered([_launch(1)], 10, merges.DEFAULT_CUTOFF.replace(tzinfo=None) - DAY)
    bad = delivered([_launch(1), {**_launch(2), "id": None}], 11, merges.DEFAULT_CUTOFF.replace(tzinfo=None))
    folder = write_landing(spark, scratch, launch_feed=rows + bad)
    with pytest.raises(ValueError, match="null or conflicting keys"):
        jobs.upsert_launches(spark, folder)


def test_reports_read_only_the_columns_they_need(spark, small_dir):
    plan = jobs.monthly_trend(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert not [c for c in ("details", "name#", "payloads") if f"{c}" in plan.split("Relation")[0]]
    scans = [line for line in jobs.monthly_trend(spark, small_dir)._jdf.queryExecution().executedPlan()
             .toString().splitlines() if "ReadSchema" in line and "date_utc" in line]
    assert scans and not any(c in scan.split("ReadSchema")[1] for scan in scans
                             for c in ("details", "name:", "payloads"))


def test_reports_sort_payloads_instead_of_copying_them_to_all(spark, small_dir):
    report = jobs.payload_mass_by_year(spark, small_dir)
    assert report.count() > 0
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_snapshot_diff_and_run_jobs_on_landed_data(spark, small_dir):
    run = {r.table_name: r for r in jobs.load_newest_run(spark, small_dir).collect()}
    counts = {r.table_name: r.row_count for r in jobs.load_star(spark, small_dir).collect()}
    assert {t: r.rows_after for t, r in run.items()} == counts
    assert all(r.rows_before + r.rows_inserted == r.rows_after for r in run.values())
    withdrawn = jobs.withdraw_run(spark, small_dir).groupBy("table_name").agg(
        F.count_if(F.col("action") == "removed").alias("removed"),
        F.count_if(F.col("action") == "reverted").alias("reverted")).collect()
    assert {r.table_name: (r.removed, r.reverted) for r in withdrawn} == {
        t: (r.rows_inserted, r.rows_updated) for t, r in run.items() if r.rows_inserted + r.rows_updated}
    diff = jobs.star_snapshot_diff(spark, small_dir).collect()
    assert {r.table_name: r.rows_added + r.rows_changed + r.rows_unchanged for r in diff} == counts
