"""The whole ingest, the report run and the export."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from skyledger.plans import pipeline
from skyledger.plans.star import build_star
from tests.builders import T0, delivered, write_landing


def _table_rows(df):
    return sorted(tuple(r) for r in df.collect())


ROCKETS = delivered([{"id": "r1", "name": "Alpha"}], 1)
PADS = delivered([{"id": "s1", "name": "North"}], 2)
PAYLOADS = delivered([{"id": "p1", "name": "Sat", "customers": ["Acme"]}], 3)


def _launch(name, rocket="r1", **extra):
    return {"id": "l1", "name": name, "rocket": rocket, "payloads": ["p1"], "launchpad": "s1",
            "date_utc": "2020-01-01T00:00:00.000Z", "upcoming": False, **extra}


def _landing(spark, folder, launches):
    return write_landing(spark, folder, launch_feed=launches, rocket_feed=ROCKETS,
                         launchpad_feed=PADS, payload_feed=PAYLOADS)


def test_null_reference_is_allowed(spark, scratch):
    root = os.path.join(scratch, "star")
    launches = delivered([_launch("n", rocket=None)], 10)
    counts = dict(_table_rows(pipeline.load_star(
        spark, _landing(spark, os.path.join(scratch, "l"), launches), root)))
    assert counts["FactLaunch"] == 1


def test_ordered_results_are_put_together_after_they_are_kept(spark, small_dir):
    run = pipeline.run_reports(spark, build_star(spark, small_dir))
    for name in pipeline.ORDERED_REPORTS & run.results.keys():
        plan = run.results[name]._jdf.queryExecution().executedPlan().toString()
        assert "Coalesce 1" in plan.split("InMemoryRelation")[0]
        assert "Coalesce 1" not in plan.split("InMemoryRelation")[1]
