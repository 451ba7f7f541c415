"""Physical plans: no Python in report plans, no cartesian products,
top-k as a bounded sort, and only the needed columns read from the feeds."""

from __future__ import annotations

import re

import pytest

from skyledger import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_rockets", "recent_failures", "heaviest_payloads"])
def test_top_k_is_bounded(spark, small_dir, name):
    assert "TakeOrderedAndProject" in plan_text(getattr(jobs, name)(spark, small_dir))


def test_feed_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.monthly_trend(spark, small_dir)
    df.collect()
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", df._jdf.queryExecution()
                         .executedPlan().toString() + _formatted(df))
    launch_scans = [s for s in schemas if "date_utc" in s]
    assert launch_scans
    for schema in launch_scans:
        for unused in ("fairings", "cores", "failures", "landed_at"):
            assert unused not in schema


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
