"""Jobs agree with their DuckDB reference SQL on the landing folders."""

from __future__ import annotations

import pytest

from skyledger import jobs
from skyledger.plans.reference_sql import available, reference_sql
from tests.support import assert_matches_sql

ORDERED = {"launches_per_year", "top_rockets", "payload_mass_by_rocket",
           "launchpad_reliability", "monthly_trend", "recent_failures",
           "heaviest_payloads", "payload_mass_by_year"}

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    assert_matches_sql(df, reference_sql(name), data_dir, ordered=name in ORDERED)
