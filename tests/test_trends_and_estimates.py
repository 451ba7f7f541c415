"""Forecast, anomaly flags and the outcome model, checked by back-test,
planted anomalies and held-out accuracy; approximate estimates checked
against exact values within their stated tolerance."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.plans import trends
from skyledger.plans.star import Star, build_star
from tests.builders import delivered, write_landing


def _fact_from_months(spark, counts: dict[str, int]) -> Star:
    rows = []
    for ym, n in counts.items():
        for k in range(n):
            rows.append((f"{ym}-{k:05d}", f"{ym}-01T00:00:00.000Z", 1 if k % 4 else 0))
    fact = spark.createDataFrame(rows, "id string, date_utc string, success int")
    empty = spark.createDataFrame([], "id string, name string")
    return Star(fact, empty, empty, empty)


def _months(start_year: int, n: int):
    return [f"{start_year + i // 12:04d}-{i % 12 + 1:02d}" for i in range(n)]


def test_anomaly_flags_find_planted_spike(spark):
    months = _months(2015, 48)
    counts = {m: 20 + (i % 3) for i, m in enumerate(months)}
    counts[months[30]] = 80          # a spike
    del counts[months[40]]           # a month without launches
    flags = trends.monthly_anomaly_flags(_fact_from_months(spark, counts))
    flagged = {r.YearMonth for r in flags.where("Anomaly").collect()}
    assert months[30] in flagged and months[40] in flagged
    assert len(flagged) <= 4
    assert flags.count() == 48       # gaps filled, every calendar month present


def test_forecast_back_test_beats_flat_mean(spark):
    months = _months(2010, 96)
    counts = {m: 10 + i // 2 + (6 if m.endswith("-12") else 0) for i, m in enumerate(months)}
    star = _fact_from_months(spark, counts)
    cut = months[83]
    fc = {r.YearMonth: r.ForecastLaunches
          for r in trends.monthly_launch_forecast(star, horizon=12, last_month=cut).collect()}
    actual = {m: counts[m] for m in months[84:]}
    history = [counts[m] for m in months[24:84]]
    flat = sum(history) / len(history)
    model_err = sum(abs(fc[m] - a) for m, a in actual.items())
    flat_err = sum(abs(flat - a) for a in actual.values())
    assert set(fc) == set(actual)
    assert model_err < 0.5 * flat_err


def test_forecast_job_shape(spark, small_dir):
    df = jobs.monthly_launch_forecast(spark, small_dir)
    rows = df.collect()
    assert [r.MonthsAhead for r in rows] == list(range(1, 13))
    assert all(r.LowerLaunches <= r.ForecastLaunches <= r.UpperLaunches for r in rows)


def test_scheduled_launches_take_no_part_in_trends(spark, tmp_path):
    """Fetched on 1 January 2025: three full years flown, half a year ahead."""
    flown = [{"id": f"{m}-{k}", "date_utc": f"{m}-05T10:00:00.000Z", "success": True, "upcoming": False}
             for m in _months(2022, 36) for k in range(10)]
    ahead = [{"id": f"ahead-{m}-{k}", "date_utc": f"{m}-20T10:00:00.000Z", "upcoming": True}
             for m in ["2024-12", *_months(2025, 6)] for k in range(40)]
    folder = write_landing(spark, str(tmp_path), launch_feed=delivered(flown + ahead, 1))
    flags = jobs.monthly_anomaly_flags(spark, folder).collect()
    assert sorted(r.YearMonth for r in flags) == _months(2022, 36)
    assert {(r.TotalLaunches, r.Anomaly) for r in flags} == {(10, False)}
    forecast = jobs.monthly_launch_forecast(spark, folder).collect()
    assert [r.YearMonth for r in forecast] == _months(2025, 12)
    assert all(abs(r.ForecastLaunches - 10) < 1e-6 for r in forecast)


def test_trends_of_an_empty_landing_are_empty(spark, tmp_path):
    folder = write_landing(spark, str(tmp_path))
    assert jobs.monthly_anomaly_flags(spark, folder).collect() == []
    assert jobs.monthly_launch_forecast(spark, folder).collect() == []


def test_outcome_model_beats_base_rate_on_holdout(spark, data_root):
    # Made-up launches for the test: rocket "bad" fails much more often.
    rows, rockets = [], [{"id": "good", "name": "G"}, {"id": "bad", "name": "B"}]
    for i in range(1200):
        rocket = "bad" if i % 3 == 0 else "good"
        ok = (i % 5 != 0) if rocket == "good" else (i % 5 == 0)
        rows.append({"id": f"l{i:05d}", "rocket": rocket, "success": ok,
                     "date_utc": f"{2010 + i % 10}-0{1 + i % 9}-01T00:00:00.000Z",
                     "upcoming": False})
    import tempfile
    folder = write_landing(spark, tempfile.mkdtemp(prefix="skyledger-model-"),
                           launch_feed=delivered(rows, 1), rocket_feed=delivered(rockets, 2))
    scored = jobs.launch_outcome_model(spark, folder)
    held = scored.where("Split = 'holdout'").collect()
    assert len(held) > 100
    base = sum(r.Outcome for r in held) / len(held)
    base_loss = -sum(math.log(base if r.Outcome else 1 - base) for r in held)
    model_loss = -sum(math.log(r.SuccessProbability if r.Outcome else 1 - r.SuccessProbability)
                      for r in held)
    accuracy = sum((r.SuccessProbability >= 0.5) == bool(r.Outcome) for r in held) / len(held)
    assert model_loss < base_loss and accuracy > max(base, 1 - base)
    assert scored.count() == 1200


def test_outcome_model_scores_every_launch(spark, small_dir):
    scored = jobs.launch_outcome_model(spark, small_dir)
    assert scored.count() == build_star(spark, small_dir).fact.count()
    assert scored.where(F.col("SuccessProbability").isNull()).count() == 0


def test_approx_distinct_customers_within_five_percent(spark, mid_dir):
    star = build_star(spark, mid_dir)
    exact = {r.Year: r.n for r in star.fact.join(
        star.payloads.select(F.col("id").alias("pid"), "customer"),
        F.col("payload_id") == F.col("pid"), "left")
        .groupBy(F.substring("date_utc", 1, 4).alias("Year"))
        .agg(F.count_distinct("customer").alias("n")).collect()}
    got = {r.Year: r.CustomersEstimate
           for r in jobs.approx_distinct_customers_per_year(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n + 1e-9


def _exact_quantile(values, q):
    values = sorted(values)
    n = len(values)
    for m in values:
        if sum(1 for v in values if v <= m) >= q * n:
            return m


def test_approx_quantiles_within_tolerance(spark, mid_dir):
    star = build_star(spark, mid_dir)
    by_orbit = {}
    for r in star.payloads.where("mass_kg IS NOT NULL").select("orbit", "mass_kg").collect():
        by_orbit.setdefault(r.orbit, []).append(r.mass_kg)
    got = {r.Orbit: r for r in jobs.approx_payload_mass_quantiles(spark, mid_dir).collect()}
    assert set(got) == set(by_orbit)
    for orbit, masses in by_orbit.items():
        row = got[orbit]
        assert row.Payloads == len(masses)
        for q, est in ((0.5, row.MedianKg), (0.9, row.P90Kg)):
            exact = _exact_quantile(masses, q)
            lo, hi = _exact_quantile(masses, max(q - 0.01, 0)), _exact_quantile(masses, q + 0.01)
            assert abs(est - exact) <= 0.02 * abs(exact) or lo <= est <= hi


@pytest.mark.parametrize("name", ["upcoming_launches", "payload_launch_mismatch"])
def test_latest_record_jobs_run_on_odd_rows(spark, odd_dir, name):
    assert getattr(jobs, name)(spark, odd_dir).count() >= 0
