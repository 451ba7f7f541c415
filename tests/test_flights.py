"""Reports over whole launch records, on hand-worked rows made up for the tests."""

from __future__ import annotations

from skyledger import jobs
from tests.builders import delivered, raw_page, write_landing


def _launch(number, date="2020-01-01T00:00:00.000Z", **extra):
    return {"id": f"l{number}", "name": "L", "rocket": "r1", "date_utc": date, "upcoming": False, **extra}


def _landing(spark, folder, launches=(), raw=()):
    payloads = [{"id": "p1", "name": "One", "mass_kg": 100.0, "orbit": "LEO", "customers": ["Acme  Space", " ACME space "]},
                {"id": "p2", "name": "Two", "mass_kg": 50.5, "customers": [None, "acme space", "Bolt"]},
                {"id": "p3", "name": "Three", "customers": ["Bolt", "  "]}]
    return write_landing(
        spark, folder, launch_feed=delivered(list(launches), 10), payload_feed=delivered(payloads, 3),
        rocket_feed=delivered([{"id": "r1", "name": "A", "cost_per_launch": 301, "stages": 2}], 1),
        raw_responses=[raw_page(1, 11, "launches", list(raw))] if raw else [])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_boosters_from_texts_and_objects(spark, scratch):
    folder = _landing(spark, scratch, [
        _launch(1, "2020-01-31", cores=["B1", "B1", None, "b1"], success=True), _launch(2, "2020-03-01T09:00", cores=["B1"]),
        _launch(3, "2020-02-30", cores=["B1"]), _launch(4, None, cores=["B1"]), _launch(5, "2021-01-01", cores=["B1"], upcoming=True)],
        [_launch(6, "2020-03-01T10:00", cores=[{"core": "B1"}, {"core": 7}, {}, None, "B2"], success=False)])
    assert _rows(jobs.booster_flight_log(spark, folder)) == [
        ("B1", "l1", 1, "2020-01-31", None, 1), ("B1", "l2", 2, "2020-03-01", 30, None),
        ("B1", "l6", 3, "2020-03-01", 0, 0), ("b1", "l1", 1, "2020-01-31", None, 1)]


def test_manifest_keeps_places(spark, scratch):
    folder = _landing(spark, scratch, [_launch(1, payloads=[None, "p1", "zz", "p1"]), _launch(2, payloads=[]), _launch(3)],
                      [_launch(4, payloads="p1"), _launch(5, payloads=[7, "p2"])])
    one = ("p1", "One", "Acme  Space", "LEO", 100.0)
    assert _rows(jobs.launch_manifest(spark, folder)) == [
        ("l1", 2, *one), ("l1", 3, "zz", None, None, None, None), ("l1", 4, *one), ("l5", 2, "p2", "Two", None, None, 50.5)]


def test_failure_reasons_share_a_template(spark, scratch):
    folder = _landing(spark, scratch, [
        _launch(1, success=False, failures=["Valve 12 stuck", " valve 7 STUCK "]), _launch(2, success=False, failures=["  ", None]),
        _launch(3, success=False, rocket=None), _launch(4, failures=["valve 1 stuck"])],
        [_launch(5, "2021-06-01T00:00", success=False, failures=[{"reason": "valve 3 stuck"}, {"reason": 4}, "fire"])])
    found = [tuple(r) for r in jobs.failure_reasons(spark, folder).collect()]
    assert found == [(None, 2, 1, "2020-01-01"), ("valve # stuck", 2, 1, "2021-06-01")]


def test_cadence_and_cost(spark, scratch):
    folder = _landing(spark, scratch, [
        _launch(1, "2020-03-31", payloads=["p1", "p1", "p2"]), _launch(2, "2020-04-01", payloads=["p1"]),
        _launch(3, "2020-13-01", payloads=["p1", "p3"]), _launch(4, None, payloads=["p1"], upcoming=True), _launch(5, "2020-04-30", rocket="zz")])
    assert _rows(jobs.rocket_cadence(spark, folder)) == [
        ("r1", "A", "2020-Q1", 1, 301, 2), ("r1", "A", "2020-Q2", 1, 301, 2), ("r1", "A", None, 2, 301, 2)]
    assert _rows(jobs.launch_cost_per_kg(spark, folder)) == [("r1", "A", 301, 2, 250.5, 301 * 2 / 250.5)]


def test_customers_behind_their_spellings(spark, scratch):
    folder = _landing(spark, scratch, [_launch(1, payloads=["p1", "p2"]), _launch(2, payloads=["p1"], upcoming=True)])
    assert _rows(jobs.customer_directory(spark, folder)) == [
        ("acme space", "ACME space", 3, 2, 2, 150.5), ("bolt", "Bolt", 1, 2, 1, 50.5)]


def test_repeated_pages(spark, scratch):
    pages = [raw_page(5, 1, "launches", []), raw_page(4, 1, "launches", "[] "), raw_page(9, 1, "launches", "[] "),
             raw_page(3, 1, "launches", "busy", status=502), raw_page(6, 1, "launches", [], page=2), raw_page(7, 2, "launches", [])]
    folder = write_landing(spark, scratch, raw_responses=pages)
    assert _rows(jobs.fetch_duplicate_pages(spark, folder)) == [
        (5, 1, "launches", 1, 4, False), (9, 1, "launches", 1, 4, True)]
