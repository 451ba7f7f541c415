"""The ten catalog reports on an eight-launch fixture, compared in order.

The fixture covers an unknown outcome, a null date, a shared payload, an
empty and a null payload list, a literal 'UNKNOWN' orbit next to missing
orbits, two rockets sharing a name, a rocket that never flew, a pad with
exactly the minimum launch count, a launch without a rocket, and a mean
that is an exact tie at the third decimal.
"""

from __future__ import annotations

import pytest

from skyledger import jobs
from tests.builders import delivered, write_landing
from tests.support import assert_same_rows, spark_rows

ROCKETS = [{"id": "r1", "name": "Alpha"}, {"id": "r2", "name": "Beta"},
           {"id": "r3", "name": "Beta"}, {"id": "r4", "name": "Unflown"}]
PADS = [{"id": "s1", "name": "North"}, {"id": "s2", "name": "South"}]
PAYLOADS = [
    {"id": "p1", "name": "Sat-1", "mass_kg": 100.0, "orbit": "LEO", "customers": ["Acme", "Bolt"]},
    {"id": "p2", "name": "Sat-2", "mass_kg": 250.5, "orbit": "GTO", "customers": []},
    {"id": "p3", "name": "Sat-3", "mass_kg": None, "orbit": "LEO", "customers": None},
    {"id": "p4", "name": "Sat-4", "mass_kg": 9000.0, "orbit": "GTO", "customers": ["Core"]},
    {"id": "p5", "name": "Sat-5", "mass_kg": 40.0, "orbit": "UNKNOWN", "customers": ["Acme"]},
]


def _launch(i, name, date, success, rocket, payloads, pad):
    return {"id": i, "name": name, "date_utc": date, "success": success, "rocket": rocket,
            "payloads": payloads, "launchpad": pad, "upcoming": False}


LAUNCHES = [
    _launch("l1", "M1", "2019-01-05T10:00:00.000Z", True, "r1", ["p1", "p4"], "s1"),
    _launch("l2", "M2", "2019-01-20T08:00:00.000Z", False, "r1", ["p2"], "s1"),
    _launch("l3", "M3", "2019-01-20T21:00:00.000Z", False, "r1", ["p1"], "s1"),
    _launch("l4", "M4", "2019-03-02T00:00:00.000Z", True, "r2", ["p5"], "s1"),
    _launch("l5", "M5", "2020-06-01T12:00:00.000Z", None, "r2", [], "s1"),
    _launch("l6", "M6", "2020-06-15T12:00:00.000Z", True, "r3", ["p3"], "s2"),
    _launch("l7", "M7", "2021-12-31T23:59:59.000Z", False, None, ["p2"], "s2"),
    _launch("l8", "M8", None, True, "r1", None, None),
]

EXPECTED = {
    "launches_per_year": [(None, 1, 1, 100.0), ("2019", 4, 2, 50.0), ("2020", 2, 1, 50.0),
                          ("2021", 1, 0, 0.0)],
    "top_rockets": [("Alpha", 4, 2, 50.0), ("Beta", 2, 1, 50.0), ("Beta", 1, 1, 100.0)],
    "payload_mass_by_rocket": [("Alpha", 4, 150.17, 250.5), ("Beta", 2, 40.0, 40.0),
                               ("Beta", 1, None, None)],
    "orbit_mix": [("LEO", 3, 2, 66.67), ("UNKNOWN", 2, 1, 50.0), ("GTO", 2, 0, 0.0),
                  ("UNKNOWN", 1, 1, 100.0)],
    "launchpad_reliability": [("North", 5, 2, 40.0)],
    "monthly_trend": [(None, 1, 1), ("2019-01", 3, 1), ("2019-03", 1, 1), ("2020-06", 2, 1),
                      ("2021-12", 1, 0)],
    "recent_failures": [("M3", "2019-01-20", "Alpha", "North"),
                        ("M2", "2019-01-20", "Alpha", "North")],
    "heaviest_payloads": [("M2", "Alpha", "Sat-2", "GTO", 250.5, "2019-01-20"),
                          ("M1", "Alpha", "Sat-1", "LEO", 100.0, "2019-01-05"),
                          ("M3", "Alpha", "Sat-1", "LEO", 100.0, "2019-01-20"),
                          ("M4", "Beta", "Sat-5", "UNKNOWN", 40.0, "2019-03-02")],
    "payload_mass_by_year": [("2019", 122.63, 4), ("2021", 250.5, 1)],
    "orphaned_references": [("l5", "M5", None, "Missing Payload", None),
                            ("l7", "M7", "Missing Rocket", None, None),
                            ("l8", "M8", None, "Missing Payload", "Missing Launchpad")],
}


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_landing(spark, folder,
                         launch_feed=delivered(LAUNCHES, 1),
                         payload_feed=delivered(PAYLOADS, 2),
                         rocket_feed=delivered(ROCKETS, 3),
                         launchpad_feed=delivered(PADS, 4))


@pytest.mark.parametrize("name", list(EXPECTED))
def test_golden_report(spark, golden_dir, name):
    _, rows = spark_rows(getattr(jobs, name)(spark, golden_dir))
    assert_same_rows(rows, EXPECTED[name], ordered=name != "orphaned_references")


def test_orbit_groups_keep_two_unknown_labels(spark, golden_dir):
    _, rows = spark_rows(jobs.orbit_mix(spark, golden_dir))
    assert [r[0] for r in rows].count("UNKNOWN") == 2
