"""Reading raw response pages: usability, strict field types and quarantine reasons."""

from __future__ import annotations

import pytest

from skyledger import jobs
from skyledger.operators.normalize import flatten
from skyledger.sources import raw as rawsrc
from skyledger.sources.feeds import read_table
from tests.builders import raw_page, write_landing

# Made-up registry pages for the test, including deliberately broken ones.
GOOD = [
    {"id": "l1", "name": "M1", "success": True, "payloads": ["p1", "p2"], "flight_number": 7,
     "rocket": "r1", "launchpad": "s1", "date_utc": "2020-01-01T00:00:00.000Z",
     "links": {"patch": {"small": None}}, "details": "text"},
    {"id": "l2", "name": 5, "success": "yes", "payloads": "p9", "flight_number": 7.5},
    {"id": "l3", "payloads": [None, "p2"], "success": None, "flight_number": 8.0},
    {"id": "l4", "payloads": [], "success": False},
    "not an object",
    {"id": ""},
    {"id": 12},
    {"name": "no id"},
]
PAGES = [
    raw_page(1, 10, "launches", GOOD),
    raw_page(2, 10, "launches", '[{"id": "l5", "name": "cut'),
    raw_page(3, 10, "launches", {"error": "rate limit"}, status=429),
    raw_page(4, 10, "launches", {"id": "l6"}),
    raw_page(5, 10, "launches", []),
    raw_page(6, 10, "launches", GOOD),  # the same page landed twice
    raw_page(7, 11, "payloads", [{"id": "p1", "mass_kg": 12, "customers": [" Acme", "B"],
                                  "orbit": "leo ", "orbit_params": {"a": 1}},
                                 {"id": "p2", "mass_kg": "12", "customers": "Acme"}]),
]


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    return write_landing(spark, str(tmp_path_factory.mktemp("raw")), raw_responses=PAGES)


def test_parsed_launch_records(spark, raw_dir):
    rows = {(r.response_id, r.record_index): r
            for r in jobs.parse_launch_responses(spark, raw_dir).collect()}
    assert sorted(rows) == [(1, 0), (1, 1), (1, 2), (1, 3), (6, 0), (6, 1), (6, 2), (6, 3)]
    first = rows[(1, 0)]
    assert (first.id, first.name, first.success, first.payload_id, first.flight_number) == \
        ("l1", "M1", 1, "p1", 7)
    second = rows[(1, 1)]
    # a number where text belongs, text where a boolean belongs, a bare string list
    # and a fractional integer all read as null
    assert (second.name, second.success, second.payload_id, second.flight_number) == \
        (None, None, None, None)
    third = rows[(1, 2)]
    assert (third.payload_id, third.success, third.flight_number) == (None, None, 8)
    assert (rows[(1, 3)].payload_id, rows[(1, 3)].success) == (None, 0)
    assert rows[(1, 1)].details is None


def test_parsed_payload_records(spark, raw_dir):
    rows = {r.id: r for r in jobs.parse_payload_responses(spark, raw_dir).collect()}
    assert (rows["p1"].mass_kg, rows["p1"].customer, rows["p1"].orbit) == (12.0, " Acme", "leo ")
    assert (rows["p2"].mass_kg, rows["p2"].customer) == (None, None)


def test_quarantine_reasons(spark, raw_dir):
    got = sorted((r.response_id, -1 if r.record_index is None else r.record_index, r.reason)
                 for r in jobs.quarantine_responses(spark, raw_dir).collect())
    expected = sorted([(2, -1, "malformed"), (3, -1, "http_status"), (4, -1, "not_array")]
                      + [(p, i, "bad_record") for p in (1, 6) for i in (4, 5, 6, 7)])
    assert got == expected


def test_flatten_nested_and_keep_lists(spark):
    df = spark.createDataFrame([({"b": {"c": 1}}, [1, 2])], "a struct<b: struct<c: int>>, xs array<int>")
    flat = flatten(df)
    assert flat.columns == ["a_b_c", "xs"]
    assert flat.collect()[0] == (1, [1, 2])


def test_flatten_launch_feed_columns(spark, data_root):
    df = jobs.flatten_launch_records(spark, f"{data_root}/sf0.001")
    assert [c for c in df.columns if c.startswith("fairings")] == \
        ["fairings_reusable", "fairings_recovery_attempt", "fairings_recovered"]
    assert df.count() == spark.read.parquet(f"{data_root}/sf0.001/launch_feed.parquet").count()


def test_bodies_are_parsed_once(spark, raw_dir, capsys):
    pages = read_table(spark, raw_dir, "raw_responses")
    # Only a body that is no array is read again, to tell why.
    for rows, array_reads in ((rawsrc.records(pages), 1), (rawsrc.quarantine(pages), 1)):
        rows.explain()
        assert capsys.readouterr().out.count("from_json(ArrayType(ArrayType(VariantType") == array_reads
