"""Reading a collection from landed JSON response files."""

from __future__ import annotations

import json
import os

import pytest

from skyledger.sources.json_files import UnreadableInput, read_json_collection


def _write(folder, name, body):
    with open(os.path.join(folder, name), "w") as f:
        f.write(body if isinstance(body, str) else json.dumps(body))


def test_records_fields_and_nested_noise(spark, scratch):
    # Made-up registry pages for the test.
    _write(scratch, "p1.json", [{"id": "l1", "name": "M1", "payloads": ["p1"], "success": True,
                                 "links": {"a": {"b": 1}}},
                                {"id": "l2", "payloads": "p2", "details": None}])
    _write(scratch, "p2.json", [])
    rows = {r.id: r for r in read_json_collection(spark, scratch, "launches",
                                                  required=["name", "details"]).collect()}
    assert set(rows) == {"l1", "l2"}
    assert (rows["l1"].name, rows["l1"].payloads, rows["l1"].success) == ("M1", "p1", True)
    assert (rows["l2"].name, rows["l2"].payloads) == (None, None)


def test_malformed_file_fails(spark, scratch):
    _write(scratch, "ok.json", [{"id": "l1"}])
    _write(scratch, "cut.json", '[{"id": "l2", "name": "M')
    with pytest.raises(UnreadableInput, match="cut.json"):
        read_json_collection(spark, scratch, "launches")


def test_field_absent_everywhere_is_an_error(spark, scratch):
    _write(scratch, "a.json", [{"id": "r1", "name": "Alpha"}])
    with pytest.raises(KeyError, match="stages"):
        read_json_collection(spark, scratch, "rockets", required=["name", "stages"])


def test_empty_collection_is_not_an_error(spark, scratch):
    _write(scratch, "a.json", [])
    assert read_json_collection(spark, scratch, "rockets", required=["name"]).count() == 0
