"""Late pages, conflicts that only nulls show, folder-style tables and odd page bodies.

All records are made up for the tests.
"""

from __future__ import annotations

import pytest

from skyledger import model
from skyledger.operators.merge import BatchRefused, upsert
from skyledger.plans import pipeline
from skyledger.sources.raw import quarantine, records
from skyledger.streaming.launches import landing_stream
from tests.test_pipeline import T0, _landing, _launch, delivered


def test_page_bodies(spark):
    good = ['[{"id": "a"}]', ' [{"id": "b", "id": "b"}] ']
    malformed = ['[{"id": "c"}] trailing', '[{"id": "d"}][2]', '[{"id": "e"}],[2]', '[{"id": "f"}]]', "["]
    bodies = [*good, *malformed, '{"id": "g"}']
    raw = spark.createDataFrame([(i, 1, "launches", 200, body) for i, body in enumerate(bodies)],
                                "response_id long, fetch_id long, endpoint string, http_status int, body string")
    assert sorted(r.id for r in records(raw).collect()) == ["a", "b"]
    found = {r.response_id: r.reason for r in quarantine(raw).collect()}
    assert found == {**{i: "malformed" for i in range(2, 7)}, 7: "not_array"}


def test_streams_read_files_and_folders(spark, scratch):
    feed = spark.createDataFrame([("a",), ("b",)], "id string")
    feed.write.parquet(f"{scratch}/launch_feed.parquet")
    feed.write.parquet(f"{scratch}/payload_feed.parquet")
    stream = landing_stream(spark, scratch, "launch_feed").select("id")
    assert set(model.names(model.FACT_LAUNCH)) and stream.isStreaming
    query = stream.writeStream.format("memory").queryName("landed").trigger(availableNow=True).option(
        "checkpointLocation", f"{scratch}/checkpoint").start()
    query.awaitTermination()
    assert spark.table("landed").count() == 2


def test_records_that_land_after_their_fetch_was_merged(spark, scratch):
    first = delivered([_launch("early")], 10, T0)
    late = delivered([_launch("late", id="l2")], 10, T0)
    root = f"{scratch}/star"
    pipeline.load_star(spark, _landing(spark, f"{scratch}/a", first), root)
    pipeline.load_star(spark, _landing(spark, f"{scratch}/b", first + late), root)
    assert {r.id for r in pipeline.stored_star(spark, root).fact.collect()} == {"l1", "l2"}
