"""Stream jobs over a landing folder that receives files over time.

The launch feed is cut into files by fetch and landed in order of
``landed_at`` (so a late, older fetch arrives after newer ones); each file
is one micro-batch. Results must equal the batch definitions, and a job
stopped half way and restarted from its checkpoint must end the same.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.plans.reference_sql import reference_sql
from skyledger.streaming import launches as S
from tests.support import assert_same_rows, duckdb_rows, spark_rows


def _land_in_order(src: str, table: str, dest: str, parts: list) -> list[str]:
    """Write one file per delivery group, named and timestamped in arrival order."""
    table_data = pq.read_table(src)
    data = table_data.to_pandas()
    files = []
    for n, part in enumerate(parts):
        frame = table_data.filter(pa.array(part(data).to_numpy()))
        path = os.path.join(dest, f"{table}_{n:03d}.parquet")
        pq.write_table(frame, path)
        os.utime(path, (1_700_000_000 + n * 10, 1_700_000_000 + n * 10))
        files.append(path)
    return files


def _fetch_groups(data_dir: str):
    data = pq.read_table(os.path.join(data_dir, "launch_feed.parquet")).to_pandas()
    order = data.groupby("fetch_id")["landed_at"].max().sort_values().index.tolist()
    return [(lambda f: (lambda d: d["fetch_id"] == f))(f) for f in order]


@pytest.fixture(scope="module")
def staged(data_root):
    """The sf0.001 launch feed cut into one file per fetch, in landing order."""
    data_dir = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="skyledger-landing-")
    files = _land_in_order(os.path.join(data_dir, "launch_feed.parquet"), "launch_feed",
                           folder, _fetch_groups(data_dir))
    return data_dir, folder, files


def _paths():
    return S.StreamPaths(tempfile.mkdtemp(prefix="skyledger-stream-"))


JOBS = {
    "stream_launch_upserts": (S.run_launch_upserts, S.read_latest_launches),
    "stream_launches_per_year": (S.run_launches_per_year, S.read_launches_per_year),
    "stream_landing_volume": (S.run_landing_volume, S.read_landing_volume),
    "stream_failure_alerts": (S.run_failure_alerts, S.read_failure_alerts),
}


@pytest.mark.parametrize("name", list(JOBS))
def test_stream_equals_batch_definition(spark, staged, name):
    data_dir, folder, files = staged
    assert len(files) >= 3
    run, read = JOBS[name]
    paths = _paths()
    run(S.landing_stream(spark, folder, "launch_feed", max_files_per_trigger=1), paths)
    _, got = spark_rows(read(spark, paths))
    _, want = duckdb_rows(reference_sql(name), data_dir)
    assert_same_rows(got, want, ordered=False)


@pytest.mark.parametrize("name", list(JOBS))
def test_stream_restart_resumes_exactly_once(spark, staged, name):
    data_dir, _, files = staged
    run, read = JOBS[name]
    paths = _paths()
    landing = tempfile.mkdtemp(prefix="skyledger-landing-")
    for i, path in enumerate(files):
        target = os.path.join(landing, os.path.basename(path))
        with open(path, "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        os.utime(target, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        if i == 0 or i == len(files) - 1:
            # stop after the first file has landed, restart once the rest is in
            run(S.landing_stream(spark, landing, "launch_feed", max_files_per_trigger=1), paths)
    run(S.landing_stream(spark, landing, "launch_feed", max_files_per_trigger=1), paths)
    _, got = spark_rows(read(spark, paths))
    _, want = duckdb_rows(reference_sql(name), data_dir)
    assert_same_rows(got, want, ordered=False)
