"""Positions, rolling frames and failure streaks agree with brute force,
also when one group holds most rows and spans many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators.sequence import positions, rolling
from tests.support import duckdb_rows


def _rows(seed=7, n=3000):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        group = "hot" if rng.random() < 0.7 else f"g{rng.randint(0, 20)}"
        day = f"2020-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}"
        outcome = rng.choice([1, 1, 1, 0, None])
        out.append((group, day, f"id{i:05d}", outcome))
    return out


@pytest.fixture(scope="module")
def seq_df(spark):
    return spark.createDataFrame(_rows(), "g string, d string, id string, s int")


def _brute(rows, frame=10):
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    out = {}
    for members in by.values():
        members.sort(key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(members):
            win = members[max(0, pos - frame + 1): pos + 1]
            out[r[2]] = (pos, len(win), sum(1 for w in win if w[3] == 1))
    return out


def test_positions_and_rolling_match_brute_force(spark, seq_df):
    placed = positions(seq_df, ["g"], ["d", "id"], partitions=16)
    rolled = rolling(placed, ["g"], "pos", 10,
                     {"n": F.count(F.lit(1)), "k": F.count_if(F.col("s") == 1)}, bucket_rows=37)
    got = {r.id: (r.pos, r.n, r.k) for r in rolled.collect()}
    assert got == _brute(_rows())


def test_hot_group_spans_partitions(spark, seq_df):
    # The layout positions() builds on: with 70% of rows in one group, that group
    # is cut across many range partitions, so cross-partition offsets are exercised.
    ranged = seq_df.repartitionByRange(16, "g", "d", "id")
    spread = ranged.where(F.col("g") == "hot").select(F.spark_partition_id()).distinct().count()
    assert spread > 4


def test_rolling_and_streaks_match_sql(spark, data_root):
    from skyledger.plans.reference_sql import reference_sql
    from tests.support import assert_same_rows, spark_rows
    data_dir = f"{data_root}/sf0.001"
    for name in ("rolling_rocket_success", "failure_streaks"):
        _, got = spark_rows(getattr(jobs, name)(spark, data_dir))
        _, want = duckdb_rows(reference_sql(name), data_dir)
        assert_same_rows(got, want, ordered=False)
