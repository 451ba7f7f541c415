"""Merging a batch into a target by key: values, null overwrites, laws and refusals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators import merge
from tests.support import assert_same_rows

TARGET = [("a", "A", 1), ("b", "B", 2)]


@pytest.fixture()
def target(spark):
    return spark.createDataFrame(TARGET, "id string, name string, v long")


def rows(df):
    return [tuple(r) for r in df.orderBy("id").collect()]


def test_upsert_updates_and_inserts(spark, target):
    batch = spark.createDataFrame([("b", "B2", 20), ("c", "C", 3)], "id string, name string, v long")
    merged = merge.upsert(target, batch)
    assert rows(merged) == [("a", "A", 1), ("b", "B2", 20), ("c", "C", 3)]
    assert rows(merge.upsert(merged, batch)) == rows(merged)


def test_null_in_batch_overwrites(spark, target):
    batch = spark.createDataFrame([("a", None, None)], "id string, name string, v long")
    assert rows(merge.upsert(target, batch)) == [("a", None, None), ("b", "B", 2)]


def test_partial_columns(spark, target):
    batch = spark.createDataFrame([("a", 9), ("c", 3)], "id string, v long")
    assert rows(merge.upsert(target, batch)) == [("a", "A", 9), ("b", "B", 2), ("c", None, 3)]


def test_key_only_batch(spark, target):
    batch = spark.createDataFrame([("a",), ("c",)], "id string")
    assert rows(merge.upsert(target, batch)) == [("a", "A", 1), ("b", "B", 2), ("c", None, None)]


def test_empty_batch_changes_nothing(spark, target):
    empty = spark.createDataFrame([], "id string, name string, v long")
    assert rows(merge.upsert(target, empty)) == TARGET
    assert rows(merge.upsert(target, spark.createDataFrame([], "v long"))) == TARGET


def test_missing_key_column_raises(spark, target):
    with pytest.raises(ValueError):
        merge.upsert(target, spark.createDataFrame([(1,)], "v long"))


def test_unknown_column_refused(spark, target):
    batch = spark.createDataFrame([("a", 1)], "id string, extra long")
    with pytest.raises(merge.BatchRefused):
        merge.upsert(target, batch)


@pytest.mark.parametrize("batch_rows", [[("a", "X", 1), ("a", "Y", 2)], [(None, "X", 1)]])
def test_conflicting_or_null_keys_refused(spark, target, batch_rows):
    batch = spark.createDataFrame(batch_rows, "id string, name string, v long")
    with pytest.raises(merge.BatchRefused):
        merge.upsert(target, batch)
    assert rows(target) == TARGET


def test_exact_repeats_are_not_conflicts(spark, target):
    batch = spark.createDataFrame([("c", "C", 3), ("c", "C", 3)], "id string, name string, v long")
    assert rows(merge.upsert(target, batch))[-1] == ("c", "C", 3)


def test_update_matched_adds_nothing(spark, target):
    batch = spark.createDataFrame([("b", "B2", 20), ("c", "C", 3)], "id string, name string, v long")
    assert rows(merge.update_matched(target, batch)) == [("a", "A", 1), ("b", "B2", 20)]


def test_insert_missing_keeps_existing(spark, target):
    batch = spark.createDataFrame([("b", "B2", 20), ("c", "C", 3)], "id string, name string, v long")
    assert rows(merge.insert_missing(target, batch)) == [("a", "A", 1), ("b", "B", 2), ("c", "C", 3)]


def test_upsert_keys_are_the_union(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    from skyledger.plans.merges import split_launches
    target, batch = split_launches(spark, data_dir)
    merged = merge.upsert(target, batch)
    union = target.select("id").union(batch.select("id")).distinct()
    assert merged.select("id").exceptAll(union).count() == 0
    assert union.exceptAll(merged.select("id")).count() == 0
    assert merged.count() == union.count()
    assert merge.upsert(merged, batch).exceptAll(merged).count() == 0


def test_upsert_equals_latest_over_whole_feed(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    from skyledger.plans.star import FACT_COLUMNS, VERSION, normalize_launches
    from skyledger.operators.latest import latest_per_key
    from skyledger.sources.feeds import read_table
    rows_all = normalize_launches(read_table(spark, data_dir, "launch_feed"))
    latest = latest_per_key(rows_all, ["id"], VERSION, FACT_COLUMNS[1:]).select(*FACT_COLUMNS)
    merged = jobs.upsert_launches(spark, data_dir)
    assert merged.exceptAll(latest).count() == 0 and latest.exceptAll(merged).count() == 0


def test_latest_per_key_null_wins(spark):
    df = spark.createDataFrame(
        [("a", "old", 1), ("a", None, 2), ("b", "x", 1)], "id string, name string, fetch_id long")
    from skyledger.operators.latest import latest_per_key
    out = latest_per_key(df, ["id"], ["fetch_id"], ["name"]).orderBy("id")
    assert_same_rows([tuple(r) for r in out.collect()], [("a", None, 2), ("b", "x", 1)], True)
    assert out.where(F.col("name").isNull()).count() == 1
