"""Fact-to-dimension joins keep the fact's grain and treat null keys as unmatched."""

from __future__ import annotations

from skyledger.operators.joins import join_dimension, prefixed


def test_left_join_keeps_null_and_dangling_keys(spark):
    fact = spark.createDataFrame(
        [("l1", "r1"), ("l2", None), ("l3", "r9"), ("l4", None), ("l5", "r1")],
        "id string, rocket string")
    dim = prefixed(spark.createDataFrame([("r1", "Alpha"), ("r2", "Beta")],
                                         "id string, name string"), "r")
    rows = sorted(tuple(r) for r in join_dimension(fact, dim, "rocket", "r_id", "left").collect())
    assert rows == [("l1", "r1", "r1", "Alpha"), ("l2", None, None, None),
                    ("l3", "r9", None, None), ("l4", None, None, None),
                    ("l5", "r1", "r1", "Alpha")]


def test_inner_join_drops_null_and_dangling_keys(spark):
    fact = spark.createDataFrame([("l1", "r1"), ("l2", None), ("l3", "r9")],
                                 "id string, rocket string")
    dim = prefixed(spark.createDataFrame([("r1", "Alpha")], "id string, name string"), "r")
    rows = [tuple(r) for r in join_dimension(fact, dim, "rocket", "r_id").collect()]
    assert rows == [("l1", "r1", "r1", "Alpha")]


def test_many_null_keys_stay_distinct_rows(spark):
    fact = spark.range(2000).selectExpr("cast(id as string) as id",
                                        "cast(null as string) as rocket")
    dim = prefixed(spark.createDataFrame([("r1", "Alpha")], "id string, name string"), "r")
    out = join_dimension(fact, dim, "rocket", "r_id", "left")
    assert out.count() == 2000 and out.where("r_id IS NOT NULL").count() == 0
