"""Merge laws on generated targets and batches."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.operators import merge

SCHEMA = "id string, name string, v long"
keys = st.sampled_from(["a", "b", "c", "d", "e", "f"])
values = st.tuples(st.one_of(st.none(), st.sampled_from(["x", "y", "Z", " x"])),
                   st.one_of(st.none(), st.integers(-5, 5)))
tables = st.dictionaries(keys, values, max_size=6)


def _rows(df):
    return {r.id: (r.name, r.v) for r in df.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=tables, batch=tables)
def test_upsert_laws(spark, target, batch):
    t = spark.createDataFrame([(k, *v) for k, v in target.items()], SCHEMA)
    b = spark.createDataFrame([(k, *v) for k, v in batch.items()], SCHEMA)
    once = merge.upsert(t, b)
    got = _rows(once)
    assert set(got) == set(target) | set(batch)
    for key, vals in got.items():
        assert vals == (batch[key] if key in batch else target[key])
    assert _rows(merge.upsert(once, b)) == got
    assert _rows(merge.upsert(t, spark.createDataFrame([], SCHEMA))) == target
    assert _rows(merge.update_matched(t, b)) == {
        k: (batch[k] if k in batch else v) for k, v in target.items()}
    assert _rows(merge.insert_missing(t, b)) == {**batch, **target}
