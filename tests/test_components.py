"""Connected components agree with a union-find on built graphs."""

from __future__ import annotations

import random

from skyledger.operators.components import component_groups, component_labels


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_item = {}
    for m, i in edges:
        find(m)
        if i is None:
            continue
        if i in by_item:
            a, b = find(m), find(by_item[i])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_item[i] = m
    members = {m for m, i in edges if i is not None}
    groups = {}
    for m in members:
        groups.setdefault(find(m), set()).add(m)
    return {m: (min(g), len(g)) for g in groups.values() for m in g}


def test_chain_needs_many_rounds(spark):
    # a long chain l00-l01-...-l39 linked through consecutive shared items
    edges = [(f"l{i:02d}", f"p{i}") for i in range(40)] + \
            [(f"l{i + 1:02d}", f"p{i}") for i in range(39)]
    got = {r.member: (r.group_id, r.group_size)
           for r in component_groups(spark.createDataFrame(edges, "member string, item string"))
           .collect()}
    assert got == {f"l{i:02d}": ("l00", 40) for i in range(40)}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(3)
    edges = [(f"l{rng.randint(0, 300):03d}", rng.choice([None, f"p{rng.randint(0, 250)}"]))
             for _ in range(600)]
    # one item shared by many members, as a hot payload would be
    edges += [(f"l{k:03d}", "hot") for k in range(0, 300, 7)]
    df = spark.createDataFrame(edges, "member string, item string")
    expected = {m: v for m, v in _union_find(edges).items() if v[1] >= 2}
    got = {r.member: (r.group_id, r.group_size) for r in component_groups(df).collect()}
    assert got == expected
    labels = component_labels(df)
    assert labels.count() == len({m for m, i in edges if i is not None})


def test_shared_payload_groups_on_landing(spark, data_root):
    from skyledger import jobs
    from skyledger.plans.star import latest_launches
    data_dir = f"{data_root}/sf0.01"
    latest = latest_launches(spark, data_dir, "id", "payloads").collect()
    edges = [(r.id, p) for r in latest for p in (r.payloads or [])]
    expected = {m: v for m, v in _union_find(edges).items() if v[1] >= 2}
    got = {r.launch_id: (r.group_id, r.group_size)
           for r in jobs.shared_payload_groups(spark, data_dir).collect()}
    assert got == expected
