"""Connected components of a bipartite graph, as iterated DataFrame joins.

Members (say launches) link through shared items (say payload ids). Each
member starts labelled with its own id; every round an item takes the
smallest label of its members, each member takes the smallest label of its
items, and then every member jumps to the label of its label (pointer
jumping), which shortens long chains geometrically. Rounds repeat until no
label changes, so the result is exact: every member ends labelled with the
smallest member id of its component.

Each round is a few aggregations and equi-joins. Aggregations combine on
the map side, so an item shared by a huge number of members sends one
partial minimum per partition; skewed join partitions are split by adaptive
execution. Labels are checkpointed every round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(edges: DataFrame, member: str = "member", item: str = "item") -> DataFrame:
    """``(member, label)`` for every member with at least one non-null item.

    ``label`` is the smallest member id in the member's connected component.
    """
    links = (edges.where(F.col(member).isNotNull() & F.col(item).isNotNull())
             .select(F.col(member).alias("m"), F.col(item).alias("i"))
             .distinct()
             .checkpoint(eager=True))
    labels = links.select("m").distinct().withColumn("label", F.col("m")).checkpoint(eager=True)
    while True:
        item_min = (links.join(labels, on="m").groupBy("i")
                    .agg(F.min("label").alias("ilabel")))
        member_min = (links.join(item_min, on="i").groupBy("m")
                      .agg(F.min("ilabel").alias("label")))
        hop = member_min.select(F.col("m").alias("_via"), F.col("label").alias("_next"))
        jumped = (member_min.join(hop, member_min["label"] == hop["_via"], "left")
                  .select("m", F.least("label", F.coalesce("_next", "label")).alias("label")))
        new_labels = jumped.checkpoint(eager=True)
        changed = (new_labels.join(labels.withColumnRenamed("label", "_old"), on="m")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = new_labels
        if changed == 0:
            break
    return labels.select(F.col("m").alias(member), "label")


def component_groups(edges: DataFrame, member: str = "member", item: str = "item",
                     min_size: int = 2) -> DataFrame:
    """``(member, group_id, group_size)`` for members in components of ``min_size`` or more."""
    labels = component_labels(edges, member, item)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, on="label")
            .where(F.col("group_size") >= min_size)
            .select(member, F.col("label").alias("group_id"), "group_size"))
