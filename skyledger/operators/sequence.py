"""Positions and rolling frames within ordered groups, without hot tasks.

A window partitioned by a group key sends a whole group to one task, so one
hot key (say a rocket that flies a third of all launches) becomes one task
holding a third of the data. These operators split every group instead:

1. Range-partition the rows on ``group + order`` and sort within partitions.
   A large group then spans many consecutive partitions, and within each
   partition the rows of a group are contiguous and in order.
2. Tag rows with their partition and ``monotonically_increasing_id`` (which
   counts consecutively within a partition) and checkpoint, so the tags are
   fixed for every later use and survive executor loss.
3. Count each (partition, group) block. A group has at most one block per
   partition, so a window over the blocks of a group is bounded by the
   number of partitions; it gives each block its offset in the group.
4. A row's position is its block offset plus its distance from the block's
   first id. The join back is keyed by (partition, group), which carries no
   skew even when one group spans every partition.

Rolling frames over the last ``k`` positions then use buckets of a fixed
number of positions plus a halo of the ``k - 1`` positions before each
bucket, so every window task holds at most ``bucket_rows + k - 1`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def positions(df: DataFrame, group: list[str], order: list[str], name: str = "pos",
              partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group's order.

    ``group + order`` must identify rows uniquely for positions to be stable.
    """
    n = partitions or _partitions(df)
    keys = [F.col(c) for c in group + order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    blocks = (tagged.groupBy("_pid", *group)
              .agg(F.count(F.lit(1)).alias("_size"), F.min("_mid").alias("_first")))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    placed = tagged.join(blocks.drop("_size"), on=["_pid", *group], how="inner")
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long")
    return placed.withColumn(name, pos).drop("_pid", "_mid", "_first", "_offset")


def rolling(df: DataFrame, group: list[str], pos: str, rows: int,
            aggregates: dict[str, Column], bucket_rows: int = 10000) -> DataFrame:
    """Aggregate each row with up to ``rows - 1`` rows before it in its group.

    ``pos`` is a 0-based position column (see :func:`positions`);
    ``aggregates`` maps output names to aggregate expressions evaluated over
    the frame. Returns ``df``'s columns plus the aggregates.
    """
    halo = rows - 1
    if halo >= bucket_rows:
        raise ValueError("bucket_rows must exceed the frame length")
    bucket = F.floor(F.col(pos) / bucket_rows)
    home = df.withColumn("_bucket", bucket).withColumn("_halo", F.lit(False))
    # Rows near a bucket's end are copied into the next bucket as context.
    spill = (df.where(F.col(pos) % bucket_rows >= bucket_rows - halo)
             .withColumn("_bucket", bucket + 1).withColumn("_halo", F.lit(True)))
    both = home.unionByName(spill)
    frame = Window.partitionBy(*group, "_bucket").orderBy(pos).rowsBetween(-halo, 0)
    out = both.select("*", *[agg.over(frame).alias(name) for name, agg in aggregates.items()])
    return out.where(~F.col("_halo")).drop("_bucket", "_halo")
