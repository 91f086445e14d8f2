"""Exact ordered prefix sums within groups, without putting a group in one task.

A window ``partitionBy(group).orderBy(...)`` sorts and buffers each group in
a single task. When one group (one day, say) holds a large share of all
rows, that task is the whole job. ``prefix_sums_within`` computes the same
running sums with the work spread over range partitions:

1. range-partition on (group, order); Spark samples the full sort key, so a
   hot group is cut into many contiguous pieces, each in its own task;
2. checkpoint that layout (a reliable checkpoint in the shared folder),
   which fixes each row's partition for both uses below;
3. per partition, the running sum within its piece of each group;
4. per (group, partition), the piece total: at most partitions + groups
   rows; their running sum in partition order is each piece's offset.

A row's sum of everything before it in its group is its piece offset plus
its running sum within the piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnscope.plans.workspace import shared_folder

# The piece table has at most (partitions + groups) rows; it is broadcast
# when it is at most this large, and joined by shuffle otherwise.
MAX_BROADCAST_PIECES = 1_000_000


def prefix_sums_within(
    df: DataFrame,
    group: str,
    order: list[Column],
    weight: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_before`` (sum of ``weight`` over rows strictly earlier in the group's order)
    and ``_total`` (the group's sum). Rows equal in the order are taken in an
    arbitrary but fixed sequence. ``weight`` defaults to 1, which makes
    ``_before`` the 0-based row position. Rows with a null group are dropped.
    """
    spark = df.sparkSession
    shared_folder(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = weight if weight is not None else F.lit(1)
    ranged = (
        df.where(F.col(group).isNotNull())
        .withColumn("_w", w.cast("double"))
        .repartitionByRange(n, F.col(group), *order)
        .withColumn("_piece", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    earlier = Window.partitionBy(group, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(earlier), F.lit(0.0)))
    pieces = ranged.groupBy(group, "_piece").agg(F.sum("_w").alias("_piece_sum"))
    before_piece = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_offset", F.coalesce(F.sum("_piece_sum").over(before_piece), F.lit(0.0))).withColumn(
        "_total", F.sum("_piece_sum").over(Window.partitionBy(group))
    )
    pieces = pieces.select(group, "_piece", "_offset", "_total")
    if pieces.count() <= MAX_BROADCAST_PIECES:
        pieces = F.broadcast(pieces)
    out = local.join(pieces, [group, "_piece"])
    return out.withColumn("_before", F.col("_offset") + F.col("_local")).drop("_w", "_piece", "_local", "_offset")
