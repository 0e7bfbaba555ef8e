"""Global running sums and positions without a single-partition window.

An unpartitioned window sends every row to one task. Instead rows are range
partitioned on the order columns (Spark samples to cut even ranges, so a hot
key prefix is split), sorted inside each partition and checkpointed, which
freezes the ranges. A running sum inside each partition plus the totals of
all earlier partitions (one small row per partition, broadcast) gives the
global running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmend.session import checkpoint_root


def running_before(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    weight: Column | None = None,
    partitions: int | None = None,
    out: str = "before",
    total_out: str | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (default 1) over all rows strictly
    earlier in the global order of ``order_cols``, which must be unique per row (columns may carry ``.desc()``).
    ``total_out`` names an optional column holding the sum over all rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.withColumn("_w", (weight if weight is not None else F.lit(1)).cast("long"))
        .repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
    # One row per partition: at most n_parts rows, so broadcasting is bounded.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part")
        .agg(F.sum("_w").alias("_pw"))
        .select(
            "_part",
            F.coalesce(F.sum("_pw").over(earlier), F.lit(0)).alias("_off"),
            F.sum("_pw").over(Window.partitionBy()).cast("long").alias("_total"),
        )
    )
    joined = ranged.join(F.broadcast(offsets), "_part")
    joined = joined.withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
    if total_out:
        joined = joined.withColumnRenamed("_total", total_out)
    return joined.drop("_w", "_part", "_local", "_off", "_total")


def positions(
    df: DataFrame, order_cols: Sequence[str | Column], out: str = "pos", partitions: int | None = None, keep_together: int | None = None
) -> DataFrame:
    """0-based rank of every row in the global order of unique ``order_cols``.

    The result's partitions follow that order, and so do the rows in each. Rows
    that agree on the first ``keep_together`` order columns share a partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order_cols[:keep_together]).sortWithinPartitions(*order_cols)
    # The generated id holds the partition above bit 33 and the row's place in it below.
    placed = ranged.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_id", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: at most n_parts rows, so one task orders them and broadcasting is bounded.
    offsets = placed.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    joined = placed.join(F.broadcast(offsets), part == F.col("_part"))
    return joined.withColumn(out, F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_id", "_part", "_before")
