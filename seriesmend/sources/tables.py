"""Parquet tables with an input-parallelism guard.

Parsing and partial aggregation run in the scan's tasks, so a table stored as
one large row group would be parsed by one task. When a scan yields fewer
partitions than the cluster's default parallelism, rows are hash-spread on
their unique first column (an id) before any per-row work; on a large input
with many splits the guard does nothing and adds no shuffle. Filters and
column pruning still reach the scan, because Catalyst pushes both through a
repartition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Hash-spread ``df`` over the default parallelism when it has fewer splits."""
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key or df.columns[0])


def read_table(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    return spread(spark.read.parquet(path), key)
