"""Keep the first-arrived copy of every reading key.

Deduplication is a grouped ``min`` over a struct led by the arrival order, so
Spark combines copies map-side before the shuffle: a key sent a billion times
still moves one row per map task. The first copy wins *before* its value is
looked at, so an unreadable first copy hides a readable later one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmend.functions.values import parse_float32


def first_arrival(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the row smallest in ``order_by``, with ``keep`` columns.

    ``order_by`` must make rows of one key distinct (an arrival number, or the
    file and line of a landed line).
    """
    carried = [c for c in list(order_by) + list(keep) if c not in keys]
    if len(order_by) == 1:
        # min and min_by keep fixed-width buffers, so Spark can hash-aggregate.
        (o,) = order_by
        aggs = [F.min(o).alias(o)] + [F.min_by(c, o).alias(c) for c in carried if c != o]
        return df.groupBy(*keys).agg(*aggs).select(*keys, *carried)
    # Text in the order makes Spark sort the rows before it combines copies. A task of the scan may hold
    # many millions of lines, as they compress well, so the rows are first dealt out in parts of even size.
    dealt = df.select(*keys, *carried).hint("rebalance", *[F.col(c) for c in order_by])
    winner = F.min(F.struct(*[F.col(c) for c in carried])).alias("_first")
    return dealt.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in carried])


def dedup_readings(
    readings: DataFrame,
    keys: Sequence[str] = ("device_id", "sensor_id", "ts_ms"),
    order_by: str = "seq",
    raw_value: str = "raw_value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """First copy per reading key, its raw value unchanged."""
    return first_arrival(readings, keys, [order_by], [raw_value, *keep])


def clean_readings(
    readings: DataFrame,
    keys: Sequence[str] = ("device_id", "sensor_id", "ts_ms"),
    order_by: str = "seq",
    raw_value: str = "raw_value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Filling off: one row per key, the first copy's value as float32 or null.

    The value is parsed before the shuffle, so four bytes travel instead of text.
    """
    parsed = readings.withColumn("value", parse_float32(raw_value))
    return first_arrival(parsed, keys, [order_by], ["value", *keep])


def _canonical(value: Column) -> Column:
    # One token per distinct parsed value: NaN equals NaN, invalid is its own
    # value, and every spelling of one float32 maps to the same token.
    # Float.toString is exact for float32, and 0.0 equals -0.0.
    return (
        F.when(value.isNull(), F.lit("invalid"))
        .when(F.isnan(value), F.lit("nan"))
        .when(value == 0, F.lit("0"))
        .otherwise(value.cast("string"))
    )


def duplicate_conflicts(
    readings: DataFrame,
    keys: Sequence[str] = ("device_id", "sensor_id", "ts_ms"),
    order_by: str = "seq",
    raw_value: str = "raw_value",
) -> DataFrame:
    """Reading keys sent more than once: copies, the winning seq, disagreement.

    Copies disagree when their parsed values are not all equal. The min and max
    of a canonical token decide that in one partial aggregation.
    """
    token = _canonical(parse_float32(raw_value))
    agg = readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(order_by).alias("kept_seq"),
        F.min(token).alias("_lo"),
        F.max(token).alias("_hi"),
    )
    return agg.filter(F.col("copies") >= 2).select(
        *keys, "copies", "kept_seq", (F.col("_lo") != F.col("_hi")).alias("conflict")
    )
