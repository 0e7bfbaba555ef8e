"""What a series looks like: its own cadence, the spread of its values, and values far off their neighbours.

A series may hold a third of all rows, so none is ordered as a whole in one task. Rows are
ordered inside buckets of time, value or position, and sums over buckets place them in the series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmend.operators.faults import BUCKET_MS, SERIES, finite, with_neighbours
from seriesmend.operators.gaps import _floor_div

MINUTE_MS = 60_000
BLOCK_ROWS = 4096


def own_cadence(clean: DataFrame, unit_ms: int = MINUTE_MS) -> DataFrame:
    """Per series with two readings or more, ``step_ms``: the most frequent time from one to the next.

    Times are rounded to the nearest multiple of ``unit_ms``, halves up, and are at least
    one unit. Of equally frequent ones the shortest counts.
    """
    apart = F.col("after.t") - F.col("ts_ms")
    units = F.greatest(_floor_div(apart + unit_ms // 2, unit_ms), F.lit(1))
    steps = with_neighbours(clean).where("after is not null").groupBy(*SERIES, (units * unit_ms).alias("step_ms")).agg(F.count("*").alias("_n"))
    return steps.groupBy(*SERIES).agg(F.min(F.struct(-F.col("_n"), "step_ms"))["step_ms"].alias("step_ms"))


def _value_bucket(value: Column) -> Column:
    """Sixteen buckets for each power of two, in the values' order: under a million float32 values share one."""
    size = F.floor(F.log2(F.abs(value).cast("double")) * 16) + 16 * 150
    return F.when(value == 0, 0).otherwise(F.signum(value) * size).cast("int")


def profile_series(clean: DataFrame) -> DataFrame:
    """Per series: time span, unreadable values, and the range and distribution of the finite ones.

    Of n finite values in order, repeats included, the quartiles and the median stand at places
    ceil(n/4), ceil(n/2) and ceil(3n/4), so each is a value that occurs. A series without
    finite values has nulls there and 0 distinct values.
    """
    keys = [*SERIES, "_b"]
    is_finite = F.coalesce(F.abs("value") < float("inf"), F.lit(False))
    values = clean.groupBy(*SERIES, "value").agg(F.count("*").alias("_n"), F.min("ts_ms").alias("_first"), F.max("ts_ms").alias("_last"))
    values = values.withColumn("_finite", is_finite).withColumn("_b", F.when(is_finite, _value_bucket(F.col("value"))))
    buckets, whole = Window.partitionBy(*SERIES).orderBy("_b"), Window.partitionBy(*SERIES)
    sums = values.where("_finite").groupBy(*keys).agg(F.sum("_n").alias("_in"))
    lower = F.coalesce(F.sum("_in").over(buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = sums.select(*keys, lower.alias("_lower"), F.sum("_in").over(whole).alias("_total"))
    inside = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Values that are not finite have no bucket and so meet no sums.
    placed = values.withColumn("_upto", F.when(F.col("_finite"), F.sum("_n").over(inside))).join(sums, keys, "left")
    last = F.col("_lower") + F.col("_upto")

    def at(quarters: int) -> Column:
        place = _floor_div(quarters * F.col("_total") + 3, 4)
        return F.max(F.when((place <= last) & (place > last - F.col("_n")), F.col("value")))

    number = F.when(F.col("_finite"), F.col("value"))
    count = F.when(F.col("_finite"), F.col("_n"))
    return placed.groupBy(*SERIES).agg(
        F.min("_first").alias("first_ms"),
        F.max("_last").alias("last_ms"),
        F.sum("_n").alias("readings"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("invalid"),
        F.sum(F.when(F.col("value").isNotNull() & ~F.col("_finite"), F.col("_n")).otherwise(0)).alias("not_finite"),
        F.count_if("_finite").alias("distinct_values"),
        F.min(number).alias("min_value"),
        at(1).alias("lower_quartile"),
        at(2).alias("median"),
        at(3).alias("upper_quartile"),
        F.max(number).alias("max_value"),
        (F.sum(number.cast("double") * count) / F.sum(count)).alias("mean"),
    )


def numbered_rows(df: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add ``_place``: each row's place in its series by time, from 0."""
    keys = [*SERIES, "_b"]
    base = df.withColumn("_b", _floor_div(F.col("ts_ms"), bucket_ms))
    earlier = Window.partitionBy(*SERIES).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = base.groupBy(*keys).agg(F.count("*").alias("_n")).select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy("ts_ms")) - 1
    return base.withColumn("_inside", inside).join(sizes, keys).withColumn("_place", F.col("_earlier") + F.col("_inside")).drop("_b", "_inside", "_earlier")


def _median(values: Column) -> Column:
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def spike_readings(clean: DataFrame, around: int = 5, times: float = 5.0, part: int = 100) -> DataFrame:
    """Finite readings far off their neighbours: up to ``around`` finite ones before and as many after.

    ``median`` is that of the reading and its neighbours, ``spread`` the median of their distances from it.
    A spike lies more than ``times`` spreads off, and by more than one ``part``-th of the median's size.
    """
    if not 0 < around < BLOCK_ROWS // 2:
        raise ValueError(f"around must be from 1 to {BLOCK_ROWS // 2 - 1}, got {around}")
    rows = numbered_rows(finite(clean).select(*SERIES, "ts_ms", "value"))
    # Rows near the border of a block of places are copied to the next one, as neighbours only.
    own = _floor_div(F.col("_place"), BLOCK_ROWS)
    reached = F.sequence(_floor_div(F.col("_place") - around, BLOCK_ROWS), _floor_div(F.col("_place") + around, BLOCK_ROWS))
    blocks = rows.withColumn("_own", own).withColumn("_block", F.explode(reached))
    near = Window.partitionBy(*SERIES, "_block").orderBy("_place").rowsBetween(-around, around)
    judged = blocks.withColumn("_near", F.collect_list(F.col("value").cast("double")).over(near)).where("_block = _own")
    judged = judged.withColumn("median", _median(F.col("_near")))
    judged = judged.withColumn("spread", _median(F.transform("_near", lambda v: F.abs(v - F.col("median")))))
    off = F.abs(F.col("value").cast("double") - F.col("median"))
    far = (off > times * F.col("spread")) & (off * part > F.abs("median"))
    return judged.where(far).select(*SERIES, "ts_ms", "value", "median", "spread")
