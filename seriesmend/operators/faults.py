"""Faults that parse as readings, and averages over uneven ones.

A series or device may hold a third of all rows, so nothing here orders a whole one in
a single task: rows are ordered inside time buckets, and only a few rows for each
bucket are carried on to its neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmend.operators.gaps import FillRule, Gap, _floor_div

HOUR_MS = 3_600_000
BUCKET_MS = 7 * 86_400_000
SERIES = ("device_id", "sensor_id")


def finite(clean: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose value is a number other than NaN and the infinities."""
    return clean.where(F.abs(value) < float("inf"))


def with_neighbours(df: DataFrame, series: Sequence[str] = SERIES, time: str = "ts_ms", value: str = "value", bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add ``before`` and ``after``: time and value (t, v) of the series' neighbouring rows, null at its ends."""
    point = F.struct(F.col(time).alias("t"), F.col(value).alias("v"))
    base = df.select(*series, time, value, _floor_div(F.col(time), bucket_ms).alias("_b"))
    inside = Window.partitionBy(*series, "_b").orderBy(time)
    buckets = Window.partitionBy(*series).orderBy("_b")
    edges = base.groupBy(*series, "_b").agg(F.min(point).alias("_first"), F.max(point).alias("_last"))
    edges = edges.select(*series, "_b", F.lag("_last").over(buckets).alias("_earlier"), F.lead("_first").over(buckets).alias("_later"))
    rows = base.withColumn("_before", F.lag(point).over(inside)).withColumn("_after", F.lead(point).over(inside)).join(edges, [*series, "_b"])
    return rows.select(*series, time, value, F.coalesce("_before", "_earlier").alias("before"), F.coalesce("_after", "_later").alias("after"))


def hourly_averages(clean: DataFrame, hold_ms: int = HOUR_MS) -> DataFrame:
    """Averages of each hour, weighted by how long each value holds.

    A finite value holds until the series' next one, for ``hold_ms`` (an hour at most) if that is
    later or missing. A hold that reaches into the next hour counts in both. Returns one row per series and hour
    with some value: hour_ms, covered_ms, mean_value, min_value and max_value.
    """
    if not 0 < hold_ms <= HOUR_MS:
        raise ValueError("hold_ms must be from 1 to an hour")
    start = F.col("ts_ms")
    held = with_neighbours(finite(clean)).withColumn("_end", F.least(start + hold_ms, F.col("after.t")))
    first = start - F.pmod(start, F.lit(HOUR_MS))
    parts = held.select(*SERIES, "value", start, "_end", F.explode(F.array(first, first + HOUR_MS)).alias("hour_ms"))
    time = F.least("_end", F.col("hour_ms") + HOUR_MS) - F.greatest("ts_ms", "hour_ms")
    parts = parts.withColumn("_time", time).where("_time > 0")
    covered = F.sum("_time")
    return parts.groupBy(*SERIES, "hour_ms").agg(
        covered.alias("covered_ms"),
        (F.sum(F.col("value").cast("double") * F.col("_time")) / covered).alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def stuck_sensors(clean: DataFrame, min_ms: int = 6 * HOUR_MS, min_readings: int = 6, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Longest stretches of equal valid values in a row that last ``min_ms`` and have ``min_readings``.

    NaN equals NaN, and zeros are equal. Runs are found in each time bucket; the first
    and last of a bucket may go on in others and are joined with these.
    """
    keys = [*SERIES, "_b"]
    inside, bucket = Window.partitionBy(*keys).orderBy("ts_ms"), Window.partitionBy(*keys)
    rows = clean.where(F.col("value").isNotNull()).select(*SERIES, "ts_ms", "value", _floor_div(F.col("ts_ms"), bucket_ms).alias("_b"))
    # Most readings are runs of their own. A run ends where the next begins, which needs no table of runs in memory.
    rows = rows.select("*", F.row_number().over(inside).alias("_n"), F.lag("ts_ms").over(inside).alias("_before"), F.lag("value").over(inside).alias("_was"))
    rows = rows.select("*", F.max("ts_ms").over(bucket).alias("_end"), F.count("*").over(bucket).alias("_rows"))
    runs = rows.where((F.col("_n") == 1) | (F.col("value") != F.col("_was"))).select(
        *keys,
        F.col("ts_ms").alias("start_ms"),
        F.coalesce(F.lead("_before").over(inside), "_end").alias("end_ms"),
        "value",
        (F.coalesce(F.lead("_n").over(inside), F.col("_rows") + 1) - F.col("_n")).alias("readings"),
        F.lead("_n").over(inside).isNull().alias("_closes"),
        (F.col("_n") == 1).alias("_opens"),
    )
    opens = F.col("_opens")
    edges, inner = runs.where(opens | F.col("_closes")), runs.where(~opens & ~F.col("_closes"))
    # At most two rows for each bucket. A bucket's last run is another than its first.
    ordered = Window.partitionBy(*SERIES).orderBy("start_ms")
    goes_on = opens & (F.col("value") == F.lag("value").over(ordered))
    edges = edges.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(ordered))
    joined = edges.groupBy(*SERIES, "_run").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.min("value").alias("value"), F.sum("readings").alias("readings")
    )
    columns = [*SERIES, "start_ms", "end_ms", "value", "readings"]
    found = joined.select(columns).union(inner.select(columns))
    return found.where((F.col("end_ms") - F.col("start_ms") >= min_ms) & (F.col("readings") >= min_readings))


def device_outages(readings: DataFrame, silence_ms: int = 9_000_000) -> DataFrame:
    """When no sensor of a device sent anything for over ``silence_ms``: start_ms, end_ms and interrupted.

    ``interrupted`` counts sensors with readings on both sides: those begun by the
    silence's start less those that had ended by then. Silences without any are left out.
    """
    rows = readings.where(F.col("ts_ms").isNotNull())
    # Times so close that no silence fits between them are one row each.
    spans = rows.groupBy("device_id", _floor_div(F.col("ts_ms"), silence_ms).alias("_b")).agg(F.min("ts_ms").alias("_first"), F.max("ts_ms").alias("start_ms"))
    following = F.lead("_first").over(Window.partitionBy("device_id").orderBy("_b"))
    silences = spans.select("device_id", "start_ms", following.alias("end_ms")).where(F.col("end_ms") - F.col("start_ms") > silence_ms)
    sensors = rows.groupBy(*SERIES).agg(F.min("ts_ms").alias("begin"), F.max("ts_ms").alias("end"))
    steps = sensors.select("device_id", F.inline(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))))
    steps = steps.groupBy("device_id", "at").agg(F.sum("step").alias("step")).withColumn("end_ms", F.lit(None).cast("long"))
    events = steps.unionByName(silences.select("device_id", F.col("start_ms").alias("at"), F.lit(0).cast("long").alias("step"), "end_ms"))
    sweep = Window.partitionBy("device_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("interrupted", F.sum("step").over(sweep)).where("end_ms is not null and interrupted > 0")
    return swept.select("device_id", F.col("at").alias("start_ms"), "end_ms", "interrupted")


def backtest_fill(clean: DataFrame, step_ms: int, rules: dict[str, FillRule]) -> DataFrame:
    """How well each rule restores known readings: every one between two others is hidden once, alone.

    The gap between its neighbours is filled as an interior one; the added row nearest in
    time, the earlier of two, is the estimate. Returns per series and method: hidden, restored (hidden readings
    whose gap is long enough for a row), and the mean and greatest absolute error of these.
    """
    t0, t1 = F.col("before.t"), F.col("after.t")
    n = _floor_div(t1 - t0, step_ms) - 1
    hidden = with_neighbours(finite(clean)).where(t0.isNotNull() & t1.isNotNull()).withColumn("_n", n)
    nearest = _floor_div(2 * (F.col("ts_ms") - t0) + step_ms - 1, 2 * step_ms)
    gap = Gap(t0, t1, F.col("before.v"), F.col("after.v"), F.least(F.greatest(nearest, F.lit(1)), F.col("_n")), F.col("_n"))
    restored = F.col("_n") >= 1
    errors = {name: F.when(restored, F.abs(rule.interior(gap).cast("double") - F.col("value").cast("double"))) for name, rule in rules.items()}
    hidden = hidden.select(*SERIES, restored.alias("_restored"), *[error.alias(f"_{name}") for name, error in errors.items()])
    measured = [F.struct(F.lit(name).alias("method"), F.avg(f"_{name}").alias("mean_abs_error"), F.max(f"_{name}").alias("max_abs_error")) for name in rules]
    counts = hidden.groupBy(*SERIES).agg(F.count("*").alias("hidden"), F.count_if("_restored").alias("restored"), F.array(*measured).alias("_methods"))
    return counts.select(*SERIES, "hidden", "restored", F.inline("_methods")).select(*SERIES, "method", "hidden", "restored", "mean_abs_error", "max_abs_error")
