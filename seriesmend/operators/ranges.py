"""Equi-depth cut points over a key and range labels for rows.

Cut ``i`` of ``R`` ranges over ``N`` sorted keys (repeats kept) is the key at
zero-based index ``round(i*N/R)`` with halves up, clamped to ``N-1``. A key
holding more than ``1/R`` of the rows can be picked twice; repeated cuts are
dropped, so fewer than ``R-1`` cuts may result. A row's range is the number
of cuts at or below its key, so a key equal to a cut goes right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmend.operators.ranks import running_before


def _candidate_index(i: Column, n: Column, r: int) -> Column:
    idx = F.floor((F.lit(2) * n * i + F.lit(r)) / F.lit(2 * r)).cast("long")
    return F.least(idx, n - 1)


def cuts_from_counts(counts: DataFrame, key: str, weight: str, ranges: int, exact_order: bool = True) -> DataFrame:
    """Cut points from per-key weights: ``cut, range_no``.

    With ``exact_order`` the running sums are distributed (see ``ranks``);
    otherwise ``counts`` must be small and bounded (a sample summary) and one
    window orders it.
    """
    if ranges < 1:
        raise ValueError("ranges must be >= 1")
    if exact_order:
        total = running_before(counts, [key], F.col(weight), out="_before", total_out="_n")
    else:
        total = counts.withColumn(
            "_before",
            F.coalesce(F.sum(weight).over(Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        ).withColumn("_n", F.sum(weight).over(Window.partitionBy()))
    hit = F.exists(
        F.sequence(F.lit(1), F.lit(max(ranges - 1, 1))),
        lambda i: (F.lit(ranges) > 1)
        & (F.col("_before") <= _candidate_index(i, F.col("_n"), ranges))
        & (_candidate_index(i, F.col("_n"), ranges) < F.col("_before") + F.col(weight)),
    )
    cuts = total.filter(hit).select(F.col(key).alias("cut"))
    # At most ranges - 1 cuts remain, so ordering them in one task is bounded.
    return cuts.withColumn("range_no", F.row_number().over(Window.orderBy("cut")).cast("int"))


def range_boundaries(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """Exact equi-depth cuts over every row's ``key``: ``cut, range_no``.

    Keys are counted with a map-side combined aggregation first, so the
    ordering work is per distinct key, not per row.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    return cuts_from_counts(counts, key, "_c", ranges)


def collect_cuts(cuts: DataFrame) -> list:
    """The cut values in order; a cut table holds at most ``ranges - 1`` rows."""
    return [r.cut for r in cuts.orderBy("cut").collect()]


def range_id(key: Column, cuts: list) -> Column:
    """Number of cuts at or below ``key``, a literal list of at most R-1 values."""
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(c) for c in cuts])
    return F.size(F.filter(arr, lambda c: c <= key)).cast("int")


def assign_ranges(df: DataFrame, key: str, cuts: DataFrame, out: str = "range_id") -> DataFrame:
    """Label rows with their key's range under the given cut table."""
    return df.withColumn(out, range_id(F.col(key), collect_cuts(cuts)))


def approx_range_boundaries(df: DataFrame, key: str, ranges: int, id_col: str, sample_rows: int = 200_000, seed: int = 0) -> DataFrame:
    """Approximate equi-depth cuts from a hash sample of about ``sample_rows`` rows.

    The sample is a Bernoulli draw on a hash of ``id_col``, independent of the
    key; with 200,000 sampled rows the rank error of every cut stays far below
    1% of N (Dvoretzky-Kiefer-Wolfowitz). The sampled key counts are bounded
    by the sample size, so one window orders them.
    """
    n = df.count()
    if n == 0:
        return df.sparkSession.createDataFrame([], "cut string, range_no int")
    rate = min(1.0, sample_rows / n)
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)).cast("double") / float(1 << 52))
    sample = df.filter(u < rate)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    return cuts_from_counts(counts, key, "_c", ranges, exact_order=False)


def order_readings(df: DataFrame, order: str = "device", partitions: int | None = None,
                   device: str = "device_id", sensor: str = "sensor_id", time: str = "ts_ms") -> DataFrame:
    """Range-cut by device, then sort inside each part.

    ``device`` order gives a total order across parts; ``sensor`` order
    (sensor, device, time) holds inside each part, and across parts only with
    one part. A device never spans two parts either way.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, device)
    if order == "device":
        return ranged.sortWithinPartitions(device, sensor, time)
    if order == "sensor":
        return ranged.sortWithinPartitions(sensor, device, time)
    raise ValueError(f"order must be 'device' or 'sensor', got {order!r}")
