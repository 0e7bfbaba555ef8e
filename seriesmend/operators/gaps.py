"""Gap detection and filling for deduplicated readings.

A series is ordered by time. Each row closes at most one gap:

* a valid row with an earlier valid row closes an *interior* gap
  ``n = (t1 - t0) div u - 1`` rows at ``t0 + k*u``, ``k = 1..n``;
* the first valid row of a series whose first row is invalid closes a
  *leading* gap, ``n = (t1 - t0) div u`` rows at ``t0 + k*u``, ``k = 0..n-1``;
* an invalid last row after a valid row closes a *trailing* gap,
  ``n = (t1 - t0) div u`` rows at ``t0 + k*u``, ``k = 1..n``;
* an invalid last row of a series with no valid row and at least two rows
  closes an *all_invalid* gap, ``(t1 - t0) div u + 1`` rows from ``t0``.

The grid restarts at each gap's left end, valid rows keep their own times and
invalid rows never appear in the output.

Distribution: the previous valid row is a running window, but a window over
whole series would give one task a series that holds a third of the data. So
each series is cut into time buckets of ``bucket_ms``; the running window runs
per (series, bucket), and a small per-bucket summary (first time, last valid
point) carried across buckets by a second window supplies what a row cannot
see inside its bucket. Rows per task are bounded by the bucket width, and the
summary has one row per non-empty bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmend.functions.timestamps import utc_day

KINDS = ("interior", "leading", "trailing", "all_invalid")
# Fill rows are generated in blocks so that no array grows with the gap size.
_BLOCK = 4096
# The blocks of gaps with more rows are dealt out to all tasks.
LONG_GAP = 1 << 22
_CENTURY_MS = 36_525 * 86_400_000


@dataclass(frozen=True)
class Gap:
    """Columns describing one added row: the gap's ends and the step number."""

    t0: Column
    t1: Column
    v0: Column
    v1: Column
    k: Column
    n: Column


ValueRule = Callable[[Gap], Column]


@dataclass(frozen=True)
class FillRule:
    """How added rows get their values, one rule per kind of gap."""

    interior: ValueRule
    leading: ValueRule
    trailing: ValueRule
    all_invalid: ValueRule

    def value(self, kind: Column, gap: Gap) -> Column:
        out = F.lit(None).cast("float")
        for name in reversed(KINDS):
            out = F.when(kind == name, getattr(self, name)(gap).cast("float")).otherwise(out)
        return out


def _const(c: float) -> ValueRule:
    return lambda g: F.lit(c).cast("float")


def linear_step(g: Gap) -> Column:
    """``v0 + ((v1 - v0) / (n + 1)) * k`` with every operation rounded to float32.

    Spark divides in double; rounding a double quotient of two float32 values
    to float32 gives the correctly rounded float32 quotient.
    """
    diff = g.v1 - g.v0
    quotient = (diff.cast("double") / (g.n + 1).cast("float").cast("double")).cast("float")
    return g.v0 + quotient * g.k.cast("float")


def constant_rule(c: float = 1.0) -> FillRule:
    """Every added row gets ``c``."""
    return FillRule(_const(c), _const(c), _const(c), _const(c))


def previous_rule(c: float = 1.0) -> FillRule:
    """Repeat the last valid value; leading rows take the first valid value."""
    return FillRule(lambda g: g.v0, lambda g: g.v1, lambda g: g.v0, _const(c))


def linear_rule(c: float = 1.0) -> FillRule:
    """Equal steps by step number; the ends copy the nearest value."""
    return FillRule(linear_step, lambda g: g.v1, lambda g: g.v0, _const(c))


# Method names: ours, then the option spellings of the original job.
METHODS = {
    "constant": constant_rule,
    "previous": previous_rule,
    "linear": linear_rule,
    "default": constant_rule,
    "last": previous_rule,
    "linage": linear_rule,
}


def fill_rule(method: str | FillRule, constant: float = 1.0) -> FillRule:
    """Resolve a method name (case-insensitive) or pass a rule through."""
    if isinstance(method, FillRule):
        return method
    try:
        return METHODS[method.lower()](constant)
    except KeyError:
        raise ValueError(f"unknown fill method {method!r}; use one of {sorted(METHODS)}") from None


def _floor_div(a: Column, d: int | Column) -> Column:
    # Exact floor division of longs: the numerator is a multiple of d first.
    return ((a - F.pmod(a, F.lit(d))) / F.lit(d)).cast("long")


def time_bucket(step_ms: int, time: str = "ts_ms", bucket_ms: int | None = None) -> Column:
    """The time bucket of a row, in which ``annotate_gaps`` looks for the previous valid row."""
    # A week at most, so that a coarse cadence does not put a whole dense series into one window group.
    width = bucket_ms or min(step_ms * _BLOCK, 7 * 86_400_000)
    # The bucket of a non-null time is never null; coalesce says so to Catalyst,
    # which then infers no bucket filter below the input, so inputs annotated
    # at several widths keep one identical plan (and one shared shuffle).
    return F.coalesce(_floor_div(F.col(time), width), F.lit(0).cast("long"))


def _check_step(step_ms: int) -> None:
    if not isinstance(step_ms, int) or isinstance(step_ms, bool) or step_ms < 1:
        raise ValueError(f"step_ms must be an integer >= 1, got {step_ms!r}")


def annotate_gaps(
    df: DataFrame,
    step_ms: int,
    series: Sequence[str] = ("device_id", "sensor_id"),
    time: str = "ts_ms",
    value: str = "value",
    carry: Sequence[str] = (),
    kinds: Sequence[str] = KINDS,
    bucket_ms: int | None = None,
    max_fill_rows: int | None = None,
    cadences: DataFrame | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Every input row with the gap it closes: ``_kind, _t0, _t1, _v0, _v1, _n``.

    ``df`` holds one row per (series, time); ``value`` is null for an invalid
    reading. ``_n`` is 0 when the row closes no gap of the selected ``kinds``.
    ``cadences`` (the series and its ``step_ms``) gives each series its own cadence, which
    its rows then carry; ``step_ms`` is the shortest that occurs. ``bucket`` names a column of
    ``df`` that already holds each row's ``time_bucket``: rows stored by series and bucket need no shuffle.
    """
    _check_step(step_ms)
    unknown = set(kinds) - set(KINDS)
    if unknown:
        raise ValueError(f"unknown gap kinds {sorted(unknown)}")
    t = F.col(time)
    # Rows without a full key are not readings. Saying so explicitly makes the
    # row and summary branches below identical, so they share one shuffle.
    keyed = F.col(time).isNotNull()
    for c in series:
        keyed = keyed & F.col(c).isNotNull()
    if bucket is None:
        base = df.select(*series, time, value, *carry).filter(keyed).withColumn("_b", time_bucket(step_ms, time, bucket_ms))
    else:
        base = df.select(*series, time, value, *carry, F.col(bucket).alias("_b")).filter(keyed)
    point = F.when(F.col(value).isNotNull(), F.struct(t.alias("t"), F.col(value).alias("v")))

    in_bucket = Window.partitionBy(*series, "_b").orderBy(time)
    rows = base.select(
        "*",
        F.last(point, ignorenulls=True).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_pv_local"),
        F.lead(t).over(in_bucket).alias("_next_local"),
    )

    by_bucket = Window.partitionBy(*series).orderBy("_b")
    summary = (
        base.groupBy(*series, "_b")
        .agg(F.min(time).alias("_bfirst"), F.max(point).alias("_blast"))
        .select(
            *series,
            "_b",
            F.last("_blast", ignorenulls=True).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
            F.min("_bfirst").over(by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_sfirst"),
            F.lead("_b").over(by_bucket).isNull().alias("_last_bucket"),
        )
    )

    step, own = F.lit(step_ms), []
    if cadences is not None:
        # Joined to the buckets, as rows of a series would all meet its cadence in one task.
        step, own = F.col("step_ms"), ["step_ms"]
        summary = summary.join(cadences.select(*series, *own), list(series), "left")

    j = rows.join(summary, on=[*series, "_b"], how="inner")
    pv = F.coalesce(F.col("_pv_local"), F.col("_prior"))
    valid = F.col(value).isNotNull()
    is_last = F.col("_next_local").isNull() & F.col("_last_bucket")
    after_first = t > F.col("_sfirst")
    kind = (
        F.when(valid & pv.isNotNull(), F.lit("interior"))
        .when(valid & after_first, F.lit("leading"))
        .when(~valid & is_last & pv.isNotNull(), F.lit("trailing"))
        .when(~valid & is_last & after_first, F.lit("all_invalid"))
    )
    j = j.withColumn("_kind", kind)
    from_prev = F.col("_kind").isin("interior", "trailing")
    t0 = F.when(from_prev, pv["t"]).otherwise(F.col("_sfirst"))
    span = _floor_div(t - t0, step)
    n = (
        F.when(F.col("_kind") == "interior", span - 1)
        .when(F.col("_kind") == "all_invalid", span + 1)
        .when(F.col("_kind").isNotNull(), span)
    )
    n = F.when(F.col("_kind").isin(*kinds), F.greatest(n, F.lit(0))).otherwise(F.lit(0)).cast("long")
    if max_fill_rows is not None:
        n = F.when(n > max_fill_rows, F.raise_error(F.lit(f"a gap needs more than {max_fill_rows} rows"))).otherwise(n).cast("long")
    return j.select(
        *series,
        time,
        value,
        *carry,
        *own,
        F.when(F.col("_kind").isin(*kinds), F.col("_kind")).alias("_kind"),
        t0.alias("_t0"),
        t.alias("_t1"),
        F.when(from_prev, pv["v"]).cast("float").alias("_v0"),
        F.when(F.col("_kind").isin("interior", "leading"), F.col(value)).cast("float").alias("_v1"),
        n.alias("_n"),
    )


def find_gaps(annotated: DataFrame, series: Sequence[str] = ("device_id", "sensor_id")) -> DataFrame:
    """One row per gap that adds rows: ``kind, t0, t1, v0, v1, n``."""
    return annotated.filter(F.col("_n") > 0).select(
        *series,
        F.col("_kind").alias("kind"),
        F.col("_t0").alias("t0"),
        F.col("_t1").alias("t1"),
        F.col("_v0").alias("v0"),
        F.col("_v1").alias("v1"),
        F.col("_n").alias("n"),
    )


def expand_gaps(
    annotated: DataFrame,
    step_ms: int | Column,
    rule: FillRule,
    series: Sequence[str] = ("device_id", "sensor_id"),
    time: str = "ts_ms",
    value: str = "value",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Valid rows (origin ``observed``) plus the rows every gap adds.

    Position 0 of each row's sequence is the row itself, kept when valid;
    positions 1..n are its gap's rows. Two generators bound the arrays.
    """
    return _expand_blocks(_blocks(annotated), step_ms, rule, series, time, value, carry)


def _blocks(annotated: DataFrame) -> DataFrame:
    return annotated.withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("long"), _floor_div(F.col("_n"), _BLOCK))))


def _expand_blocks(
    blocks: DataFrame, step_ms: int | Column, rule: FillRule, series: Sequence[str], time: str, value: str, carry: Sequence[str]
) -> DataFrame:
    n = F.col("_n")
    lo = F.col("_blk") * _BLOCK
    idx = blocks.withColumn("_i", F.explode(F.sequence(lo, F.least(lo + (_BLOCK - 1), n))))
    idx = idx.filter((F.col("_i") > 0) | F.col(value).isNotNull())
    kind = F.col("_kind")
    k = F.when(kind.isin("leading", "all_invalid"), F.col("_i") - 1).otherwise(F.col("_i"))
    gap = Gap(F.col("_t0"), F.col("_t1"), F.col("_v0"), F.col("_v1"), k, n)
    added = F.col("_i") > 0
    return idx.select(
        *series,
        F.when(added, F.col("_t0") + k * F.lit(step_ms)).otherwise(F.col(time)).alias(time),
        F.when(added, rule.value(kind, gap)).otherwise(F.col(value)).cast("float").alias(value),
        F.when(added, kind).otherwise(F.lit("observed")).alias("origin"),
        *carry,
    )


def fill_gaps(
    df: DataFrame,
    step_ms: int,
    method: str | FillRule = "previous",
    constant: float = 1.0,
    kinds: Sequence[str] = KINDS,
    series: Sequence[str] = ("device_id", "sensor_id"),
    time: str = "ts_ms",
    value: str = "value",
    carry: Sequence[str] = (),
    bucket_ms: int | None = None,
    max_fill_rows: int | None = None,
    long_gap: int | None = None,
    cadences: DataFrame | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Complete series: valid rows plus filled gaps of the chosen kinds.

    ``df`` has one row per (series, time), ``value`` null when invalid. Rows of a
    gap with more than ``long_gap`` of them are generated by many tasks, which costs a
    few small stages. By default that holds from 4 million rows, at cadences where a
    century has more: one task can fill longer gaps of coarser cadences.

    With ``cadences`` (one row per series: its columns and ``step_ms``), every series is filled at
    its own cadence, which the result's rows carry; ``step_ms`` is then the shortest of them.
    ``bucket`` is as in ``annotate_gaps``.
    """
    rule = fill_rule(method, constant)
    annotated = annotate_gaps(df, step_ms, series, time, value, carry, kinds, bucket_ms, max_fill_rows, cadences, bucket)
    step, kept = (step_ms, carry) if cadences is None else (F.col("step_ms"), [*carry, "step_ms"])
    deal = long_gap is not None or _CENTURY_MS // step_ms > LONG_GAP
    long_gap = long_gap or LONG_GAP
    if not deal or (max_fill_rows is not None and max_fill_rows <= long_gap):
        return expand_gaps(annotated, step, rule, series, time, value, kept)
    short = annotated.withColumn("_n", F.when(F.col("_n") > long_gap, F.lit(0)).otherwise(F.col("_n")).cast("long"))
    near = expand_gaps(short, step, rule, series, time, value, kept)
    edges = bucket_edges(df, step_ms * min(long_gap, _BLOCK), series, time, value, carry)
    long = annotate_gaps(edges, step_ms, series, time, value, carry, kinds, bucket_ms, cadences=cadences).where(F.col("_n") > long_gap)
    # A given number of partitions, as Spark would put so few small rows into one.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = _blocks(long).repartition(tasks, *series, "_t0", "_blk")
    far = _expand_blocks(dealt, step, rule, series, time, value, kept).where(F.col("origin") != "observed")
    return near.unionByName(far)


def bucket_edges(df: DataFrame, width: int, series: Sequence[str], time: str, value: str, carry: Sequence[str]) -> DataFrame:
    """The first and last row and the first and last valid row of each time bucket of a series.

    A gap longer than ``width`` begins and ends at such rows, so it is the same
    among these few as among all.
    """
    row, t = F.struct(time, value, *carry), F.col(time)
    valid = F.when(F.col(value).isNotNull(), t)
    found = df.where(t.isNotNull()).groupBy(*series, _floor_div(t, width).alias("_bucket")).agg(
        F.min_by(row, t).alias("_first"), F.min_by(row, valid).alias("_valid"), F.max_by(row, valid).alias("_last_valid"), F.max_by(row, t).alias("_last")
    )
    at = {name: F.col(name)[time] for name in ("_first", "_valid", "_last_valid", "_last")}
    different = F.array(
        F.col("_first"),
        F.when(at["_valid"] > at["_first"], F.col("_valid")),
        F.when(at["_last_valid"] > at["_valid"], F.col("_last_valid")),
        F.when(at["_last"] > F.greatest(at["_first"], at["_last_valid"]), F.col("_last")),
    )
    return found.select(*series, F.inline(F.array_compact(different)))


def gap_counts(annotated: DataFrame, series: Sequence[str] = ("device_id", "sensor_id")) -> DataFrame:
    """Per series: observed rows and rows added per kind, without expanding."""
    def added(kind: str) -> Column:
        return F.sum(F.when(F.col("_kind") == kind, F.col("_n")).otherwise(F.lit(0))).cast("long").alias(kind)

    observed = F.sum(F.col("value").isNotNull().cast("long")).alias("observed")
    return annotated.groupBy(*series).agg(observed, *[added(k) for k in KINDS])


def gap_counts_by_day(
    clean: DataFrame,
    cadences_ms: Sequence[int],
    by: Sequence[str] = ("device_id",),
    series: Sequence[str] = ("device_id", "sensor_id"),
    time: str = "ts_ms",
    value: str = "value",
) -> DataFrame:
    """Per ``by`` columns, UTC day and cadence: valid rows and rows added per kind.

    ``clean`` holds one row per (series, time). Each cadence is annotated on
    its own, then all are counted in one aggregate, so the whole report is a
    single grouped job that generates no fill rows. Rows a gap adds count on
    the day of the row that closes it.
    """
    per_cadence = [
        annotate_gaps(clean, step, series=series, time=time, value=value)
        .withColumn("day", utc_day(time))
        .withColumn("cadence_ms", F.lit(step).cast("long"))
        for step in cadences_ms
    ]
    annotated = per_cadence[0]
    for more in per_cadence[1:]:
        annotated = annotated.unionByName(more)
    return gap_counts(annotated, series=(*by, "day", "cadence_ms"))
