"""Curation of a readings table: first copy per key, values parsed, gaps filled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seriesmend.operators.dedup import clean_readings
from seriesmend.operators.gaps import KINDS, FillRule, annotate_gaps, fill_gaps

SERIES = ("device_id", "sensor_id")


def annotated_readings(
    readings: DataFrame,
    step_ms: int,
    kinds: Sequence[str] = KINDS,
    carry: Sequence[str] = (),
    series: Sequence[str] = SERIES,
    time: str = "ts_ms",
    order_by: str = "seq",
    raw_value: str = "raw_value",
) -> DataFrame:
    """Deduplicated, parsed readings, each with the gap it closes."""
    keep = [c for c in carry if c != order_by]
    clean = clean_readings(readings, keys=[*series, time], order_by=order_by, raw_value=raw_value, keep=keep)
    return annotate_gaps(clean, step_ms, series=series, time=time, carry=[order_by, *keep], kinds=kinds)


def curate(
    readings: DataFrame,
    step_ms: int,
    method: str | FillRule = "previous",
    constant: float = 1.0,
    kinds: Sequence[str] = KINDS,
    carry: Sequence[str] = (),
    series: Sequence[str] = SERIES,
    time: str = "ts_ms",
    order_by: str = "seq",
    raw_value: str = "raw_value",
    bucket: str | None = None,
) -> DataFrame:
    """Filling on: valid readings plus added rows, with an ``origin`` column.

    ``carry`` columns (the arrival number included, if named) come from the
    row itself for observed rows and from the row closing the gap otherwise.
    ``bucket`` names a column of ``readings`` that holds the ``time_bucket`` of each row.
    """
    keep = [c for c in carry if c != order_by]
    clean = clean_readings(readings, keys=[*series, *([bucket] if bucket else []), time], order_by=order_by, raw_value=raw_value, keep=keep)
    out = fill_gaps(clean, step_ms, method, constant, kinds, series, time, carry=[order_by, *keep], bucket=bucket)
    return out.select(*series, time, "value", "origin", *carry)
