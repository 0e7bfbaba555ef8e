"""Delimited records: key fields by position, rejects with a reason, rewrites.

Records split on a separator without quoting, keeping empty fields.
The sensor and timestamp fields must be a sign and digits exactly (no
trimming), in range of INT and BIGINT; the device field is trimmed of
characters U+0000..U+0020; the value is kept as written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmend.functions.text import field, split_fields, strict_bigint, strict_int, strip_blank

REASONS = ("missing_field", "bad_sensor", "bad_timestamp")


@dataclass(frozen=True)
class Layout:
    """Zero-based positions of the four fields of a reading record."""

    device: int = 0
    sensor: int = 1
    timestamp: int = 2
    value: int = 3

    def __post_init__(self) -> None:
        pos = (self.device, self.sensor, self.timestamp, self.value)
        if min(pos) < 0 or len(set(pos)) != 4:
            raise ValueError(f"layout positions must be distinct and >= 0: {pos}")

    @property
    def key_fields(self) -> int:
        """Fields a record needs so that its key can parse."""
        return max(self.device, self.sensor, self.timestamp) + 1


DEFAULT_LAYOUT = Layout()
# The shipped job reads the value before the timestamp.
SHIPPED_LAYOUT = Layout(device=0, sensor=1, timestamp=3, value=2)


def parse_records(df: DataFrame, layout: Layout = DEFAULT_LAYOUT, sep: str = ",", line: str = "line", regex: bool = False) -> DataFrame:
    """Add ``device_id, sensor_id, ts_ms, value_text`` and ``reason``.

    With ``regex``, ``sep`` is a regular expression, such as ``\\s+``.

    ``reason`` is null for an accepted record, else the first failing check:
    ``missing_field``, ``bad_sensor``, ``bad_timestamp``.
    """
    fields = split_fields(line, sep, regex)
    with_fields = df.withColumn("_f", fields)
    f = F.col("_f")
    sensor = strict_int(field(f, layout.sensor))
    ts = strict_bigint(field(f, layout.timestamp))
    reason = (
        F.when(F.size(f) < layout.key_fields, F.lit("missing_field"))
        .when(sensor.isNull(), F.lit("bad_sensor"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
    )
    parsed = F.struct(
        strip_blank(field(f, layout.device)).alias("device_id"),
        sensor.alias("sensor_id"),
        ts.alias("ts_ms"),
        field(f, layout.value).alias("value_text"),
        reason.alias("reason"),
    )
    # The fields come out of a one-row generator: Catalyst cannot push filters
    # on generated columns below it, so a later "accepted" filter does not copy
    # the parsing into the scan's filter, and each line is parsed once.
    return with_fields.select(*df.columns, F.inline(F.array(parsed)))


def accepted(parsed: DataFrame) -> DataFrame:
    """Records whose key parsed. Testing the key columns (null exactly when a
    check fails) keeps the filter small after Catalyst pushes it to the scan."""
    return parsed.filter(F.col("device_id").isNotNull() & F.col("sensor_id").isNotNull() & F.col("ts_ms").isNotNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull())


def drop_long_lines(df: DataFrame, max_bytes: int, line: str = "line") -> DataFrame:
    """Keep lines whose UTF-8 length is strictly below ``max_bytes``."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be >= 1")
    return df.filter(F.octet_length(line) < max_bytes)


def rewrite_fields(df: DataFrame, replacements: Mapping[int, Column], sep: str = ",", line: str = "line") -> DataFrame:
    """Replace fields by position and join again; other fields stay as written."""
    def pick(x: Column, i: Column) -> Column:
        out = x
        for pos, repl in replacements.items():
            out = F.when(i == pos, repl.cast("string")).otherwise(out)
        return out

    return df.withColumn(line, F.array_join(F.transform(split_fields(line, sep), pick), sep))
