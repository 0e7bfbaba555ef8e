"""Column expressions: trimming, strict number parsing, local time parsing."""

from seriesmend.functions.text import (
    is_blank,
    strip_blank,
    strip_carriage_return,
    split_fields,
    field,
    strict_int,
    strict_bigint,
)
from seriesmend.functions.values import parse_float32, float32_valid
from seriesmend.functions.timestamps import parse_local_ampm_ms, utc_day

__all__ = [
    "is_blank",
    "strip_blank",
    "strip_carriage_return",
    "split_fields",
    "field",
    "strict_int",
    "strict_bigint",
    "parse_float32",
    "float32_valid",
    "parse_local_ampm_ms",
    "utc_day",
]
