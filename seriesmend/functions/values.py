"""Reading values: strict text to float32.

A value is valid when its trimmed text is a plain decimal number (sign, digits
with an optional point and fraction, or a point and digits, then an optional
exponent) or is exactly one of Java's special spellings ``NaN``, ``Infinity``,
``+Infinity`` and ``-Infinity``. Everything else is invalid and becomes null;
the row itself is kept so that it can still bound a gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmend.functions.text import _col, strip_blank

# Plain decimal text, the forms Float.parseFloat takes without suffixes or hex.
# ``\z`` rather than ``$``: Java's ``$`` also matches before a final line
# terminator such as U+0085.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Java's spellings of the special float values, case-sensitive.
SPECIAL_VALUES = ("NaN", "Infinity", "+Infinity", "-Infinity")


def parse_float32(c: Column | str) -> Column:
    """Nearest float32 of a valid value, NaN kept, else null."""
    t = strip_blank(_col(c))
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("float"))
        .when(t == "NaN", F.lit(float("nan")).cast("float"))
        .when(t.isin("Infinity", "+Infinity"), F.lit(float("inf")).cast("float"))
        .when(t == "-Infinity", F.lit(float("-inf")).cast("float"))
    )


def float32_valid(c: Column | str) -> Column:
    """Whether the text is a valid value; null text is invalid."""
    t = strip_blank(_col(c))
    return F.coalesce(t.rlike(DECIMAL_PATTERN) | t.isin(*SPECIAL_VALUES), F.lit(False))
