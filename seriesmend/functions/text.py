"""Text helpers for delimited reading lines.

Java's ``String.trim`` strips every character from U+0000 to U+0020, while
Spark's one-argument ``trim`` only strips spaces, so trimming names that
character set explicitly. Everything here avoids regular expressions: they
run per row and, once Catalyst inlines a projection into a pushed-down
filter, several times per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020, the set Java's String.trim removes at both ends.
BLANK_CHARS = "".join(chr(i) for i in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blank(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 at both ends; U+00A0 and U+3000 stay.

    Trimming a set of characters walks the whole text with each of them, so only texts that begin or end with one are trimmed.
    """
    x = _col(c)
    bare = (F.substring(x, 1, 1) > " ") & (F.substring(x, -1, 1) > " ")
    return F.when(bare, x).otherwise(F.trim(x, F.lit(BLANK_CHARS)))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or made only of characters U+0000..U+0020."""
    x = _col(c)
    return F.when(F.substring(x, 1, 1) > " ", False).otherwise(F.trim(x, F.lit(BLANK_CHARS)) == "")


def strip_carriage_return(c: Column | str) -> Column:
    """Drop one trailing U+000D, left behind by files written with CRLF."""
    x = _col(c)
    return F.when(x.endswith("\r"), F.left(x, F.length(x) - 1)).otherwise(x)


def split_fields(c: Column | str, sep: str = ",", regex: bool = False) -> Column:
    """Split on a separator with no quoting, keeping empty fields.

    ``sep`` is literal text, or with ``regex`` a Java regular expression.
    """
    return F.split(_col(c), sep if regex else re.escape(sep), -1)


def field(fields: Column, pos: int) -> Column:
    """Zero-based field, or null when the record is shorter."""
    return F.get(fields, pos)


def _is_digit(ch: Column) -> Column:
    return ch.between("0", "9")


def _strict(c: Column, type_name: str) -> Column:
    # try_cast takes an optional sign and ASCII digits, also trims blanks at the
    # ends and refuses points, exponents and out-of-range values. Requiring a
    # digit or sign first and a digit last leaves nothing to trim, so what is
    # accepted is exactly a sign and digits, untrimmed.
    first = F.substring(c, 1, 1)
    last = F.substring(c, -1, 1)
    shape = (_is_digit(first) | first.isin("+", "-")) & _is_digit(last)
    return F.when(shape, c.try_cast(type_name))


def strict_int(c: Column | str) -> Column:
    """Parse an untrimmed field as INT: sign and digits only, in range."""
    return _strict(_col(c), "int")


def strict_bigint(c: Column | str) -> Column:
    """Parse an untrimmed field as BIGINT: sign and digits only, in range."""
    return _strict(_col(c), "bigint")
