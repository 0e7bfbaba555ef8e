"""Monthly report of an enterprise's discharge, from export lines to concentrations and days over the limit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmend.functions.text import field, split_fields, strip_blank
from seriesmend.functions.values import parse_float32
from seriesmend.operators.dedup import first_arrival

#: Fields of an export line after its record number, in order.
FIELDS = ("enterprise", "outlet", "date", "concentration", "pollutant", "unit", "status")
#: How the status of a day over the limit begins.
OVER_LIMIT = "超标"


@dataclass(frozen=True)
class OutletReport:
    """``months``: one row per enterprise, pollutant, unit and month; ``set_aside``: lines that could not be used, with file and line number."""

    months: DataFrame
    set_aside: DataFrame


def strict_date(text: Column) -> Column:
    """A date that exists, written yyyy-M-d with one or two digits for month and day; else null."""
    parts = F.split(text, "-")
    padded = F.concat_ws("-", parts[0], F.lpad(F.get(parts, 1), 2, "0"), F.lpad(F.get(parts, 2), 2, "0"))
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), padded.try_cast("date"))


def outlet_report(lines: DataFrame) -> OutletReport:
    """Report on export lines (file_path, line_no, line), without their headers.

    Fields are trimmed. Lines with fewer than eight fields or without a real date are set
    aside. Of several lines for one outlet, pollutant and day, the first by file and line counts.
    """
    f = split_fields("line")
    fields = {name: strip_blank(field(F.col("_f"), i)) for i, name in enumerate(FIELDS, start=1)}
    parsed = lines.select("file_path", "line_no", "line", f.alias("_f"))
    row = F.struct(*[column.alias(name) for name, column in fields.items()], strict_date(fields["date"]).alias("day"))
    # A generator keeps later filters from parsing each line again.
    parsed = parsed.select("file_path", "line_no", "line", F.inline(F.array(F.when(F.size("_f") > len(FIELDS), row))))
    days = first_arrival(
        parsed.where(F.col("day").isNotNull()),
        ["enterprise", "outlet", "pollutant", "day"],
        ["file_path", "line_no"],
        ["concentration", "unit", "status"],
    )
    value = parse_float32("concentration")
    days = days.withColumn("value", F.when(F.abs(value) < float("inf"), value))
    months = days.groupBy("enterprise", "pollutant", "unit", F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("outlet_days"),
        F.count("value").alias("measured"),
        F.avg(F.col("value").cast("double")).alias("mean_value"),
        F.max("value").alias("max_value"),
        F.count_if(F.col("status").startswith(OVER_LIMIT)).alias("over_limit"),
    )
    return OutletReport(months, parsed.where(F.col("day").isNull()).select("file_path", "line_no", "line"))
