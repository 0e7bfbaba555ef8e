"""Jobs over ``readings``: keys already split, values still text.

A series is (device_id, sensor_id); the reading key adds ts_ms; ``seq`` is the
arrival order, and the lowest seq of a key is its first copy. The 15-minute
cadence (900,000 ms) is the table's densest nominal cadence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmend.catalog import table
from seriesmend.functions.values import float32_valid, parse_float32
from seriesmend.operators import dedup, faults, gaps, profiles
from seriesmend.plans.curate import annotated_readings, curate

QUARTER_HOUR_MS = 900_000
DAY_MS = 86_400_000
FILL_CONSTANT = 1.0


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "readings")


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copy per reading key, raw value untouched."""
    return dedup.dedup_readings(_readings(spark, data_dir)).select("device_id", "sensor_id", "ts_ms", "seq", "raw_value")


def parse_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's value text as float32, with a validity flag."""
    r = _readings(spark, data_dir)
    return r.select("seq", float32_valid("raw_value").alias("valid"), parse_float32("raw_value").alias("value"))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filling off: one row per key, invalid values null, nothing added."""
    return dedup.clean_readings(_readings(spark, data_dir)).select("device_id", "sensor_id", "ts_ms", "value")


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys sent more than once, the winning copy and whether copies disagree."""
    return dedup.duplicate_conflicts(_readings(spark, data_dir))


def _curated(spark, data_dir, method, kinds=gaps.KINDS, step_ms=QUARTER_HOUR_MS, readings=None):
    r = readings if readings is not None else _readings(spark, data_dir)
    return curate(r, step_ms, method, FILL_CONSTANT, kinds=kinds).select("device_id", "sensor_id", "ts_ms", "value", "origin")


def curate_readings_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four gap kinds filled with the last valid value, at 15 minutes."""
    return _curated(spark, data_dir, "previous")


def curate_readings_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete 15-minute series, interior gaps interpolated by step number."""
    return _curated(spark, data_dir, "linear")


def curate_readings_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four gap kinds filled with the constant 1.0."""
    return _curated(spark, data_dir, "constant")


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows plus interior gaps filled with 1.0."""
    return _curated(spark, data_dir, "constant", kinds=["interior"])


def fill_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows plus interior gaps repeating the last valid value."""
    return _curated(spark, data_dir, "previous", kinds=["interior"])


def fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows plus interior gaps in equal float32 steps."""
    return _curated(spark, data_dir, "linear", kinds=["interior"])


def fill_leading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows plus back-fill from invalid first rows to the first valid one."""
    return _curated(spark, data_dir, "previous", kinds=["leading"])


def fill_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows plus forward fill from the last valid row to an invalid last row."""
    return _curated(spark, data_dir, "previous", kinds=["trailing"])


def fill_all_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series without any readable value, filled with the constant."""
    return _curated(spark, data_dir, "previous", kinds=["all_invalid"]).filter(F.col("origin") == "all_invalid")


def fill_carry_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-value curation carrying unit and arrival number into added rows."""
    out = curate(_readings(spark, data_dir), QUARTER_HOUR_MS, "previous", FILL_CONSTANT, carry=["unit", "seq"])
    return out.select("device_id", "sensor_id", "ts_ms", "value", "origin", "unit", F.col("seq").alias("src_seq"))


def nearest_neighbour_rule() -> gaps.FillRule:
    """Interior rows take the nearer end (ties to the left), the ends copy, dead series get NaN."""
    def interior(g: gaps.Gap):
        return F.when(g.k * 2 <= g.n + 1, g.v0).otherwise(g.v1)

    return gaps.FillRule(
        interior=interior,
        leading=lambda g: g.v1,
        trailing=lambda g: g.v0,
        all_invalid=lambda g: F.lit(float("nan")),
    )


def fill_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap filling by a caller-given rule: nearest neighbour inside, NaN for dead series."""
    return _curated(spark, data_dir, nearest_neighbour_rule())


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per gap that adds rows, with its kind, ends, end values and size."""
    return gaps.find_gaps(annotated_readings(_readings(spark, data_dir), QUARTER_HOUR_MS))


def gap_counts_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and added row counts per series and gap kind, at 15 minutes."""
    return gaps.gap_counts(annotated_readings(_readings(spark, data_dir), QUARTER_HOUR_MS))


# Cadences the fill-sizing report compares: 5, 15 and 60 minutes.
REPORT_CADENCES_MS = (300_000, 900_000, 3_600_000)


def reading_gaps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, UTC day and cadence: valid readings and the rows each gap kind would add.

    Sizes a fill before running it, so a cadence can be picked by the output it
    would produce. Counts come from the gap annotation; no row is generated.
    Rows added by a gap count on the day of the reading that closes it.
    """
    return gaps.gap_counts_by_day(dedup.clean_readings(_readings(spark, data_dir)), REPORT_CADENCES_MS)


def curate_daily_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings floored to the UTC day, then curated linearly at one day."""
    r = _readings(spark, data_dir)
    r = r.withColumn("ts_ms", F.col("ts_ms") - F.pmod("ts_ms", F.lit(DAY_MS)))
    return _curated(spark, data_dir, "linear", step_ms=DAY_MS, readings=r)


def curate_readings_daily_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear curation at one day on the raw, off-grid times."""
    return _curated(spark, data_dir, "linear", step_ms=DAY_MS)


def merge_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily upserts by arrival day into the cleaned table; the final table."""
    from seriesmend.plans.incremental import merge_daily
    from seriesmend.session import scratch_path

    return merge_daily(_readings(spark, data_dir), scratch_path(spark, "clean-table"))


def recurate_touched_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily runs re-curating only the series each day's arrivals touched."""
    from seriesmend.plans.incremental import recurate_daily
    from seriesmend.session import scratch_path

    return recurate_daily(_readings(spark, data_dir), scratch_path(spark, "curated-table"), QUARTER_HOUR_MS, "linear", FILL_CONSTANT)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the share of arrivals over an hour after their timestamp, to choose a streaming watermark by."""
    late = F.unix_micros("received_at") - F.col("ts_ms") * 1000 > 3_600_000_000
    counts = _readings(spark, data_dir).groupBy("device_id", "sensor_id").agg(F.count("*").alias("readings"), F.count_if(late).alias("late"))
    return counts.withColumn("late_share", F.col("late") / F.col("readings"))


def hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-weighted hourly averages per series, so that sensors of any cadence can be charted together."""
    return faults.hourly_averages(clean_readings(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that sent one value for six hours or more."""
    return faults.stuck_sensors(clean_readings(spark, data_dir))


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of whole devices for over 2.5 hours, which point to lost connections rather than single sensors."""
    return faults.device_outages(_readings(spark, data_dir))


BACKTEST_STEP_MS = 300_000


def fill_method_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of each filling method per series, to choose one by: known readings are hidden and filled back."""
    rules = {name: gaps.fill_rule(name, FILL_CONSTANT) for name in ("constant", "previous", "linear")}
    return faults.backtest_fill(clean_readings(spark, data_dir), BACKTEST_STEP_MS, rules)


def profile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time span, unreadable values and distribution of every series, to choose cleaning rules by."""
    return profiles.profile_series(clean_readings(spark, data_dir))


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single readings far off their neighbours, which would spread into filled values and averages."""
    return profiles.spike_readings(clean_readings(spark, data_dir))


def curate_own_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete series, each at the cadence at which it mostly reports, gaps interpolated."""
    clean = clean_readings(spark, data_dir)
    filled = gaps.fill_gaps(clean, profiles.MINUTE_MS, "linear", FILL_CONSTANT, cadences=profiles.own_cadence(clean))
    return filled.select("device_id", "sensor_id", "ts_ms", "value", "origin", "step_ms")
