"""The files-in, files-out cleaning job, driven by keyword options.

Lines are scanned (header per file, blank lines skipped), optionally cut at a
byte limit, parsed by layout; malformed lines go to a rejects folder with
their reason. The first arrival of each reading key wins (received_at, file,
line), values are parsed, and then either nothing is added (filling off) or
every gap is filled. Output is CSV, range-cut by device so a device never
spans two files, and sorted device-first or sensor-first inside each file.

Options are checked before any folder is touched, and input and output paths
may not overlap. Output folders appear only when they are complete, so a job that
failed or was stopped can be run again.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmend.functions.values import parse_float32
from seriesmend.operators import records
from seriesmend.operators.dedup import first_arrival
from seriesmend.operators.gaps import fill_gaps, fill_rule, _check_step
from seriesmend.operators.ranges import order_readings
from seriesmend.sources.csv import read_readings_csv, write_readings_csv
from seriesmend.sources.folders import whole_folder
from seriesmend.sources.lines import read_landed_files, scan_lines

ARRIVAL = ("received_at", "file_path", "line_no")


@dataclass(frozen=True)
class JobOptions:
    """Options of the job.

    With ``sep_regex``, ``sep`` is a regular expression. With ``replace``, the folders
    take the place of earlier ones, which are kept under other names.
    """

    output_path: str
    rejects_path: str | None = None
    header: bool = True
    sep: str = ","
    sep_regex: bool = False
    encoding: str = "UTF-8"
    max_bytes: int | None = None
    layout: records.Layout = dc_field(default_factory=records.Layout)
    step_ms: int = 1000
    fill: bool = True
    method: str = "previous"
    constant: float = 1.0
    order: str = "device"
    partitions: int | None = None
    replace: bool = False

    def check(self) -> None:
        if not self.output_path:
            raise ValueError("output_path is required")
        if self.order not in ("device", "sensor"):
            raise ValueError(f"order must be 'device' or 'sensor', got {self.order!r}")
        if not self.sep:
            raise ValueError("sep must not be empty")
        if self.max_bytes is not None and self.max_bytes < 1:
            raise ValueError("max_bytes must be >= 1")
        if self.partitions is not None and self.partitions < 1:
            raise ValueError("partitions must be >= 1")
        if self.fill:
            _check_step(self.step_ms)
            fill_rule(self.method, self.constant)


def _resolved(spark: SparkSession, path: str) -> str:
    """The path as its file system names it, with scheme and without ``//`` or ``..``."""
    named = spark._jvm.org.apache.hadoop.fs.Path(path)
    return named.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(named).toString().rstrip("/") + "/"


def check_paths(spark: SparkSession, inputs: list[str], output_path: str, rejects_path: str) -> None:
    """Refuse an output inside, above or at an input or another output."""
    output, rejects = _resolved(spark, output_path), _resolved(spark, rejects_path)
    folders = {_resolved(spark, path) for path in inputs}
    for a, b in [(output, rejects), *((path, out) for path in folders for out in (output, rejects))]:
        if a.startswith(b) or b.startswith(a):
            raise ValueError(f"paths overlap: {a!r} and {b!r}")


@dataclass(frozen=True)
class JobResult:
    output_path: str
    rejects_path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """The written output, read back."""
        return read_readings_csv(spark, self.output_path)


def job_rows(lines: DataFrame, options: JobOptions) -> tuple[DataFrame, DataFrame]:
    """(ordered output rows, rejects) of a line table under ``options``."""
    scanned = scan_lines(lines, header=options.header)
    if options.max_bytes is not None:
        scanned = records.drop_long_lines(scanned, options.max_bytes)
    parsed = records.parse_records(scanned, options.layout, options.sep, regex=options.sep_regex)
    rejects = records.rejected(parsed).select("file_path", "line_no", "line", "reason")
    good = records.accepted(parsed).withColumn("value", parse_float32("value_text"))
    first = first_arrival(good, ["device_id", "sensor_id", "ts_ms"], list(ARRIVAL), ["value"])
    first = first.select("device_id", "sensor_id", "ts_ms", "value")
    if options.fill:
        rows = fill_gaps(first, options.step_ms, options.method, options.constant)
    else:
        rows = first
    rows = rows.select("device_id", "sensor_id", F.col("ts_ms").alias("timestamp"), "value")
    ordered = order_readings(rows, options.order, options.partitions, time="timestamp")
    return ordered, rejects


def run_job(
    spark: SparkSession,
    lines: DataFrame | None = None,
    input_path: str | None = None,
    **options,
) -> JobResult:
    """Run the job over a line table or the landed files under ``input_path``.

    Without the option ``replace``, the output and rejects folders must be new.
    """
    opts = JobOptions(**options)
    if (lines is None) == (input_path is None):
        raise ValueError("give exactly one of lines or input_path")
    opts.check()
    rejects_path = opts.rejects_path or opts.output_path.rstrip("/") + "-rejects"
    check_paths(spark, [input_path] if lines is None else lines.inputFiles(), opts.output_path, rejects_path)
    if lines is None:
        lines = read_landed_files(spark, input_path, opts.encoding)
    ordered, rejects = job_rows(lines, opts)
    with whole_folder(spark, rejects_path, opts.replace) as new_rejects, whole_folder(spark, opts.output_path, opts.replace) as new_output:
        rejects.write.parquet(new_rejects)
        write_readings_csv(ordered, new_output)
    return JobResult(opts.output_path, rejects_path)
