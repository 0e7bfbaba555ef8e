"""Named jobs over the standard tables, each a function of (spark, data_dir).

``data_dir`` is a folder holding ``<table>.parquet`` files; every job reads
whole tables and returns a DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmend.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder, spread over the cores if it is one split."""
    return read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
