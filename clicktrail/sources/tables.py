"""Reading the named Parquet tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Readers return lazy DataFrames, so column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import conform_events

# Rule and schema tables are configuration: a handful of rows each.  Jobs read
# them into the driver to build expressions, so their size is checked.
MAX_CONFIG_ROWS = 10_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The landed event log as the 28-field record, in record order."""
    return conform_events(read_table(spark, folder, "event_log"))


def collect_config(df: DataFrame, what: str) -> list:
    """Collect a small configuration table, refusing one that is not small."""
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is not a rule table")
    return rows
