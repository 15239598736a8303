"""Event record files: scanning, reader schemas and SQL tables in place.

Events land as Avro container files (or Parquet).  Avro is addressed by its
data source class name, which works whether or not the short name ``avro``
is registered.  Reads are lazy: selecting a few columns prunes the rest and
filters are pushed into the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schema import EVENT_COLUMNS, conform_events, event_struct
from .record_schema import RecordSchema, avro_schema_json, parse_record_schema
from .tables import collect_config

# Spark's built-in Avro file format.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
_FORMATS = {"avro": AVRO_FORMAT, "parquet": "parquet", "json": "json", "orc": "orc"}


def file_format(fmt: str) -> str:
    """Data source name for a short format name (``avro``, ``parquet``, ...)."""
    return _FORMATS.get(fmt.lower(), fmt)


def guess_format(path: str) -> str:
    """``parquet`` for paths ending in .parquet, else ``avro``."""
    return "parquet" if re.search(r"\.parquet/?$", path) else "avro"


def scan_event_files(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read event record files from a folder, a file or a glob pattern.

    Returns the 28 record fields in record order, one row per stored record.
    """
    fmt = fmt or guess_format(path)
    reader = spark.read.format(file_format(fmt))
    if fmt == "parquet":
        reader = reader.schema(event_struct())
    return conform_events(reader.load(path))


def load_record_schema(event_schemas: DataFrame, schema_id: int) -> RecordSchema:
    """The record schema with ``schema_id`` from a schema table."""
    rows = collect_config(event_schemas.where(F.col("schema_id") == schema_id)
                          .select("schema_json"), "event_schemas")
    if not rows:
        raise KeyError(f"no record schema with id {schema_id}")
    return parse_record_schema(rows[0]["schema_json"])


def schema_text(event_schemas: DataFrame, schema_id: int) -> str:
    rows = collect_config(event_schemas.where(F.col("schema_id") == schema_id)
                          .select("schema_json"), "event_schemas")
    if not rows:
        raise KeyError(f"no record schema with id {schema_id}")
    return rows[0]["schema_json"]


class MissingFieldError(ValueError):
    """A reader-schema field is absent from the files and has no default."""


def project_to_reader_schema(stored: DataFrame, reader: RecordSchema) -> DataFrame:
    """Resolve stored records against a reader schema.

    Fields are matched by exact name.  A field absent from the files takes
    the schema's default; a field with no default fails the read, naming the
    field.
    """
    present = set(stored.columns)
    cols = []
    for f in reader.fields:
        if f.name in present:
            cols.append(F.col(f"`{f.name}`").cast(f.sql_type).alias(f.name))
        elif f.has_default:
            cols.append(F.lit(f.default).cast(f.sql_type).alias(f.name))
        else:
            raise MissingFieldError(
                f"reader schema field '{f.name}' is not in the files and has no default")
    return stored.select(*cols)


def read_with_schema(spark: SparkSession, path: str, reader_schema_text: str,
                     fmt: str | None = None) -> DataFrame:
    """Read event files against a caller's reader schema (Avro JSON text).

    Avro files are resolved by the Avro reader itself (``avroSchema``
    option); other formats are resolved by name with the same rules.  Either
    way a field missing from the files without a default raises
    :class:`MissingFieldError` before any data is read.
    """
    fmt = fmt or guess_format(path)
    reader = parse_record_schema(reader_schema_text)
    if fmt == "avro":
        stored = spark.read.format(AVRO_FORMAT).load(path)
        project_to_reader_schema(stored, reader)  # names a missing field up front
        return (spark.read.format(AVRO_FORMAT)
                .option("avroSchema", avro_schema_json(reader_schema_text)).load(path)
                .select(*[F.col(f"`{n}`") for n in reader.names]))
    stored = spark.read.format(file_format(fmt)).load(path)
    return project_to_reader_schema(stored, reader)


def register_event_table(spark: SparkSession, table: str, location: str,
                         schema: RecordSchema, fmt: str = "parquet") -> None:
    """Register files in place as an external SQL table.

    Columns, names and types come from the record schema; the files stay
    where they are and dropping the table leaves them.  Files in nested
    folders (such as one folder per landed batch) are included.  An external
    table of that name is replaced; a managed one holds its data, so it is an error.
    """
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "MANAGED":
        raise ValueError(f"{table} is a managed table; dropping it would delete its data")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({schema.ddl()}) USING {file_format(fmt)} "
              f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'")


def query_event_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows of an external event table, after re-listing its files so
    that files added since the last query are seen."""
    spark.catalog.refreshTable(table)
    return spark.table(table)
