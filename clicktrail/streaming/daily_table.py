"""A lasting event table kept by day, loaded from event files as they land.

A load reads the files that no earlier load has read.  Spark's checkpoint records
them: the files of a load are written down before it starts, and marked as done once
its rows are in the table.  A load that was stopped is done again with the same
files and replaces its own part of the table.

The table is partitioned by ``event_day`` (the UTC date of the event, whenever it
landed) and, below it, by load.  Files that are delivered again under other names
bring no rows twice: rows equal in all fields, null equal to null, are one event.
Only the days that a load's events belong to are compared.  A hash of each row tells
which rows may be repeated, so that the others go to the table without being moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..functions.times import utc_day
from ..schema import EVENT_COLUMNS, event_struct
from .runner import computed_once, start

# Files are loaded whatever their age, so that a copied file with an old date isn't missed.
ANY_AGE = "36500d"

# Hashes that are sent to every executor; with more repeated rows, all rows are compared.
MOST_HASHES = 1_000_000

# Size of the table's row groups, the least that a task can read.
ROW_GROUP_BYTES = 16 << 20


@contextmanager
def setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Change a setting of the session for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def open_files(spark: SparkSession, most: int = 8) -> AbstractContextManager[None]:
    """Let each task write to several partitions of a table at once.

    Otherwise Spark sorts whole rows by partition first.  It still does so for the
    rows of a task that has more than ``most`` partitions.
    """
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", most)


def new_rows(others: DataFrame, dated: DataFrame, load: int) -> DataFrame:
    """The distinct rows of ``dated``, which ``load`` brings, without those of ``others``."""
    row_hash = F.xxhash64(*EVENT_COLUMNS)
    compared = others.unionByName(dated)
    repeated = computed_once(compared.groupBy(row_hash.alias("row_hash")).count().where("count > 1")
                             .select("row_hash"), "repeated-events")
    few = repeated.count() <= MOST_HASHES
    if few:
        repeated = F.broadcast(repeated)
        compared = compared.join(repeated, row_hash == repeated["row_hash"], "left_semi")
    new = (compared.groupBy("event_day", *EVENT_COLUMNS).agg(F.every(F.col("load") == load).alias("new"))
           .where("new").drop("new").withColumn("load", F.lit(load).cast("bigint")))
    return dated.join(repeated, row_hash == repeated["row_hash"], "left_anti").unionByName(new) if few else new


class DailyEventTable:
    """``root`` holds the table (``events``) and the record of loaded files."""

    def __init__(self, root: str):
        self.events = f"{root}/events"
        self.checkpoint = f"{root}/loaded"

    def _stored(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([*event_struct().fields, T.StructField("event_day", T.DateType()),
                               T.StructField("load", T.LongType())])
        try:
            return spark.read.schema(schema).parquet(self.events)
        except AnalysisException:  # nothing loaded yet
            return spark.createDataFrame([], schema)

    def add(self, landed: DataFrame, load: int) -> None:
        """Add the rows of ``landed`` that no other load brought."""
        spark = landed.sparkSession
        dated = landed.select(*EVENT_COLUMNS, utc_day("timestamp").alias("event_day"),
                              F.lit(load).cast("bigint").alias("load"))
        days = [r["event_day"] for r in dated.select("event_day").distinct().collect()]
        if not days:
            return
        others = self._stored(spark).where(F.col("event_day").isin(days) & (F.col("load") != load))
        with open_files(spark):
            (new_rows(others, dated, load).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("event_day", "load").parquet(self.events))

    def restore(self, missed: DataFrame) -> None:
        """Add events that reached the table by no file, leaving out those it holds.

        Such loads are numbered downwards from -1, apart from those of files.  A
        restore that was stopped and is run again adds what is still missing.
        """
        last = self._stored(missed.sparkSession).agg(F.min("load")).first()[0]
        self.add(missed, min(last or 0, 0) - 1)

    def load(self, spark: SparkSession, files: str, files_per_load: int | None = None) -> None:
        """Load the Parquet event files matching ``files`` that are not loaded yet."""
        reader = spark.readStream.schema(event_struct()).option("maxFileAge", ANY_AGE)
        if files_per_load:
            reader = reader.option("maxFilesPerTrigger", files_per_load)
        start(reader.parquet(files).writeStream.foreachBatch(self.add), self.checkpoint)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark).select("event_day", *EVENT_COLUMNS)
