"""Starting streams, reading tables as streams and reading results back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ..session import new_work_folder

# Process everything available, in as many micro-batches as the source
# limits allow, then stop: the replay trigger of finite inputs and tests.
CATCH_UP = {"availableNow": True}


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet``, a file or a folder of part
    files, and later files of that name pattern (each is picked up once)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{name}*.parquet")


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          wait: bool = True) -> StreamingQuery:
    """Start a stream with its own checkpoint; by default replay what is
    available and wait until it has been processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start()
    if wait:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
    return query


def read_back(spark: SparkSession, path: str, schema: StructType | None = None,
              fmt: str = "parquet") -> DataFrame:
    """Read a result folder; an absent folder (nothing written yet) reads as
    empty when its schema is given."""
    try:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def computed_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder, for results that are used several times."""
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
