"""Streaming reads of snapshot tables and archive folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registry_engine.schemas import layout_schema
from registry_engine.session import table_path

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("modification_time", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
])


def table_stream(spark: SparkSession, folder: str, table: str | None = None,
                 schema: T.StructType | None = None, files_per_batch: int | None = None
                 ) -> DataFrame:
    """New Parquet files of a folder as a stream.

    With ``table``, ``folder`` is a snapshot folder and its table, one file or a
    folder of part files, is read; otherwise every Parquet file of the folder.
    """
    reader = spark.readStream.schema(schema or layout_schema(table))
    if table is not None:
        # As a pattern, the path may name a single file too; a plain path must be a folder.
        path = table_path(folder, table)
        folder = f"{path[:-1]}[{path[-1]}]"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def archive_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None
                   ) -> DataFrame:
    """New ``.zip`` files of a landing folder as ``(path, content)`` with a null ``content``.

    Only file names flow through the stream; each archive is opened from
    storage by path when its batch is parsed, so archive size is not bounded
    by memory or by Spark's 2 GiB value limit.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.zip")
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).select("path", F.lit(None).cast("binary").alias("content"))
