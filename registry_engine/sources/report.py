"""Row counts and stored sizes of tables, from Parquet footers and file listings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIB = 1024 * 1024


def stored_bytes(spark: SparkSession, path: str) -> DataFrame:
    """One row: the total size of the data files below ``path`` (contents are not read)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(path).select("length"))
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"))


def table_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``(table_name, rows, size_mib)`` for each named table path.

    Row counts come from Parquet footers (no column is read); sizes from the
    file listing, so files without rows count too.
    """
    parts = []
    for name, path in paths.items():
        rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        size = stored_bytes(spark, path)
        parts.append(rows.withColumn("_one", F.lit(1))
                     .join(F.broadcast(size.withColumn("_one", F.lit(1))), "_one")
                     .select(F.lit(name).alias("table_name"), "rows",
                             (F.col("bytes") / F.lit(MIB)).alias("size_mib")))
    return reduce(DataFrame.unionByName, parts)
