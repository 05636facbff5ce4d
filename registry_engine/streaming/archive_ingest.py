"""Incremental snapshot ingest: each newly arrived archive is loaded once.

Every micro-batch of archives is parsed on the executors and its records are
written below ``batch_id=<n>`` folders of the staging area and of each of the
ten tables; archives that cannot be read are skipped and listed in
``_unreadable``.  The write of a batch replaces that batch's folders, so a batch
replayed after a failure lands once; the stream's checkpoint records which
archives were taken, so a restart neither repeats nor skips any.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registry_engine.schemas import LAYOUTS, REGISTRY_TABLES
from registry_engine.session import table_path
from registry_engine.sources.archives import (
    RECORD_SCHEMA,
    by_path,
    layout_rows,
    load_report,
    parsed_records,
    unreadable,
)

STAGING = "_records"
UNREADABLE = "_unreadable"


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def start_archive_ingest(archives: DataFrame, out_dir: str, checkpoint_dir: str,
                         read_by_path: bool = False) -> StreamingQuery:
    """Start loading archives as they arrive into ``out_dir/<table>``.

    ``archives`` streams ``(path, content)``; with ``read_by_path`` the
    content is null and each batch's archives are opened from storage by
    path, one task per archive.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged_dir = _batch_dir(os.path.join(out_dir, STAGING), batch_id)
        if read_by_path:
            batch = by_path(batch)
        parsed_records(batch).write.mode("overwrite").partitionBy("table_name").parquet(staged_dir)
        staged = spark.read.schema(RECORD_SCHEMA).parquet(staged_dir)
        for table in REGISTRY_TABLES:
            target = _batch_dir(table_path(out_dir, table), batch_id)
            layout_rows(staged, table).write.mode("overwrite").parquet(target)
        skipped = _batch_dir(os.path.join(out_dir, UNREADABLE), batch_id)
        unreadable(staged).write.mode("overwrite").parquet(skipped)

    return (archives.select("path", "content").writeStream
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(load_batch)
            .trigger(availableNow=True)
            .start())


def read_loaded_table(spark, out_dir: str, table: str) -> DataFrame:
    """One table loaded by the stream, all batches, in layout columns."""
    return spark.read.parquet(table_path(out_dir, table)).select(*LAYOUTS[table])


def ingest_report(spark, out_dir: str) -> DataFrame:
    """``(table_name, files, rows)`` over all batches loaded so far."""
    return load_report(spark.read.schema(RECORD_SCHEMA).parquet(os.path.join(out_dir, STAGING)))


def run_archive_ingest(archives: DataFrame, out_dir: str, checkpoint_dir: str,
                       read_by_path: bool = False) -> DataFrame:
    """Load everything that has arrived, then return the load report."""
    spark = archives.sparkSession
    # The report also reads where no archive has arrived yet.
    (spark.createDataFrame([], RECORD_SCHEMA).write.mode("ignore").partitionBy("table_name")
     .parquet(_batch_dir(os.path.join(out_dir, STAGING), -1)))
    start_archive_ingest(archives, out_dir, checkpoint_dir, read_by_path).awaitTermination()
    return ingest_report(archives.sparkSession, out_dir).select(
        "table_name", F.col("files").cast("long"), F.col("rows").cast("long"))
