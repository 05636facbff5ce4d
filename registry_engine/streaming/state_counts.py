"""Establishment counts per state, maintained over a stream of establishment rows.

The count per state is Structured Streaming state kept in the checkpoint;
each micro-batch rewrites the (small, one row per state) result table whole,
so a replayed batch rewrites the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from registry_engine.plans.dashboard import establishments_by_state


def start_state_counts(establishments: DataFrame, result_dir: str, checkpoint_dir: str
                       ) -> StreamingQuery:
    """Start the counting stream; the result table at ``result_dir`` holds ``(uf, total)``."""
    counts = establishments_by_state(establishments)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(result_dir)

    return (counts.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(publish)
            .trigger(availableNow=True)
            .start())


def run_state_counts(establishments: DataFrame, result_dir: str, checkpoint_dir: str
                     ) -> DataFrame:
    """Process everything that has arrived, then return the result table."""
    spark = establishments.sparkSession
    # The result also reads where nothing has arrived yet.
    spark.createDataFrame([], "uf string, total bigint").write.mode("ignore").parquet(result_dir)
    start_state_counts(establishments, result_dir, checkpoint_dir).awaitTermination()
    return spark.read.parquet(result_dir)
