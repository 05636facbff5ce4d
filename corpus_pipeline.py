"""Prepares a document collection for training, stage by stage.

Each stage works on all documents that its predecessor kept.  Its result is
written as Parquet to the session's shared folder and read back, so a lost
executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registry_engine.llm.decontaminate import drop_contaminated
from registry_engine.llm.language import keep_known_languages
from registry_engine.llm.near_copies import keep_one_of_each
from registry_engine.llm.pieces import add_pieces
from registry_engine.llm.repeated_runs import cut_repeated_runs
from registry_engine.session import fresh_dir, read_table

STAGES = [
    ("language", keep_known_languages),
    ("repeated_runs", cut_repeated_runs),
    ("near_copies", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("pieces", add_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
