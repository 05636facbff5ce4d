"""Bounded, repeatable samples of labelled documents for fitting small models, and filters by text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_ids(labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """``(doc_id, label)`` for at most ``per_label`` documents of every label.

    Document ids are hashed into ``per_label`` slots and the smallest hash of
    each slot stays, so the choice is even, repeatable and made by a partial
    aggregation.  Rows without a label take no part.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit("sample"))
    return (labelled.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
            .groupBy(F.col(label).alias("label"), F.pmod(order, F.lit(per_label)).alias("slot"))
            .agg(F.min(F.struct(order.alias("order"), F.col("doc_id").alias("doc_id"))).alias("pick"))
            .select(F.col("pick.doc_id").alias("doc_id"), "label"))


def fold(doc_id: str, folds: int):
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def filter_by_text(docs: DataFrame, kept: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text ``kept`` marks as true, columns unchanged.

    Each row is judged where it lies, so rows that share an id do not share its fate.
    """
    at = docs.columns.index("text")

    def rows(batches):
        for batch in batches:
            yield batch.filter(pa.array(kept(batch.column(at))))

    return docs.mapInArrow(rows, docs.schema)
