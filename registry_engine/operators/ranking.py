"""Top-k and parameter choices derived from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, by: str, tie_break: str) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties by ``tie_break`` ascending.

    Planned as a per-partition top-k followed by one bounded merge
    (``TakeOrderedAndProject``), so no full sort of the input.
    """
    return df.orderBy(F.col(by).desc(), F.col(tie_break).asc_nulls_first()).limit(k)


def commonest_values(df: DataFrame, column: str, n: int) -> list[str]:
    """The ``n`` commonest non-null values of a column (ties: smaller first).

    Counting is a partial aggregation per partition, so only one row per
    distinct value and partition is shuffled; only ``n`` values reach the driver.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    return [r[0] for r in top_k(counts, n, "count", column).select(column).collect()]
