"""Differences between two snapshots of the establishments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_engine.operators.quality import latest_versions
from registry_engine.schemas import ID_COLUMNS


def snapshot_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """The ID parts, ``change`` and ``changed_columns`` of every establishment that differs.

    Each snapshot counts with one row per ID, its latest.  ``change`` is 'added', 'removed' or
    'changed'; values compare as exact text, and a null equals only a null.
    """
    columns = [c for c in older.columns if c not in ID_COLUMNS]
    sides = [latest_versions(df).select(*[F.col(c).alias(f"{c}_{side}") for c in ID_COLUMNS],
                                        F.struct(*columns).alias(side)) for df, side in ((older, "old"), (newer, "new"))]
    same = reduce(lambda a, b: a & b, [F.col(f"{c}_old").eqNullSafe(F.col(f"{c}_new")) for c in ID_COLUMNS])
    differing = F.filter(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]),
                         lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (sides[0].join(sides[1], same, "full")
            .where(F.col("old").isNull() | F.col("new").isNull() | ~F.col("old").eqNullSafe(F.col("new")))
            .select(*[F.coalesce(f"{c}_old", f"{c}_new").alias(c) for c in ID_COLUMNS], change.alias("change"),
                    F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns")))
