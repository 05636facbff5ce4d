"""Bringing stored registry tables up to date with a newly loaded batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_engine.plans.ingest import run_writes
from registry_engine.schemas import CODE_TABLES, ID_COLUMNS
from registry_engine.session import table_path


def table_key(table: str) -> tuple[str, ...]:
    """Columns whose values name what a batch replaces together."""
    if table in CODE_TABLES:
        return ("codigo",)
    return ID_COLUMNS if table == "estabelecimentos" else ("cnpj_basico",)


def _same_key(batch: DataFrame, key: tuple[str, ...]) -> tuple[DataFrame, Column]:
    """The keys that ``batch`` holds, and when a stored row has one of them (nulls equal)."""
    renewed = batch.select(*[F.col(c).alias(f"_{c}") for c in key]).distinct()
    return renewed, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])


def replaced_rows(stored: DataFrame, batch: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The rows of ``stored`` that ``batch`` replaces."""
    return stored.join(*_same_key(batch, key), "left_semi")


def replace_by_key(stored: DataFrame, batch: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """``stored`` without the rows whose key occurs in ``batch`` (nulls equal), plus all of ``batch``."""
    return stored.join(*_same_key(batch, key), "left_anti").unionByName(batch)


def update_registry(stored: dict[str, DataFrame], batch: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the updated tables below ``out_dir`` and return ``(table_name, removed, added, rows)``.

    ``out_dir`` must not be the folder that ``stored`` is read from.  Every write
    replaces its target, so a rerun after a stop gives the same tables.
    """
    run_writes([(replace_by_key(stored[t], batch[t], table_key(t)), table_path(out_dir, t)) for t in stored])
    figures = []
    for t, before in stored.items():
        after = before.sparkSession.read.parquet(table_path(out_dir, t))
        for name, df in (("before", before), ("added", batch[t]), ("rows", after)):
            figures.append(df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(t).alias("table_name"), *[(F.col("n") if c == name else F.lit(0)).cast("long").alias(c)
                                                for c in ("before", "added", "rows")]))
    return (reduce(DataFrame.unionByName, figures).groupBy("table_name")
            .agg(*[F.sum(c).alias(c) for c in ("before", "added", "rows")])
            .select("table_name", (F.col("before") + F.col("added") - F.col("rows")).alias("removed"),
                    "added", "rows"))
