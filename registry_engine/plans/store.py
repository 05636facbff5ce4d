"""A stored registry whose large tables are laid out by company root.

Rows of a company lie in the same bucket of every large table, so joins on the
company root need no shuffle.  Within the buckets' files the tables are parted by the
first digits of the root, and an update rewrites only the parts that its batch
touches.  The dashboard's counts are stored too and follow from the rows that an
update removes and adds.

Spark keeps bucketing in its catalog; :func:`open_store` enters a stored folder
there, so any session can read it.  An update first saves the new parts and then puts
them in place.  Run again with the same name after a stop, it puts in place
what it had saved, so it ends with the same tables.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_engine.plans.counts import dashboard_counts, updated_counts
from registry_engine.plans.refresh import replace_by_key, replaced_rows, table_key
from registry_engine.schemas import CODE_TABLES, LARGE_TABLES, LAYOUTS
from registry_engine.session import table_path

BUCKETS = 16        # tasks that read a large table; take as many as the cluster has cores
RANGE_DIGITS = 1    # leading digits of the company root that name a part
PART = "root_range"
COUNTS = "_counts"


def _part() -> Column:
    return F.substring("cnpj_basico", 1, RANGE_DIGITS).alias(PART)


def _name(folder: str, table: str) -> str:
    return f"registry_{hashlib.md5(folder.encode()).hexdigest()[:12]}_{table}"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def save_store(tables: dict[str, DataFrame], folder: str, buckets: int = BUCKETS) -> dict[str, DataFrame]:
    """Write all ten tables and the dashboard's counts below ``folder``; return them as stored."""
    spark = tables["empresas"].sparkSession
    for table in LARGE_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {_name(folder, table)}")
        (tables[table].select(*LAYOUTS[table], _part()).repartition(buckets, "cnpj_basico")
         .write.mode("overwrite").partitionBy(PART).bucketBy(buckets, "cnpj_basico").sortBy("cnpj_basico")
         .option("path", table_path(folder, table)).saveAsTable(_name(folder, table)))
    for table in CODE_TABLES:
        tables[table].write.mode("overwrite").parquet(table_path(folder, table))
    stored = open_store(spark, folder, buckets)
    (dashboard_counts(stored["empresas"], stored["estabelecimentos"]).coalesce(1)
     .write.mode("overwrite").parquet(f"{folder}/{COUNTS}"))
    return stored


def open_store(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> dict[str, DataFrame]:
    """The tables of a stored registry, written with the same number of ``buckets``."""
    found = {t: spark.read.parquet(table_path(folder, t)) for t in CODE_TABLES}
    for table in LARGE_TABLES:
        name = _name(folder, table)
        if not spark.catalog.tableExists(name):
            columns = ", ".join(f"{c} STRING" for c in (*LAYOUTS[table], PART))
            spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({PART}) "
                      f"CLUSTERED BY (cnpj_basico) SORTED BY (cnpj_basico) INTO {int(buckets)} BUCKETS "
                      f"LOCATION '{table_path(folder, table)}'")
            spark.sql(f"MSCK REPAIR TABLE {name}")
        found[table] = spark.table(name).select(*LAYOUTS[table])
    return found


def stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(section, item, total)``: the dashboard's counts of the stored tables."""
    return spark.read.parquet(f"{folder}/{COUNTS}")


def update_store(spark: SparkSession, folder: str, batch: dict[str, DataFrame], name: str,
                 buckets: int = BUCKETS) -> dict[str, DataFrame]:
    """Replace what ``batch`` holds anew and add the rest of it; return the tables as stored.

    ``name`` is the update's own: after a stop, the same update is run again under the same name.
    """
    stored, saved = open_store(spark, folder, buckets), f"{folder}/_updates/{name}"
    if not _exists(spark, f"{saved}/complete"):
        gone = {t: replaced_rows(stored[t], batch[t], table_key(t)) for t in ("empresas", "estabelecimentos")}
        counts = updated_counts(stored_counts(spark, folder),
                                dashboard_counts(gone["empresas"], gone["estabelecimentos"]),
                                dashboard_counts(batch["empresas"], batch["estabelecimentos"]))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{saved}/{COUNTS}")
        for table, new in batch.items():
            old = stored[table]
            if table in LARGE_TABLES:       # at most one value for each possible beginning of a root
                touched = [r[0] for r in new.select(_part()).distinct().collect()]
                here = F.col(PART).isin([t for t in touched if t is not None])
                old = spark.table(_name(folder, table)).where(here | F.col(PART).isNull() if None in touched else here)
                old = old.select(*LAYOUTS[table])
            replace_by_key(old, new, table_key(table)).write.mode("overwrite").parquet(f"{saved}/{table}")
        spark.range(1).write.mode("overwrite").parquet(f"{saved}/complete")
    for table in batch:
        rows = spark.read.parquet(f"{saved}/{table}")
        if table in LARGE_TABLES:
            (rows.select(*LAYOUTS[table], _part()).repartition(buckets, "cnpj_basico").write
             .option("partitionOverwriteMode", "dynamic").insertInto(_name(folder, table), overwrite=True))
        else:
            rows.write.mode("overwrite").parquet(table_path(folder, table))
    spark.read.parquet(f"{saved}/{COUNTS}").write.mode("overwrite").parquet(f"{folder}/{COUNTS}")
    return open_store(spark, folder, buckets)
