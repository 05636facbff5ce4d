"""The people behind companies, through any chain of partner companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OWNER = ("cnpj_basico", "nome_socio", "cnpj_cpf_socio")


def ultimate_owners(partners: DataFrame, work_dir: str) -> DataFrame:
    """``(cnpj_basico, nome_socio, cnpj_cpf_socio, levels)``: every end owner of every company.

    Each step passes the owners found last on to the companies that their company
    is a partner of, and keeps those not known there yet, so circles end and
    ``levels`` is the shortest chain.  A step's finds are written below
    ``work_dir`` and read back, which keeps plans short and survives lost executors.
    """
    spark = partners.sparkSession
    is_company = (F.col("identificador_socio") == "1") & F.col("cnpj_cpf_socio").rlike(r"^[0-9]{14}\z")
    held = partners.where(is_company).select(
        F.col("cnpj_basico").alias("holder"), F.substring("cnpj_cpf_socio", 1, 8).alias("partner")).distinct()
    found = partners.where(F.col("identificador_socio").isin("2", "3")).select(*_OWNER).distinct()
    paths = []
    while True:
        paths.append(f"{work_dir}/level-{len(paths) + 1}")
        found.withColumn("levels", F.lit(len(paths))).write.mode("overwrite").parquet(paths[-1])
        last = spark.read.parquet(paths[-1])
        if last.isEmpty():
            return spark.read.parquet(*paths)
        passed_on = last.join(held, F.col("cnpj_basico") == F.col("partner")).select(
            F.col("holder").alias("cnpj_basico"), "nome_socio", "cnpj_cpf_socio").distinct()
        known = spark.read.parquet(*paths).select(*[F.col(c).alias(f"_{c}") for c in _OWNER])
        found = passed_on.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _OWNER], "left_anti")
