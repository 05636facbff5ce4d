"""Mailing lists: each usable e-mail address of active establishments once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_engine.functions import full_id
from registry_engine.operators.quality import latest_versions
from registry_engine.schemas import ACTIVE_STATUS

_USABLE = r"(?U)^[^@\s]+@[^@\s]+\z"


def mailing_list(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """``(email, establishments, companies, cnpj_completo, razao_social)`` per distinct address.

    Addresses are compared without outer whitespace and in lower case.  The ID and
    name are those of the address's smallest establishment ID.  Rows are reduced to
    one per address and company before the join and the final grouping, so an
    address that very many establishments share moves few rows.
    """
    address = F.lower(F.regexp_replace("correio_eletronico", r"(?U)^\s+|\s+\z", ""))
    per_company = (latest_versions(establishments)
                   .where(F.col("situacao_cadastral") == ACTIVE_STATUS)
                   .select(address.alias("email"), "cnpj_basico",
                           full_id("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("id"))
                   .where(F.col("email").rlike(_USABLE))
                   .groupBy("email", "cnpj_basico").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id")))
    names = companies.groupBy("cnpj_basico").agg(F.min("razao_social").alias("razao_social"))
    return (per_company.join(names, "cnpj_basico")
            .groupBy("email").agg(F.sum("n").alias("establishments"), F.count(F.lit(1)).alias("companies"),
                                  F.min(F.struct("id", "razao_social")).alias("first"))
            .select("email", "establishments", "companies", F.col("first.id").alias("cnpj_completo"),
                    "first.razao_social"))
