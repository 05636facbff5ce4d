"""How many leads each choice of activity, state and size band would give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_engine.functions import has_text
from registry_engine.operators.joins import join_companies
from registry_engine.schemas import ACTIVE_STATUS

COUNTS = ("leads", "with_email", "with_phone", "with_both")


def _choices(column: str) -> Column:
    """The value and 'all' (null); only 'all' where there is no value."""
    given = F.col(column).isNotNull() & (F.col(column) != "")
    return F.explode(F.when(given, F.array(F.col(column), F.lit(None))).otherwise(F.array(F.lit(None).cast("string"))))


def market_sizes(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """``(activity, state, size, leads, with_email, with_phone, with_both)``; a null state or size means all.

    Leads are counted once per combination of the three values, and the counts, not the
    leads, are then added up for every choice that covers them.
    """
    email, phone = (F.coalesce(has_text(c), F.lit(False)) for c in ("correio_eletronico", "telefone_1"))
    leads = (establishments.where((F.col("situacao_cadastral") == ACTIVE_STATUS) & (F.col("cnae_fiscal_principal") != ""))
             .select("cnpj_basico", F.col("cnae_fiscal_principal").alias("activity"), "uf",
                     email.alias("email"), phone.alias("phone")))
    cells = join_companies(leads, companies, ["porte_empresa"]).groupBy("activity", "uf", "porte_empresa").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("email").alias("with_email"), F.count_if("phone").alias("with_phone"),
        F.count_if(F.col("email") & F.col("phone")).alias("with_both"))
    covered = (cells.select("activity", _choices("uf").alias("state"), "porte_empresa", *COUNTS)
               .select("activity", "state", _choices("porte_empresa").alias("size"), *COUNTS))
    return covered.groupBy("activity", "state", "size").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])
