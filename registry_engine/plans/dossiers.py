"""Company dossiers: one nested document per company root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_engine.functions import full_id
from registry_engine.operators.dimensions import add_description
from registry_engine.operators.quality import latest_versions


def _listed(rows: DataFrame, name: str, fields: tuple[str, ...]) -> DataFrame:
    """Per company the sorted list of its rows' ``fields``."""
    return rows.groupBy("cnpj_basico").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def company_dossiers(companies: DataFrame, establishments: DataFrame, partners: DataFrame, simples: DataFrame,
                     municipios: DataFrame, qualificacoes: DataFrame) -> DataFrame:
    """A row per company with its tax options, current establishments and distinct partners.

    Lists are sorted by their fields, nulls first, and empty for companies without
    entries.  A document holds all entries of its company: at most 9,999
    establishments by the form of their IDs, and its partners without repeats.
    """
    names = companies.groupBy("cnpj_basico").agg(F.min("razao_social").alias("razao_social"))
    options = (simples.groupBy("cnpj_basico").agg(F.min(F.struct("opcao_simples", "opcao_mei")).alias("o"))
               .select("cnpj_basico", "o.opcao_simples", "o.opcao_mei"))
    places = add_description(latest_versions(establishments), "municipio", municipios, "municipality").withColumn(
        "cnpj_completo", full_id("cnpj_basico", "cnpj_ordem", "cnpj_dv"))
    places = _listed(places, "establishments",
                     ("cnpj_completo", "nome_fantasia", "situacao_cadastral", "uf", "municipality"))
    people = add_description(partners.select("cnpj_basico", "nome_socio", "cnpj_cpf_socio", "qualificacao_socio"),
                             "qualificacao_socio", qualificacoes, "role").drop("qualificacao_socio").distinct()
    people = _listed(people, "partners", ("nome_socio", "cnpj_cpf_socio", "role"))
    joined = names
    for part in (options, places, people):
        joined = joined.join(part, "cnpj_basico", "left")
    return joined.select("cnpj_basico", "razao_social", "opcao_simples", "opcao_mei",
                         *[F.coalesce(c, F.array().cast(joined.schema[c].dataType)).alias(c)
                           for c in ("establishments", "partners")])
