"""The enriched establishment profile: one typed, decoded row per establishment.

Each joined company-establishment row gets its full ID, typed opening date
and capital, and the descriptions of five codes.  The five code tables are
small and size-checked, so they are broadcast and the whole enrichment runs
in the join's stage without another shuffle.  The result is written as a
table for downstream use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from registry_engine.functions import full_id, parse_capital, parse_registry_date
from registry_engine.operators.dimensions import add_description
from registry_engine.operators.joins import join_companies

PROFILE_COLUMNS = (
    "cnpj_completo", "razao_social", "nome_fantasia", "situacao_cadastral", "uf", "opened",
    "capital", "activity", "municipality", "legal_form", "status_reason", "country",
)


def company_profile(companies: DataFrame, establishments: DataFrame, cnaes: DataFrame,
                    municipios: DataFrame, naturezas: DataFrame, motivos: DataFrame,
                    paises: DataFrame) -> DataFrame:
    """One enriched row per joined company-establishment row (lazy)."""
    est = establishments.select(
        "cnpj_basico", "cnpj_ordem", "cnpj_dv", "nome_fantasia", "situacao_cadastral", "uf",
        "data_inicio_atividade", "cnae_fiscal_principal", "municipio",
        "motivo_situacao_cadastral", "pais")
    joined = join_companies(est, companies,
                            ["razao_social", "natureza_juridica", "capital_social"])
    for code_col, table, out in (
            ("cnae_fiscal_principal", cnaes, "activity"),
            ("municipio", municipios, "municipality"),
            ("natureza_juridica", naturezas, "legal_form"),
            ("motivo_situacao_cadastral", motivos, "status_reason"),
            ("pais", paises, "country")):
        joined = add_description(joined, code_col, table, out, broadcast=True)
    return joined.select(
        full_id("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("cnpj_completo"),
        "razao_social", "nome_fantasia", "situacao_cadastral", "uf",
        parse_registry_date("data_inicio_atividade").alias("opened"),
        parse_capital("capital_social").alias("capital"),
        "activity", "municipality", "legal_form", "status_reason", "country",
    )


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
