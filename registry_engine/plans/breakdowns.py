"""Counts of establishments, companies and partners by code, with descriptions.

Every breakdown aggregates the large table first (a partial count per
partition, so a hot code never concentrates raw rows in one task) and only
then looks up descriptions, so the lookup joins one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_engine.operators.dimensions import add_description
from registry_engine.operators.filters import all_of
from registry_engine.operators.joins import join_companies
from registry_engine.plans.dashboard import state_present
from registry_engine.schemas import ACTIVE_STATUS


def _rows() -> F.Column:
    return F.count(F.lit(1))


def establishments_by_municipality(establishments: DataFrame, municipios: DataFrame) -> DataFrame:
    """``(municipio, municipio_nome, total)`` per stored municipality code."""
    counts = (establishments.where(F.col("municipio").isNotNull())
              .groupBy("municipio").agg(_rows().alias("total")))
    named = add_description(counts, "municipio", municipios, "municipio_nome", broadcast=False)
    return named.select("municipio", "municipio_nome", "total")


def establishments_by_state_and_status(establishments: DataFrame) -> DataFrame:
    """``(uf, situacao_cadastral, total)`` over rows with a state."""
    return (establishments.where(state_present())
            .groupBy("uf", "situacao_cadastral").agg(_rows().alias("total")))


def establishments_by_activity_code(establishments: DataFrame, cnaes: DataFrame) -> DataFrame:
    """``(code, descricao, total)`` per primary-activity code, unknown codes kept."""
    counts = (establishments.where(F.col("cnae_fiscal_principal").isNotNull())
              .groupBy(F.col("cnae_fiscal_principal").alias("code"))
              .agg(_rows().alias("total")))
    desc = cnaes.groupBy(F.col("codigo").alias("_code")).agg(F.min("descricao").alias("descricao"))
    joined = counts.join(desc, F.col("code") == F.col("_code"), "left")
    return joined.select("code", "descricao", "total")


def active_by_size_band(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """``(porte_empresa, total)``: active joined company-establishment rows per size band.

    The establishment side is reduced to active rows and counted per company
    root before the join, so the join carries one row per root instead of one
    per establishment; each count is then weighted by the company's rows.
    """
    per_root = (establishments.where(F.col("situacao_cadastral") == ACTIVE_STATUS)
                .groupBy("cnpj_basico").agg(_rows().alias("n")))
    joined = join_companies(per_root, companies, ["porte_empresa"])
    return joined.groupBy("porte_empresa").agg(F.sum("n").cast("long").alias("total"))


def status_reasons(establishments: DataFrame, motivos: DataFrame) -> DataFrame:
    """``(situacao_cadastral, motivo_situacao_cadastral, descricao, total)``."""
    counts = (establishments
              .groupBy("situacao_cadastral", "motivo_situacao_cadastral")
              .agg(_rows().alias("total")))
    named = add_description(counts, "motivo_situacao_cadastral", motivos, broadcast=False)
    return named.select("situacao_cadastral", "motivo_situacao_cadastral", "descricao", "total")


def foreign_establishments_by_country(establishments: DataFrame, paises: DataFrame) -> DataFrame:
    """``(pais, descricao, total)``: establishments abroad per country code."""
    counts = (establishments.where(F.col("pais").isNotNull())
              .groupBy("pais").agg(_rows().alias("total")))
    named = add_description(counts, "pais", paises, broadcast=False)
    return named.select("pais", "descricao", "total")


def companies_by_legal_form(companies: DataFrame, naturezas: DataFrame) -> DataFrame:
    """``(natureza_juridica, descricao, companies)`` over distinct company rows."""
    counts = (companies.distinct()
              .groupBy("natureza_juridica").agg(_rows().alias("companies")))
    named = add_description(counts, "natureza_juridica", naturezas, broadcast=False)
    return named.select("natureza_juridica", "descricao", "companies")


def partner_roles(socios: DataFrame, qualificacoes: DataFrame) -> DataFrame:
    """``(qualificacao_socio, descricao, partners)``: partner rows per role."""
    counts = socios.groupBy("qualificacao_socio").agg(_rows().alias("partners"))
    named = add_description(counts, "qualificacao_socio", qualificacoes, broadcast=False)
    return named.select("qualificacao_socio", "descricao", "partners")


def partners_per_company(socios: DataFrame) -> DataFrame:
    """``(cnpj_basico, partners, legal_entities, persons, foreigners)`` per company."""
    kind = F.col("identificador_socio")
    return socios.groupBy("cnpj_basico").agg(
        _rows().alias("partners"),
        F.count_if(kind == "1").alias("legal_entities"),
        F.count_if(kind == "2").alias("persons"),
        F.count_if(kind == "3").alias("foreigners"),
    )


def secondary_activity_counts(establishments: DataFrame, cnaes: DataFrame) -> DataFrame:
    """``(code, descricao, establishments)`` per secondary activity code.

    The comma-separated list is split, trimmed and de-duplicated within each
    row, so a row counts once per code.
    """
    pieces = F.array_distinct(F.filter(
        F.transform(F.split(F.col("cnae_fiscal_secundaria"), ","), lambda x: F.trim(x)),
        lambda x: x != F.lit("")))
    counts = (establishments.where(F.col("cnae_fiscal_secundaria").isNotNull())
              .select(F.explode(pieces).alias("code"))
              .groupBy("code").agg(_rows().alias("establishments")))
    desc = cnaes.groupBy(F.col("codigo").alias("_code")).agg(F.min("descricao").alias("descricao"))
    return (counts.join(desc, F.col("code") == F.col("_code"), "left")
            .select("code", "descricao", "establishments"))


def simples_by_state(establishments: DataFrame, simples: DataFrame) -> DataFrame:
    """``(uf, simples_companies, mei_companies)`` per head-office state.

    Head offices are reduced to distinct (root, state) pairs before meeting
    the regime table, so each company counts once per state.  States whose
    companies have no regime row count 0.
    """
    heads = (establishments
             .where(all_of([F.col("identificador_matriz_filial") == "1", state_present()]))
             .select("cnpj_basico", "uf").distinct())
    regimes = simples.select("cnpj_basico", "opcao_simples", "opcao_mei")
    joined = heads.join(regimes, "cnpj_basico", "left")
    # (root, state) pairs are distinct and a company has at most one regime
    # row, so conditional row counts are distinct-company counts.
    return joined.groupBy("uf").agg(
        F.count_if(F.col("opcao_simples") == "S").alias("simples_companies"),
        F.count_if(F.col("opcao_mei") == "S").alias("mei_companies"),
    )


def largest_networks(companies: DataFrame, establishments: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` company roots with most establishments, with name and active count.

    Counting per root is one partial aggregation over the establishments; the
    ``k`` winners (a bounded report) are taken once, and their names are read
    from the company table through a pushed-down ``IN`` filter on the root.
    """
    per_root = establishments.groupBy("cnpj_basico").agg(
        _rows().alias("establishments"),
        F.count_if(F.col("situacao_cadastral") == ACTIVE_STATUS).alias("active"))
    order = [F.col("establishments").desc(), F.col("cnpj_basico").asc()]
    winners_rows = per_root.orderBy(*order).limit(k).collect()
    spark = establishments.sparkSession
    winners = spark.createDataFrame(
        winners_rows, "cnpj_basico string, establishments bigint, active bigint")
    roots = [r.cnpj_basico for r in winners_rows]
    names = (companies.where(F.col("cnpj_basico").isin(roots))
             .groupBy("cnpj_basico").agg(F.min("razao_social").alias("razao_social")))
    return (winners.join(names, "cnpj_basico", "left")
            .select("cnpj_basico", "razao_social", "establishments", "active")
            .orderBy(*order))
