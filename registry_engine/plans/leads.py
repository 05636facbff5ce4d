"""Sales-lead lists: active establishments of chosen activities, states and sizes.

The plan is filtered scans -> company join -> bounded top-k cut by ID ->
projection -> municipality names.  Names are added after the cut, so the
name lookup only ever touches the cut rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_engine.functions import formatted_id, full_id, has_visible_char, phone
from registry_engine.operators.filters import LeadCriteria, all_of
from registry_engine.operators.joins import bounded_broadcast, join_companies
from registry_engine.plans.search import first_by_id

# Result columns of a lead list, in order.
LEAD_COLUMNS = (
    "cnpj_completo", "cnpj", "razao_social", "nome_fantasia", "situacao_cadastral",
    "data_inicio_atividade", "cnae_fiscal_principal", "uf", "municipio_codigo", "bairro",
    "logradouro", "numero", "cep", "email", "telefone", "capital_social", "porte_empresa",
    "municipio_nome",
)
_SORT_KEYS = ("_k_basico", "_k_ordem", "_k_dv")
ESTABLISHMENT_COLUMNS = (
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "nome_fantasia", "situacao_cadastral",
    "data_inicio_atividade", "cnae_fiscal_principal", "uf", "municipio", "bairro",
    "logradouro", "numero", "cep", "correio_eletronico", "ddd_1", "telefone_1",
)
COMPANY_COLUMNS = ("cnpj_basico", "razao_social", "capital_social", "porte_empresa")


def _lead_rows(companies: DataFrame, establishments: DataFrame,
               criteria: LeadCriteria) -> DataFrame:
    """Matching joined rows, cut at the limit, projected to lead columns plus sort keys."""
    criteria.validate()
    est = establishments.where(all_of(criteria.establishment_predicates())).select(*ESTABLISHMENT_COLUMNS)
    emp = companies.where(all_of(criteria.company_predicates())).select(*COMPANY_COLUMNS)
    limit = None if criteria.limit is None else int(criteria.limit)
    return lead_projection(first_by_id(join_companies(est, emp), limit))


def lead_projection(joined: DataFrame, *extra: str) -> DataFrame:
    """Joined company-establishment rows as lead columns, plus sort keys and ``extra`` columns."""
    cid = full_id("cnpj_basico", "cnpj_ordem", "cnpj_dv")
    return joined.select(
        *extra,
        cid.alias("cnpj_completo"),
        formatted_id(cid).alias("cnpj"),
        "razao_social", "nome_fantasia", "situacao_cadastral", "data_inicio_atividade",
        "cnae_fiscal_principal", "uf",
        F.col("municipio").cast("string").alias("municipio_codigo"),
        "bairro", "logradouro", "numero", "cep",
        F.col("correio_eletronico").alias("email"),
        phone("ddd_1", "telefone_1").alias("telefone"),
        "capital_social", "porte_empresa",
        *[F.col(c).alias(k) for c, k in zip(("cnpj_basico", "cnpj_ordem", "cnpj_dv"), _SORT_KEYS)],
    )


def add_municipality_names(leads: DataFrame, municipios: DataFrame,
                           check_broadcast: bool = False) -> DataFrame:
    """Left-join ``municipio_nome`` from every municipality row whose trimmed code matches.

    Repeated codes in the municipality table repeat the lead, as a plain
    lookup join does; a code with no match gives null.  After a cut both
    sides are small and the planner's own size estimate picks the join; with
    ``check_broadcast`` (an uncut, large lead side) the municipality table is
    broadcast after its row count is checked.
    """
    names = municipios.select(F.trim(F.col("codigo").cast("string")).alias("_mun_code"),
                              F.trim("descricao").alias("municipio_nome"))
    if check_broadcast:
        names = bounded_broadcast(names)
    joined = leads.join(names, F.col("municipio_codigo") == F.col("_mun_code"), "left")
    return joined.drop("_mun_code")


def lead_list_with_keys(companies: DataFrame, establishments: DataFrame,
                        municipios: DataFrame, criteria: LeadCriteria) -> DataFrame:
    """The enriched lead list with hidden ID sort keys (``_k_*``) kept."""
    rows = _lead_rows(companies, establishments, criteria)
    uncut = criteria.limit is None
    return add_municipality_names(rows, municipios, uncut).select(*LEAD_COLUMNS, *_SORT_KEYS)


def lead_list(companies: DataFrame, establishments: DataFrame, municipios: DataFrame,
              criteria: LeadCriteria) -> DataFrame:
    """The 18-column lead list: cut at the limit, then enriched with names."""
    return lead_list_with_keys(companies, establishments, municipios, criteria).select(
        *LEAD_COLUMNS)


def lead_preview(leads_with_keys: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` leads in ID order (repeats from the name lookup stay adjacent)."""
    ordered = leads_with_keys.orderBy(*[F.col(k).asc_nulls_first() for k in _SORT_KEYS],
                                      F.col("municipio_nome").asc_nulls_first())
    return ordered.limit(n).select(*LEAD_COLUMNS)


def lead_summary(leads: DataFrame) -> DataFrame:
    """One row: leads, with_email, with_phone (visible characters) and distinct states."""
    return leads.agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(has_visible_char("email")).alias("with_email"),
        F.count_if(has_visible_char("telefone")).alias("with_phone"),
        F.count_distinct("uf").alias("states"),
    )


def lead_distribution(leads: DataFrame, column: str, label: str) -> DataFrame:
    """Leads per non-null value of ``column``, largest first: ``(label, quantidade)``."""
    return (leads.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias(label))
            .agg(F.count(F.lit(1)).alias("quantidade"))
            .orderBy(F.col("quantidade").desc(), F.col(label).asc()))
