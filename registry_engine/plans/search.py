"""Company search over the company-establishment join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_engine.operators.filters import SearchCriteria, all_of
from registry_engine.operators.joins import join_companies
from registry_engine.schemas import ID_COLUMNS

# Result columns of a search, in order.
SEARCH_COLUMNS = (
    "cnpj_basico", "razao_social", "nome_fantasia", "situacao_cadastral",
    "data_inicio_atividade", "cnae_fiscal_principal", "uf", "municipio", "bairro",
    "logradouro", "numero", "cep", "ddd_1", "telefone_1", "correio_eletronico",
    "capital_social", "porte_empresa",
)
NARROW_CUT_ABOVE = 10_000       # larger cuts find the last ID first
_COMPANY_COLUMNS = ("cnpj_basico", "razao_social", "capital_social", "porte_empresa")


def id_order(prefix: str = "") -> list:
    """Ascending order on the three ID parts, nulls first (the cut's order)."""
    return [F.col(prefix + c).asc_nulls_first() for c in ID_COLUMNS]


def first_by_id(joined: DataFrame, limit: int | None) -> DataFrame:
    """The first ``limit`` rows in ID order; all rows without a limit.

    A small cut merges whole rows in one step.  For a large one that would bring up to
    ``limit`` wide rows of every partition together, so the last ID is found from the
    ID columns alone, and only rows up to it are merged.
    """
    if limit is None:
        return joined
    if limit > NARROW_CUT_ABOVE:
        ids = F.struct(*ID_COLUMNS)
        last = (joined.select(*ID_COLUMNS).orderBy(*id_order()).limit(limit)
                .agg(F.max(ids).alias("last"), F.count(F.lit(1)).alias("n")).first())
        if last["n"] == limit:
            root = last["last"][ID_COLUMNS[0]]
            joined = joined.where((ids <= F.struct(*[F.lit(v).alias(c) for c, v in last["last"].asDict().items()]))
                                  # The root alone can be checked in the scan.
                                  & (F.col(ID_COLUMNS[0]).isNull() | (F.col(ID_COLUMNS[0]) <= F.lit(root))))
    return joined.orderBy(*id_order()).limit(limit)


def search_companies(companies: DataFrame, establishments: DataFrame,
                     criteria: SearchCriteria) -> DataFrame:
    """Joined company-establishment rows matching the criteria, cut at the limit.

    Each side is filtered and pruned before the join; the cut keeps the first
    ``limit`` rows by ID, planned as a bounded top-k.
    """
    est_cols = [c for c in SEARCH_COLUMNS if c not in _COMPANY_COLUMNS[1:]]
    est = (establishments
           .where(all_of(criteria.establishment_predicates()))
           .select(*est_cols, "cnpj_ordem", "cnpj_dv"))
    emp = companies.where(all_of(criteria.company_predicates())).select(*_COMPANY_COLUMNS)
    limit = None if criteria.limit is None else int(criteria.limit)
    return first_by_id(join_companies(est, emp), limit).select(*SEARCH_COLUMNS)
