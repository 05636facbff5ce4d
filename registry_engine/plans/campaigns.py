"""Lead lists of many campaigns in one run, each with criteria of its own.

Requests are rows ``(campaign, activities, states, sizes, active_only,
require_email, require_phone, min_capital, max_leads)``.  As in a single lead
list, activities are required; an empty list, a zero or a null adds no condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_engine.functions import has_text, parse_capital
from registry_engine.operators.joins import bounded_broadcast, join_companies
from registry_engine.plans.leads import (COMPANY_COLUMNS, ESTABLISHMENT_COLUMNS, LEAD_COLUMNS,
                                         add_municipality_names, lead_projection)
from registry_engine.plans.search import id_order
from registry_engine.schemas import ACTIVE_STATUS

_PARTS = 64     # a campaign's matches are cut in so many parts before the final cut


def campaign_lead_lists(requests: DataFrame, companies: DataFrame, establishments: DataFrame,
                        municipios: DataFrame) -> DataFrame:
    """``campaign`` and the lead columns, for every lead of every request.

    Establishments are read once for all requests.  Requests without activities
    give no rows and do not disturb the others.
    """
    given = requests.fillna(False, ["active_only", "require_email", "require_phone"]).fillna(0, ["min_capital"])
    asked = bounded_broadcast(given.withColumn("activity", F.explode(F.array_distinct("activities")))
                              .drop("activities"))
    states = F.coalesce("states", F.array().cast("array<string>"))
    sizes = F.coalesce("sizes", F.array().cast("array<string>"))
    est = establishments.select(*ESTABLISHMENT_COLUMNS).join(
        asked, (F.col("cnae_fiscal_principal") == F.col("activity"))
        & ((F.size(states) == 0) | F.array_contains(states, F.col("uf")))
        & (~F.col("active_only") | (F.col("situacao_cadastral") == ACTIVE_STATUS))
        & (~F.col("require_email") | has_text("correio_eletronico"))
        & (~F.col("require_phone") | has_text("telefone_1")))
    found = join_companies(est, companies.select(*COMPANY_COLUMNS)).where(
        ((F.size(sizes) == 0) | F.array_contains(sizes, F.col("porte_empresa")))
        & ((F.col("min_capital") == 0) | (parse_capital("capital_social") >= F.col("min_capital"))))
    part = F.pmod(F.xxhash64("cnpj_basico"), F.lit(_PARTS))
    for keys in (["campaign", part], ["campaign"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*id_order()))
        found = found.withColumn("_place", place).where(
            F.col("max_leads").isNull() | (F.col("_place") <= F.col("max_leads"))).drop("_place")
    return add_municipality_names(lead_projection(found, "campaign"), municipios, True).select(
        "campaign", *LEAD_COLUMNS)
