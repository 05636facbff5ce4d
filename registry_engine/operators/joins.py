"""Joins of the registry's tables.

The company-establishment join pairs the two largest tables, so it is left to
Spark's shuffle join with adaptive execution (skewed company roots split by
AQE's skew-join handling).  Small code tables are broadcast only after their
size is checked; beyond the bound the join falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every executor.  Code tables hold a few
# thousand rows; anything beyond this bound is joined by shuffling.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_companies(establishments: DataFrame, companies: DataFrame,
                   company_columns: list[str] | None = None) -> DataFrame:
    """Inner join of establishments with every company row of the same root.

    Repeated rows on either side multiply; establishments without a company
    drop out.  ``company_columns`` prunes the company side before the shuffle.
    """
    if company_columns is not None:
        keep = ["cnpj_basico"] + [c for c in company_columns if c != "cnpj_basico"]
        companies = companies.select(*keep)
    return establishments.join(companies, "cnpj_basico", "inner")
