"""Search and lead criteria, folded into boolean ``Column``s.

A criterion that is missing, empty or zero adds no predicate.  Predicates on
plain columns (equality and ``IN``) reach the Parquet scan as pushed filters;
name matching and capital parsing run after the scan, inside generated code.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from registry_engine.functions import has_text, name_matches, parse_capital
from registry_engine.schemas import ACTIVE_STATUS


def all_of(predicates: Iterable[Column]) -> Column:
    """AND of the predicates; true when there are none."""
    preds = list(predicates)
    return reduce(lambda a, b: a & b, preds) if preds else F.lit(True)


def _values(values: Iterable[str] | None) -> list[str]:
    return [v for v in (values or ()) if v is not None]


@dataclass(frozen=True)
class SearchCriteria:
    """Company search: every field optional; ``limit=None`` returns all rows."""

    legal_name: str | None = None
    trade_name: str | None = None
    activities: tuple[str, ...] = ()
    states: tuple[str, ...] = ()
    status: str | None = None
    size: str | None = None
    min_capital: float = 0.0
    limit: int | None = 1000

    def establishment_predicates(self) -> list[Column]:
        preds = []
        if self.trade_name:
            preds.append(name_matches("nome_fantasia", self.trade_name))
        if _values(self.activities):
            preds.append(F.col("cnae_fiscal_principal").isin(_values(self.activities)))
        if _values(self.states):
            preds.append(F.col("uf").isin(_values(self.states)))
        if self.status:
            preds.append(F.col("situacao_cadastral") == F.lit(self.status))
        return preds

    def company_predicates(self) -> list[Column]:
        preds = []
        if self.legal_name:
            preds.append(name_matches("razao_social", self.legal_name))
        if self.size:
            preds.append(F.col("porte_empresa") == F.lit(self.size))
        if self.min_capital:
            preds.append(parse_capital("capital_social") >= F.lit(float(self.min_capital)))
        return preds


@dataclass(frozen=True)
class LeadCriteria:
    """Sales-lead list: activities are required, the rest optional."""

    activities: tuple[str, ...] = ()
    states: tuple[str, ...] = ("SP", "RJ", "MG")
    sizes: tuple[str, ...] = ("01", "03")
    municipalities: tuple[str, ...] = ()
    active_only: bool = True
    require_email: bool = False
    require_phone: bool = False
    min_capital: float = 0.0
    limit: int | None = 5000

    def validate(self) -> None:
        if not _values(self.activities):
            raise ValueError("a lead list needs at least one activity code")

    def establishment_predicates(self) -> list[Column]:
        preds = [F.col("cnae_fiscal_principal").isin(_values(self.activities))]
        if _values(self.states):
            preds.append(F.col("uf").isin(_values(self.states)))
        if self.active_only:
            preds.append(F.col("situacao_cadastral") == F.lit(ACTIVE_STATUS))
        if self.require_email:
            preds.append(has_text("correio_eletronico"))
        if self.require_phone:
            preds.append(has_text("telefone_1"))
        if _values(self.municipalities):
            preds.append(F.col("municipio").cast("string").isin(_values(self.municipalities)))
        return preds

    def company_predicates(self) -> list[Column]:
        preds = []
        if _values(self.sizes):
            preds.append(F.col("porte_empresa").isin(_values(self.sizes)))
        if self.min_capital:
            preds.append(parse_capital("capital_social") >= F.lit(float(self.min_capital)))
        return preds
