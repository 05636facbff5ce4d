"""Dashboard figures: totals, counts by state, activity and opening year.

All figures count establishment *rows* (head offices and branches), repeated
rows included.  Each is a scan, a per-partition partial count, a small
shuffle of one row per group and partition, and a final count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_engine.functions import registry_year
from registry_engine.operators.ranking import top_k
from registry_engine.schemas import ACTIVE_STATUS

DEFAULT_MIN_YEAR = 2000
TOP_GROUPS = 10


def _rows() -> F.Column:
    return F.count(F.lit(1))


def dashboard_totals(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """One row: company rows, establishment rows and active establishment rows.

    The two one-row aggregates are stacked and summed, so no join is needed.
    """
    emp = companies.agg(_rows().alias("companies")).select(
        "companies", F.lit(0).cast("long").alias("establishments"),
        F.lit(0).cast("long").alias("active"))
    est = establishments.agg(
        _rows().alias("establishments"),
        F.count_if(F.col("situacao_cadastral") == ACTIVE_STATUS).alias("active"),
    ).select(F.lit(0).cast("long").alias("companies"), "establishments", "active")
    both = emp.unionByName(est)
    return both.agg(*[F.sum(c).cast("long").alias(c)
                      for c in ("companies", "establishments", "active")])


def state_present() -> F.Column:
    """A state value that is neither null nor empty (blanks and case kept)."""
    return F.col("uf").isNotNull() & (F.col("uf") != F.lit(""))


def establishments_by_state(establishments: DataFrame) -> DataFrame:
    """``(uf, total)``: establishment rows per state, any status."""
    return (establishments.where(state_present())
            .groupBy("uf").agg(_rows().alias("total")))


def top_states(establishments: DataFrame, k: int = TOP_GROUPS) -> DataFrame:
    """The ``k`` states with most establishments, ties by state."""
    return top_k(establishments_by_state(establishments), k, "total", "uf")


def establishments_by_activity(establishments: DataFrame, cnaes: DataFrame) -> DataFrame:
    """``(descricao, total)``: establishments per primary-activity description.

    Counting by code first shrinks the fact side to one row per code before
    it meets the activity table; codes sharing a description then merge.
    Codes absent from the table drop out.
    """
    by_code = (establishments.where(F.col("cnae_fiscal_principal").isNotNull())
               .groupBy("cnae_fiscal_principal").agg(_rows().alias("n")))
    joined = by_code.join(cnaes.select("codigo", "descricao"),
                          F.col("cnae_fiscal_principal") == F.col("codigo"), "inner")
    return joined.groupBy("descricao").agg(F.sum("n").cast("long").alias("total"))


def top_activities(establishments: DataFrame, cnaes: DataFrame, k: int = TOP_GROUPS) -> DataFrame:
    """The ``k`` activity descriptions with most establishments, ties by description."""
    return top_k(establishments_by_activity(establishments, cnaes), k, "total", "descricao")


def openings_by_year(establishments: DataFrame, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """``(ano, total)``: establishments per valid opening year from ``min_year`` on."""
    year = registry_year("data_inicio_atividade")
    return (establishments.select(year.alias("ano"))
            .where(F.col("ano") >= min_year)
            .groupBy("ano").agg(_rows().alias("total"))
            .orderBy("ano"))


def openings_by_year_and_state(establishments: DataFrame,
                               min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """``(ano, uf, total)``: valid openings from ``min_year`` on, per state."""
    year = registry_year("data_inicio_atividade")
    return (establishments.where(state_present())
            .select(year.alias("ano"), "uf")
            .where(F.col("ano") >= min_year)
            .groupBy("ano", "uf").agg(_rows().alias("total")))


def closures_by_year(establishments: DataFrame) -> DataFrame:
    """``(ano, total)``: closed establishments (status 08) per year of the status date."""
    year = registry_year("data_situacao_cadastral")
    return (establishments.where(F.col("situacao_cadastral") == F.lit("08"))
            .select(year.alias("ano"))
            .where(F.col("ano").isNotNull())
            .groupBy("ano").agg(_rows().alias("total")))


def dashboard_summary(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """``(figure, uf, total)``: the dashboard's totals and state counts from one scan.

    Establishments are counted per state first; a ``rollup`` of those few rows
    adds the grand totals, and each result row is exploded into its figures, so
    the establishments are read once instead of once per figure.  A row of
    zeros keeps the totals of an empty table at 0.  Figures: ``companies``, ``establishments`` and ``active`` (``uf``
    null), and ``state`` per state that is neither null nor empty.
    """
    active = F.col("situacao_cadastral") == ACTIVE_STATUS
    states = establishments.groupBy("uf").agg(_rows().alias("n"), F.count_if(active).alias("a"))
    zero = establishments.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("uf"), F.lit(0).alias("n"), F.lit(0).alias("a"))
    cells = states.unionByName(zero).rollup("uf").agg(
        F.sum("n").alias("n"), F.sum("a").alias("a"), F.grouping_id().alias("g"))
    no_state = F.lit(None).cast("string")

    def fig(name, uf, total):
        return F.struct(F.lit(name).alias("figure"), uf.alias("uf"), total.alias("total"))

    figures = (F.when(F.col("g") == 1, F.array(fig("establishments", no_state, F.col("n")),
                                               fig("active", no_state, F.col("a"))))
               .when(state_present(), F.array(fig("state", F.col("uf"), F.col("n")))))
    est = cells.select(F.explode(figures).alias("f")).select("f.*")
    comp = companies.agg(_rows().alias("total")).select(
        F.lit("companies").alias("figure"), no_state.alias("uf"), "total")
    return comp.unionByName(est).select("figure", "uf", F.col("total").cast("long").alias("total"))


def dashboard_figures(companies: DataFrame, establishments: DataFrame, cnaes: DataFrame) -> DataFrame:
    """``(section, item, total)``: the whole dashboard as one table.

    Sections: ``totals`` (companies, establishments, active), ``states`` and
    ``activities`` (the largest ones) and ``years`` (openings).
    """
    totals = dashboard_totals(companies, establishments).unpivot(
        [], ["companies", "establishments", "active"], "item", "total")
    parts = (("totals", totals, "item"), ("states", top_states(establishments), "uf"),
             ("activities", top_activities(establishments, cnaes), "descricao"),
             ("years", openings_by_year(establishments), "ano"))
    rows = [df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"), "total")
            for section, df, item in parts]
    return reduce(DataFrame.unionByName, rows)
