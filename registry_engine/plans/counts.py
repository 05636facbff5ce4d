"""Dashboard counts that are kept up to date from removed and added rows.

Every figure is a number of rows, so the figures of an updated registry are the
earlier ones, less those of the removed rows, plus those of the added ones.
Activities are counted by code and named last, as their descriptions can change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_engine.functions import registry_year
from registry_engine.plans.dashboard import DEFAULT_MIN_YEAR
from registry_engine.schemas import ACTIVE_STATUS

TOTALS = ("companies", "establishments", "active")


def dashboard_counts(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """``(section, item, total)``: totals, and establishments by state, activity code and opening year.

    One scan counts the establishments of each combination; its few rows then give every figure.
    """
    def figure(section: str, item: Column, total: str) -> Column:
        return F.struct(F.lit(section).alias("section"), item.cast("string").alias("item"), F.col(total).alias("total"))

    cells = (establishments.select("uf", F.col("cnae_fiscal_principal").alias("code"),
                                   registry_year("data_inicio_atividade").alias("year"), "situacao_cadastral")
             .groupBy("uf", "code", "year")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("situacao_cadastral") == ACTIVE_STATUS).alias("a")))
    of_cells = cells.select(F.inline(F.array(
        figure("totals", F.lit("establishments"), "n"), figure("totals", F.lit("active"), "a"),
        figure("states", F.col("uf"), "n"), figure("codes", F.col("code"), "n"), figure("years", F.col("year"), "n"))))
    given = (F.col("item").isNotNull() & ((F.col("section") != "states") | (F.col("item") != ""))
             & ((F.col("section") != "years") | (F.col("item").try_cast("int") >= DEFAULT_MIN_YEAR)))
    of_companies = companies.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit("totals").alias("section"), F.lit("companies").alias("item"), "total")
    return added_up(of_cells.where(given), of_companies)


def added_up(*counts: DataFrame) -> DataFrame:
    """The sum of several counts; figures that are 0 throughout drop out."""
    return (reduce(DataFrame.unionByName, counts).groupBy("section", "item")
            .agg(F.sum("total").cast("long").alias("total")).where("total != 0"))


def updated_counts(before: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """``before`` after an update, without a look at the rows that stay."""
    return added_up(before, removed.withColumn("total", -F.col("total")), added)


def named_counts(counts: DataFrame, cnaes: DataFrame) -> DataFrame:
    """``counts`` with the activities by description; codes that ``cnaes`` lacks drop out."""
    names = cnaes.select(F.col("codigo").alias("item"), "descricao")
    activities = (counts.where("section = 'codes'").join(names, "item")
                  .groupBy(F.lit("activities").alias("section"), F.col("descricao").alias("item"))
                  .agg(F.sum("total").cast("long").alias("total")))
    return counts.where("section != 'codes'").unionByName(activities)


def compared_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(section, item, before, after)`` for every figure of either side, all totals included."""
    spark = before.sparkSession
    totals = spark.range(0, 1, 1, 1).select(F.lit("totals").alias("section"), F.explode(F.array(
        *map(F.lit, TOTALS))).alias("item"), F.lit(0).cast("long").alias("before"), F.lit(0).cast("long").alias("after"))
    sides = [df.select("section", "item", *[(F.col("total") if c == side else F.lit(0)).cast("long").alias(c)
                                            for c in ("before", "after")])
             for side, df in (("before", before), ("after", after))]
    return (reduce(DataFrame.unionByName, sides, totals).groupBy("section", "item")
            .agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
