"""How long establishments stay open, by the year they opened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_engine.functions import registry_year
from registry_engine.operators.quality import latest_versions
from registry_engine.plans.dashboard import DEFAULT_MIN_YEAR
from registry_engine.schemas import CLOSED_STATUS


def business_survival(establishments: DataFrame, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """``(opened_year, closed_year, opened, closed, still_open, survival)``.

    One row per opening year and year in which some of its establishments closed.
    Closed establishments without a valid closing date take no part.  Rows are
    counted per pair of years first, so the windows see a few thousand rows.
    """
    closed = F.coalesce(F.col("situacao_cadastral") == CLOSED_STATUS, F.lit(False))
    cells = (latest_versions(establishments)
             .select(registry_year("data_inicio_atividade").alias("opened_year"), closed.alias("is_closed"),
                     F.when(closed, registry_year("data_situacao_cadastral")).alias("closed_year"))
             .where((F.col("opened_year") >= min_year) & (~F.col("is_closed") | F.col("closed_year").isNotNull()))
             .groupBy("opened_year", "closed_year").agg(F.count(F.lit(1)).alias("n")))
    cohort = Window.partitionBy("opened_year")
    gone = F.sum(F.when(F.col("closed_year").isNotNull(), F.col("n"))).over(cohort.orderBy("closed_year"))
    return (cells.withColumns({"opened": F.sum("n").over(cohort), "gone": gone})
            .where(F.col("closed_year").isNotNull())
            .select("opened_year", "closed_year", "opened", F.col("n").alias("closed"),
                    (F.col("opened") - F.col("gone")).alias("still_open"),
                    ((F.col("opened") - F.col("gone")) / F.col("opened")).alias("survival")))
