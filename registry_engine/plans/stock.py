"""The stock of open establishments, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_engine.functions import parse_registry_date
from registry_engine.operators.quality import latest_versions
from registry_engine.plans.dashboard import state_present
from registry_engine.schemas import CLOSED_STATUS

FIRST_MONTH = "2000-01-01"


def open_establishments_by_month(establishments: DataFrame, first_month: str = FIRST_MONTH) -> DataFrame:
    """``(uf, month, opened, closed, still_open)`` for every state and month with a movement.

    Takes each establishment's latest row.  Closed ones without a valid closing date, or
    with one before their opening, are left out.  Movements are counted per month first,
    so the running stock goes over months, not establishments.
    """
    is_closed = F.coalesce(F.col("situacao_cadastral") == CLOSED_STATUS, F.lit(False))
    lives = (latest_versions(establishments).where(state_present())
             .select("uf", parse_registry_date("data_inicio_atividade").alias("start"), is_closed.alias("is_closed"),
                     F.when(is_closed, parse_registry_date("data_situacao_cadastral")).alias("end"))
             .where(F.col("start").isNotNull() & (~F.col("is_closed") | (F.col("end") >= F.col("start")))))

    def movement(day: str, opened: int, closed: int):
        return F.struct(F.trunc(day, "month").alias("month"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))

    months = (lives.select("uf", F.inline(F.array(movement("start", 1, 0), movement("end", 0, 1))))
              .where("month is not null").groupBy("uf", "month")
              .agg(F.sum("opened").cast("long").alias("opened"), F.sum("closed").cast("long").alias("closed")))
    until = Window.partitionBy("uf").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (months.withColumn("still_open", F.sum(F.col("opened") - F.col("closed")).over(until))
            .where(F.col("month") >= F.lit(first_month).cast("date")))
