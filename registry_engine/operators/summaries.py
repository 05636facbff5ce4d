"""Capital summaries and approximate statistics.

Approximate answers use mergeable sketches that Spark combines per partition:
HyperLogLog++ for distinct counts and Greenwald-Khanna summaries for
quantiles, so neither collects a group's values anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_engine.functions import parse_capital
from registry_engine.functions.numbers import capital_decimal
from registry_engine.plans.dashboard import state_present

QUANTILES = (0.5, 0.9, 0.99)
# Rank accuracy of the quantile sketch: the rank error is at most 1/accuracy of
# the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def capital_by_size_band(companies: DataFrame) -> DataFrame:
    """Per size band over distinct company rows: companies, with_capital, total and mean.

    The total is summed exactly as a decimal and converted to a double once,
    so it does not depend on the order partitions are combined in; values too
    large for the decimal are added as doubles.
    """
    cap = parse_capital("capital_social")
    exact = capital_decimal("capital_social")
    rows = companies.distinct().select("porte_empresa", cap.alias("_cap"), exact.alias("_dec"))
    sums = rows.groupBy("porte_empresa").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count("_cap").alias("with_capital"),
        F.sum("_dec").alias("_exact"),
        F.sum(F.when(F.col("_dec").isNull(), F.col("_cap"))).alias("_rest"))
    total = (F.coalesce(F.col("_exact").cast("double"), F.lit(0.0))
             + F.coalesce(F.col("_rest"), F.lit(0.0)))
    return sums.select(
        "porte_empresa", "companies", "with_capital",
        F.when(F.col("with_capital") > 0, total).alias("total_capital"),
        F.when(F.col("with_capital") > 0, total / F.col("with_capital")).alias("mean_capital"))


def capital_quantiles(companies: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(porte_empresa, p50, p90, p99)``: approximate quantiles of parsable capital."""
    q = F.percentile_approx(F.col("capital"), list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (companies.select("porte_empresa", parse_capital("capital_social").alias("capital"))
            .where(F.col("capital").isNotNull())
            .groupBy("porte_empresa").agg(q.alias("_q"))
            .select("porte_empresa", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def approx_distinct_companies_by_state(establishments: DataFrame,
                                       rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(uf, companies)``: HyperLogLog estimate of distinct roots per state."""
    return (establishments.where(state_present())
            .groupBy("uf")
            .agg(F.approx_count_distinct("cnpj_basico", rsd).cast("double").alias("companies")))


def activity_heavy_hitters(establishments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``(code, share)``: primary activities holding at least ``min_share`` of rows.

    Activity codes form a bounded domain (about thirteen hundred codes), so the
    per-code counts are exact: each partition sends one partial count per code,
    which is less than any sketch would ship.  Null codes count in the
    denominator only.
    """
    counts = (establishments.groupBy(F.col("cnae_fiscal_principal").alias("code"))
              .agg(F.count(F.lit(1)).alias("n"))
              .withColumn("_one", F.lit(1)))
    total = counts.groupBy("_one").agg(F.sum("n").alias("_total"))
    shares = counts.join(F.broadcast(total), "_one").withColumn(
        "share", F.col("n") / F.col("_total"))
    return shares.where(F.col("code").isNotNull() & (F.col("share") >= min_share)).select(
        "code", "share")
