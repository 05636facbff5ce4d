"""A company root holding a third of all establishments does not land in one join task.

The rows are made up for the test: one root carries a third of the establishments.
"""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from registry_engine.operators.joins import join_companies
from registry_engine.schemas import LAYOUTS


def _final_plan(df) -> str:
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_hot_root_join_is_split(spark):
    n = 30_000
    est_cols = LAYOUTS["estabelecimentos"]
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("00000001"))
        .otherwise(F.lpad((F.col("id") % 5000 + 2).cast("string"), 8, "0")).alias("cnpj_basico"),
        F.lpad((F.col("id") % 10000).cast("string"), 4, "0").alias("cnpj_ordem"),
        F.lit("00").alias("cnpj_dv"),
        F.lit("02").alias("situacao_cadastral"),
        F.concat(*[F.sha2(F.concat(F.col("id").cast("string"), F.lit(str(i))), 256)
                   for i in range(3)]).alias("logradouro"))
    est = base.select(*[F.col(c) if c in base.columns else F.lit(None).cast("string").alias(c)
                        for c in est_cols])
    companies = spark.range(5002).select(
        F.lpad((F.col("id") + 1).cast("string"), 8, "0").alias("cnpj_basico"),
        F.lit("EMPRESA").alias("razao_social"), F.lit("01").alias("porte_empresa"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = join_companies(est, companies, ["razao_social", "porte_empresa"])
        plan = _final_plan(joined.groupBy("porte_empresa").agg(F.sum(F.length("logradouro"))))
        assert "skew=true" in plan
        assert joined.count() == n
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
