"""Connected components over company links, as iterated DataFrame joins.

The alternating Large-Star / Small-Star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", 2014) rewires the edge set until every component is a star around
its smallest node; it needs O(log^2 n) rounds even on long chains.  Each
step is a grouped ``min``, a join and a ``distinct``.  The minima and every
round's edges are written to the shared folder and read back: the join then has
shuffles of its own, which adaptive execution splits at a hub node, lineage and
plans stay one round deep, and a lost executor repeats at most one step.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_engine.session import fresh_dir

MAX_ROUNDS = 100


def _both_ways(edges: DataFrame) -> DataFrame:
    """Directed pairs ``(u, v)`` for both directions of every undirected edge."""
    return (edges.select(F.col("x").alias("u"), F.col("y").alias("v"))
            .unionByName(edges.select(F.col("y").alias("u"), F.col("x").alias("v"))))


def _large_star(edges: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Link every strictly larger neighbour of a node to the smallest node of its neighbourhood."""
    pairs = _both_ways(edges)
    m = save(pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), "large-minima")
    return (pairs.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("x"), F.col("m").alias("y"))
            .where(F.col("x") != F.col("y")).distinct())


def _small_star(edges: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    pairs = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = save(pairs.groupBy("u").agg(F.min("v").alias("m")), "small-minima")
    to_min = pairs.join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    self_to_min = m.select(F.col("u").alias("x"), F.col("m").alias("y"))
    return (to_min.unionByName(self_to_min)
            .where(F.col("x") != F.col("y")).distinct())


def _normalised(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(x, y)`` with ``x > y``, once each, no self loops."""
    return (edges.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y"))
            .where(F.col("x") != F.col("y")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether normalised edges form stars around their smallest nodes (the final state).

    True when no smaller endpoint is also a larger endpoint and every larger
    endpoint has exactly one edge; then each star is one component.
    """
    repeated = (edges.groupBy("x").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("x"))
    chained = (edges.select(F.col("y").alias("x")).distinct()
               .join(edges.select("x"), "x", "left_semi"))
    return repeated.unionByName(chained).limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = MAX_ROUNDS, work_dir: str | None = None
                         ) -> DataFrame:
    """``(node, component)``: each node of ``edges`` with the smallest node of its component.

    Edges are undirected; only nodes that appear in an edge are returned.
    Rounds are written below ``work_dir`` (a fresh folder in the shared
    checkpoint folder by default).  Raises if the edges do not settle within
    ``max_rounds`` rounds.
    """
    spark = edges.sparkSession
    root = work_dir or fresh_dir(spark, "components")

    def save(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    current = save(_normalised(edges.select(F.col(src).alias("x"), F.col(dst).alias("y"))),
                   "round-0")
    for r in range(1, max_rounds + 2):
        if _is_star_forest(current):
            centers = current.select(F.col("y").alias("node"), F.col("y").alias("component"))
            leaves = current.select(F.col("x").alias("node"), F.col("y").alias("component"))
            return leaves.unionByName(centers.distinct())
        if r > max_rounds:
            break
        def keep(df: DataFrame, name: str, r: int = r) -> DataFrame:
            return save(df, f"round-{r}-{name}")

        large = keep(_large_star(current, keep), "large")
        current = save(_normalised(_small_star(large, keep)), f"round-{r}")
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def corporate_groups(companies: DataFrame, socios: DataFrame) -> DataFrame:
    """``(cnpj_basico, group_id, group_size)`` for companies linked through company partners.

    A partner row of kind ``1`` whose partner number is a 14-digit company ID
    links its company to the partner company's root, when both roots are
    known companies and differ.  Groups of one company are not listed.
    """
    nodes = companies.select("cnpj_basico").distinct()
    links = (socios
             .where((F.col("identificador_socio") == "1")
                    & F.col("cnpj_cpf_socio").rlike(r"^[0-9]{14}\z"))
             .select(F.col("cnpj_basico").alias("src"),
                     F.substring("cnpj_cpf_socio", 1, 8).alias("dst"))
             .where(F.col("src") != F.col("dst"))
             .distinct())
    links = (links.join(nodes.withColumnRenamed("cnpj_basico", "src"), "src", "left_semi")
             .join(nodes.withColumnRenamed("cnpj_basico", "dst"), "dst", "left_semi"))
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("cnpj_basico"), F.col("component").alias("group_id"),
                    "group_size"))
