"""Name searches that start from short pieces of names instead of all names.

A name that contains a term contains every three letters in a row of the term, so
names that share such a piece are the only ones to compare.  The comparison
itself stays exact: lower case, accents as they are, ``%`` and ``_`` in a term as
wildcards.  A term whose literal parts are shorter than three letters uses shorter
pieces, down to the empty one, which every name has.

A watch list is joined with all names by each term's rarest piece.  For single
searches the pieces of all names are stored, and a search reads the pieces of its term,
then only the companies that have all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_engine.operators.filters import SearchCriteria
from registry_engine.operators.joins import bounded_broadcast
from registry_engine.plans.search import search_companies

PIECE = 3
INDEX_PARTS = 64            # folders of a stored index; a search reads those of its term's pieces
LISTED_ROOTS = 10_000       # candidates named in the scan's own filter, at most
KINDS = {"legal_name": "razao_social", "trade_name": "nome_fantasia", "partner": "nome_socio"}


def pieces(text: Column, size: int | Column = PIECE) -> Column:
    """The distinct runs of ``size`` letters of a text; none if it is shorter."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(text, at, size)))


def term_pieces(term: Column) -> Column:
    """Pieces that every name matched by a lower-cased term contains, all of one length."""
    parts = F.split(term, "[%_]")
    longest = F.least(F.lit(PIECE), F.array_max(F.transform(parts, F.length)))
    return F.array_distinct(F.flatten(F.transform(parts, lambda part: pieces(part, longest))))


def contains_term(name: str, term: str) -> Column:
    """Whether a lower-cased name holds a lower-cased term, wildcards included."""
    pattern = F.concat(F.lit("%"), F.replace(term, F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    return F.when(F.col(term).rlike("[%_]"), F.like(name, pattern)).otherwise(F.contains(name, term))


def registry_names(companies: DataFrame, establishments: DataFrame, partners: DataFrame | None = None) -> DataFrame:
    """``(cnpj_basico, kind, name)``: every company's different names, lower-cased."""
    sources = {"legal_name": companies, "trade_name": establishments, "partner": partners}
    return reduce(DataFrame.unionByName, [
        df.where(F.col(KINDS[kind]).isNotNull()).select(
            "cnpj_basico", F.lit(kind).alias("kind"), F.lower(KINDS[kind]).alias("name"))
        for kind, df in sources.items() if df is not None]).distinct()


def name_watchlist(terms: DataFrame, companies: DataFrame, establishments: DataFrame, partners: DataFrame) -> DataFrame:
    """``(term, cnpj_basico, legal_name, trade_name, partner)`` for each company that a ``term`` matches."""
    names = registry_names(companies, establishments, partners)
    wanted = terms.select(F.lower("term").alias("term")).distinct().select("term", F.explode(term_pieces(F.col("term"))).alias("piece"))
    sizes = [r[0] for r in wanted.select(F.length("piece")).distinct().collect()] or [PIECE]      # at most four
    held = names.select("*", F.explode(F.flatten(F.array(*[pieces(F.col("name"), s) for s in sizes]))).alias("piece"))
    some = bounded_broadcast(wanted.select("piece").distinct())
    frequent = held.join(some, "piece").groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    # A piece that no name has leaves its term without a match.
    order = Window.partitionBy("term").orderBy(F.coalesce("names", F.lit(0)), "piece")
    rarest = (wanted.join(frequent, "piece", "left").withColumn("place", F.row_number().over(order))
              .where("place = 1 and names > 0").select("term", "piece"))
    found = held.join(bounded_broadcast(rarest), "piece").where(contains_term("name", "term"))
    return found.groupBy("term", "cnpj_basico").agg(
        *[F.bool_or(F.col("kind") == kind).alias(kind) for kind in KINDS])


def _index_part(piece: Column) -> Column:
    return F.pmod(F.hash(piece), F.lit(INDEX_PARTS))


def save_name_index(companies: DataFrame, establishments: DataFrame, folder: str) -> None:
    """Store the pieces of all legal and trade names below ``folder``, sorted by piece."""
    held = registry_names(companies, establishments).select(
        F.explode(pieces(F.col("name"))).alias("piece"), "kind", "cnpj_basico").distinct()
    (held.withColumn("part", _index_part(F.col("piece"))).repartition("part", "piece")
     .sortWithinPartitions("part", "piece", "kind", "cnpj_basico")
     .write.mode("overwrite").partitionBy("part").parquet(folder))


def candidate_roots(index: DataFrame, kind: str, term: str) -> DataFrame | None:
    """Company roots whose names of a kind have every piece of ``term``; None if it has no full piece."""
    asked = index.sparkSession.range(1).select(term_pieces(F.lit(term.lower())).alias("p"))
    found = asked.select(F.explode("p").alias("piece")).select("piece", _index_part(F.col("piece")).alias("part")).collect()
    if not found or len(found[0]["piece"]) < PIECE:
        return None
    return (index.where(F.col("part").isin([r["part"] for r in found]) & F.col("piece").isin([r["piece"] for r in found])
                        & (F.col("kind") == kind))
            .groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(found)).select("cnpj_basico"))


def search_with_index(index: DataFrame, companies: DataFrame, establishments: DataFrame,
                      criteria: SearchCriteria) -> DataFrame:
    """What ``search_companies`` returns, reading only companies whose names can match."""
    for kind, term in (("legal_name", criteria.legal_name), ("trade_name", criteria.trade_name)):
        roots = candidate_roots(index, kind, term) if term else None
        if roots is None:
            continue
        few = [r[0] for r in roots.limit(LISTED_ROOTS + 1).collect()]
        if len(few) <= LISTED_ROOTS:
            companies, establishments = (df.where(F.col("cnpj_basico").isin(few)) for df in (companies, establishments))
        else:
            companies, establishments = (df.join(roots, "cnpj_basico", "left_semi") for df in (companies, establishments))
    return search_companies(companies, establishments, criteria)
