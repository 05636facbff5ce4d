"""Data-quality checks: repeated rows, conflicting versions, orphans, unknown
codes, bad check digits and unparsable values.

Set differences are anti-joins on keys that were first reduced to distinct
values (a partial aggregation per partition), so a root carried by many rows
shuffles once per partition, not once per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_engine.functions import expected_check_digits, parse_capital, parse_registry_date
from registry_engine.schemas import ID_COLUMNS


def _rows() -> F.Column:
    return F.count(F.lit(1))


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """One row: ``table_name``, rows, distinct whole rows (nulls equal) and surplus."""
    per_row = df.groupBy(*df.columns).agg(_rows().alias("n"))
    return per_row.agg(
        F.sum("n").cast("long").alias("rows"),
        _rows().alias("distinct_rows"),
    ).select(F.lit(table_name).alias("table_name"),
             F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
             "distinct_rows",
             (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("surplus"))


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated-row figures of several tables, one row per table."""
    parts = [repeated_rows(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def conflicting_versions(establishments: DataFrame) -> DataFrame:
    """IDs carried by at least two distinct whole rows: ``(ids, versions, rows)``.

    Distinct whole rows are found first (copies collapse before the shuffle),
    then counted per ID.
    """
    per_row = establishments.groupBy(*establishments.columns).agg(_rows().alias("n"))
    per_id = per_row.groupBy(*ID_COLUMNS).agg(
        _rows().alias("versions"), F.sum("n").cast("long").alias("rows"))
    return per_id.where(F.col("versions") >= 2)


def latest_versions(establishments: DataFrame) -> DataFrame:
    """One current row per establishment ID.

    The winner has the latest status date (read as a date, nulls lowest), then
    the greatest status, then the greatest whole row compared column by column
    as text (nulls lowest).  Few IDs repeat, and only their rows are ranked: a count
    over the ID columns finds them, and all other rows pass.  ``max`` over a struct of
    the ranking keys combines partially per partition, so an ID's versions are never
    collected in one place.
    """
    cols = establishments.columns
    ranked = F.struct(
        parse_registry_date("data_situacao_cadastral").alias("_date"),
        F.col("situacao_cadastral").alias("_status"),
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    repeated = (establishments.groupBy(*[F.col(c).alias(f"_{c}") for c in ID_COLUMNS]).agg(_rows().alias("_n"))
                .where("_n > 1").drop("_n"))
    repeats = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ID_COLUMNS])
    best = (establishments.join(repeated, repeats, "left_semi").groupBy(*ID_COLUMNS)
            .agg(F.max(ranked).alias("_best")).select(*[F.col("_best._row")[c].alias(c) for c in cols]))
    return establishments.join(repeated, repeats, "left_anti").unionByName(best)


def invalid_check_digits(establishments: DataFrame) -> DataFrame:
    """Distinct IDs whose check digits disagree with the modulus-11 rule (or cannot have any)."""
    ids = establishments.select(*ID_COLUMNS).distinct()
    expected = expected_check_digits("cnpj_basico", "cnpj_ordem")
    # Null-safe inequality keeps a single reference to the (large) expression.
    return (ids.select(*ID_COLUMNS, expected.alias("expected"))
            .where(~F.col("cnpj_dv").eqNullSafe(F.col("expected"))))


def orphan_establishments(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """``(ids, rows)``: establishment IDs whose root is in no company row."""
    known = companies.select("cnpj_basico").distinct()
    orphans = establishments.select("cnpj_basico").distinct().join(known, "cnpj_basico", "left_anti")
    return (establishments.select(*ID_COLUMNS).join(orphans, "cnpj_basico", "left_semi")
            .groupBy(*ID_COLUMNS).agg(_rows().alias("rows")))


def companies_without_establishments(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """``(cnpj_basico, razao_social)``: company roots no establishment carries."""
    comp = companies.groupBy("cnpj_basico").agg(F.min("razao_social").alias("razao_social"))
    roots = establishments.select("cnpj_basico").distinct()
    return comp.join(roots, "cnpj_basico", "left_anti")


def unknown_codes(establishments: DataFrame, column: str, codes: DataFrame,
                  trim_codes: bool = False) -> DataFrame:
    """``(code, establishments)``: values of ``column`` absent from a code table.

    With ``trim_codes`` the table's codes are compared without outer blanks.
    """
    counts = (establishments.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("code")).agg(_rows().alias("establishments")))
    key = F.trim("codigo") if trim_codes else F.col("codigo")
    known = codes.select(key.alias("code")).where(F.col("code").isNotNull()).distinct()
    return counts.join(known, "code", "left_anti")


def unparsable_values(df: DataFrame, column: str, parsed: F.Column, value_name: str,
                      count_name: str) -> DataFrame:
    """Distinct non-null values of ``column`` that ``parsed`` reads as null, with counts."""
    return (df.where(F.col(column).isNotNull() & parsed.isNull())
            .groupBy(F.col(column).alias(value_name)).agg(_rows().alias(count_name)))


def capital_parse_failures(companies: DataFrame) -> DataFrame:
    """``(value, companies)``: stored capital texts that are not plain numbers."""
    return unparsable_values(companies, "capital_social", parse_capital("capital_social"),
                             "value", "companies")


def unparsable_opening_dates(establishments: DataFrame) -> DataFrame:
    """``(value, rows)``: stored opening dates that are not valid dates."""
    return unparsable_values(establishments, "data_inicio_atividade",
                             parse_registry_date("data_inicio_atividade"), "value", "rows")
