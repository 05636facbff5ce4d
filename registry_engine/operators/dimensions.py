"""Code tables (activities, municipalities, countries, ...): lookups and labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_engine.functions import code_label
from registry_engine.operators.joins import bounded_broadcast

# Candidate column names, in priority order, when a municipality table comes
# with other headers than the stored layout.
CODE_CANDIDATES = ("codigo", "cod_municipio", "codigo_municipio", "id_municipio", "municipio")
NAME_CANDIDATES = ("descricao", "nome", "municipio_nome", "nome_municipio", "descricao_municipio")
STATE_CANDIDATES = ("uf", "sigla_uf", "estado", "sg_uf")


def trimmed_lookup(codes: DataFrame, key: str = "code", value: str = "descricao") -> DataFrame:
    """One row per trimmed code with the smallest trimmed description.

    Codes and descriptions carry stray blanks; two codes that trim alike
    resolve to the smallest description, so a lookup never multiplies rows.
    """
    return (codes
            .groupBy(F.trim("codigo").alias(key))
            .agg(F.min(F.trim("descricao")).alias(value)))


def add_description(df: DataFrame, code_col: str, codes: DataFrame,
                    out_col: str = "descricao", broadcast: bool = True) -> DataFrame:
    """Left-join the trimmed description of ``df[code_col]`` as ``out_col``.

    Set ``broadcast`` when ``df`` is large (the lookup is size-checked); for an
    aggregated ``df`` adaptive execution picks the strategy from runtime sizes.
    """
    key = f"__key_{out_col}"
    lookup = trimmed_lookup(codes, key, out_col)
    if broadcast:
        lookup = bounded_broadcast(lookup)
    return df.join(lookup, df[code_col] == lookup[key], "left").drop(key)


@dataclass(frozen=True)
class DetectedColumns:
    """Names of the code, name and state columns found in a code table."""

    code: str | None
    name: str | None
    state: str | None


def _first_present(columns: list[str], candidates: tuple[str, ...]) -> str | None:
    by_lower = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    for cand in candidates:
        if cand in by_lower:
            return by_lower[cand]
    return None


def detect_columns(df: DataFrame) -> DetectedColumns:
    """Find code, name and state columns by case-insensitive candidate names."""
    cols = list(df.columns)
    return DetectedColumns(_first_present(cols, CODE_CANDIDATES),
                           _first_present(cols, NAME_CANDIDATES),
                           _first_present(cols, STATE_CANDIDATES))


def activity_labels(cnaes: DataFrame) -> DataFrame:
    """``(codigo, label)``: the activity choice list, values exactly as stored."""
    return cnaes.select("codigo", code_label("codigo", "descricao").alias("label"))


def municipality_labels(municipios: DataFrame, states: list[str] | None = None) -> DataFrame:
    """``(codigo, label)``: municipality choices with trimmed code and name.

    The code and name columns are detected by name.  Without them the result
    is empty.  With a state column, only rows of the chosen states stay (no
    choice keeps all).  ``codigo`` maps each label back to its code.
    """
    found = detect_columns(municipios)
    empty = municipios.sparkSession.createDataFrame([], "codigo string, label string")
    if found.code is None or found.name is None:
        return empty
    rows = municipios
    if found.state is not None and states:
        rows = rows.where(F.col(found.state).isin(list(states)))
    code = F.trim(F.col(found.code).cast("string"))
    name = F.trim(F.col(found.name).cast("string"))
    return rows.select(code.alias("codigo"), code_label(code, name).alias("label"))


def label_to_code_map(labels: DataFrame) -> DataFrame:
    """``(label, codigo)`` pairs for turning a chosen label back into its code."""
    return labels.select("label", "codigo")


def code_of(label: Column | str) -> Column:
    """Code part of an activity label (the text before the first `` - ``)."""
    return F.substring_index(F.col(label) if isinstance(label, str) else label, " - ", 1)
