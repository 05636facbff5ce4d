"""Layouts, code domains and parsing constants of the company registry.

Every registry file is headerless, so a layout is an ordered list of column
names.  All stored columns are nullable strings: codes keep their leading
zeros and dates and money stay as the text the files carry; typed values are
derived at query time (see ``registry_engine.functions``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column layouts of the ten registry tables, in file order.
LAYOUTS: dict[str, tuple[str, ...]] = {
    "empresas": (
        "cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
        "capital_social", "porte_empresa", "ente_federativo_responsavel",
    ),
    "estabelecimentos": (
        "cnpj_basico", "cnpj_ordem", "cnpj_dv", "identificador_matriz_filial",
        "nome_fantasia", "situacao_cadastral", "data_situacao_cadastral",
        "motivo_situacao_cadastral", "nome_cidade_exterior", "pais",
        "data_inicio_atividade", "cnae_fiscal_principal", "cnae_fiscal_secundaria",
        "tipo_logradouro", "logradouro", "numero", "complemento", "bairro", "cep", "uf",
        "municipio", "ddd_1", "telefone_1", "ddd_2", "telefone_2", "ddd_fax", "fax",
        "correio_eletronico", "situacao_especial", "data_situacao_especial",
    ),
    "socios": (
        "cnpj_basico", "identificador_socio", "nome_socio", "cnpj_cpf_socio",
        "qualificacao_socio", "data_entrada_sociedade", "pais", "representante_legal",
        "nome_representante", "qualificacao_representante_legal", "faixa_etaria",
    ),
    "simples": (
        "cnpj_basico", "opcao_simples", "data_opcao_simples", "data_exclusao_simples",
        "opcao_mei", "data_opcao_mei", "data_exclusao_mei",
    ),
    "paises": ("codigo", "descricao"),
    "municipios": ("codigo", "descricao"),
    "qualificacoes": ("codigo", "descricao"),
    "naturezas": ("codigo", "descricao"),
    "cnaes": ("codigo", "descricao"),
    "motivos": ("codigo", "descricao"),
}

REGISTRY_TABLES: tuple[str, ...] = tuple(LAYOUTS)
LARGE_TABLES: tuple[str, ...] = ("empresas", "estabelecimentos", "socios", "simples")
CODE_TABLES: tuple[str, ...] = (
    "paises", "municipios", "qualificacoes", "naturezas", "cnaes", "motivos",
)

# Routing of a file to its layout: the first rule whose substring occurs in the
# lower-cased base name wins; names matching no rule belong to no table.
ROUTING_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("empre",), "empresas"),
    (("estabe", "estable"), "estabelecimentos"),
    (("socio",), "socios"),
    (("simples",), "simples"),
    (("pais",), "paises"),
    (("munic",), "municipios"),
    (("quals",), "qualificacoes"),
    (("natju",), "naturezas"),
    (("cnae",), "cnaes"),
    (("moti",), "motivos"),
)

# Field values read as null on load: the empty string plus the default
# missing-value tokens of the pandas CSV reader (version 2.3).
NULL_TOKENS: tuple[str, ...] = (
    "", "NULL", "null", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A",
    "NaN", "nan", "-NaN", "-nan", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Registration statuses that the jobs select.
ACTIVE_STATUS = "02"
CLOSED_STATUS = "08"

# The establishment ID.
ID_COLUMNS: tuple[str, ...] = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")

# Largest number of data rows one worksheet holds (the sheet limit minus the header).
SHEET_DATA_ROWS = 1_048_575


def layout_schema(table: str) -> T.StructType:
    """Flat all-string schema of a layout, in file order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in LAYOUTS[table]])


def route_file_name(base_name: str) -> str | None:
    """Layout of a file from its base name, or None (plain Python form of the rules)."""
    lowered = base_name.lower()
    for needles, table in ROUTING_RULES:
        if any(n in lowered for n in needles):
            return table
    return None
