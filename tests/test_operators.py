"""Operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import random

import pytest

from registry_engine.operators import dimensions, graph, quality
from registry_engine.operators.filters import LeadCriteria
from registry_engine.plans.leads import lead_list
from registry_engine.schemas import LAYOUTS


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"{i:03d}", f"{i + 1:03d}") for i in range(0, 60)]          # a long chain
    edges += [(f"{rng.randrange(100, 400):03d}", f"{rng.randrange(100, 400):03d}") for _ in range(200)]
    edges += [("900", "901"), ("901", "900"), ("902", "902")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert got == brute_components(edges)


def test_corporate_groups(spark):
    companies = spark.createDataFrame(
        [(k,) for k in ["00000001", "00000002", "00000003", "00000004", "00000004", "00000005"]],
        "cnpj_basico string")
    socios = spark.createDataFrame([
        ("00000002", "1", "00000001000191"),   # links 2 and 1
        ("00000003", "1", "00000002000172"),   # links 3 and 2
        ("00000004", "2", "00000005000100"),   # a person: no link
        ("00000004", "1", "0000000500010"),    # 13 digits: no link
        ("00000005", "1", "00000009000100"),   # unknown partner company: no link
        ("00000005", "1", "00000005000100"),   # itself: no link
    ], "cnpj_basico string, identificador_socio string, cnpj_cpf_socio string")
    got = sorted(tuple(r) for r in graph.corporate_groups(companies, socios).collect())
    assert got == [("00000001", "00000001", 3), ("00000002", "00000001", 3),
                   ("00000003", "00000001", 3)]


def _est_rows():
    base = {c: None for c in LAYOUTS["estabelecimentos"]}
    rows = []
    for i, (date, status, name) in enumerate([
            ("20200101", "02", "A"), ("20210101", "08", "B"), ("20210101", "08", "C"),
            (None, "02", "D"), ("bad", "04", "E"), ("20210101", "08", "C")]):
        r = dict(base, cnpj_basico="00000001", cnpj_ordem="0001", cnpj_dv="36",
                 data_situacao_cadastral=date, situacao_cadastral=status, nome_fantasia=name)
        rows.append(tuple(r[c] for c in LAYOUTS["estabelecimentos"]))
    r = dict(base, cnpj_basico="00000002", cnpj_ordem="0001", cnpj_dv="17",
             data_situacao_cadastral=None, situacao_cadastral=None, nome_fantasia=None)
    rows.append(tuple(r[c] for c in LAYOUTS["estabelecimentos"]))
    return rows


def test_latest_versions_and_conflicts(spark):
    schema = ", ".join(f"{c} string" for c in LAYOUTS["estabelecimentos"])
    df = spark.createDataFrame(_est_rows(), schema)
    latest = {r.cnpj_basico: r for r in quality.latest_versions(df).collect()}
    assert latest["00000001"].nome_fantasia == "C"       # same date and status: greatest row
    assert latest["00000002"].situacao_cadastral is None
    conflicts = {r.cnpj_basico: (r.versions, r.rows) for r in quality.conflicting_versions(df).collect()}
    assert conflicts == {"00000001": (5, 6)}


def test_lead_list_needs_activities(spark, small_dir):
    from registry_engine import jobs
    snap = jobs.Snapshot(spark, small_dir)
    with pytest.raises(ValueError):
        lead_list(snap.empresas, snap.estabelecimentos, snap.municipios, LeadCriteria(activities=()))


def test_another_filter_never_adds_rows(spark, small_dir):
    from registry_engine import jobs
    snap = jobs.Snapshot(spark, small_dir)
    base = jobs.default_lead_criteria(snap, limit=None)
    from dataclasses import replace
    n0 = lead_list(snap.empresas, snap.estabelecimentos, snap.municipios, base).count()
    n1 = lead_list(snap.empresas, snap.estabelecimentos, snap.municipios,
                   replace(base, require_email=True)).count()
    n2 = lead_list(snap.empresas, snap.estabelecimentos, snap.municipios,
                   replace(base, require_email=True, min_capital=1000)).count()
    assert n0 >= n1 >= n2
    cut = lead_list(snap.empresas, snap.estabelecimentos, snap.municipios,
                    replace(base, limit=7)).count()
    assert cut == min(7, n0) or cut > 7  # names may repeat a cut row


def test_municipality_column_detection(spark):
    df = spark.createDataFrame([(" 0001 ", " Cidade A ", "SP"), ("0002", "Cidade B", "RJ")],
                               "COD_MUNICIPIO string, Nome string, SG_UF string")
    found = dimensions.detect_columns(df)
    assert (found.code, found.name, found.state) == ("COD_MUNICIPIO", "Nome", "SG_UF")
    got = [tuple(r) for r in dimensions.municipality_labels(df, ["SP"]).collect()]
    assert got == [("0001", "0001 - Cidade A")]
    assert dimensions.municipality_labels(df).count() == 2
    none = spark.createDataFrame([("x",)], "other string")
    assert dimensions.municipality_labels(none).count() == 0


def test_trimmed_lookup_takes_smallest(spark):
    codes = spark.createDataFrame([(" 01", "b "), ("01 ", " a"), ("02", "c")],
                                  "codigo string, descricao string")
    facts = spark.createDataFrame([("01",), ("02",), ("03",)], "code string")
    got = dict(tuple(r) for r in dimensions.add_description(facts, "code", codes).collect())
    assert got == {"01": "a", "02": "c", "03": None}


def test_results_do_not_depend_on_partitions(spark, small_dir):
    from registry_engine import jobs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in jobs.establishments_by_municipality(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in jobs.establishments_by_municipality(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_names_after_cut_repeat_leads(spark):
    from pyspark.sql import functions as F

    from registry_engine.schemas import LAYOUTS
    est_cols = LAYOUTS["estabelecimentos"]
    rows = []
    for i in range(5):
        r = {c: None for c in est_cols}
        r.update(cnpj_basico=f"{i:08d}", cnpj_ordem="0001", cnpj_dv="00", situacao_cadastral="02",
                 cnae_fiscal_principal="0111301", uf="SP", municipio="0001" if i < 3 else "0002")
        rows.append(tuple(r[c] for c in est_cols))
    est = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in est_cols))
    emp = spark.createDataFrame([(f"{i:08d}", "X", "01", "0,00") for i in range(5)],
                                "cnpj_basico string, razao_social string, porte_empresa string, capital_social string")
    # Made-up municipality table with one code carried twice (once with blanks).
    mun = spark.createDataFrame([("0001", "A"), (" 0001 ", "B"), ("0002", "C")],
                                "codigo string, descricao string")
    leads = lead_list(emp, est, mun, LeadCriteria(activities=("0111301",), limit=2))
    got = sorted((r.cnpj_completo, r.municipio_nome) for r in leads.collect())
    # The cut keeps two establishments; the repeated code then repeats each of them.
    assert got == [("00000000000100", "A"), ("00000000000100", "B"),
                   ("00000001000100", "A"), ("00000001000100", "B")]
    assert leads.select(F.countDistinct("cnpj_completo")).first()[0] == 2


@pytest.mark.parametrize("name", ["lead_list", "latest_establishments", "corporate_groups",
                                  "dashboard_summary", "secondary_activity_counts"])
def test_jobs_do_not_depend_on_partitions(spark, small_dir, name):
    from registry_engine import jobs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(repr, getattr(jobs, name)(spark, small_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        many = sorted(map(repr, getattr(jobs, name)(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_large_cut_equals_a_full_sort(spark, small_dir, monkeypatch):
    from registry_engine import jobs
    from registry_engine.operators.filters import SearchCriteria
    from registry_engine.plans import search

    snap = jobs.Snapshot(spark, small_dir)
    found = []
    for above in (10_000, 0):       # in one step, and with the last ID found first
        monkeypatch.setattr(search, "NARROW_CUT_ABOVE", above)
        found.append([[r.cnpj_basico for r in search.search_companies(
            snap.empresas, snap.estabelecimentos, SearchCriteria(limit=n)).collect()] for n in (1, 200, 100_000)])
    assert found[0] == found[1] and [len(f) for f in found[0][:2]] == [1, 200]
