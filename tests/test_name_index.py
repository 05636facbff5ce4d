"""Name searches by pieces equal comparisons with every name.  All names are made up."""

from __future__ import annotations

import re

import pytest

from registry_engine import jobs
from registry_engine.operators.filters import SearchCriteria
from registry_engine.plans import name_index
from registry_engine.plans.search import search_companies

TERMS = ["café", "a", "são", "s_o", "pa%ria", "%", "", "zzz", "x\\y", "ab", "padaria central", "100%", "_"]


def test_watchlist_equals_all_comparisons(spark):
    names = ["CAFÉ São João", "cafe", "Padaria Central", "PA", "x\\Y ltda", None, "", "100% natural", "abc", "soo"]
    companies = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)] * 2, "cnpj_basico string, razao_social string")
    shops = spark.createDataFrame([(str(i % 4), n) for i, n in enumerate(names)], "cnpj_basico string, nome_fantasia string")
    people = spark.createDataFrame([("77", "Ana Café"), ("1", None)], "cnpj_basico string, nome_socio string")
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    want = {}
    for term in TERMS:
        rule = re.compile("".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in term.lower()), re.S)
        for kind, df in (("legal_name", companies), ("trade_name", shops), ("partner", people)):
            for root, name in df.collect():
                if name is not None and rule.search(name.lower()):
                    want.setdefault((term, root), set()).add(kind)
    found = name_index.name_watchlist(terms, companies, shops, people).collect()
    assert {(r.term, r.cnpj_basico): {k for k in name_index.KINDS if r[k]} for r in found} == want
    assert len(found) == len(want)
    assert name_index.name_watchlist(terms.limit(0), companies, shops, people).count() == 0


@pytest.fixture(scope="module")
def index(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("names"))
    snap = jobs.Snapshot(spark, small_dir)
    name_index.save_name_index(snap.empresas, snap.estabelecimentos, folder)
    return spark.read.parquet(folder)


@pytest.mark.parametrize("criteria", [
    SearchCriteria(legal_name="LTDA", states=("SP",), limit=None), SearchCriteria(trade_name="caf_", limit=None),
    SearchCriteria(legal_name="com%cio", trade_name="a", limit=None), SearchCriteria(legal_name="não há", limit=None)])
def test_indexed_search_equals_the_full_one(spark, small_dir, index, monkeypatch, criteria):
    snap = jobs.Snapshot(spark, small_dir)
    want = sorted(map(repr, search_companies(snap.empresas, snap.estabelecimentos, criteria).collect()))
    for listed in (10_000, 0):
        monkeypatch.setattr(name_index, "LISTED_ROOTS", listed)
        found = name_index.search_with_index(index, snap.empresas, snap.estabelecimentos, criteria)
        assert sorted(map(repr, found.collect())) == want
