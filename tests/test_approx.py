"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest

from registry_engine import jobs
from tests.conftest import duck

CAP = ("CASE WHEN regexp_full_match(trim(capital_social), '[0-9]+([.,][0-9]+)?') "
       "THEN TRY_CAST(replace(trim(capital_social), ',', '.') AS DOUBLE) END")


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_distinct_companies_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = dict(duck(d).execute(
        "SELECT uf, count(DISTINCT cnpj_basico) FROM estabelecimentos "
        "WHERE uf IS NOT NULL AND uf <> '' GROUP BY uf").fetchall())
    got = {r.uf: r.companies for r in jobs.approx_distinct_companies_by_state(spark, d).collect()}
    assert set(got) == set(exact)
    for uf, n in exact.items():
        assert abs(got[uf] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_heavy_hitters_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = dict(duck(d).execute(
        "SELECT cnae_fiscal_principal, count(*) / (SELECT count(*) FROM estabelecimentos) "
        "FROM estabelecimentos WHERE cnae_fiscal_principal IS NOT NULL GROUP BY 1").fetchall())
    got = {r.code: r.share for r in jobs.approx_activity_heavy_hitters(spark, d).collect()}
    for code, share in exact.items():
        if share >= 0.01:
            assert code in got
    for code, share in got.items():
        assert exact[code] >= 0.009 and abs(share - exact[code]) <= 0.0005


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_capital_quantiles_rank_error(spark, request, folder):
    d = request.getfixturevalue(folder)
    con = duck(d)
    rows = con.execute(f"SELECT porte_empresa, {CAP} AS v FROM empresas").fetchall()
    groups: dict = {}
    for band, v in rows:
        if v is not None:
            groups.setdefault(band, []).append(v)
    got = {r.porte_empresa: r for r in jobs.approx_capital_quantiles(spark, d).collect()}
    assert set(got) == set(groups)
    for band, values in groups.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[band], name)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            # Some rank of the returned value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
