"""Plan shape: filters reach the scan, columns are pruned, lookups are broadcast,
and no Python runs in the query jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from registry_engine import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_lead_filters_are_pushed_down(spark, small_dir):
    text = plan_text(jobs.lead_list(spark, small_dir))
    assert "In(cnae_fiscal_principal" in text
    assert "In(uf, [MG,RJ,SP])" in text and "EqualTo(situacao_cadastral,02)" in text
    assert "In(porte_empresa, [01,03])" in text
    assert "TakeOrderedAndProject" in text
    assert "correio_eletronico:string" in text and "complemento" not in text


@pytest.mark.parametrize("name", [
    "lead_list", "lead_summary", "search_companies", "dashboard_totals", "top_states",
    "top_activities", "openings_by_year", "company_profile", "establishments_by_municipality",
    "largest_networks", "latest_establishments", "simples_by_state",
])
def test_no_python_in_query_plans(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert marker not in text


def test_profile_broadcasts_code_tables(spark, small_dir):
    from registry_engine.plans import profile
    snap = jobs.Snapshot(spark, small_dir)
    df = profile.company_profile(snap.empresas, snap.estabelecimentos, snap.cnaes,
                                 snap.municipios, snap.naturezas, snap.motivos, snap.paises)
    text = plan_text(df)
    assert text.count("BroadcastHashJoin") >= 5


def test_dashboard_totals_has_no_cross_join(spark, small_dir):
    text = plan_text(jobs.dashboard_totals(spark, small_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_dashboard_summary_scans_establishments_once(spark, small_dir):
    text = plan_text(jobs.dashboard_summary(spark, small_dir))
    assert text.count("estabelecimentos.parquet") == 1
    assert "Expand" in text


def test_largest_networks_reads_names_through_pushed_filter(spark, small_dir):
    text = plan_text(jobs.largest_networks(spark, small_dir))
    assert "PushedFilters: [In(cnpj_basico, [" in text
