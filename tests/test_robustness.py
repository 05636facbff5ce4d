"""Odd archives, links and tables: nothing is lost and nothing ends a job.

All archive contents, links and rows below are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile

import pytest

from registry_engine import jobs
from registry_engine.__main__ import main
from registry_engine.plans.breakdowns import simples_by_state
from registry_engine.plans.dashboard import dashboard_summary
from registry_engine.schemas import layout_schema
from registry_engine.session import table_path
from registry_engine.sources.links import fetch_manifest, file_links


def archive(spark, name: str, data: bytes):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(name, data)
    return spark.createDataFrame([("m/a.zip", bytearray(buf.getvalue()))], "path string, content binary")


def test_jobs_read_what_ingest_writes(spark, small_dir, tmp_path):
    out = str(tmp_path / "loaded")
    report = {r.table_name: r.rows for r in jobs.ingest_snapshot(spark, small_dir, out).collect()}
    totals = jobs.dashboard_totals(spark, out).first().asDict()
    assert report["empresas"] in totals.values() and report["estabelecimentos"] in totals.values()


def test_stream_reads_a_table_of_part_files_and_resumes(spark, small_dir, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    spark.read.parquet(table_path(small_dir, "estabelecimentos")).repartition(3).write.parquet(
        table_path(source, "estabelecimentos"))
    want = sorted(map(tuple, jobs.establishments_by_state(spark, small_dir).collect()), key=str)
    for _ in range(2):      # the second run finds nothing new and keeps the result
        got = jobs.streaming_state_counts(spark, source, out)
        assert sorted(map(tuple, got.collect()), key=str) == want


def test_malformed_link_does_not_end_the_job(spark):
    pages = spark.createDataFrame([("http://h.test/", '<a href="http://[x/f.zip">a</a><a href="b.zip">b</a>')],
                                  "page_url string, html string")
    assert {r.href: r.file_url for r in file_links(pages).collect()} == {
        "http://[x/f.zip": None, "b.zip": "http://h.test/b.zip"}
    held = spark.createDataFrame([], "path string")
    assert [r.file_name for r in fetch_manifest(pages, held).collect()] == ["b.zip"]


def test_summary_of_empty_tables_is_zero(spark):
    empty = {t: spark.createDataFrame([], layout_schema(t)) for t in ("empresas", "estabelecimentos")}
    found = {r.figure: r.total for r in dashboard_summary(empty["empresas"], empty["estabelecimentos"]).collect()}
    assert found == {"companies": 0, "establishments": 0, "active": 0}


def test_states_without_regime_rows_count_zero(spark):
    heads = spark.createDataFrame([("1", "1", "SP"), ("2", "1", "MA"), ("3", "2", "RJ")],
                                  "cnpj_basico string, identificador_matriz_filial string, uf string")
    regimes = spark.createDataFrame([("1", "S", "N")], "cnpj_basico string, opcao_simples string, opcao_mei string")
    assert sorted(map(tuple, simples_by_state(heads, regimes).collect())) == [("MA", 0, 0), ("SP", 1, 0)]


def test_search_by_given_criteria(spark, small_dir, tmp_path):
    out = str(tmp_path / "found")
    assert main(["search_companies", small_dir, "--output", out, "--criteria", '{"states": ["SP"], "limit": 7}']) == 0
    assert spark.read.parquet(out).count() == 7
