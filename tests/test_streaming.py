"""Streams: results equal the batch jobs, and a restart neither repeats nor loses input."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq

from registry_engine import jobs
from registry_engine.plans import leads as lead_plans
from registry_engine.plans.dashboard import establishments_by_state
from registry_engine.schemas import layout_schema
from registry_engine.streaming import archive_ingest, new_leads, state_counts
from registry_engine.streaming import sources as stream_sources


def split_table(src: str, folder: str, parts: int) -> list[str]:
    """Write a table's rows as ``parts`` Parquet files (the arriving files of a stream)."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_state_counts_survive_restart(spark, small_dir, tmp_path):
    staged = tmp_path / "staged"
    landing = tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    files = split_table(os.path.join(small_dir, "estabelecimentos.parquet"), str(staged), 3)
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    schema = layout_schema("estabelecimentos")
    shutil.copy(files[0], landing)
    stream = stream_sources.table_stream(spark, str(landing), schema=schema, files_per_batch=1)
    state_counts.run_state_counts(stream, result, ckpt)
    for f in files[1:]:
        shutil.copy(f, landing)
    stream = stream_sources.table_stream(spark, str(landing), schema=schema, files_per_batch=1)
    got = Counter({r.uf: r.total for r in state_counts.run_state_counts(stream, result, ckpt).collect()})
    want = Counter({r.uf: r.total for r in
                    establishments_by_state(jobs.Snapshot(spark, small_dir).estabelecimentos).collect()})
    assert got == want


def test_lead_feed_survives_restart(spark, small_dir, tmp_path):
    snap = jobs.Snapshot(spark, small_dir)
    criteria = jobs.default_lead_criteria(snap)
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    files = split_table(os.path.join(small_dir, "estabelecimentos.parquet"), str(staged), 2)
    table, ckpt = str(tmp_path / "leads"), str(tmp_path / "ckpt")
    schema = layout_schema("estabelecimentos")
    shutil.copy(files[0], landing)
    stream = stream_sources.table_stream(spark, str(landing), schema=schema)
    new_leads.run_lead_feed(stream, snap.empresas, snap.municipios, criteria, table, ckpt)
    shutil.copy(files[1], landing)
    stream = stream_sources.table_stream(spark, str(landing), schema=schema)
    got = Counter(tuple(r) for r in
                  new_leads.run_lead_feed(stream, snap.empresas, snap.municipios, criteria,
                                          table, ckpt).collect())
    from dataclasses import replace
    want = Counter(tuple(r) for r in lead_plans.lead_list(
        snap.empresas, snap.estabelecimentos, snap.municipios, replace(criteria, limit=None)).collect())
    assert got == want


def test_archive_ingest_survives_restart(spark, small_dir, tmp_path):
    src = pq.read_table(os.path.join(small_dir, "archives.parquet"))
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, (path, content) in enumerate(zip(src.column("path").to_pylist(),
                                            src.column("content").to_pylist())):
        sub = landing / f"batch{i % 2}"
        sub.mkdir(exist_ok=True)
        (sub / path.replace("/", "_")).write_bytes(content)
    out, ckpt = str(tmp_path / "tables"), str(tmp_path / "ckpt")
    # First run sees only the first half; the second run, after the rest arrives, resumes.
    hold = tmp_path / "hold"
    shutil.move(str(landing / "batch1"), str(hold))
    archive_ingest.run_archive_ingest(stream_sources.archive_stream(spark, str(landing), 3), out,
                                      ckpt, read_by_path=True)
    shutil.move(str(hold), str(landing / "batch1"))
    report = archive_ingest.run_archive_ingest(
        stream_sources.archive_stream(spark, str(landing), 3), out, ckpt, read_by_path=True)
    got = {r.table_name: (r.files, r.rows) for r in report.collect()}
    want = {r.table_name: (r.files, r.rows) for r in jobs.ingest_snapshot(spark, small_dir).collect()}
    assert got == want
    rows = archive_ingest.read_loaded_table(spark, out, "empresas").count()
    assert rows == want["empresas"][1]


def test_stored_table_streams_from_a_file_and_from_a_folder(spark, small_dir, tmp_path):
    """A snapshot table may be one file or a folder of part files; both stream whole."""
    folder = tmp_path / "snapshot" / "estabelecimentos.parquet"
    folder.mkdir(parents=True)
    split_table(os.path.join(small_dir, "estabelecimentos.parquet"), str(folder), 3)
    want = Counter({r.uf: r.total for r in
                    establishments_by_state(jobs.Snapshot(spark, small_dir).estabelecimentos).collect()})
    for data_dir in (small_dir, str(tmp_path / "snapshot")):
        assert Counter({r.uf: r.total for r in jobs.streaming_state_counts(spark, data_dir).collect()}) == want
