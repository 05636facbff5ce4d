"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import contextlib
import io

from registry_engine.__main__ import job_names, main


def test_lists_jobs():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["--list"]) == 0
    listed = [line.split()[0] for line in out.getvalue().splitlines()]
    assert listed == job_names()
    for name in ("lead_list", "ingest_snapshot", "streaming_ingest", "dashboard_summary"):
        assert name in listed


def test_writes_a_job_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "states")
    assert main(["top_states", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10
