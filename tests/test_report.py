"""Table report: row counts and stored sizes of the snapshot's tables."""

from __future__ import annotations

import os

from registry_engine import jobs
from registry_engine.schemas import REGISTRY_TABLES
from tests.conftest import duck


def _bytes(path: str) -> int:
    if os.path.isfile(path):
        return os.path.getsize(path)
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(path)
               for f in fs if not f.startswith((".", "_")))


def test_table_report(spark, small_dir):
    got = {r.table_name: r for r in jobs.table_report(spark, small_dir).collect()}
    assert set(got) == set(REGISTRY_TABLES)
    con = duck(small_dir)
    for table in REGISTRY_TABLES:
        rows = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        assert got[table].rows == rows
        size = _bytes(os.path.join(small_dir, f"{table}.parquet"))
        assert abs(got[table].size_mib - size / 1048576) < 1e-9
        assert got[table].size_mib > 0
