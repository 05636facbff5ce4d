"""Output folders: below the session's shared checkpoint folder, fresh for every run."""

from __future__ import annotations

from registry_engine.session import fresh_dir, shared_dir, table_path


def test_fresh_dirs_are_unique_and_shared(spark):
    root = shared_dir(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)


def test_table_path():
    assert table_path("/data/snap", "empresas") == "/data/snap/empresas.parquet"
