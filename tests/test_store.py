"""The stored registry: joins without a shuffle, updates of touched parts, counts that follow."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from registry_engine import jobs
from registry_engine.operators.filters import SearchCriteria
from registry_engine.plans import counts, store
from registry_engine.plans.refresh import replace_by_key, table_key
from registry_engine.plans.search import search_companies
from registry_engine.schemas import REGISTRY_TABLES


@pytest.fixture(scope="module")
def saved(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    snap = jobs.Snapshot(spark, odd_dir)
    store.save_store({t: getattr(snap, t) for t in REGISTRY_TABLES}, folder, buckets=4)
    for table in ("empresas", "estabelecimentos"):      # as in a session that has not seen the folder yet
        spark.sql(f"DROP TABLE {store._name(folder, table)}")
    return snap, folder


def files(folder: str, table: str) -> dict[str, set[str]]:
    """The data files of every part of a stored table."""
    top = f"{folder}/{table}.parquet"
    return {d: {f for f in os.listdir(f"{top}/{d}") if f.endswith(".parquet")} for d in os.listdir(top) if "=" in d}


def bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_search_joins_without_a_shuffle(spark, saved):
    snap, folder = saved
    tables = store.open_store(spark, folder, buckets=4)
    criteria = SearchCriteria(states=("SP", "MG"), status="02", limit=None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = search_companies(tables["empresas"], tables["estabelecimentos"], criteria)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert bag(found) == bag(search_companies(snap.empresas, snap.estabelecimentos, criteria))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_update_rewrites_touched_parts_and_keeps_counts(spark, saved):
    snap, folder = saved
    before = store.open_store(spark, folder, buckets=4)
    first = min(files(folder, "empresas"))[-1]
    near = f"cnpj_basico like '{first}%'"
    batch = {t: getattr(snap, t).where(near).limit(40) if "cnpj_basico" in getattr(snap, t).columns
             else getattr(snap, t).limit(5) for t in REGISTRY_TABLES}
    batch = {t: spark.createDataFrame(df.collect(), df.schema) for t, df in batch.items()}      # the same rows each time
    batch["estabelecimentos"] = batch["estabelecimentos"].replace("02", "08", "situacao_cadastral")
    want = {t: bag(replace_by_key(getattr(snap, t), batch[t], table_key(t))) for t in REGISTRY_TABLES}
    old = files(folder, "estabelecimentos")
    for _ in range(2):      # the same update again, as after a stop, changes nothing more
        after = store.update_store(spark, folder, batch, "2025-12", buckets=4)
        assert {t: bag(after[t]) for t in REGISTRY_TABLES} == want
        assert bag(store.stored_counts(spark, folder)) == bag(counts.dashboard_counts(
            after["empresas"], after["estabelecimentos"]))
    new = files(folder, "estabelecimentos")
    assert {part for part in old if old[part] != new[part]} == {f"root_range={first}"}
    assert set(before) == set(after)


def test_dashboard_changes_equal_two_full_counts(spark, small_dir, tmp_path):
    jobs.update_registry(spark, small_dir, str(tmp_path / "new"))
    sides = []
    for data_dir in (small_dir, str(tmp_path / "new")):
        figures = {("totals", k): v for k, v in jobs.dashboard_totals(spark, data_dir).first().asDict().items()}
        figures |= {("states", r.uf): r.total for r in jobs.establishments_by_state(spark, data_dir).collect()}
        figures |= {("activities", r.descricao): r.total for r in jobs.establishments_by_activity(spark, data_dir).collect()}
        figures |= {("years", str(r.ano)): r.total for r in jobs.openings_by_year(spark, data_dir).collect()}
        sides.append(figures)
    found = {(r.section, r.item): (r.before, r.after) for r in jobs.dashboard_changes(spark, small_dir).collect()}
    assert found == {k: (sides[0].get(k, 0), sides[1].get(k, 0)) for k in sides[0].keys() | sides[1].keys()}
