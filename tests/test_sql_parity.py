"""Every job with an SQL statement returns exactly what the statement returns under DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from registry_engine import jobs
from registry_engine.sql_statements import job_sql, job_sql_names
from tests.conftest import duck


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", job_sql_names())
def test_job_matches_its_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, data_dir).collect()
    want = duck(data_dir).execute(job_sql(name)).fetchall()
    assert _bag(got) == _bag(want)


def test_every_statement_has_a_job():
    for name in job_sql_names():
        assert callable(getattr(jobs, name))
