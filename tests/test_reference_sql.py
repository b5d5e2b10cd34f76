"""Every job that has reference SQL returns the same bag of rows as DuckDB over the same
tables: the small scale and the folder of odd rows (NULLs, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest

from oracle import compare
from starmart.plans import (
    analytics_jobs,
    analytics_sql,
    feed_jobs,
    feed_sql,
    reference_sql,
    report_jobs,
    warehouse_jobs,
)

JOB_MODULES = [warehouse_jobs, report_jobs, feed_jobs, analytics_jobs]
SQL = {**reference_sql.BY_QUERY, **feed_sql.BY_QUERY, **analytics_sql.BY_QUERY}


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    problems = compare(job(name)(spark, path), path, SQL[name])
    assert not problems, problems
