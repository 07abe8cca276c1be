"""Each query with reference SQL returns the same rows as DuckDB does over
the same raw tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tillage.plans import jobs
from tillage.plans.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    rows = [tuple(r) for r in df.collect()]
    ref_cols, ref_rows = duckdb_rows(sf001, ORACLES[name])
    assert_same_rows(df.columns, rows, ref_cols, ref_rows)
