"""Every query that has a DuckDB statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from compare import assert_same, data_root, duckdb_for
from starloom.jobs import context
from starloom.jobs.catalog import JOBS
from starloom.oracle import statements

STATEMENTS = {name: sql for name, sql in statements().items() if name in JOBS}


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, name, root_name):
    root = str(data_root() / root_name)
    con = duckdb_for(root)
    df = JOBS[name](spark, root)
    assert_same(df, con, STATEMENTS[name])
    context.forget(spark)
