"""Each query equals its DuckDB reference SQL over the same raw tables."""

import pytest
from conftest import data_dir
from oracle import SQL_DIR, diff, reference_sql

from starloom import entrypoints

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
ORDERED = {"user_session_playlist"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    query = getattr(entrypoints, name)
    problem = diff(query(spark, root), reference_sql(name), root, ordered=name in ORDERED)
    assert problem is None, problem
