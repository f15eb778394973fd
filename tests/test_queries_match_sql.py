"""Check that every query with a reference SQL implementation returns the same rows as that SQL."""

import pytest

from barledger.queries import catalogue
from barledger.queries.sql import has_sql, get_sql
from tests.compare import assert_matches_sql

QUERIES = {name: query for name, query in catalogue().items() if has_sql(name)}


@pytest.mark.parametrize("tables", ["sample_folder", "dirty_folder"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, folder), get_sql(name), folder)
