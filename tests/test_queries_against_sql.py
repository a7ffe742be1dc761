"""Every query with reference SQL returns exactly the same rows as that SQL.

Each query runs on the sample tables, and on the edge-case ("awkward") tables with salted joins and multi-block series.
"""

import re

import pytest

from assaylens.catalog import named_queries
from tests.comparison import assert_same_rows, run_sql

QUERIES_WITH_SQL = {name: query for name, query in named_queries().items() if query.sql}


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, tables, answers, folders):
    expected = run_sql(QUERIES_WITH_SQL[name].sql, folders[tables])
    assert expected.num_rows > 0, "an empty result would prove nothing"
    actual, plan = answers[name, tables].result()
    assert_same_rows(actual, expected)
    assert not re.search("Cartesian|NestedLoop|Python", plan)
