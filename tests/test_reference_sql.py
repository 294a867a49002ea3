"""Each query against its reference SQL on DuckDB, over the same tables."""

import pytest

from seatwise import jobs
from seatwise.sql import reference_sql
from tests.compare import data_dir, diff, duck_rows, multiset

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, scale):
    path = data_dir(scale)
    df = getattr(jobs, name)(spark, path)
    cols, expected = duck_rows(SQL[name], path)
    assert df.columns == cols
    got = df.collect()
    assert multiset(got) == multiset(expected), diff(got, expected)
