"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from mercato import jobs
from mercato.plans.reference_sql import BY_QUERY


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    cols = df.columns
    a = rows_of_spark(df, cols)
    b = rows_of_duck(duck(sf_small), BY_QUERY[name], cols)
    only_spark, only_sql = diff(a, b)
    assert not only_spark and not only_sql, (only_spark, only_sql)
