"""Each job with reference SQL returns exactly the SQL's rows on the sf0.01 tables and on the odd tables."""

import os

import pytest

from poolmart.plans import entry_points
from poolmart.plans.reference_sql import reference_sql
from tests.compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    df = getattr(entry_points, name)(spark, root)
    assert_same(df, SQL[name], root)
