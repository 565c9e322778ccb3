"""Every job that has expected SQL returns what that SQL returns."""

import pytest

from fraudlens.plans.catalog import SQL_DIR, jobs, expected_sql

from .compare import assert_same, duck
from .conftest import data_dir

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, name, folder):
    d = data_dir(folder)
    assert_same(jobs()[name](spark, d), duck(d), expected_sql(name))
