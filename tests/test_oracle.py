"""Every query with reference SQL returns exactly the rows the SQL returns."""

import pytest

from tests.oracle import compare, query_pairs

PAIRS = query_pairs()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_small_tables(spark, small_root, name):
    fn, sql = PAIRS[name]
    compare(spark, small_root, fn, sql)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_odd_tables(spark, odd_root, name):
    fn, sql = PAIRS[name]
    compare(spark, odd_root, fn, sql)
