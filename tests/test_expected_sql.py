"""Every job that has expected SQL must return the same rows as DuckDB
running that SQL over the same tables (on the small and the odd tables)."""

import pytest

from oracle import assert_same
from tickwise.plans import backfill, feed, market, quality, results
from tickwise.plans import sql as expected_sql

MODULES = [market, results, feed, quality, backfill]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", expected_sql.available())
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_expected_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    assert_same(job(name)(spark, tables), expected_sql.load(name), tables, rel=1e-6)
