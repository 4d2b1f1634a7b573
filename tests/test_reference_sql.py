"""Every job that has reference SQL must return the same rows as that SQL.

Checked on the smallest scale and on the copy of the tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from corpuskit.plans import catalog
from tests.sqlcheck import assert_same, duck

NAMES = sorted(catalog.reference_sql())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small(spark, sf_small, name):
    fn = catalog.jobs()[name]
    assert_same(fn(spark, sf_small), duck(sf_small), catalog.reference_sql()[name], name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd tables")
    fn = catalog.jobs()[name]
    assert_same(fn(spark, odd_dir), duck(odd_dir), catalog.reference_sql()[name], name)
