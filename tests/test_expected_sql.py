"""Every query with expected-result SQL returns the same rows as DuckDB running it."""

import importlib

import pytest

from tests.compare import assert_same_rows
from wattgrid.plans.oracle import expected_sql, expected_sql_names

MODULES = ["wattgrid.plans.series", "wattgrid.plans.cohort", "wattgrid.plans.readings",
           "wattgrid.plans.analytics", "wattgrid.plans.delivery", "wattgrid.plans.exports"]


def job(name):
    for mod in MODULES:
        m = importlib.import_module(mod)
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", expected_sql_names())
def test_matches_expected_sql(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(name)(spark, tables), tables, expected_sql(name))
