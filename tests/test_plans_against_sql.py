"""Tests that each plan with a reference SQL statement returns the same rows as that statement."""

import sys

import pytest

from genofeat.plans.catalog import all_plans
from tests.compare import assert_same_rows, collect_rows, run_sql

PLANS = all_plans()
SQL_STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert expected
    assert_same_rows(collect_rows(PLANS[name](spark, data_dir)), expected)
