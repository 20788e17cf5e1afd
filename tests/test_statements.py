"""Check that every plan with a reference SQL query returns the same result as that query."""

import pytest

from churnmill.plans.index import discover_plans
from churnmill.plans.statements import list_sql_plans, load_plan_sql
from tests.helpers import LARGE_DATA_SETTINGS, assert_same_table, run_sql, settings

pytestmark = pytest.mark.parametrize("name", list_sql_plans())


def check(spark, name, source_dir):
    assert_same_table(
        discover_plans()[name](spark, source_dir),
        run_sql(source_dir, load_plan_sql(name)),
    )


def test_plan_matches_sql_on_extract(spark, extract, name):
    check(spark, name, extract)


def test_plan_matches_sql_on_edge_cases_with_large_data_settings_and_non_utc_time_zone(
    spark, awkward_extract, name
):
    with settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.session.timeZone": "America/St_Johns"}
    ):
        check(spark, name, awkward_extract)


def test_plan_matches_sql_on_empty_tables(spark, empty_extract, name):
    check(spark, name, empty_extract)
