"""Test that every plan with an exact result matches its reference SQL query."""

import pytest

from cellmeter.plans.catalog import PLANS, get_sql_statement
from tests.support import assert_same_rows, get_column_types, query_duckdb

EXACT_PLANS = [name for name in PLANS if get_sql_statement(name)]


def assert_plan_matches_sql(spark, plan_name, data_dir):
    result = PLANS[plan_name](spark, data_dir).toArrow()
    expected = query_duckdb(data_dir, get_sql_statement(plan_name))
    assert get_column_types(result) == get_column_types(expected)
    assert_same_rows(result, expected)
    return result.num_rows


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert assert_plan_matches_sql(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", EXACT_PLANS)
@pytest.mark.usefixtures("no_broadcast")
def test_matches_sql_on_edge_cases_without_broadcast_outside_utc(
    spark, configure, awkward_dir, name
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert assert_plan_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "hourly_backfill",
        "stream_to_hourly_handover",
        "quota_recommendations",
        "monthly_billing_run",
        "publish_result_tables",
        "antenna_silences",
        "late_loss_by_allowed_delay",
        "traffic_cube",
        "linked_accounts",
        "antenna_handover_rank",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_plan_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", [name for name in PLANS if name not in EXACT_PLANS])
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []
