"""Test every batch job against its SQL definition and on empty input."""

import pytest

from chainring.definitions import get_sql_definition
from chainring.registry import JOBS
from tests.support import (
    FORCE_SHUFFLE_CONF,
    collect_result,
    assert_matches_sql,
    data_folder,
    run_selected_jobs,
)

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_definition(job)]

# These jobs report on tables, rules or keys, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "full_refresh": 13,
    "warehouse_format_migration": 69,
    "raw_column_profile": 52,
    "cleaning_rule_audit": 37,
    "orphan_reference_audit": 11,
}


@pytest.fixture(scope="module")
def on_samples(request, spark):
    return run_selected_jobs(request, JOBS, spark, data_folder("sf0.01"))


@pytest.fixture(scope="module")
def on_messy_rows(request, spark, messy_shop):
    session = spark.newSession()
    for key, value in {
        **FORCE_SHUFFLE_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    }.items():
        session.conf.set(key, value)
    return run_selected_jobs(request, JOBS, session, messy_shop)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_shop):
    return run_selected_jobs(request, JOBS, spark, empty_shop)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_definition(on_samples, name):
    assert_matches_sql(
        on_samples[name].result(), get_sql_definition(JOBS[name]), data_folder("sf0.01")
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_definition_on_dirty_data(on_messy_rows, messy_shop, name):
    assert_matches_sql(
        on_messy_rows[name].result(), get_sql_definition(JOBS[name]), messy_shop
    )


@pytest.mark.parametrize("name", JOBS)
def test_runs_on_empty_tables(on_empty_tables, name):
    assert len(on_empty_tables[name].result().rows) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", ["product_abc_classes", "product_copurchase_rank"])
def test_recovers_from_loss_of_all_shuffle_output(spark, messy_shop, many_tasks, name):
    result_df = JOBS[name](spark, messy_shop)
    result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(
        collect_result(result_df), get_sql_definition(JOBS[name]), messy_shop
    )
