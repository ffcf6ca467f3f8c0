"""Test that tasks stay roughly balanced when a third of the rows are duplicates of one row."""

import pytest

from chainring.changes.clean_orders import CleanOrders
from chainring.entities import FEED_SCHEMA, ORDER_ITEMS, ORDERS
from chainring.operators import graphs
from chainring.operators.cleaning import clean
from chainring.plans.adhoc import REVENUE_BY_STATE_AND_BRAND, run_sql
from chainring.streaming.sales import SalesJoin, union_headers_and_lines
from tests.support import (
    FORCE_SHUFFLE_CONF,
    make_change_record,
    create_df,
    largest_shuffle_read,
)

ROWS, TASKS = 60_000, 24
SKEWED_ORDER_ID_EXPR = "if(id % 3 = 0, 0, id * 1000) AS order_id"


@pytest.fixture(autouse=True)
def planned_like_large_tables(configure):
    configure({**FORCE_SHUFFLE_CONF, "spark.sql.shuffle.partitions": str(TASKS)})


def _make_raw_orders_df(ids_df):
    date_exprs = [f"'2025-01-01' AS {name}" for name in ORDERS.parsed]
    other_exprs = (
        "id % 3 * id AS customer_id",
        "4 AS order_status",
        "1L AS store_id",
        "1L AS staff_id",
    )
    return ids_df.selectExpr(SKEWED_ORDER_ID_EXPR, *other_exprs, *date_exprs).select(
        *ORDERS.columns
    )


@pytest.fixture
def headers(spark):
    return _make_raw_orders_df(spark.range(ROWS).filter("id = 0 OR id % 3 > 0"))


@pytest.fixture
def lines(spark):
    product_expr = "id % 3 * id AS product_id"
    amount_exprs = ("1 AS quantity", "2.00 AS list_price", "0.0000 AS discount")
    single_partition_df = spark.range(ROWS, numPartitions=1)
    return single_partition_df.selectExpr(
        SKEWED_ORDER_ID_EXPR, "1 AS item_id", product_expr, *amount_exprs
    )


def test_merge_avoids_skew_with_duplicate_orders(spark, tmp_path):
    table = CleanOrders(spark, str(tmp_path))
    with largest_shuffle_read(spark) as max_shuffle_read:
        table.start_from(clean(_make_raw_orders_df(spark.range(ROWS)), ORDERS))
        table.merge(create_df(spark, FEED_SCHEMA, [make_change_record(1, 1, at=1)]))
    assert table.read().count() == ROWS + 1
    assert max_shuffle_read() < 3 * ROWS / TASKS


def test_stream_join_avoids_skew_with_duplicate_lines(spark, tmp_path, headers, lines):
    job = SalesJoin(spark, str(tmp_path))
    with largest_shuffle_read(spark) as max_shuffle_read:
        job.process(union_headers_and_lines(headers, lines), 0)
    assert job.read().count() == ROWS
    assert max_shuffle_read() < 3 * (headers.count() + ROWS) / TASKS


def test_example_query_avoids_skew_with_duplicate_lines(spark, headers, lines):
    tables = {
        "orders": clean(headers, ORDERS),
        "order_items": clean(lines, ORDER_ITEMS),
        "customers": spark.range(2 * ROWS).selectExpr(
            "id AS customer_id", "'TX' AS state"
        ),
        "products": spark.range(2 * ROWS).selectExpr(
            "id AS products_id", "id AS brand_id"
        ),
        "brands": spark.range(2 * ROWS).selectExpr(
            "id AS brand_id", "'Any' AS brand_name"
        ),
    }
    with largest_shuffle_read(spark) as max_shuffle_read:
        (total,) = run_sql(spark, tables, REVENUE_BY_STATE_AND_BRAND).collect()
    assert total.units == ROWS
    assert max_shuffle_read() < 5 * ROWS / TASKS


def test_page_rank_shuffles_only_scores_between_iterations(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_ARCS_PER_SALT", 50)
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(graphs, "materialize", capture_plan)
    star_edges = spark.range(1, 400).selectExpr("0L AS a", "id AS b", "1 AS weight")
    hub = (
        graphs.page_rank(star_edges, iterations=1, damping=0.5)
        .filter("node = 0")
        .first()
    )
    assert hub.score == pytest.approx(0.5) and hub.neighbours == 399
    edge_side_plan = plans[0].split("Join", 1)[1].split("InMemoryTableScan")[0]
    assert "Exchange" not in edge_side_plan
