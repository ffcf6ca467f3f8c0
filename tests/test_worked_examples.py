"""Job tests on a small dataset, with expected results hand-calculated from each job's requirements.

Order 4 is duplicated, order 5 has an unparseable date, order 6 never shipped and order 9 has no
order header. One discount is null. In 2024 products 1 and 2 tie, as do two sellers in November.
"""

from datetime import date
from decimal import Decimal
from math import sqrt

import pytest

from chainring.analytics.identity import compute_person_totals
from chainring.analytics.pricing import compute_revenue_bridge
from chainring.entities import ORDER_ITEMS
from chainring.quality.files import realign_by_header
from chainring.registry import JOBS
from chainring.sources.raw import CSV_LINES_SCHEMA
from tests.shops import write_snapshots
from tests.support import assert_same_rows, create_df, run_selected_jobs


def _make_order_item_row(order_id, item_id, product_id, quantity, price, discount=None):
    return (
        order_id,
        item_id,
        product_id,
        quantity,
        Decimal(price),
        discount and Decimal(discount),
    )


# All names and contact details are synthetic test data.
SAMPLE_RAW_TABLES = {
    "raw_brands": [(1, "Alp"), (1, "alp"), (2, None)],
    "raw_categories": [(1, "Road"), (2, "Kids")],
    "raw_stores": [
        (1, "North", None, None, None, "Austin", "TX", "78701"),
        (2, "South", None, None, None, "Austin", "TX", "78701-1234"),
    ],
    "raw_staffs": [
        (1, "Dee", None, None, None, 1, 1, None),
        (2, "Eli", None, None, None, 0, 2, 1),
    ],
    "raw_customers": [
        (1, "Ann", None, "555-0100", "ann@example.com", None, "Austin", "TX", "78701"),
        (2, "Ann", None, "(555) 0100", None, None, "Austin", "TX", "78701"),
    ],
    "raw_products": [
        (1, "Racer", 1, 1, 2024, Decimal(100)),
        (2, "Tourer", 2, 1, 2024, Decimal(50)),
        (3, "Trike", None, 2, 2023, Decimal(20)),
        (4, "Bell", 1, None, 2023, Decimal(5)),
    ],
    "raw_stocks": [(1, 1, 3), (1, 1, 3), (1, 2, -1), (2, 7, 4), (2, None, 1)],
    "raw_orders": [
        (1, 1, 4, "2023-11-10", "2023-11-12", "2023-11-12", 1, 1),
        (2, 1, 4, "2024-10-07", "2024-10-08", "2024-10-11", 1, 1),
        (3, 1, 3, "2024-11-04", "NULL", "2024-11-03", 1, 2),
        *[(4, 2, 4, "2024-11-04", "2024-11-08", "2024-11-06", 1, None)] * 2,
        (5, 2, 2, "04/11/2024", "2024-11-09", "2024-11-09", 2, 9),
        (6, 3, 4, "2024-11-05", "2024-11-01", "NULL", 2, 2),
    ],
    "raw_order_items": [
        _make_order_item_row(1, 1, 1, 1, "110", "10"),
        _make_order_item_row(2, 1, 1, 2, "100", "10"),
        _make_order_item_row(2, 2, 3, 1, "20"),
        _make_order_item_row(3, 1, 2, 2, "50", "0"),
        _make_order_item_row(4, 1, 2, 1, "50", "10"),
        _make_order_item_row(4, 2, 4, 2, "5.25", "0.5"),
        _make_order_item_row(5, 1, 3, 3, "20", "5"),
        _make_order_item_row(5, 2, 3, 0, "20", "0"),
        _make_order_item_row(6, 1, 1, 1, "100"),
        *[_make_order_item_row(9, 1, 7, 3, "10", "1")] * 2,
    ],
}
FIRST = date(2023, 11, 10)
OCTOBER = date(2024, 10, 7)
NOVEMBER = date(2024, 11, 4)
ORDER_4_DATE_FIELDS = (NOVEMBER, "2024/11")
RACER = ("Racer", 1, "Alp", 1, "Road")
TOURER = ("Tourer", 2, None, 1, "Road")
TRIKE = ("Trike", None, None, 2, "Kids")
BELL = ("Bell", 1, "Alp", None, None)
# Mean weekly demand plus 1.65 standard deviations, for a single unit sold in a 90-day window.
EXPECTED_REORDER_POINT = 7 / 90 + 1.65 * sqrt(7) * sqrt(89) / 90

EXPECTED = {
    "sales_fact_table": [
        (1, 1, 1, 1, 1, 1, FIRST, "2023/11", 1, 100.0, "North", *RACER),
        (2, 1, 1, 1, 1, 1, OCTOBER, "2024/10", 2, 190.0, "North", *RACER),
        (2, 2, 1, 1, 1, 3, OCTOBER, "2024/10", 1, None, "North", *TRIKE),
        (3, 1, 1, 1, 2, 2, NOVEMBER, "2024/11", 2, 100.0, "North", *TOURER),
        *[(4, 1, 2, 1, None, 2, *ORDER_4_DATE_FIELDS, 1, 40.0, "North", *TOURER)] * 2,
        *[(4, 2, 2, 1, None, 4, *ORDER_4_DATE_FIELDS, 2, 10.0, "North", *BELL)] * 2,
        (5, 1, 2, 2, 9, 3, None, None, 3, 55.0, "South", *TRIKE),
    ],
    "unparsed_value_shapes": [
        ("orders", "order_date", "99/99/9999", 1, "04/11/2024"),
        ("orders", "required_date", "a", 1, "NULL"),
        ("orders", "shipped_date", "a", 1, "NULL"),
        ("stores", "zip_code", "99999-9999", 1, "78701-1234"),
    ],
    "order_consistency_audit": [
        (1, 5, 0, 0, 0, 1, 1, 0, 1),
        (2, 2, 0, 1, 1, 0, 0, 1, 1),
    ],
    "duplicate_key_audit": [
        ("raw_brands", 1, None, 2, 2),
        ("raw_stocks", 1, 1, 2, 1),
        ("raw_orders", 4, None, 2, 1),
        ("raw_order_items", 9, 1, 2, 1),
    ],
    "orphan_reference_audit": [
        ("order_items.order_id", 0, 7, 1, 2),
        ("order_items.product_id", 0, 8, 0, 2),
        ("orders.customer_id", 0, 3, 3, 0),
        ("orders.store_id", 0, 6, 0, 0),
        ("orders.staff_id", 2, 2, 1, 1),
        ("products.brand_id", 1, 2, 1, 0),
        ("products.category_id", 1, 3, 0, 0),
        ("stocks.store_id", 0, 4, 0, 0),
        ("stocks.product_id", 0, 3, 0, 1),
        ("staffs.store_id", 0, 1, 0, 0),
        ("staffs.manager_id", 1, 0, 0, 0),
    ],
    "discount_reading_comparison": [
        (1, 490.0, 479.0, 480.5, 20.0, 2 / 6),
        (2, 55.0, 45.0, 55.0, 0.0, 0.0),
    ],
    "order_totals": [
        (1, 1, 1, 110.0, 100.0, 0),
        (2, 2, 3, 220.0, 190.0, 1),
        (3, 1, 2, 100.0, 100.0, 0),
        (4, 2, 3, 60.5, 50.0, 0),
        (5, 1, 3, 60.0, 55.0, 0),
        (6, 1, 1, 100.0, None, 1),
        (9, 2, 6, 60.0, 58.0, 0),
    ],
    "net_store_revenue": [(1, "North", 4, 9, 460.0), (2, "South", 1, 3, 55.0)],
    "sales_rollup_by_location": [
        ("store", "TX", "Austin", 1, 12, 4, 2, 490.0),
        ("store", "TX", "Austin", 2, 3, 1, 1, 55.0),
        ("city", "TX", "Austin", None, 15, 5, 2, 545.0),
        ("state", "TX", None, None, 15, 5, 2, 545.0),
        ("total", None, None, None, 15, 5, 2, 545.0),
    ],
    "store_month_growth": [
        (1, "2023/11", 100.0, None, None, 100.0),
        (1, "2024/10", 190.0, None, None, 190.0),
        (1, "2024/11", 200.0, 200 / 190, 2.0, 390.0),
    ],
    "same_store_growth": [
        ("2023/11", 1, 100.0, 0, None),
        ("2024/10", 1, 190.0, 0, None),
        ("2024/11", 1, 200.0, 1, 2.0),
    ],
    "store_daily_sales_spikes": [
        (1, FIRST, 1, 1, 0.0, None),
        (1, OCTOBER, 3, 3, 0.0, None),
        (1, NOVEMBER, 8, 8, 3 / 28, (8 - 3 / 28) / (3 * sqrt(27) / 28)),
    ],
    "staff_revenue_by_month": [
        (1, 1, "2023/11", "active", 1, 100.0, 1),
        (1, 1, "2024/10", "active", 1, 190.0, 1),
        (1, 2, "2024/11", "former", 1, 100.0, 1),
        (1, None, "2024/11", "unassigned", 1, 100.0, 1),
    ],
    "sales_by_product": [
        (1, "Racer", 3, 2, 280.0),
        (2, "Tourer", 4, 2, 180.0),
        (3, "Trike", 4, 2, 45.0),
        (4, "Bell", 4, 1, 19.0),
    ],
    "sales_by_category_month": [
        ("Road", 2023, 11, 100.0),
        ("Road", 2024, 10, 180.0),
        ("Road", 2024, 11, 180.0),
        ("Kids", 2024, 10, None),
        ("Kids", None, None, 45.0),
    ],
    "top_products_per_category_year": [
        (1, 2023, 1, 1, 100.0),
        (1, 2024, 1, 1, 180.0),
        (1, 2024, 2, 2, 180.0),
    ],
    "brand_share_by_category": [
        (1, 1, 2023, "Alp", 100.0, 1.0),
        (1, 1, 2024, "Alp", 180.0, 0.5),
        (1, 2, 2024, None, 180.0, 0.5),
        (None, 1, 2024, "Alp", 19.0, 1.0),
        (2, None, None, None, 45.0, 1.0),
    ],
    "category_seasonality": [
        (1, 2023, *[0] * 9, 0, 1, 0, 11, 1.0),
        (1, 2024, *[0] * 9, 2, 4, 0, 11, 4 / 6),
        (2, 2024, *[0] * 9, 1, 0, 0, 10, 1.0),
    ],
    "product_price_history": [
        (1, "2023/11", "2024/10", 110.0, None),
        (1, "2024/10", None, 100.0, 100 / 110),
        (2, "2024/11", None, 50.0, None),
        (3, "2024/10", None, 20.0, None),
        (4, "2024/11", None, 5.25, None),
    ],
    "price_volume_mix": [(1, 2024, 100.0, -20.0, 100.0, 180.0, 0.0, 360.0)],
    "discount_depth_by_category": [
        (1, "none", 1, 2, 100.0, 2 / 7),
        (1, "light", 1, 1, 110.0, 1 / 7),
        (1, "medium", 3, 4, 300.0, 4 / 7),
        (2, "unknown", 1, 1, 20.0, 0.25),
        (2, "deep", 1, 3, 60.0, 0.75),
        (None, "light", 2, 4, 21.0, 1.0),
    ],
    "customer_purchase_patterns": [
        (1, 3, 390.0, FIRST, NOVEMBER, 180.0, 332),
        (2, 2, 155.0, NOVEMBER, NOVEMBER, None, None),
    ],
    "purchases_by_person": [(1, 2, 5, 390.0 + 155.0, NOVEMBER)],
    "cohort_retention": [
        *[("2023/11", months, 1, 1, 1.0) for months in (0, 11, 12)],
        ("2024/11", 0, 1, 1, 1.0),
    ],
    "cohort_lifetime_value": [
        ("2023/11", 0, 1, 100.0, 100.0),
        ("2023/11", 11, 1, 190.0, 290.0),
        ("2023/11", 12, 1, 100.0, 390.0),
        ("2024/11", 0, 1, 100.0, 100.0),
    ],
    "customer_lifecycle_by_month": [
        (1, "2023/11", 1, 0, 0, 0),
        (1, "2023/12", 0, 0, 0, 1),
        (1, "2024/10", 0, 0, 1, 0),
        (1, "2024/11", 1, 1, 0, 0),
        (1, "2024/12", 0, 0, 0, 2),
    ],
    "category_next_purchase": [
        (1, 1, 2, 180.0, 2 / 3),
        (1, 2, 1, 332.0, 1 / 3),
        (2, 1, 1, 28.0, 1.0),
    ],
    "product_repurchase_cycles": [
        (1, 1, 1, 1, 332.0),
        (2, 2, 0, 0, None),
        (3, 1, 0, 0, None),
        (4, 1, 0, 0, None),
    ],
    "delivery_span_by_store_month": [
        (1, "2023/11", 1, 0, 2.0, 2, 2, 2),
        (1, "2024/10", 1, 0, 4.0, 4, 4, 4),
        (1, "2024/11", 3, 1, 2.0, 2, 2, 2),
    ],
    "on_time_shipping": [
        (1, "2023/11", 1, 0, 0, 1.0, None),
        (1, "2024/10", 0, 1, 0, 0.0, 3.0),
        (1, "2024/11", 2, 0, 1, 1.0, None),
        (2, "2024/11", 1, 0, 0, 1.0, None),
    ],
    "open_order_backlog": [
        (1, FIRST, 1, 0, 1),
        (1, date(2023, 11, 12), 0, 1, 0),
        (1, OCTOBER, 1, 0, 1),
        (1, date(2024, 10, 11), 0, 1, 0),
        (1, NOVEMBER, 2, 1, 1),
        (1, date(2024, 11, 6), 0, 1, 0),
        (2, date(2024, 11, 5), 1, 0, 1),
    ],
    "stock_valuation": [(1, 1, 2, 1, 6, 0, 600.0), (2, None, 1, 0, 4, 4, 0.0)],
    "stock_days_of_cover": [
        (1, 1, 6, 2, 270.0, OCTOBER),
        (1, 2, -1, 4, 0.0, NOVEMBER),
        (1, 3, 0, 1, 0.0, OCTOBER),
        (1, 4, 0, 4, 0.0, NOVEMBER),
        (2, 7, 4, 0, None, None),
    ],
    "stock_reorder_points": [
        (1, 1, 6, 2 / 90, 2 * EXPECTED_REORDER_POINT, False),
        (1, 2, 0, 4 / 90, 4 * EXPECTED_REORDER_POINT, True),
        (1, 3, 0, 1 / 90, EXPECTED_REORDER_POINT, True),
        (1, 4, 0, 4 / 90, 4 * EXPECTED_REORDER_POINT, True),
    ],
}

# These audits return one row per column or rule, so only a subset of tables is checked.
EXPECTED_BY_TABLE = {
    "raw_column_profile": [
        ("raw_brands", "brand_id", 3, 0, 1.0, 2.0, None, None),
        ("raw_brands", "brand_name", 3, 1, None, None, "Alp", "alp"),
        ("raw_stocks", "store_id", 5, 0, 1.0, 2.0, None, None),
        ("raw_stocks", "product_id", 5, 1, 1.0, 7.0, None, None),
        ("raw_stocks", "quantity", 5, 0, -1.0, 4.0, None, None),
    ],
    "cleaning_rule_audit": [
        ("brands", "brand_id_missing", 0, 3, 2),
        ("brands", "brand_name_missing", 1, 3, 2),
        *[
            ("orders", f"{name}_id_missing", 0, 7, 6)
            for name in ("order", "customer", "store")
        ],
        ("orders", "shipped_date_missing", 1, 7, 6),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    snapshot_dir = write_snapshots(tmp_path_factory.mktemp("worked"), SAMPLE_RAW_TABLES)
    return run_selected_jobs(request, JOBS, spark, snapshot_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result().rows, EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_BY_TABLE)
def test_audit_returns_expected_rows_for_selected_tables(results, name):
    tables = {row[0] for row in EXPECTED_BY_TABLE[name]}
    rows = [row for row in results[name].result().rows if row[0] in tables]
    assert_same_rows(rows, EXPECTED_BY_TABLE[name])


def test_person_totals_count_order_once_across_linked_accounts(spark):
    order_rows = [(7, 1, None), (7, 2, FIRST), (8, 3, None)]
    orders = create_df(
        spark, "order_id bigint, customer_id bigint, order_date date", order_rows
    )
    items = create_df(
        spark,
        ORDER_ITEMS.schema,
        [
            _make_order_item_row(7, 1, 1, 1, "9", "0"),
            _make_order_item_row(8, 1, 1, 1, "5"),
        ],
    )
    person_mapping = create_df(
        spark, "customer_id bigint, person_id bigint", [(1, 1), (2, 1)]
    )
    expected = [(1, 2, 1, 18.0, FIRST), (3, 1, 1, None, None)]
    assert_same_rows(compute_person_totals(orders, items, person_mapping), expected)


def test_revenue_bridge_zero_fills_missing_year_for_new_or_dropped_category(spark):
    orders = create_df(
        spark, "order_id bigint, order_date date", [(1, FIRST), (2, OCTOBER)]
    )
    item_rows = [
        _make_order_item_row(1, 1, 1, 9, "100", "0"),
        _make_order_item_row(2, 1, 2, 4, "50", "0"),
    ]
    products = create_df(
        spark, "products_id bigint, category_id bigint", [(1, 1), (2, 2)]
    )
    assert_same_rows(
        compute_revenue_bridge(
            orders, create_df(spark, ORDER_ITEMS.schema, item_rows), products
        ),
        [
            (1, 2024, 900.0, 0.0, 0.0, 0.0, -900.0, 0.0),
            (2, 2024, 0.0, 0.0, 0.0, 200.0, 0.0, 200.0),
        ],
    )


def test_columns_resolve_by_name_with_positional_fallback(spark):
    headers_by_file = {
        "swapped": "item_id,Order ID,product_id,quantity,list_price,discount",
        "renamed": "order_id,item_id,product_id,qty,price,discount",
        "lacking": "order_id,product_id,quantity,list_price,discount",
    }
    lines = [
        (name, 1, "order_items", header) for name, header in headers_by_file.items()
    ]
    lines += [
        (name, 2, "order_items", "1,2,3,4,5,6")
        for name in (*headers_by_file, "headless")
    ]
    assert_same_rows(
        realign_by_header(create_df(spark, CSV_LINES_SCHEMA, lines), ORDER_ITEMS).drop(
            "line_no"
        ),
        [
            ("swapped", 2, 1, 3, 4, 5, 6, "name"),
            ("renamed", 1, 2, 3, 4, 5, 6, "both"),
            ("lacking", 1, None, 2, 3, 4, 5, "both"),
            ("headless", 1, 2, 3, 4, 5, 6, "position"),
        ],
    )
