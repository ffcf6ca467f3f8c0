"""Tests for the bronze, silver and gold layers against hand-calculated expected values."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from chainring.analytics.jobs import sales_by_product
from chainring.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS
from chainring.functions.money import DiscountMode
from chainring.operators.cleaning import clean, get_rejected_rows
from chainring.plans import bronze, gold, jobs
from chainring.plans.corrections import Corrections
from chainring.plans.refresh import (
    RefreshError,
    compute_control_totals,
    refresh,
    refresh_log,
)
from chainring.sources.raw import Source
from chainring.sources.warehouse import Warehouse
from tests.shops import TINY_SHOP, write_tiny_shop
from tests.support import (
    assert_same_rows,
    crash_after,
    data_files,
    create_df,
    timestamp_at_hour,
    collect_rows,
)

EXPECTED_REPORT_ROWS = {
    "totalVendasLoja": [("Austin", "TX", 349.25), ("Salem", "MA", 299.25)],
    "vendaMesAnoCategoria": [
        ("Road", None, 99.5),
        ("Kids", 2016, 49.5),
        ("Road", 2016, 299.5),
        ("Kids", 2017, 199.0),
    ],
    "vendasMesVendedor": [(75.0, "2016/01", 1, "Dee"), (30.0, "2017/02", 3, "Flo")],
    "vendasMesLoja": [
        (5, "2017/02", 3, "East"),
        (3, "2016/01", 1, "North"),
        (1, None, 3, "East"),
        (1, "2016/01", 2, "South"),
    ],
}

EXPECTED_CONTROL_TOTALS = [
    ("silver", "brands", 1, None),
    ("silver", "categories", 2, None),
    ("silver", "customers", 1, None),
    ("silver", "stores", 3, None),
    ("silver", "staffs", 2, None),
    ("silver", "products", 3, 170.0),
    ("silver", "stocks", 3, 2.0),
    ("silver", "orders", 4, 4.0),
    ("silver", "order_items", 7, 11.0),
    ("gold", "totalVendasLoja", 2, 648.5),
    ("gold", "vendaMesAnoCategoria", 4, 647.5),
    ("gold", "vendasMesVendedor", 2, 105.0),
    ("gold", "vendasMesLoja", 4, 10.0),
]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("refreshed")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    refresh(Source(spark, write_tiny_shop(base_dir / "extracts")), warehouse)
    return warehouse


def test_control_totals(refreshed):
    assert_same_rows(compute_control_totals(refreshed), EXPECTED_CONTROL_TOTALS)


@pytest.mark.parametrize("report", gold.REPORTS, ids=lambda report: report.name)
def test_report_and_copy_match_expected_rows_in_order(refreshed, report):
    assert collect_rows(report.read(refreshed)) == EXPECTED_REPORT_ROWS[report.name]
    assert (
        collect_rows(refreshed.gold_copy(report.name).read())
        == EXPECTED_REPORT_ROWS[report.name]
    )


def test_silver_customers_keep_null_string_and_drop_zip_leading_zeros(refreshed):
    customers = refreshed.silver(CUSTOMERS).read()
    assert collect_rows(customers.select("customer_id", "phone", "zip_code")) == [
        (1, "NULL", 1970)
    ]


def test_silver_orders_use_shipped_date_as_required_date(refreshed):
    orders = refreshed.silver(ORDERS).read()
    assert_same_rows(
        orders.select("order_id", "required_date", "delivery_span", "order_compet"),
        [
            (1, date(2016, 1, 8), 3, "2016/01"),
            (2, date(2016, 1, 22), 2, "2016/01"),
            (3, date(2017, 1, 31), -1, "2017/02"),
            (5, date(2017, 3, 2), None, None),
        ],
    )


def test_jobs_return_same_rows_from_silver_tables_and_extracts(
    spark, refreshed, tiny_shop
):
    for job in (sales_by_product, jobs.sql_over_clean_tables):
        rows_from_extracts = collect_rows(job(spark, tiny_shop))
        assert rows_from_extracts
        assert_same_rows(job(spark, refreshed.root), rows_from_extracts)


def test_second_refresh_overwrites_all_rows_and_applies_corrections(
    spark, tiny_shop, tmp_path
):
    source = Source(spark, tiny_shop)
    warehouse = Warehouse(spark, str(tmp_path / "out"), "orc")
    refresh(source, warehouse)
    refresh(
        source,
        warehouse,
        Corrections(True, DiscountMode.RATE, null_discount_as_zero=True),
    )
    row_counts = compute_control_totals(warehouse).drop("control_total")
    assert_same_rows(row_counts, [row[:3] for row in EXPECTED_CONTROL_TOTALS])
    assert collect_rows(warehouse.gold_copy("totalVendasLoja").read()) == [
        ("Austin", "TX", 275.0),
        ("Salem", "MA", 210.0),
    ]
    first_order = warehouse.silver(ORDERS).read().filter("order_id = 1").first()
    assert first_order.required_date == date(2016, 1, 7)


def test_failure_blocks_downstream_tables_and_resume_completes_them(spark, tmp_path):
    for name, text in TINY_SHOP.items():
        if name != "products":
            (tmp_path / f"{name}.csv").write_text(text)
    source = Source(spark, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    with pytest.raises(RefreshError, match="products failed") as exc_info:
        refresh(source, warehouse)
    blocked_tables = {
        o.table_name for o in exc_info.value.outcomes if o.status == "blocked"
    }
    assert blocked_tables == {"stocks", "order_items", *EXPECTED_REPORT_ROWS}
    assert (
        not warehouse.silver(PRODUCTS).exists()
        and not (tmp_path / "out" / "gold").exists()
    )
    assert (
        "products.csv"
        in refresh_log(warehouse).filter("status = 'failed'").first().reason
    )

    order_files = data_files(Path(warehouse.silver(ORDERS).path))
    (tmp_path / "products.csv").write_text(TINY_SHOP["products"])
    outcomes = refresh(source, warehouse, resume=True)
    assert {o.table_name for o in outcomes if o.status == "done"} == {
        "products",
        *blocked_tables,
    }
    assert data_files(Path(warehouse.silver(ORDERS).path)) == order_files
    assert_same_rows(compute_control_totals(warehouse), EXPECTED_CONTROL_TOTALS)
    assert {o.status for o in refresh(source, warehouse, resume=True)} == {"kept"}


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_every_row_is_either_clean_or_rejected_with_a_reason(spark, messy_shop, entity):
    raw_df = Source(spark, messy_shop).raw(entity)
    rejected_rows = get_rejected_rows(raw_df, entity).collect()
    assert clean(raw_df, entity).count() + len(rejected_rows) == raw_df.count()
    assert all(row.reasons for row in rejected_rows)
    assert {row[:-1] for row in rejected_rows} <= set(collect_rows(raw_df))


def test_rejected_order_items_list_all_rejection_reasons(spark):
    raw_df = create_df(spark, ORDER_ITEMS.schema, [(None, 1, 1, 0, None, None)])
    expected = "order_id_missing,list_price_missing,quantity_not_positive"
    assert get_rejected_rows(raw_df, ORDER_ITEMS).first().reasons == expected


def test_sql_resolves_clean_tables_by_name(spark, tiny_shop):
    statement = (
        "SELECT count(*), max(delivery_span) FROM orders JOIN staffs USING (staff_id)"
    )
    assert collect_rows(jobs.sql_over_clean_tables(spark, tiny_shop, statement)) == [
        (2, 3)
    ]


def test_incremental_load_appends_only_new_rows(spark, tmp_path):
    table, source_df = _make_watermarked_copy_and_rows(spark, tmp_path, 1, 2, 2, 100)
    for max_hour in (0, 2, 2, 100, 100):
        table.run(source_df.filter(col("hour") <= max_hour))
    assert_same_rows(table.read().drop("mark"), [(1, 2), (2, 2), (2, 2), (100, 4)])
    assert_same_rows(table.read(after=3).drop("mark"), [(100, 4)])


def test_incremental_load_recovers_from_interrupted_run(spark, tmp_path):
    table, source_df = _make_watermarked_copy_and_rows(spark, tmp_path, 1, 2, 3, 50)
    table.run(source_df.filter("hour = 1"))
    # The second run crashes after writing only its latest rows, which must not advance the watermark.
    with crash_after(bronze, "write_partitions"):
        table.run(source_df.filter("hour >= 3"))
    assert_same_rows(table.read().drop("mark"), [(1, 1)])
    assert table.run(source_df.filter("hour <= 3")) == 2
    assert_same_rows(table.read().drop("mark"), [(1, 1), (2, 2), (3, 2)])
    table.run(source_df)
    assert_same_rows(table.read().drop("mark"), [(1, 1), (2, 2), (3, 2), (50, 3)])


def _make_watermarked_copy_and_rows(spark, table_dir, *hours: int):
    schema = "hour int, mark timestamp_ntz"
    source_df = create_df(
        spark, schema, [(hour, timestamp_at_hour(hour)) for hour in hours]
    )
    return bronze.IncrementalTable(spark, str(table_dir), schema, "mark"), source_df
