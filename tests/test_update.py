"""Test reports built from a stored warehouse and their daily updates from the change log."""

from datetime import date
from pathlib import Path

from chainring.changes.per_order import PerOrderTable
from chainring.changes.totals import RunningTotals
from chainring.cli import main
from chainring.entities import FEED_SCHEMA, ORDER_ITEMS, ORDERS
from chainring.functions.money import DiscountMode
from chainring.plans import gold, jobs
from chainring.plans.corrections import Corrections
from chainring.plans.refresh import refresh
from chainring.plans.update import update
from chainring.sources.inbox import Inbox
from chainring.sources.raw import Source
from chainring.sources.warehouse import Warehouse
from tests.shops import write_inbox_file
from tests.support import (
    assert_same_rows,
    make_change_record,
    crash_after,
    data_files,
    create_df,
    timestamp_at_hour,
    collect_rows,
)


def _append_order_feed(spark, folder: str, *records: tuple) -> None:
    create_df(spark, FEED_SCHEMA, records).write.parquet(
        f"{folder}/order_feed.parquet", "append"
    )


def test_report_reads_silver_tables_without_modifying_them(spark, tiny_shop, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"), "orc")
    refresh(Source(spark, tiny_shop), warehouse, Corrections(True, DiscountMode.RATE))
    silver_files = data_files(tmp_path / "out" / "silver")
    report = jobs.gold_sales_by_store_location(spark, warehouse.root)
    assert collect_rows(report) == [("Austin", "TX", 275.0), ("Salem", "MA", 200.0)]
    assert jobs.gold_units_by_store_month(spark, tiny_shop, warehouse.root).count() == 4
    assert warehouse.gold("vendasMesLoja").read().count() == 4
    assert data_files(tmp_path / "out" / "silver") == silver_files


def test_daily_updates_apply_change_log_to_reports(
    spark, tiny_shop, tmp_path, monkeypatch
):
    source = Source(spark, tiny_shop)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    refresh(source, warehouse, Corrections(keep_required_date=True))
    silver_files = data_files(Path(warehouse.folder("silver")))

    _append_order_feed(
        spark,
        tiny_shop,
        make_change_record(1, 1, at=5, order_date="2016-01-05", store_id=2),
    )
    assert main(["update", tiny_shop, warehouse.root]) == 0
    expected = [
        (5, "2017/02", 3, "East"),
        (4, "2016/01", 2, "South"),
        (1, None, 3, "East"),
    ]
    assert collect_rows(gold.UNITS_BY_STORE_MONTH.read(warehouse)) == expected

    stale_record = make_change_record(
        2, 1, at=4, store_id=3, landed_at=timestamp_at_hour(30)
    )
    _append_order_feed(
        spark,
        tiny_shop,
        stale_record,
        make_change_record(3, 3, at=31, shipped_date=None),
    )
    for cls, method_name in ((RunningTotals, "add"), (PerOrderTable, "merge")):
        with crash_after(cls, method_name):
            update(source, warehouse)
    update(source, warehouse)
    assert collect_rows(gold.UNITS_BY_STORE_MONTH.read(warehouse)) == expected[1:]
    assert data_files(Path(warehouse.folder("silver"))) == silver_files
    (orders,) = warehouse.clean(ORDERS)
    assert orders.filter("order_id = 1").first().required_date == date(2025, 1, 5)
    _assert_reports_match_full_rebuild(warehouse)


def test_sale_is_counted_once_regardless_of_arrival_order(spark, tiny_shop, tmp_path):
    source = Source(spark, tiny_shop)
    warehouse = Warehouse(spark, str(tmp_path / "out"), "orc")
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    refresh(source, warehouse)
    _append_order_feed(spark, tiny_shop, make_change_record(1, 10, at=1))
    write_inbox_file(inbox, ORDER_ITEMS, "1.csv", "11,1,1,1,5,0")
    assert main(["update", tiny_shop, warehouse.root, "--inbox", inbox.folder]) == 0

    _append_order_feed(spark, tiny_shop, make_change_record(2, 11, at=30))
    write_inbox_file(
        inbox, ORDER_ITEMS, "2.csv", "10,1,1,10,5,0", "10,1,1,10,5,0", "11,2,1,300,5,0"
    )
    with crash_after(PerOrderTable, "preview"):
        update(source, warehouse, inbox)
    write_inbox_file(inbox, ORDER_ITEMS, "3.csv", "11,3,1,4000,5,0")
    update(source, warehouse, inbox)
    assert collect_rows(gold.UNITS_BY_STORE_MONTH.read(warehouse))[0] == (
        4321,
        "2025/01",
        1,
        "North",
    )
    _assert_reports_match_full_rebuild(warehouse)


def test_product_totals_are_stored_by_year_and_roll_up_monthly_rows(
    spark, tiny_shop, tmp_path
):
    source = Source(spark, tiny_shop)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    refresh(source, warehouse)
    _append_order_feed(
        spark, tiny_shop, make_change_record(1, 2, at=5, order_date="2016-03-05")
    )
    update(source, warehouse)
    partition_path = (
        f"{warehouse.updates_folder()}/{DiscountMode.PER_UNIT}/rows/year=2016"
    )

    def read_totals():
        return spark.read.parquet(partition_path).select(
            "product_id", "order_compet", "lines"
        )

    assert_same_rows(read_totals(), [(1, "2016", 2), (2, "2016", 1)])

    monthly_totals_sql = """
        SELECT product_id, order_compet, 1L AS lines, 1L AS valued_lines, units,
               CAST(revenue AS decimal(38,6)) AS revenue, 1L AS batch_id
        FROM VALUES (1L, '2016/01', 2L, 199.5), (1L, '2016/03', 1L, 100), (2L, '2016/01', 1L, 49.5)
        AS sums(product_id, order_compet, units, revenue)
    """
    spark.sql(monthly_totals_sql).write.parquet(partition_path, "overwrite")
    _append_order_feed(
        spark, tiny_shop, make_change_record(2, 1, at=30, shipped_date=None)
    )
    update(source, warehouse)
    assert_same_rows(read_totals(), [(1, "2016", 1)])
    _assert_reports_match_full_rebuild(warehouse)


def _assert_reports_match_full_rebuild(warehouse: Warehouse) -> None:
    rebuilt = Warehouse.at(warehouse.spark, None)
    publisher = gold.ReportPublisher(warehouse)
    for report in gold.REPORTS:
        publisher.publish(report, rebuilt)
        assert_same_rows(report.read(warehouse), report.read(rebuilt))
