"""Tests for validated loads, compaction, erasure, migration and restatement. All PII is synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chainring.changes.restatement import compute_restatement
from chainring.cli import main
from chainring.entities import (
    CUSTOMERS,
    ENTITIES,
    FEED_SCHEMA,
    ORDER_ITEMS,
    ORDERS,
    STORES,
)
from chainring.plans.bronze import get_raw_feed_table, land_extract, read_stored_extract
from chainring.plans.compaction import compact
from chainring.plans.erasure import find_inactive_customers
from chainring.plans.gold import run_report
from chainring.plans.loads import load_files
from chainring.plans.migration import MigrationError, migrate
from chainring.plans.silver import publish_clean, publish_quarantine
from chainring.plans.threads import run_concurrently
from chainring.sources.inbox import Inbox
from chainring.sources.raw import Source
from chainring.sources.tables import PartitionedTable, Table
from chainring.sources.warehouse import Warehouse
from tests.shops import write_inbox_file
from tests.support import (
    assert_same_rows,
    make_change_record,
    crash_after,
    data_files,
    create_df,
    timestamp_at_hour,
)


@pytest.fixture
def warehouse(spark, tiny_shop, tmp_path):
    source = Source(spark, tiny_shop)
    target = Warehouse(spark, str(tmp_path / "warehouse"))
    run_concurrently(
        spark,
        lambda entity: publish_clean(source.raw(entity), entity, target),
        ENTITIES,
    )
    return target


def test_load_validates_each_file_and_is_idempotent(spark, warehouse, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "in box"))
    valid_row = "7,1,1,1,5,0"
    orphan_row = "7,2,99,1,5,0"
    invalid_row = "7,3,1,n/a,5,0"
    write_inbox_file(
        inbox,
        ORDER_ITEMS,
        "a+[25%].csv",
        valid_row,
        valid_row,
        " ",
        valid_row,
        orphan_row,
    )
    write_inbox_file(inbox, ORDER_ITEMS, "b.csv/first", valid_row, valid_row)
    write_inbox_file(inbox, ORDER_ITEMS, "b.csv/second", invalid_row)
    write_inbox_file(inbox, ORDER_ITEMS, "c.csv")
    write_inbox_file(inbox, ORDER_ITEMS, ".uploading", valid_row)
    write_inbox_file(
        inbox, ORDERS, "d.csv", "7,1,1,,,NULL,1,1", "8,1,4,,,2025-01-02,1,1"
    )
    with crash_after(Table, "append"):
        load_files(inbox, warehouse)
    expected = [
        ("a+[25%].csv", "order_items", 4, 0, 1, "loaded", 4),
        ("b.csv", "order_items", 3, 1, 0, "held", 0),
        ("c.csv", "order_items", 0, 0, 0, "empty", 0),
        ("d.csv", "orders", 2, 0, 0, "loaded", 1),
    ]
    assert_same_rows(load_files(inbox, warehouse), expected)
    orders, items = (
        df.filter("order_id > 6") for df in warehouse.clean(ORDERS, ORDER_ITEMS)
    )
    assert (orders.count(), items.count()) == (1, 4)
    held_df = warehouse.held(ORDER_ITEMS).read().select("file_name", "quantity")
    assert_same_rows(held_df, [("b.csv", "1"), ("b.csv", "1"), ("b.csv", "n/a")])
    files_before = data_files(Path(warehouse.root))
    assert main(["load", warehouse.root, inbox.folder]) == 0
    assert data_files(Path(warehouse.root)) == files_before


def test_compaction_preserves_latest_records_and_watermark(spark, tmp_path):
    records = [
        make_change_record(1, 1, at=0),
        make_change_record(2, 1, at=30),
        make_change_record(3, 1, at=30),
        make_change_record(4, 1, at=1, landed_at=timestamp_at_hour(50)),
        *[make_change_record(5, None, at=26)] * 2,
        make_change_record(6, None, at=26),
        *[make_change_record(7, 1, at=2, landed_at=timestamp_at_hour(80))] * 2,
    ]
    feed_df = create_df(spark, FEED_SCHEMA, records)
    feed_table = get_raw_feed_table(Warehouse(spark, str(tmp_path)))
    feed_table.run(feed_df.filter("landed_at < '2025-01-02 03:00:00'"))
    feed_table.run(feed_df)
    recent_files = data_files(Path(feed_table.days.path, "landed_date=2025-01-04"))

    def read_change_ids() -> list[int]:
        return sorted(row.change_id for row in feed_table.read().collect())

    with crash_after(PartitionedTable, "replace"):
        compact(feed_table, date(2025, 1, 4))
    feed_table.days.replace(
        ["2025-01-02"], feed_table.days.read([])
    )  # Simulate a partition lost in the swap.
    compact(feed_table, date(2025, 1, 4))
    assert read_change_ids() == [3, 5, 6, 7, 7]
    assert len(data_files(Path(feed_table.days.path, "landed_date=2025-01-02"))) == 1
    compacted_files = data_files(tmp_path)
    assert recent_files < compacted_files
    assert (
        compact(feed_table, date(2025, 1, 4)) == []
        and data_files(tmp_path) == compacted_files
    )

    assert main(["compact", str(tmp_path), "--before", "2026-01-01"]) == 0
    feed_table.run(feed_df)
    assert read_change_ids() == [3, 5, 6]


def test_customer_with_recent_or_undated_order_is_not_inactive(spark):
    old_orders = [(customer_id, "2022-12-31") for customer_id in (1, 1, 2, 3, 4, None)]
    recent_or_undated_orders = [(2, "2023-01-01"), (3, "2022-02-30"), (4, None)]
    orders = create_df(
        spark,
        "customer_id bigint, order_date string",
        old_orders + recent_or_undated_orders,
    )
    assert_same_rows(find_inactive_customers(orders, date(2023, 1, 1)), [(1,)])


def test_erasure_removes_pii_from_all_warehouse_files(
    spark, warehouse, tiny_shop, tmp_path
):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    write_inbox_file(
        inbox, CUSTOMERS, "sound.csv", "+2,Bo,,,bo@example.com,2 Oak St,Austin,TX,73301"
    )
    write_inbox_file(inbox, CUSTOMERS, "held.csv", "002,Bo,,,,2 Oak St")
    load_files(inbox, warehouse)
    raw_df = land_extract(Source(spark, tiny_shop).raw(CUSTOMERS), CUSTOMERS, warehouse)
    publish_quarantine(raw_df, CUSTOMERS, warehouse)

    def read_as_text(file: Path) -> str:
        return (
            file.read_text()
            if file.suffix == ".csv"
            else str(pq.read_table(file).to_pylist())
        )

    def count_files_containing(text: str) -> int:
        return sum(
            text in read_as_text(file) for file in data_files(Path(warehouse.root))
        )

    erase_args = [
        "erase",
        warehouse.root,
        "--inactive-since",
        "2020-01-01",
        "--source",
        tiny_shop,
    ]
    assert count_files_containing("2 Oak St") == 5
    with crash_after(Table, "overwrite"):
        main(erase_args)
    assert main(erase_args) == 0
    assert (
        count_files_containing("2 Oak St"),
        count_files_containing("1 Main St"),
    ) == (0, 2)
    erased_row = (2, "erased", None, None, None, "erased", "Austin", "TX", "73301")
    assert_same_rows(
        read_stored_extract(warehouse, CUSTOMERS).filter("customer_id = 2"),
        [erased_row],
    )
    assert warehouse.silver(CUSTOMERS).read().count() == 2
    files_before = data_files(Path(warehouse.root))
    assert main(erase_args) == 0 and data_files(Path(warehouse.root)) == files_before


def test_migration_aborts_on_data_mismatch(spark, warehouse, tmp_path, monkeypatch):
    target = Warehouse(spark, str(tmp_path / "orc"), "orc")
    original_overwrite = Table.overwrite
    files_before = data_files(Path(warehouse.root))

    def overwrite_with_corruption(table, df, **options):
        original_overwrite(table, df.replace("East", "Isle"), **options)

    with monkeypatch.context() as patch, pytest.raises(
        MigrationError, match="copy of stores"
    ):
        patch.setattr(Table, "overwrite", overwrite_with_corruption)
        migrate(warehouse, target)
    assert not Path(target.folder("gold")).exists()
    assert main(["migrate", warehouse.root, warehouse.root, "--format", "orc"]) == 1
    assert main(["migrate", warehouse.root, target.root, "--format", "orc"]) == 0
    assert_same_rows(*target.clean(STORES), *warehouse.clean(STORES))
    for layer, suffix in {
        "silver": ".orc",
        "gold": ".orc",
        "gold_parquet": ".parquet",
    }.items():
        assert {file.suffix for file in data_files(Path(target.folder(layer)))} == {
            suffix
        }
    assert data_files(Path(warehouse.root)) == files_before


def test_report_requires_only_its_upstream_silver_tables(spark, warehouse, tmp_path):
    partial_warehouse = Warehouse(spark, str(tmp_path / "partial"))
    for entity in (ORDERS, ORDER_ITEMS, STORES):
        partial_warehouse.silver(entity).overwrite(*warehouse.clean(entity))
    with pytest.raises(FileNotFoundError, match="lacks the clean staffs"):
        run_report(partial_warehouse, "vendasMesVendedor")
    assert main(["report", partial_warehouse.root, "vendasMesLoja"]) == 0
    assert {
        path.name for path in Path(partial_warehouse.root).glob("gold*/table=*")
    } == {"table=vendasMesLoja"}


def test_restatement_attributes_each_difference_to_first_matching_cause(spark):
    order_schema = "order_id bigint, store_id bigint, order_compet string"
    month = "2024/05"
    old_orders = create_df(
        spark,
        order_schema,
        [(order_id, 1, month) for order_id in (1, 2, 3, 3, 4, 4, 6)],
    )
    new_orders = create_df(
        spark, order_schema, [(1, 1, month), (3, 2, None), (4, 1, month), (5, 1, month)]
    )
    item_rows = [
        (order_id, 1, Decimal(10**order_id), Decimal(0)) for order_id in range(1, 6)
    ]
    item_schema = "order_id bigint, quantity int, list_price decimal(18,2), discount decimal(18,4)"
    items = create_df(
        spark,
        item_schema,
        [*item_rows, (1, 1, Decimal(7), None), (9, 1, Decimal(7), Decimal(0))],
    )
    expected = [
        (1, month, 22_110.0, 110_010.0, 5, 100_000.0, -100.0, 0.0, -2_000.0, -10_000.0),
        (2, None, 0.0, 1_000.0, 1, 0.0, 0.0, 1_000.0, 0.0, 0.0),
    ]
    assert_same_rows(compute_restatement(old_orders, new_orders, items), expected)
