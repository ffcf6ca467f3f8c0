from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from chainring.changes.clean_orders import CleanOrders, current_clean_orders
from chainring.changes.monthly_units import MonthlyUnits
from chainring.changes.status_history import StatusHistory, compute_dwell_times
from chainring.changes.versions import diff_orders, get_orders_version, publish_version
from chainring.entities import FEED_SCHEMA, ORDER_ITEMS, ORDERS
from chainring.operators.cleaning import clean
from chainring.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_change_record,
    data_files,
    create_df,
    timestamp_at_hour,
)


def _orders(spark, *ids_and_dates):
    rows = [
        (order_id, 1, 4, day, None, "2025-01-09", 1, 1)
        for order_id, day in ids_and_dates
    ]
    return clean(create_df(spark, ORDERS.schema, rows), ORDERS)


@pytest.mark.parametrize("arrival", [(0, 1, 0), (1, 0)])
def test_upsert_applies_latest_record_regardless_of_arrival_order(
    spark, tmp_path, arrival
):
    batches = [
        [
            make_change_record(1, 10, at=1),
            make_change_record(3, 20, at=5, store_id=2),
            make_change_record(5, None, at=1),
        ],
        [
            make_change_record(2, 10, at=2, shipped_date="NULL"),
            make_change_record(4, 20, at=5, store_id=3),
            make_change_record(6, 40, at=1),
        ],
    ]
    table = CleanOrders(spark, str(tmp_path), block_size=10)
    table.start_from(_orders(spark, *[(n, "2025-01-01") for n in (10, 20, 20, 30, 30)]))
    unaffected_files = data_files(tmp_path / "rows" / "id_block=3")
    for batch_index in arrival:
        table.merge(create_df(spark, FEED_SCHEMA, batches[batch_index]))
    assert_same_rows(
        table.read().select("order_id", "store_id", "change_id"),
        [(20, 3, 4), (30, 1, None), (30, 1, None), (40, 1, 6)],
    )
    assert data_files(tmp_path / "rows" / "id_block=3") == unaffected_files


def test_single_order_merge_rewrites_only_one_partition(spark, tmp_path):
    table = CleanOrders(spark, str(tmp_path))
    initial_df = create_df(
        spark,
        FEED_SCHEMA,
        [make_change_record(-1, 5, at=1), make_change_record(-2, 999_999_999, at=1)],
    )
    table.merge(initial_df)
    order_ids = explode(sequence(lit(10), lit(999_000_000), lit(50_000)))
    bulk_df = initial_df.limit(1).withColumn("order_id", order_ids)
    table.merge(bulk_df.withColumn("change_id", col("order_id")))
    files_before = data_files(tmp_path / "rows")
    assert (
        len(
            table.merge(
                create_df(spark, FEED_SCHEMA, [make_change_record(-3, 5, at=2)])
            )
        )
        == 1
    )
    assert (
        len(files_before) > 10
        and len(files_before - data_files(tmp_path / "rows")) == 1
    )


def test_staff_change_does_not_reset_dwell_time(spark):
    staff_changes = [
        make_change_record(n, 7, at=10 * n, order_status=1, staff_id=n)
        for n in (0, 1, 1)
    ]
    store_changes = [
        make_change_record(3, 8, at=0, order_status=None),
        make_change_record(4, 8, at=0, store_id=2),
    ]
    assert_same_rows(
        compute_dwell_times(
            create_df(
                spark,
                FEED_SCHEMA,
                [*staff_changes, make_change_record(2, 7, at=20), *store_changes],
            )
        ),
        [
            (1, 1, 1, 0, 20.0, 20.0),
            (1, 4, 0, 1, None, None),
            (1, None, 1, 0, 0.0, 0.0),
            (2, 4, 0, 1, None, None),
        ],
    )


def test_late_record_splits_existing_validity_interval(spark, tmp_path):
    history = StatusHistory(spark, str(tmp_path))
    columns = ["version_no", "order_status", "valid_from", "valid_to", "record_count"]
    initial_records = [
        make_change_record(n, 7, at=n, order_status=None) for n in (1, 2, 2, 4)
    ]
    history.merge(create_df(spark, FEED_SCHEMA, initial_records))
    assert_same_rows(
        history.read().select(*columns), [(1, None, timestamp_at_hour(1), None, 3)]
    )
    history.merge(
        create_df(spark, FEED_SCHEMA, [make_change_record(3, 7, at=4, order_status=2)])
    )
    assert_same_rows(
        history.read().select(*columns),
        [
            (1, None, timestamp_at_hour(1), timestamp_at_hour(4), 2),
            (2, 2, timestamp_at_hour(4), timestamp_at_hour(4), 1),
            (3, None, timestamp_at_hour(4), None, 1),
        ],
    )


def test_compaction_deduplicates_log_and_preserves_tombstones(spark, tmp_path):
    table = CleanOrders(spark, str(tmp_path))
    tombstone_df = create_df(
        spark, FEED_SCHEMA, [make_change_record(2, 7, at=2, shipped_date=None)]
    )
    table.compact({*table.merge(tombstone_df), *table.merge(tombstone_df)})
    (log_file,) = data_files(tmp_path / "log")
    assert spark.read.parquet(str(log_file)).count() == 1
    table.merge(create_df(spark, FEED_SCHEMA, [make_change_record(1, 7, at=1)]))
    assert table.read().count() == 0


def test_versions_remain_readable_and_diff_compares_parsed_values(spark, tmp_path):
    initial_records = [
        make_change_record(1, 1, at=1),
        make_change_record(2, 2, at=1),
        make_change_record(3, 3, at=1, order_date="NULL"),
    ]
    updates = [
        make_change_record(4, 1, at=2, staff_id=None, order_status=3),
        make_change_record(5, 2, at=2, store_id=None),
        make_change_record(6, 3, at=2, order_date="2025-02-30"),
        make_change_record(7, 4, at=2),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    for records in (initial_records, initial_records + updates):
        publish_version(
            current_clean_orders(create_df(spark, FEED_SCHEMA, records)), warehouse
        )
    assert_same_rows(
        diff_orders(
            get_orders_version(warehouse, 1).read(),
            get_orders_version(warehouse, 2).read(),
        ),
        [
            (1, "changed", "order_status,staff_id"),
            (2, "removed", None),
            (4, "added", None),
        ],
    )


def test_monthly_units_rewrite_only_changed_partitions(spark, tmp_path):
    order_dates = {
        1: date(2024, 1, 5),
        2: date(2024, 2, 5),
        3: date(2024, 3, 5),
        4: "NULL",
    }
    orders_df = _orders(
        spark, *[(order_id, str(day)) for order_id, day in order_dates.items()]
    )
    items_df = create_df(
        spark, ORDER_ITEMS.schema, [(n, 1, 1, n, Decimal(1), None) for n in order_dates]
    )
    stores_df = create_df(spark, "store_id bigint, store_name string", [(1, "North")])
    report = MonthlyUnits(spark, str(tmp_path), stores_df)
    report.rebuild(orders_df, items_df)
    january_files = data_files(tmp_path / "rows" / "month_key=202401")
    records = [
        make_change_record(1, 1, at=1, order_date="2024-01-06"),
        make_change_record(2, 2, at=1, order_date="2024-03-09"),
        make_change_record(3, 4, at=1, shipped_date=None),
    ]
    for _ in range(2):
        rewritten_months = report.apply_changes(
            orders_df, items_df, create_df(spark, FEED_SCHEMA, records), 0
        )
        assert set(rewritten_months) == {0, 202402, 202403}
        expected = [(1, "2024/01", 1, "North"), (5, "2024/03", 1, "North")]
        assert_same_rows(report.read(), expected)
    assert data_files(tmp_path / "rows" / "month_key=202401") == january_files
