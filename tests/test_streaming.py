"""Test the streaming jobs across restarts and with replayed micro-batches."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from chainring.entities import (
    FEED_SCHEMA,
    ORDER_ITEMS,
    ORDERS,
    PLACED,
    REJECTED,
    SHIPPED,
)
from chainring.operators.cleaning import clean
from chainring.sources.extracts import read_extract_stream
from chainring.streaming import batch_log
from chainring.streaming.ingest import CleanIngest, FeedIngest
from chainring.streaming.job import read_parquet_stream
from chainring.streaming.orders import CurrentOrders, OverdueAlerts, StoreActivity
from chainring.streaming.sales import (
    StreamingMonthlyUnits,
    SalesJoin,
    union_headers_and_lines,
)
from tests.support import (
    assert_same_rows,
    make_change_record,
    data_files,
    create_df,
    timestamp_at_hour,
)


class ParquetStreamSource:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = read_parquet_stream(spark, self.folder, schema)

    def deliver(self, *rows):
        create_df(self.spark, self.schema, rows).coalesce(1).write.parquet(
            self.folder, "append"
        )
        return self.stream


@pytest.fixture
def feed(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "feed", FEED_SCHEMA)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def restart_with_uncommitted_batch(job, stream):
    """Fail after a batch is written but before Spark commits it, then restart to replay it."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream)
    job.process = original_process
    job.catch_up(stream)


def make_order_row(order_id, store_id=1, order_date="2024-05-01"):
    return order_id, 9, SHIPPED, order_date, None, "2024-05-02", store_id, None


def make_order_item_row(order_id, quantity):
    return order_id, 1, 5, quantity, Decimal(10), Decimal(1)


def test_feed_ingest_writes_each_record_exactly_once(spark, feed, out, tmp_path):
    job = FeedIngest(spark, out)
    first = make_change_record(1, 7, at=30)
    second = make_change_record(2, 7, at=30)
    late = make_change_record(3, None, at=1)
    job.catch_up(feed.deliver(first, first))
    restart_with_uncommitted_batch(job, feed.deliver(first, second, late))
    job.catch_up(feed.deliver(late))
    assert_same_rows(
        job.read(), [(*row, row[-1].date()) for row in (first, second, late)]
    )
    assert (tmp_path / "out" / "rows" / "landed_date=2025-01-02").is_dir()


def test_clean_ingest_processes_each_file_exactly_once(spark, out, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = CleanIngest(spark, out, ORDERS)
    row = "1,2,4,2025-01-01,x,2025-01-03,5,"
    files = {"a": f"h\n{row}\n2,2,1,,,NULL,5,6\n", "b": f"h\n{row}\n", "c": "h\n"}
    for name, text in files.items():
        (inbox / f"{name}.csv").write_text(text)
        job.catch_up(read_extract_stream(spark, str(inbox), ORDERS))
    shipped_date = date(2025, 1, 3)
    expected = (
        1,
        2,
        4,
        date(2025, 1, 1),
        shipped_date,
        shipped_date,
        5,
        None,
        2,
        "2025/01",
    )
    assert_same_rows(job.read(), [expected] * 2)


def test_monthly_units_apply_each_batch_exactly_once(spark, out, tmp_path):
    lines = ParquetStreamSource(spark, tmp_path / "lines", ORDER_ITEMS.schema)
    stores = create_df(spark, "store_id bigint, store_name string", [(1, "North")])
    headers = [
        make_order_row(1),
        make_order_row(1),
        make_order_row(2, order_date="NULL"),
        make_order_row(3, store_id=8),
    ]
    job = StreamingMonthlyUnits(spark, out, stores)
    job.index_orders(clean(create_df(spark, ORDERS.schema, headers), ORDERS))
    job.catch_up(
        lines.deliver(
            make_order_item_row(1, 3),
            make_order_item_row(3, 1),
            make_order_item_row(4, 1),
        )
    )
    assert_same_rows(job.read(), [(6, "2024/05", 1, "North")])
    restart_with_uncommitted_batch(
        job,
        lines.deliver(
            make_order_item_row(1, 3),
            make_order_item_row(2, 5),
            make_order_item_row(2, -1),
        ),
    )
    assert_same_rows(job.read(), [(12, "2024/05", 1, "North"), (5, None, 1, "North")])


def test_sales_join_matches_rows_regardless_of_arrival_order(spark, out, tmp_path):
    headers = ParquetStreamSource(spark, tmp_path / "headers", ORDERS.schema)
    lines = ParquetStreamSource(spark, tmp_path / "lines", ORDER_ITEMS.schema)
    job = SalesJoin(spark, out, block_size=2)
    job.catch_up(
        union_headers_and_lines(
            headers.deliver(make_order_row(1)), lines.deliver(make_order_item_row(2, 2))
        )
    )
    assert job.read().count() == 0
    headers.deliver(make_order_row(2), make_order_row(3), make_order_row(1))
    lines.deliver(
        make_order_item_row(1, 1), make_order_item_row(3, 3), make_order_item_row(4, 4)
    )
    restart_with_uncommitted_batch(
        job, union_headers_and_lines(headers.stream, lines.stream)
    )
    job.catch_up(
        union_headers_and_lines(
            headers.stream, lines.deliver(make_order_item_row(3, 3))
        )
    )
    assert_same_rows(
        job.read().select("order_id", "line_value"),
        [(1, 9.0), (1, 9.0), (2, 19.0), (3, 29.0), (3, 29.0)],
    )


def test_current_orders_count_late_records_without_overwriting_latest_state(
    spark, feed, out
):
    job = CurrentOrders(spark, out)
    latest_record = make_change_record(2, 7, at=5, staff_id=None, shipped_date="soon")
    job.catch_up(feed.deliver(latest_record, make_change_record(9, None, at=9)))
    restart_with_uncommitted_batch(
        job,
        feed.deliver(
            latest_record,
            make_change_record(3, 7, at=1),
            make_change_record(1, 7, at=5),
        ),
    )
    assert_same_rows(
        job.read(),
        [(7, 2, SHIPPED, 1, None, None, timestamp_at_hour(5), timestamp_at_hour(1), 3)],
    )


def test_store_activity_counts_late_records_and_ignores_duplicates(spark, feed, out):
    job = StoreActivity(spark, out)
    placed = make_change_record(1, 7, at=24, order_status=PLACED)
    job.catch_up(
        feed.deliver(placed, placed, make_change_record(2, 8, at=24, store_id=None))
    )
    late = make_change_record(
        3, 9, at=23, order_status=REJECTED, landed_at=timestamp_at_hour(900)
    )
    restart_with_uncommitted_batch(job, feed.deliver(placed, late))
    shared_windows = [
        (1, timestamp_at_hour(start), 2, 1, 1, 0) for start in (6, 12, 18)
    ]
    assert_same_rows(
        job.read(),
        [
            (1, timestamp_at_hour(0), 1, 0, 1, 0),
            *shared_windows,
            (1, timestamp_at_hour(24), 1, 1, 0, 0),
        ],
    )


def test_alerts_are_raised_updated_and_retracted(spark, feed, out):
    job = OverdueAlerts(spark, out, block_size=1)
    placed_records = [
        make_change_record(n, n, at=0, order_status=PLACED) for n in (1, 2)
    ]
    job.catch_up(feed.deliver(*placed_records, make_change_record(3, None, at=72)))
    assert job.read().count() == 0
    restart_with_uncommitted_batch(
        job, feed.deliver(make_change_record(4, None, at=73))
    )
    assert_same_rows(
        job.read(),
        [(1, 1, timestamp_at_hour(72), None), (2, 1, timestamp_at_hour(72), None)],
    )
    job.catch_up(
        feed.deliver(
            make_change_record(5, 1, at=72),
            make_change_record(6, 2, at=72.5, order_status=REJECTED),
        )
    )
    assert_same_rows(
        job.read(), [(2, 1, timestamp_at_hour(72), timestamp_at_hour(72.5))]
    )


def test_alerts_read_only_changed_or_newly_due_partitions(spark, out, tmp_path):
    job = OverdueAlerts(spark, out, block_size=1)
    placed_records = [
        make_change_record(n, n, hour, order_status=PLACED)
        for n, hour in ((1, 0), (2, 400.5), (3, 450))
    ]
    job.process(create_df(spark, FEED_SCHEMA, placed_records), 0)
    for block in (1, 3):
        for path in data_files(
            tmp_path / "out" / "unmet" / "rows" / f"id_block={block}"
        ):
            path.write_text("corrupted for the test, so that reading it would fail")
    job.process(
        create_df(spark, FEED_SCHEMA, [make_change_record(9, None, at=472.75)]), 1
    )
    assert_same_rows(job.read().select("order_id"), [(1,), (2,)])


def test_log_compaction_does_not_drop_or_duplicate_batches(
    spark, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "BATCHES_BETWEEN_COMPACTIONS", 2)
    job = SalesJoin(spark, out)
    for batch_id in (0, 1, 2, 2):
        headers = create_df(spark, ORDERS.schema, [make_order_row(1)])
        lines = create_df(
            spark, ORDER_ITEMS.schema, [make_order_item_row(1, batch_id + 1)]
        )
        job.process(union_headers_and_lines(headers, lines), batch_id)
    assert_same_rows(job.read().select("quantity"), [(1,), (2,), (3,)] * 3)
    assert {folder.name for folder in (tmp_path / "out").rglob("batch=*")} == {
        "batch=2"
    }


def test_stored_orders_are_reindexed_only_when_changed(spark, out, tmp_path):
    job = StreamingMonthlyUnits(spark, out, stores=None)
    silver_path = str(tmp_path / "silver")
    orders = clean(create_df(spark, ORDERS.schema, [make_order_row(1)]), ORDERS)
    index_files = []
    for should_overwrite in (True, False, True):
        if should_overwrite:
            orders.write.parquet(silver_path, "overwrite")
        job.index_stored_orders(spark.read.parquet(silver_path))
        index_files.append(data_files(tmp_path / "out" / "headers"))
    assert index_files[0] == index_files[1] != index_files[2]
