from datetime import date, timedelta
from decimal import Decimal

import pytest

from chainring.entities import BRANDS, FEED_SCHEMA, ORDER_ITEMS
from chainring.plans.jobs import gold_sales_by_store_location
from chainring.quality import files, jobs, lateness
from chainring.sources.raw import CSV_LINES_SCHEMA, Source
from chainring.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_change_record,
    create_df,
    timestamp_at_hour,
)


def _make_csv_lines_df(spark, entity, *lines):
    rows = [
        ("f.csv", line_no, entity.name, line) for line_no, line in enumerate(lines, 1)
    ]
    return create_df(spark, CSV_LINES_SCHEMA, rows)


def test_file_audit_quote_parsing_matches_loader(spark):
    # Synthetic, deliberately malformed CSV lines.
    header = "brand_id,brand_name"
    long_field_line = '1,"' + 'a,\\"' * 50_000 + '"'
    lines = [
        header,
        '1,"a,b"',
        long_field_line,
        '1,"open, quote',
        '"1,2',
        "1,a,",
        "",
        "  ",
        "\t",
        header,
    ]
    audit = files.audit_files(_make_csv_lines_df(spark, BRANDS, *lines), [BRANDS])
    assert_same_rows(audit, [("f.csv", "brands", True, 7, 2, 2, 1, 1)])


def test_realign_by_header_handles_renamed_reordered_added_and_missing_columns(spark):
    header = '"Note, free",Discount,List Price,ORDER_ID,quantity'
    lines = _make_csv_lines_df(
        spark, ORDER_ITEMS, header, '"a,b",0.5,9.99,7,2,extra', header, "", "x,1"
    )
    assert_same_rows(
        files.realign_by_header(lines, ORDER_ITEMS).drop("file_name"),
        [
            (2, 7, None, None, 2, Decimal("9.99"), Decimal("0.5000"), "both"),
            (5, None, None, None, None, None, Decimal("1.0000"), "both"),
        ],
    )


def test_record_landing_at_run_time_is_included_in_that_run(spark):
    records = [
        make_change_record(1, 1, at=16, landed_at=timestamp_at_hour(17)),
        make_change_record(
            2, 1, at=16, landed_at=timestamp_at_hour(17) + timedelta(microseconds=1)
        ),
        make_change_record(
            3,
            1,
            at=0,
            updated_at=timestamp_at_hour(16) - timedelta(seconds=1.9),
            landed_at=timestamp_at_hour(41),
        ),
        make_change_record(4, 1, at=30),
    ]
    assert_same_rows(
        lateness.audit_watermark_losses(create_df(spark, FEED_SCHEMA, records * 2)),
        [
            (date(2025, 1, 1), None, 1, 0, None),
            (date(2025, 1, 2), timestamp_at_hour(16), 3, 2, 1),
        ],
    )


def test_reconciliation_covers_all_lines_and_matches_report(spark, messy_shop):
    reconciliation = jobs.revenue_reconciliation(spark, messy_shop).toPandas()
    report = gold_sales_by_store_location(spark, messy_shop).toPandas()
    assert (
        reconciliation.line_count.sum()
        == Source(spark, messy_shop).raw(ORDER_ITEMS).count()
    )
    assert reconciliation.value_reported.sum() == pytest.approx(
        report.TotalVendas.sum(), rel=1e-12
    )


def test_union_of_silver_and_quarantine_tables_equals_input(
    spark, messy_shop, tmp_path
):
    jobs.order_items_quarantine(spark, messy_shop, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    accepted, rejected = (
        get_table(ORDER_ITEMS).read().select(*ORDER_ITEMS.columns)
        for get_table in (warehouse.silver, warehouse.quarantine)
    )
    assert_same_rows(
        accepted.union(rejected), Source(spark, messy_shop).raw(ORDER_ITEMS)
    )
