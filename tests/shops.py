"""Raw test datasets. All names, contact details and malformed values are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chainring.entities import (
    CUSTOMERS,
    ENTITIES,
    FEED_SCHEMA,
    ORDER_ITEMS,
    ORDERS,
    Entity,
)
from chainring.sources.inbox import Inbox
from chainring.sources.raw import CSV_LINES_SCHEMA

TINY_SHOP = {
    "brands": """\
brand_id,brand_name
1,Alder
2,
x,Ghost
""",
    "categories": """\
category_id,category_name
1,Road
2,Kids
3,
""",
    "customers": """\
customer_id,first_name,last_name,phone,email,street,city,state,zip_code
1,Ana,Reis,NULL,ana@example.com,1 Main St,Salem,MA,01970
2,Bo,,,,2 Oak St,Austin,TX,73301
3,Cy,Lee,,cy@example.com,,Austin,TX,73301-0001
""",
    "stores": """\
store_id,store_name,phone,email,street,city,state,zip_code
1,North,,,,Austin,TX,73301
2,South,,,,Austin,TX,
3,East,,,,Salem,MA,01970
4,West,,,,,CA,90001
""",
    "staffs": """\
staff_id,first_name,last_name,email,phone,active,store_id,manager_id
1,Dee,Ray,,,1,1,NULL
2,Eli,Fox,,,0,2,1
3,Flo,,,,1,3,1
4,,Kim,,,1,1,1
""",
    "products": """\
product_id,product_name,brand_id,category_id,model_year,list_price
1,Racer,1,1,2016,120.00
2,Trike,1,2,2017,50.00
3,Sticker,1,,2017,0
4,Broken,1,1,2017,-1
""",
    "stocks": """\
store_id,product_id,quantity
1,1,5
1,2,0
2,1,-3
2,2,
""",
    "orders": """\
order_id,customer_id,order_status,order_date,required_date,shipped_date,store_id,staff_id
1,1,4,2016-01-05,2016-01-07,2016-01-08,1,1
2,1,4,2016-01-20,2016-01-25,2016-01-22,2,2
3,2,4,2017-02-01,2017-02-03,2017-01-31,3,3
4,1,1,2017-02-10,2017-02-12,NULL,1,1
5,1,4,2017-02-30,2017-03-04,2017-03-02,3,
6,,4,2017-03-01,2017-03-02,2017-03-02,1,1
""",
    "order_items": """\
order_id,item_id,product_id,quantity,list_price,discount
1,1,1,2,100.00,0.25
1,2,2,1,50.00,0.50
1,3,1,0,100.00,0
1,4,1,1,0,0
2,1,1,1,100.00,0
3,1,2,4,50.00,0.25
3,2,3,1,10.00,
4,1,1,1,100.00,0
5,1,1,1,100.00,0.50
""",
}

SCHEMAS = {entity.raw_name: entity.schema for entity in ENTITIES} | {
    "order_feed": FEED_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
    "timestamp_ntz": pa.timestamp("us"),
}

_NAMES = [
    "Alder",
    "alder",
    " Alder ",
    " ",
    "NULL",
    "Été",
    "自転車",
    '"Mill", 2',
    "a\\b",
    "a\nb",
    "",
]
_ZIP_CODES = [
    "01970",
    "73301",
    "+7",
    "-7",
    "90001",
    " 73301",
    "73301-0001",
    "2147483648",
    "٣",
]
_INVALID_DATES = [
    "NULL",
    "",
    "2023-02-30",
    "2024-2-3",
    " 2024-02-03",
    "2024-02-03 00:00",
    "0000-01-01",
]
_BOUNDARY_DATES = [
    "1900-01-01",
    "2042-12-31",
    "2024-10-02",
    "2024-10-03",
    "2024-12-31",
    "2025-01-01",
]
_PRICES = [
    "10",
    "10",
    "10",
    "30",
    "30.01",
    "3.33",
    "0.01",
    "100",
    "1000",
    "99999999.99",
    "0",
    "-1",
]
_DISCOUNTS = ["0", "0", "0.15", "1", "1.0001", "2.5", "3", "10", "45", "-2"]
_EDGE_CASE_LINES = [
    "",
    "   ",
    ",",
    "1,2",
    "1,2,3,4,5,6,7,8,9,10,",
    '"1","a,b","c \\"d\\", e"',
    "#1,2,3",
]


def write_tiny_shop(folder: Path) -> str:
    folder.mkdir()
    for name, text in TINY_SHOP.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def write_inbox_file(inbox: Inbox, entity: Entity, name: str, *lines: str) -> None:
    path = Path(inbox.folder, entity.name, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(entity.columns), *lines]))


def write_snapshots(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all raw tables as Parquet; those missing from ``tables`` are empty."""
    for table, ddl in SCHEMAS.items():
        fields = [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, ddl.split(", "))
        ]
        schema = pa.schema(fields)
        rows = [dict(zip(schema.names, row)) for row in tables.get(table, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet")
    return str(folder)


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random rows from small value pools so that duplicate keys and ties are common."""
    rng = random.Random(seed)
    day_offsets = range(0, 500, 9)
    dates = (
        [str(date(2023, 8, 20) + timedelta(offset)) for offset in day_offsets]
        + _INVALID_DATES
        + _BOUNDARY_DATES
    )
    order_ids = [-3, 2**62, *range(3_000_000_000, 3_000_000_260)]
    customer_ids = range(1, 30)
    store_ids = range(1, 8)
    staff_ids = range(1, 16)
    product_ids = range(-1, 12)
    prices = list(map(Decimal, _PRICES))
    discounts = list(map(Decimal, _DISCOUNTS))
    emails = [
        template.format(n)
        for n in range(40)
        for template in ("u{}@x.test", " U{}@X.TEST ")
    ]
    emails += ["none@x.test"] * 25 + ["no at sign", "", "É@x.test", "é@x.test"]
    phones = [
        template.format(n)
        for n in range(100, 250)
        for template in ("555-0{}", "(55) 50 {}", "55{}")
    ]
    order_pools = [
        order_ids,
        customer_ids,
        [1, 1, 2, 3, 4, 4, 9],
        dates,
        dates,
        dates + ["NULL"] * 15,
    ]
    order_pools += [store_ids, staff_ids]

    def generate_row(pools) -> tuple:
        return tuple(
            None if rng.random() < 0.04 else rng.choice(pool) for pool in pools
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 8 + 1)

    def generate_table(row_count: int, *pools) -> list[tuple]:
        return add_duplicates([generate_row(pools) for _ in range(row_count)])

    def generate_change_record(change_id: int) -> tuple:
        updated_at = datetime(2025, 1, 28, 5) + timedelta(hours=6 * rng.randrange(170))
        delay_us = rng.choice(
            [0, 0, 1, 43_200_000_000, 43_200_000_001, 900_000_500_000]
        )
        order_values = generate_row(
            [order_ids[:70], *order_pools[1:6], [1, 1, 1, 2], [1, 1, 1, 2]]
        )
        return (
            change_id,
            *order_values,
            updated_at,
            updated_at + timedelta(microseconds=delay_us),
        )

    address_pools = [_NAMES, _NAMES[:4] + [""], ["TX", "tx", "MA"], _ZIP_CODES]
    years = [24, 2020, 2021, 2023, 2024]
    tables = {
        "raw_brands": generate_table(8, range(1, 6), _NAMES),
        "raw_categories": generate_table(9, range(1, 6), _NAMES),
        "raw_customers": generate_table(
            90, range(1, 70), _NAMES, _NAMES, phones, emails, *address_pools
        ),
        "raw_stores": generate_table(
            12, store_ids[:-1], _NAMES, phones, emails, *address_pools
        ),
        "raw_staffs": generate_table(
            20,
            staff_ids,
            _NAMES,
            _NAMES,
            emails,
            phones,
            [1, 1, 0, 2],
            store_ids,
            staff_ids,
        ),
        "raw_products": generate_table(
            20, product_ids, _NAMES, range(1, 7), range(1, 7), years, prices
        ),
        "raw_stocks": generate_table(
            70, store_ids, product_ids, [-4, 0, 1, 2, 3, 5, 8, 20, 2**31 - 1]
        ),
        "raw_orders": generate_table(300, *order_pools),
        "raw_order_items": generate_table(
            1700,
            order_ids,
            range(1, 5),
            product_ids,
            [1, 1, 1, 2, 2, 7, 0, -1],
            prices,
            discounts,
        ),
        "order_feed": add_duplicates(
            [generate_change_record(n) for n in rng.sample(range(10**6), 250)]
        ),
    }
    tables["csv_lines"] = list(_generate_csv_lines(rng, tables))
    return tables


def _generate_csv_lines(rng: random.Random, tables: dict[str, list[tuple]]):
    def format_cell(value) -> str:
        text = "" if value is None else re.sub(r"[\n\\]", " ", str(value))
        needs_quotes = re.search('[",]', text) or rng.random() < 0.1
        return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text

    for entity in (ORDERS, ORDER_ITEMS, CUSTOMERS):
        expected_header = ",".join(entity.columns)
        for month, header in enumerate(
            [expected_header, expected_header.upper(), expected_header + ",channel"], 1
        ):
            rows = rng.choices(tables[entity.raw_name], k=25)
            body = (
                [",".join(map(format_cell, row)) for row in rows]
                + _EDGE_CASE_LINES
                + [header]
            )
            rng.shuffle(body)
            for line_no, text in enumerate([header, *body], 1):
                yield f"{entity.name} 2025-0{month} 100%.csv", line_no, entity.name, text
        yield f"_{entity.name}_header_only.csv", 1, entity.name, expected_header
        yield f".{entity.name}/headless.csv", 2, entity.name, "1,2,3,4,5,2025-01-01,7"
