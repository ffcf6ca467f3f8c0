import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from chainring.functions.money import discount_percentage, line_value
from chainring.functions.parsing import parse_cell
from chainring.functions.periods import month_number_to_label, month_label, month_number
from tests.support import create_df, collect_rows

LINE_SCHEMA = "quantity int, list_price decimal(18,2), discount decimal(18,4)"

# The malformed values are synthetic.
CELL_PARSING_CASES = {
    "int": {
        **{
            "7": 7,
            "+3": 3,
            "-0": 0,
            "007": 7,
            "2147483647": 2**31 - 1,
            "-2147483648": -(2**31),
        },
        **dict.fromkeys(
            ["2147483648", "2.0", " 7", "7 ", "7\n", "+-1", "1e2", "٣", "", "NULL"]
        ),
    },
    "bigint": {
        "3000000000": 3_000_000_000,
        "0" * 30 + "1": 1,
        "9" * 20: None,
        None: None,
    },
    "decimal(18,2)": {
        "9.5": Decimal("9.50"),
        ".5": Decimal("0.50"),
        "5.": Decimal("5.00"),
        "1.25e1": Decimal("12.50"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "9" * 16: Decimal("9" * 16),
        **dict.fromkeys(["0.004", "1e-999999999", "0e50"], Decimal(0)),
        **dict.fromkeys(["9" * 16 + ".995", "1e400"]),
        **dict.fromkeys(["NaN", "Infinity", "$9.50", "9,50", " 1", "."]),
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "1900-01-01": date(1900, 1, 1),
        **dict.fromkeys(
            ["2023-02-29", "2023-2-3", "03/02/2023", " 2023-02-03", "2023-02-03\n"]
        ),
        **dict.fromkeys(
            ["2023-02-03 00:00:00", "0000-01-01", "12023-02-03", "2023", "NULL"]
        ),
    },
    "string": {"": None, " ": " ", "NULL": "NULL", " é ": " é "},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("sql_type", CELL_PARSING_CASES)
def test_cells_parse_strictly(spark, configure, sql_type, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cells_df = create_df(
        spark, "text string", [(text,) for text in CELL_PARSING_CASES[sql_type]]
    ).repartition(1)
    parsed_df = cells_df.select("text", parse_cell(col("text"), sql_type))
    assert dict(collect_rows(parsed_df)) == CELL_PARSING_CASES[sql_type]


def test_numeric_parsing_matches_grammar_for_all_short_strings(spark):
    alphabet = "07+-.,/eEdx \t\x7f٣"
    texts = [
        "".join(chars)
        for size in range(1, 5)
        for chars in product(alphabet, repeat=size)
    ]
    cells_df = create_df(spark, "text string", [(text,) for text in texts]).repartition(
        8
    )
    parsed_columns = [
        parse_cell(col("text"), sql_type) for sql_type in ("bigint", "decimal(18,2)")
    ]
    for text, integer, amount in cells_df.select("text", *parsed_columns).collect():
        assert integer == (
            int(text) if re.fullmatch("[+-]?[0-9]+", text) else None
        ), repr(text)
        is_number = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        )
        in_range = is_number and abs(Decimal(text)) < 10**16
        expected = (
            Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None
        )
        assert amount == expected, repr(text)


def test_parse_cell_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="boolean"):
        parse_cell(col("text"), "boolean")


@pytest.mark.parametrize(
    ("mode", "null_as_zero", "expected"),
    [
        ("per_line", False, [199.75, 195, None]),
        ("per_unit", False, [199.5, 190, None]),
        ("rate", False, [150, 195, None]),
        ("rate", True, [150, 195, 200]),
    ],
)
def test_line_value_by_discount_mode(spark, mode, null_as_zero, expected):
    items_df = create_df(
        spark,
        LINE_SCHEMA,
        [(2, Decimal(100), d) for d in (Decimal("0.25"), Decimal(5), None)],
    )
    assert [
        row[0] for row in items_df.select(line_value(mode, null_as_zero)).collect()
    ] == expected


def test_discount_percentage_without_price_or_discount(spark):
    five = Decimal(5)
    amounts = [(Decimal(50), five), (Decimal(0), five), (None, None), (five, None)]
    items_df = create_df(spark, LINE_SCHEMA, [(1, *pair) for pair in amounts])
    assert collect_rows(items_df.select(discount_percentage())) == [
        (10.0,),
        (0.0,),
        (0.0,),
        (None,),
    ]


def test_month_numbers_are_consecutive_across_year_boundaries(spark):
    dates_df = create_df(
        spark, "day date", [(date(2023, 12, 31),), (date(987, 1, 1),), (None,)]
    )
    labels_df = dates_df.select(
        month_label("day"), month_number_to_label(month_number("day") + 1)
    )
    assert collect_rows(labels_df) == [
        ("2023/12", "2024/01"),
        ("0987/01", "0987/02"),
        (None, None),
    ]
