import random
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from chainring.entities import BRANDS, ORDER_ITEMS
from chainring.session import build_session
from chainring.sources.extracts import read_extract, write_extract
from chainring.sources.partitioning import by_id_block, by_month
from chainring.sources.raw import Source
from chainring.sources.scratch import (
    materialize,
    materialize_with_metric,
    shared_folder,
)
from chainring.sources.tables import PartitionedTable, Table
from tests.support import assert_same_rows, data_files, create_df


def test_malformed_fields_become_null_without_dropping_rows(spark, tmp_path):
    # Synthetic, deliberately malformed CSV file.
    lines = [
        "A,B",
        "1,1,1,2,9.5,0.25,extra",
        "",
        "   ",
        '2, 7,+3,2.0,"9,50",NaN',
        "3",
        "A,B",
    ]
    (tmp_path / "lines.csv").write_text("\r\n".join(lines))
    assert_same_rows(
        read_extract(spark, str(tmp_path), ORDER_ITEMS),
        [
            (1, 1, 1, 2, Decimal("9.50"), Decimal("0.2500")),
            (2, None, 3, None, None, None),
            (3, None, None, None, None, None),
            (None,) * 6,
        ],
    )


def test_amount_with_overflowing_exponent_becomes_null(spark, tmp_path):
    # Synthetic prices with deliberately extreme exponents.
    prices = ["1e2147483647", "12e2147483646", "-1E99999999999", "0e2147483647", "1e2"]
    (tmp_path / "lines.csv").write_text(
        "h\n" + "".join(f"1,1,1,1,{price}\n" for price in prices)
    )
    amounts = read_extract(spark, str(tmp_path), ORDER_ITEMS).select("list_price")
    assert_same_rows(
        amounts, [(None,)] * 3 + [(Decimal("0.00"),), (Decimal("100.00"),)]
    )


@pytest.mark.parametrize("split_bytes", ["4", "128m"])
def test_reader_skips_only_first_line_and_empty_or_all_space_lines(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    files = {
        "a": "\n1,x\n2,y\n",
        "b": "id\n\t\n3,z\n  \n \t\n",
        "c": "\t\n\n4,w\n",
        "d": "\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    rows = read_extract(spark, str(tmp_path), BRANDS, with_file_path=True).collect()
    assert_same_rows(
        [(Path(path).name, *fields) for path, *fields in rows],
        [
            ("a", 1, "x"),
            ("a", 2, "y"),
            ("b", 3, "z"),
            ("c", 4, "w"),
            *[("b", None, None)] * 2,
        ],
    )


def test_each_file_has_its_own_header_and_path(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name\n1,"Say \\"hi\\", twice"\n')
    (tmp_path / "b.csv").write_text('name,id\n2,""\n')
    (tmp_path / "c.csv").write_text("id,name\n")
    rows = read_extract(spark, str(tmp_path), BRANDS, with_file_path=True).collect()
    assert_same_rows(
        [(Path(path).name, *fields) for path, *fields in rows],
        [("a.csv", 1, 'Say "hi", twice'), ("b.csv", 2, None)],
    )


def test_reader_options_pass_through(spark, tmp_path):
    (tmp_path / "brands.csv").write_text("id;name\n1;NULL\n")
    source = Source(spark, str(tmp_path), {"sep": ";", "nullValue": "NULL"})
    assert_same_rows(source.raw(BRANDS), [(1, None)])


def test_reader_supports_encoding_comment_and_header_options(spark, tmp_path):
    (tmp_path / "brands.csv").write_bytes("1,Café\n#note\n2,b".encode("latin-1"))
    options = {"encoding": "ISO-8859-1", "comment": "#", "header": False}
    df = read_extract(spark, str(tmp_path), BRANDS, options)
    assert_same_rows(df, [(1, "Café"), (2, "b")])
    assert df.sparkSession is spark


def test_reader_tolerates_launch_config_set_on_running_session(spark, tmp_path):
    build_session(settings={"spark.executor.memory": "1g"})
    (tmp_path / "brands.csv").write_text("id,name\n1,a")
    assert_same_rows(read_extract(spark, str(tmp_path), BRANDS), [(1, "a")])


def test_extract_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    alphabet = "a \"\\,\n\r\t#\0\ufeffé'\u2028"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)]
    rows = [*enumerate([*texts, "x" * 200_000, "NULL", None]), (None, "no id")]
    path = str(tmp_path / "brands.csv")
    options = write_extract(create_df(spark, BRANDS.schema, rows), path, BRANDS)
    assert_same_rows(read_extract(spark, path, BRANDS, options), rows)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_overwrite_keeps_existing_columns_and_adds_new_ones(
    spark, tmp_path, table_format
):
    table = Table(spark, str(tmp_path), "t", table_format)
    table.overwrite(create_df(spark, "a int, b string, c int", [(1, "x", 2)]))
    for _ in range(2):
        table.overwrite(create_df(spark, "d double, c int, a int", [(0.5, 4, 3)]))
        assert table.read().dtypes == [
            ("a", "int"),
            ("b", "string"),
            ("c", "int"),
            ("d", "double"),
        ]
        assert_same_rows(table.read(), [(3, None, 4, 0.5)])
    table.overwrite(create_df(spark, "a int", [(5,)]), merge_schema=False)
    assert_same_rows(table.read(), [(5,)])


def test_empty_overwrite_truncates_only_target_table(spark, tmp_path):
    table, other_table = (Table(spark, str(tmp_path), name) for name in "tu")
    table.overwrite(spark.range(3))
    other_table.overwrite(spark.range(2))
    table.overwrite(table.read().filter("id < 0"))
    assert (table.read().count(), table.read().columns, other_table.read().count()) == (
        0,
        ["id"],
        2,
    )


def test_failed_overwrite_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), "t")
    table.overwrite(spark.range(2))
    failing_expr = when(col("id") == 99, raise_error("broken input")).otherwise(
        col("id")
    )
    with pytest.raises(Exception, match="broken input"):
        table.overwrite(spark.range(100).select(failing_expr.alias("id")))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_replace_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    schema = "month string, n int"
    table = PartitionedTable(spark, str(tmp_path / "t"), schema, by_month("month"))
    assert table.read().count() == 0
    table.overwrite(
        create_df(spark, schema, [("2024/01", 1), ("2024/02", 2), (None, 3)])
    )
    january_files = data_files(tmp_path / "t" / "month_key=202401")
    table.replace([202402, 0], table.read([202402]).withColumn("n", col("n") * 10))
    assert_same_rows(table.read(), [("2024/01", 1), ("2024/02", 20)])
    assert data_files(tmp_path / "t" / "month_key=202401") == january_files
    assert table.read([0, 199901]).count() == 0


def test_partitioned_table_overwrite_is_atomic(spark, tmp_path):
    schema = "month string, n int"
    table = PartitionedTable(spark, str(tmp_path), schema, by_month("month"))
    table.overwrite(create_df(spark, schema, [("2024/01", 1), (None, 2)]))
    with pytest.raises(Exception, match="broken input"):
        table.overwrite(
            table.read().withColumn("n", raise_error("broken input").cast("int"))
        )
    assert_same_rows(table.read(), [("2024/01", 1), (None, 2)])
    table.overwrite(create_df(spark, schema, [("2024/02", 3)]))
    assert_same_rows(table.read(), [("2024/02", 3)])


def test_id_blocks_colocate_adjacent_ids_and_stay_in_range(spark, tmp_path):
    partitioning = by_id_block("id", str(tmp_path), block_size=100)
    assert partitioning.values_in(spark.range(300, 400)) == [3]
    extreme_ids = create_df(spark, "id bigint", [(-(2**63),), (-101,), (2**63 - 1,)])
    assert set(partitioning.values_in(extreme_ids)) <= set(range(17))


@pytest.mark.parametrize(
    "ids", ["id", "id * 1000003", "xxhash64(id)", "if(id = 0, 9e18, id)"]
)
def test_id_blocks_stay_balanced_regardless_of_first_batch(spark, tmp_path, ids):
    partitioning = by_id_block("id", str(tmp_path))
    partitioning.values_in(create_df(spark, "id bigint", [(5,), (999_999_999,)]))
    df = spark.range(1_000_000).selectExpr(f"bigint({ids}) AS id")
    partition_sizes = dict(
        partitioning.assign(df).groupBy("id_block").count().collect()
    )
    assert len(partition_sizes) == 17 and max(partition_sizes.values()) < 100_000


def test_table_partitioning_is_stable_across_config_changes(spark, configure, tmp_path):
    sparse_ids = spark.range(0, 10**12, 10**9)
    expected = by_id_block("id", str(tmp_path)).assign(sparse_ids).collect()
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        by_id_block("id", str(tmp_path), block_size=7).assign(sparse_ids), expected
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    materialized_df, total = materialize_with_metric(spark.range(5), F.sum("id"))
    assert total == 10
    shared_path = shared_folder(spark).removeprefix("file:")
    assert all(shared_path in path for path in materialized_df.inputFiles())
    assert materialize(materialized_df.filter("id > 9")).count() == 0


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
