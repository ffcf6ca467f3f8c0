"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from chainring.analytics import products
from chainring.entities import ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS
from chainring.operators.joins import skew_join
from chainring.operators.sales import line_sales, order_sales, aggregate_sales
from chainring.plans import gold
from chainring.sources.raw import Source
from tests.support import collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def eager_skew_splitting(configure):
    """Lower the AQE thresholds so a hot key of a few hundred kilobytes is treated as skewed."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )


def _report(report, source):
    orders, items, *dimensions = source.clean(*report.reads)
    return report.build(aggregate_sales(orders, items, *report.grain), *dimensions)


def _lines(spark, order_id):
    return spark.range(0, 150_000, numPartitions=8).select(
        order_id.alias("order_id"),
        xxhash64("id").alias("product_id"),
        lit(2).alias("quantity"),
        lit(10).alias("list_price"),
        lit(1).alias("discount"),
    )


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_extract_cleaning_uses_no_shuffle_or_python_udf(
    spark, tiny_shop, plan_of, entity
):
    assert not re.search(
        "Exchange|Python", plan_of(*Source(spark, tiny_shop).clean(entity))
    )


def test_reports_use_column_pruning_and_predicate_pushdown(spark, messy_shop, plan_of):
    plan = plan_of(
        _report(gold.UNITS_BY_STORE_MONTH, Source(spark, messy_shop)), "formatted"
    )
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search("discount|required_date|staff_id|street", read_schemas)
    assert re.search(r"PushedFilters: .*GreaterThan\(quantity,0\)", plan)


@pytest.mark.parametrize("report", gold.REPORTS, ids=lambda report: report.name)
def test_reports_do_not_force_broadcast(spark, messy_shop, many_tasks, plan_of, report):
    plan = plan_of(_report(report, Source(spark, messy_shop)))
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)


def test_top_products_apply_window_group_limit_before_shuffle(
    spark, messy_shop, plan_of
):
    tables = Source(spark, messy_shop).clean(ORDERS, ORDER_ITEMS, PRODUCTS)
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(products.get_top_products(*tables))
    )


def test_skew_join_splits_hot_key_when_joining_an_aggregate(
    spark, eager_skew_splitting, plan_of
):
    lines = _lines(spark, when(col("id") % 3 == 0, 0).otherwise(col("id")))
    totals = lines.groupBy("order_id").count()
    plans = {}
    for name, joined in {
        "plain": lines.join(totals, "order_id"),
        "spread": skew_join(lines, totals, "order_id"),
    }.items():
        result = joined.agg(F.max("product_id"), F.sum("count"))
        result.collect()
        plans[name] = plan_of(result)
    assert "skew=true" in plans["spread"] and "skew=true" not in plans["plain"]


@pytest.mark.parametrize("sales_of", [line_sales, order_sales])
def test_many_to_many_order_join_is_weighted_without_row_explosion(
    spark, many_tasks, sales_of
):
    headers = spark.range(200_000).select(
        lit(1).alias("order_id"), lit(7).alias("store_id")
    )
    sales = sales_of(headers, _lines(spark, lit(1)), "store_id")
    pair_count = 200_000 * 150_000
    assert collect_rows(sales.agg(F.sum("lines"), F.sum("revenue"))) == [
        (pair_count, pair_count * 19)
    ]
