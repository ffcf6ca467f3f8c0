"""Report jobs. Each reads a directory of raw input, cleans it as needed and builds one report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chainring.analytics import (
    baskets,
    customers,
    estimates,
    identity,
    pricing,
    products,
    sequences,
    shipping,
    staff,
    stock,
    stores,
)
from chainring.entities import (
    BRANDS,
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STAFFS,
    STOCKS,
    STORES,
)
from chainring.sources.raw import Source
from chainring.sources.warehouse import Warehouse

SALES = (ORDERS, ORDER_ITEMS)
# Snapshot date of the extracts and stock counts, used as the default ``as_of``.
EXTRACT_DATE = date(2024, 12, 31)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the total value of each order."""
    return stores.order_totals(*Source(spark, source_dir).clean(ORDER_ITEMS))


def net_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute revenue per store after deduplication, treating null discounts as zero."""
    return stores.compute_net_revenue(*Source(spark, source_dir).clean(*SALES, STORES))


def sales_rollup_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales per store, with subtotals per city and state and a grand total."""
    return stores.roll_up_sales_by_location(
        *Source(spark, source_dir).clean(*SALES, STORES)
    )


def store_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each store's monthly revenue."""
    return stores.compute_monthly_growth(*Source(spark, source_dir).clean(*SALES))


def same_store_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare chain-wide monthly revenue year over year, for stores with sales in both periods."""
    return stores.compute_same_store_growth(*Source(spark, source_dir).clean(*SALES))


def store_daily_sales_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each store's daily units for anomalies against the preceding four weeks."""
    return stores.detect_daily_spikes(*Source(spark, source_dir).clean(*SALES))


def staff_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank staff by monthly revenue within each store, including former and unknown staff."""
    source = Source(spark, source_dir)
    return staff.rank_staff_by_month(*source.clean(*SALES), source.raw(STAFFS))


def manager_team_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll revenue up the management hierarchy, including direct and indirect reports."""
    source = Source(spark, source_dir)
    return staff.compute_team_revenue(*source.clean(*SALES), source.raw(STAFFS))


def product_custom_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each product a price tier: free, clearance, premium, standard or budget."""
    return products.categorize_products(*Source(spark, source_dir).clean(PRODUCTS))


def sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate units, orders and revenue per product."""
    return products.aggregate_product_sales(
        *Source(spark, source_dir).clean(*SALES, PRODUCTS)
    )


def sales_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue per category, year and month."""
    tables = Source(spark, source_dir).clean(*SALES, PRODUCTS, CATEGORIES)
    return products.aggregate_category_sales_by_month(*tables)


def top_products_per_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category and year."""
    return products.get_top_products(*Source(spark, source_dir).clean(*SALES, PRODUCTS))


def brand_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each brand's share of a category's yearly revenue."""
    return products.compute_brand_shares(
        *Source(spark, source_dir).clean(*SALES, PRODUCTS, BRANDS)
    )


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign ABC classes across the whole catalogue by cumulative share of revenue."""
    return products.assign_abc_classes(*Source(spark, source_dir).clean(*SALES))


def category_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report units per category and calendar month, with the peak month, for campaign planning."""
    return products.compute_seasonality(
        *Source(spark, source_dir).clean(*SALES, PRODUCTS)
    )


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the history of each product's modal price, showing its markdowns and increases."""
    return pricing.build_price_history(*Source(spark, source_dir).clean(*SALES))


def price_volume_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each category's yearly revenue change into price, volume, new and dropped products."""
    return pricing.compute_revenue_bridge(
        *Source(spark, source_dir).clean(*SALES, PRODUCTS)
    )


def discount_depth_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each category's sales by discount band: none, light, medium, deep or unknown."""
    return pricing.aggregate_sales_by_discount_band(
        *Source(spark, source_dir).clean(*SALES, PRODUCTS)
    )


def price_elasticity_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the price elasticity of monthly unit sales per category."""
    return pricing.compute_price_elasticity(
        *Source(spark, source_dir).clean(*SALES, PRODUCTS)
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five orders, with confidence and lift."""
    return baskets.find_copurchase_pairs(*Source(spark, source_dir).clean(ORDER_ITEMS))


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find all itemsets that occur in at least twenty orders, as candidates for bundles."""
    return baskets.find_frequent_itemsets(*Source(spark, source_dir).clean(ORDER_ITEMS))


def product_copurchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(
        *Source(spark, source_dir).clean(ORDER_ITEMS)
    )


def customer_purchase_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each customer's orders, spend, first and last order, and days between orders."""
    return customers.summarize_purchase_patterns(
        *Source(spark, source_dir).clean(*SALES)
    )


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(*Source(spark, source_dir).clean(*SALES))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of each monthly acquisition cohort that orders in each later month."""
    return customers.cohort_retention(*Source(spark, source_dir).clean(ORDERS))


def cohort_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute cumulative revenue per customer for each monthly acquisition cohort."""
    return customers.compute_cohort_lifetime_value(
        *Source(spark, source_dir).clean(*SALES)
    )


def customer_lifecycle_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed customers per store and month."""
    return customers.count_customers_by_lifecycle_stage(
        *Source(spark, source_dir).clean(ORDERS)
    )


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts transitively linked by email or phone, to count purchases per person."""
    return identity.resolve_identity_groups(Source(spark, source_dir).raw(CUSTOMERS))


def purchases_by_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate orders and spend per person across all of their accounts."""
    identity_groups = customer_identity_groups(spark, source_dir)
    return identity.compute_person_totals(
        *Source(spark, source_dir).clean(*SALES), identity_groups
    )


def category_next_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count category transitions between each customer's consecutive purchase dates."""
    return sequences.compute_category_transitions(
        *Source(spark, source_dir).clean(*SALES, PRODUCTS)
    )


def purchase_sequence_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sequences of two or three categories that at least 2% of customers follow."""
    return sequences.mine_sequential_patterns(
        *Source(spark, source_dir).clean(*SALES, PRODUCTS)
    )


def product_repurchase_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's repeat buyer count and median days between purchases."""
    return sequences.compute_repurchase_cycles(*Source(spark, source_dir).clean(*SALES))


def delivery_span_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute mean, median and tail order-to-ship lead times in days, per store and month."""
    return shipping.compute_shipping_lead_times(
        *Source(spark, source_dir).clean(ORDERS)
    )


def on_time_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of orders shipped by the promised date, per store and month."""
    return shipping.summarize_on_time_shipping(Source(spark, source_dir).raw(ORDERS))


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each store's daily backlog of unshipped orders."""
    return shipping.compute_order_backlog(Source(spark, source_dir).raw(ORDERS))


def time_to_ship_curve(
    spark: SparkSession, source_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the share of each store's orders shipped within N days, including open orders."""
    return shipping.compute_shipping_curve(Source(spark, source_dir).raw(ORDERS), as_of)


def stock_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate stock units and catalogue value per store and category."""
    return stock.compute_stock_valuation(
        *Source(spark, source_dir).clean(STOCKS, PRODUCTS)
    )


def stock_days_of_cover(
    spark: SparkSession, source_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute days of cover per store and product at the recent rate of sale."""
    return stock.compute_days_of_cover(
        *Source(spark, source_dir).clean(*SALES, STOCKS), as_of
    )


def stock_reorder_points(
    spark: SparkSession, source_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the reorder point per store and product, and flag whether stock has reached it."""
    return stock.compute_reorder_points(
        *Source(spark, source_dir).clean(*SALES, STOCKS), as_of
    )


def stock_transfer_plan(
    spark: SparkSession, source_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Plan transfers from stores with over 90 days of cover for a product to stores with less."""
    return stock.plan_stock_transfers(
        *Source(spark, source_dir).clean(*SALES, STOCKS), as_of
    )


def open_order_stock_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each store's stock to its unshipped orders in FIFO order and report shortfalls."""
    source = Source(spark, source_dir)
    return stock.allocate_stock(source.raw(ORDERS), *source.clean(ORDER_ITEMS, STOCKS))


def approx_customers_by_store_period(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly customer sketches, and estimate customers per month, year and all time."""
    table = Warehouse.at(spark, output_dir).gold("customer_sketches")
    table.overwrite(
        estimates.build_monthly_customer_sketches(
            *Source(spark, source_dir).clean(ORDERS)
        )
    )
    return estimates.estimate_customers_by_period(table.read())


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 order values per store and year."""
    return estimates.estimate_order_value_quantiles(
        *Source(spark, source_dir).clean(*SALES)
    )


def approx_best_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products on at least 0.5% of order lines, with approximate counts."""
    return estimates.estimate_best_sellers(
        *Source(spark, source_dir).clean(ORDER_ITEMS)
    )


def approx_store_customer_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of stores."""
    return estimates.estimate_customer_overlap(*Source(spark, source_dir).clean(ORDERS))
