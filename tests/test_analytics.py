"""Test analytics reports against reference implementations or hand-calculated results."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from chainring.analytics import identity, pricing, products, sequences, shipping, stock
from chainring.entities import (
    ORDER_ITEMS,
    ORDERS,
    PLACED,
    PRODUCTS,
    REJECTED,
    SHIPPED,
    STOCKS,
)
from chainring.operators.cleaning import clean
from tests.support import assert_same_rows, create_df

DAY = date(2024, 12, 31)


def _sales(spark, sales):
    """Build clean orders and items from (customer, store, day, product, quantity, price) tuples."""
    order_rows, item_rows = [], []
    for order_id, (customer, store, day, product, quantity, price) in enumerate(sales):
        order_rows.append(
            (order_id, customer, SHIPPED, str(day), None, str(day), store, None)
        )
        item_rows.append((order_id, 1, product, quantity, Decimal(price), Decimal(0)))
    orders_df = clean(create_df(spark, ORDERS.schema, order_rows), ORDERS)
    return orders_df, create_df(spark, ORDER_ITEMS.schema, item_rows)


def _make_products_df(spark, product_categories):
    rows = [
        (product, "x", 1, category, 2024, Decimal(1))
        for product, category in product_categories
    ]
    return create_df(spark, PRODUCTS.schema, rows)


def test_stock_transfers_match_greedy_reference(spark):
    rng = random.Random(5)
    stock_keys = [(store, product) for store in range(12) for product in range(25)]
    on_hand = {key: rng.randint(-2, 7) for key in rng.sample(stock_keys, 250)}
    demand = {key: rng.randint(1, 6) for key in rng.sample(stock_keys, 200)}
    expected = []
    for product in range(25):
        net_stock = {
            store: max(on_hand.get((store, product), 0), 0)
            - demand.get((store, product), 0)
            for store in range(12)
        }
        ranked_stores = sorted(
            net_stock, key=lambda store: (-abs(net_stock[store]), store)
        )
        sources = [store for store in ranked_stores for _ in range(net_stock[store])]
        destinations = [
            store for store in ranked_stores for _ in range(-net_stock[store])
        ]
        expected += [
            (product, *pair, units)
            for pair, units in Counter(zip(sources, destinations)).items()
        ]
    sales_dfs = _sales(
        spark, [(1, store, DAY, item, n, 1) for (store, item), n in demand.items()]
    )
    stocks_df = create_df(
        spark, STOCKS.schema, [(*key, n) for key, n in on_hand.items()]
    )
    assert_same_rows(stock.plan_stock_transfers(*sales_dfs, stocks_df, DAY), expected)


def test_stock_allocation_is_fifo_for_one_key_across_tasks(spark, many_tasks):
    rng = random.Random(5)
    days = [None, *(DAY - timedelta(n) for n in range(5))]
    open_orders = [
        (order_id, rng.choice(days), rng.randint(1, 9)) for order_id in range(400)
    ]
    remaining, expected = 1801, []
    for order_id, _, requested in sorted(
        open_orders, key=lambda order: (order[1] or date.max, order[0])
    ):
        allocated = min(requested, remaining)
        remaining -= allocated
        expected.append((order_id, 7, 1, requested, allocated, requested - allocated))
    order_rows = [
        (n, None, PLACED, str(day), None, "NULL", 1, None) for n, day, _ in open_orders
    ]
    item_rows = [
        (n, 1, 7, requested, Decimal(1), None) for n, _, requested in open_orders
    ]
    allocation_df = stock.allocate_stock(
        create_df(spark, ORDERS.schema, order_rows),
        create_df(spark, ORDER_ITEMS.schema, item_rows),
        create_df(spark, STOCKS.schema, [(1, 7, 1810), (1, 7, -9)]),
    )
    assert_same_rows(allocation_df, expected)


def test_sequential_patterns_match_brute_force(spark):
    rng = random.Random(5)
    customer_purchases = defaultdict(set)
    for _ in range(300):
        customer_purchases[rng.randrange(50)].add(
            (DAY - timedelta(rng.randrange(6)), rng.randrange(5))
        )
    support_counts = Counter()
    for purchases in customer_purchases.values():
        candidates = [
            seq for size in (2, 3) for seq in combinations(sorted(purchases), size)
        ]
        distinct_day_seqs = [seq for seq in candidates if len(dict(seq)) == len(seq)]
        support_counts.update(
            {(*dict(seq).values(), None)[:3] for seq in distinct_day_seqs}
        )
    sales = [
        (customer, 1, day, item, 1, 1)
        for customer in customer_purchases
        for day, item in customer_purchases[customer]
    ]
    products_df = _make_products_df(spark, [(n, n) for n in range(5)])
    assert_same_rows(
        sequences.mine_sequential_patterns(
            *_sales(spark, sales), products_df, min_percent=10
        ),
        [
            (*pattern, n, n / len(customer_purchases))
            for pattern, n in support_counts.items()
            if n * 10 >= len(customer_purchases)
        ],
    )


def test_elasticity_recovers_known_slope_and_is_null_for_constant_prices(spark):
    months = [date(2024, month, 1) for month in (1, 2, 3)]
    inverse_square = [
        (1, 1, m, 1, units, p) for m, units, p in zip(months, (16, 4, 1), (1, 2, 4))
    ]
    constant_price = [
        (1, 1, month, 2, units, "7.49") for month, units in zip(months, (1, 3, 7))
    ]
    products_df = _make_products_df(spark, [(1, 10), (2, 20)])
    assert_same_rows(
        pricing.compute_price_elasticity(
            *_sales(spark, inverse_square + constant_price), products_df
        ),
        [(10, 1, 3, -2.0), (20, 1, 3, None)],
    )


def test_revenue_bridge_reconciles_year_over_year_change(spark):
    prior_date = date(2023, 5, 1)
    current_date = date(2024, 5, 1)
    sales = [
        (prior_date, 1, 10, 5),
        (current_date, 1, 12, 6),
        (prior_date, 2, 1, 9),
        (current_date, 3, 2, 4),
    ]
    sales_dfs = _sales(spark, [(1, 1, *sale) for sale in sales])
    bridge_df = pricing.compute_revenue_bridge(
        *sales_dfs, _make_products_df(spark, [(1, 7), (2, 7), (3, 7)])
    )
    assert_same_rows(bridge_df, [(7, 2024, 59.0, 12.0, 10.0, 8.0, -9.0, 80.0)])


def test_shipping_curve_right_censors_open_orders(spark):
    orders = [
        (SHIPPED, "2024-12-01", "2024-12-02"),
        (SHIPPED, "2024-12-01", "2024-12-05"),
        (PLACED, "2024-12-29", None),
        (SHIPPED, "2024-12-01", "2025-01-09"),
        (REJECTED, "2024-12-01", None),
    ]
    rows = [
        (n, 1, status, order_date, None, shipped_date, 1, 1)
        for n, (status, order_date, shipped_date) in enumerate(orders)
    ]
    curve_df = shipping.compute_shipping_curve(
        create_df(spark, ORDERS.schema, rows), DAY
    )
    assert_same_rows(curve_df, [(1, 1, 4, 1, 0.25), (1, 4, 2, 1, 0.625)])


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (
            [("a", "category_id = 1"), ("b", "category_id < 3")],
            [("a", 1), ("b", 2), ("c", None)],
        ),
        ([], [("c", None)] * 3),
    ],
)
def test_first_matching_rule_determines_category(spark, rules, expected):
    categorized_df = products.categorize_products(
        _make_products_df(spark, [(1, 1), (2, 2), (3, None)]), rules, "c"
    )
    assert_same_rows(categorized_df.select("custom_category", "rule_no"), expected)


def test_identity_resolution_links_transitively_and_ignores_placeholders(spark):
    # The contact details are synthetic.
    accounts = [
        (4, " A@x.test", None),
        (3, "a@X.test ", "555-0100"),
        (2, "none@x.test", "(555) 01 00"),
        (8, "none@x.test", "555-010"),
        (9, "none@x.test", "555-010"),
        (None, "a@x.test", None),
    ]
    customers_df = create_df(
        spark, "customer_id bigint, email string, phone string", accounts
    )
    assert_same_rows(
        identity.resolve_identity_groups(customers_df, max_holders=2),
        [(2, 2, 3), (3, 2, 3), (4, 2, 3), (8, 8, 1), (9, 9, 1)],
    )
