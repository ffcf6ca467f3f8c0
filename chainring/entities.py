"""Source schemas and validation rules for the nine business entities.

These declarations drive ingestion, cleaning, auditing and the dependency order of a refresh.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

PRICE_TYPE = "decimal(18,2)"
DISCOUNT_TYPE = "decimal(18,4)"

# order_status codes.
PLACED, IN_WORK, REJECTED, SHIPPED = 1, 2, 3, 4


@dataclass(frozen=True)
class Entity:
    """A business entity with one source extract and one clean table.

    Attributes:
        columns: The extract's columns in file order, with their Spark SQL types.
        key: Business key columns. Sources do not enforce uniqueness; duplicates are kept.
        required: Columns that must be non-null after type conversion.
        parsed: String columns that are parsed during cleaning, with their target types.
        checks: SQL predicates on required columns, keyed by rejection reason.
        after: Upstream entities whose clean tables must be refreshed before this one.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...]
    parsed: Mapping[str, str] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    after: tuple[str, ...] = ()

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def schema(self) -> str:
        """The extract's schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


BRANDS = Entity(
    "brands",
    columns={"brand_id": "bigint", "brand_name": "string"},
    key=("brand_id",),
    required=("brand_id", "brand_name"),
)

CATEGORIES = Entity(
    "categories",
    columns={"category_id": "bigint", "category_name": "string"},
    key=("category_id",),
    required=("category_id", "category_name"),
)

CUSTOMERS = Entity(
    "customers",
    columns={
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "phone": "string",
        "email": "string",
        "street": "string",
        "city": "string",
        "state": "string",
        "zip_code": "string",
    },
    key=("customer_id",),
    required=("customer_id", "first_name", "email", "city", "state", "zip_code"),
    parsed={"zip_code": "int"},
)

STORES = Entity(
    "stores",
    columns={
        "store_id": "bigint",
        "store_name": "string",
        "phone": "string",
        "email": "string",
        "street": "string",
        "city": "string",
        "state": "string",
        "zip_code": "string",
    },
    key=("store_id",),
    required=("store_id", "store_name", "city", "state"),
    parsed={"zip_code": "int"},
)

STAFFS = Entity(
    "staffs",
    columns={
        "staff_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "active": "int",
        "store_id": "bigint",
        "manager_id": "bigint",
    },
    key=("staff_id",),
    required=("staff_id", "first_name", "active", "store_id"),
    checks={"not_active": "active = 1"},
    after=("stores",),
)

PRODUCTS = Entity(
    "products",
    columns={
        "products_id": "bigint",
        "product_name": "string",
        "brand_id": "bigint",
        "category_id": "bigint",
        "model_year": "int",
        "list_price": PRICE_TYPE,
    },
    key=("products_id",),
    required=("products_id", "product_name", "list_price"),
    checks={"list_price_negative": "list_price >= 0"},
    after=("brands", "categories"),
)

STOCKS = Entity(
    "stocks",
    columns={"store_id": "bigint", "product_id": "bigint", "quantity": "int"},
    key=("store_id", "product_id"),
    required=("store_id", "product_id", "quantity"),
    after=("stores", "products"),
)

ORDERS = Entity(
    "orders",
    columns={
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_status": "int",
        "order_date": "string",
        "required_date": "string",
        "shipped_date": "string",
        "store_id": "bigint",
        "staff_id": "bigint",
    },
    key=("order_id",),
    required=("order_id", "customer_id", "shipped_date", "store_id"),
    parsed={"order_date": "date", "required_date": "date", "shipped_date": "date"},
    after=("customers", "stores", "staffs"),
)

ORDER_ITEMS = Entity(
    "order_items",
    columns={
        "order_id": "bigint",
        "item_id": "int",
        "product_id": "bigint",
        "quantity": "int",
        "list_price": PRICE_TYPE,
        "discount": DISCOUNT_TYPE,
    },
    key=("order_id", "item_id"),
    required=("order_id", "item_id", "product_id", "quantity", "list_price"),
    checks={
        "quantity_not_positive": "quantity > 0",
        "list_price_not_positive": "list_price > 0",
    },
    after=("orders", "products"),
)

# Topologically sorted: each entity follows the dependencies listed in its ``after``.
ENTITIES = (
    BRANDS,
    CATEGORIES,
    CUSTOMERS,
    STORES,
    STAFFS,
    PRODUCTS,
    STOCKS,
    ORDERS,
    ORDER_ITEMS,
)

# The order system's CDC feed: each record holds the full order state after a change.
FEED_SCHEMA = f"change_id bigint, {ORDERS.schema}, updated_at timestamp_ntz, landed_at timestamp_ntz"
