"""Identity resolution: link customer accounts that belong to the same person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    regexp_replace,
    translate,
    trim,
    when,
)

from chainring.functions.measures import cast_decimals_to_double, zero_if_null
from chainring.operators.graphs import connected_components
from chainring.operators.joins import skew_join
from chainring.operators.sales import order_sales

MIN_PHONE_DIGITS = 7


def _normalize_contacts(accounts: DataFrame) -> DataFrame:
    """Return each account's valid, normalized emails and phones. Only emails contain an @."""
    email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    phone = regexp_replace("phone", "[^0-9]", "")
    valid_contacts = array(
        when(email.contains("@"), email), when(length(phone) >= MIN_PHONE_DIGITS, phone)
    )
    return (
        accounts.select("customer_id", explode(valid_contacts).alias("contact"))
        .dropna()
        .distinct()
    )


def resolve_identity_groups(
    raw_customers: DataFrame, max_holders: int = 10
) -> DataFrame:
    """Label each account with the minimum id and size of its component of contact-linked accounts.

    A contact shared by more than ``max_holders`` accounts is treated as a placeholder and ignored.
    """
    accounts = raw_customers.filter(col("customer_id").isNotNull())
    contacts = _normalize_contacts(accounts)
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("b"), count("*").alias("holders"))
        .filter(col("holders").between(2, max_holders))
    )
    edges = skew_join(contacts, shared_contacts, "contact").withColumnRenamed(
        "customer_id", "a"
    )
    components = connected_components(edges).toDF("customer_id", "person_id")
    resolved_accounts = (
        accounts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("person_id", coalesce("person_id", "customer_id"))
    )
    return skew_join(
        resolved_accounts, components.groupBy("person_id").count(), "person_id", "left"
    ).select(
        "customer_id", "person_id", (zero_if_null("count") + 1).alias("group_size")
    )


def compute_person_totals(
    orders: DataFrame, items: DataFrame, identity_groups: DataFrame
) -> DataFrame:
    """Aggregate purchases across each person's accounts. An unmapped account is its own person.

    Undated orders are included. An order under two of a person's accounts counts as one order.
    """
    sales = order_sales(orders, items, "customer_id", "order_date")
    return cast_decimals_to_double(
        skew_join(sales, identity_groups, "customer_id", "left")
        .groupBy(coalesce("person_id", "customer_id").alias("person_id"))
        .agg(
            count_distinct("customer_id").alias("accounts"),
            count_distinct("order_id").alias("order_count"),
            F.sum("revenue").alias("spend"),
            F.max("order_date").alias("last_order"),
        )
    )
