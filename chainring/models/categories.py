"""Category prediction for new and uncategorised products using weighted feature voting.

Features are name unigrams and bigrams, the brand, and price buckets. The model is a table of vote
weights per feature and category, so the vocabulary size is unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    floor,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    size,
    struct,
    zip_with,
)

from chainring.operators.joins import salted_join, skew_join
from chainring.sources.scratch import materialize


def _extract_features(products: DataFrame) -> DataFrame:
    """Return distinct features per product. A constant feature ensures each product gets a vote."""
    words = col("words")
    log_price = log1p(col("list_price").cast("double"))
    next_words = F.slice(words, 2, size(words))
    bigrams = zip_with(
        words, next_words, lambda left, right: concat(left, lit(" "), right)
    )
    attributes = {
        "brand": col("brand_id"),
        "price": floor(log_price),
        "shifted_price": floor(log_price + 0.5),
        "product": lit("any"),
    }
    attribute_features = [
        concat(lit(f"{name}="), value.cast("string"))
        for name, value in attributes.items()
    ]
    features = array_compact(concat(words, bigrams, array(*attribute_features)))
    name_words = regexp_extract_all(
        lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return (
        products.withColumn("words", name_words)
        .select("products_id", explode(features).alias("trait"))
        .distinct()
    )


def predict_categories(products: DataFrame, cutoff_year: int) -> DataFrame:
    """Train on categorised products from before ``cutoff_year`` and classify all other products.

    A feature's vote for a category is the squared share of its products in that category, so one
    discriminative word outweighs many weak ones.

    Every table here grows with the catalogue but compresses so well that Spark would underestimate
    its size and broadcast it through the driver. All joins therefore use a sort-merge join hint.
    """
    labels = products.groupBy("products_id").agg(
        F.min("category_id").alias("known_category"), F.max("model_year").alias("year")
    )
    is_training = col("known_category").isNotNull() & (
        col("year") < cutoff_year
    ).eqNullSafe(True)
    features = materialize(
        skew_join(_extract_features(products), labels.hint("merge"), "products_id")
    )
    share = col("count") / (F.sum("count").over(Window.partitionBy("trait")) + 1)
    votes = (
        features.filter(is_training)
        .groupBy("trait", col("known_category").alias("category"))
        .count()
        .select(
            "trait", "category", (share * share).cast("decimal(18,15)").alias("vote")
        )
    )
    predictions = (
        salted_join(
            features.filter(~is_training),
            votes.hint("merge"),
            "trait",
            spread_by="products_id",
        )
        .groupBy("products_id", "category")
        .agg(F.sum("vote").alias("vote"))
        .groupBy("products_id")
        .agg(F.max(struct("vote", "category"))["category"].alias("predicted_category"))
    )
    return (
        labels.filter(~is_training)
        .drop("year")
        .join(predictions.hint("merge"), "products_id", "left")
    )
