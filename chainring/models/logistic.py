"""Logistic regression over column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit

from chainring.sources.scratch import materialize_with_metric


def fit_logistic_regression(
    training: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its probability as a column expression.

    Features must not be null. The probability is constant unless training contains both classes.
    """
    examples = training.select(
        array(*[feature.cast("double") for feature in features]).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    examples, (count, positives) = materialize_with_metric(
        examples, array(F.count("*"), count_if(col("label") == 1))
    )
    if positives in (0, count):
        return lit((positives + 1) / (count + 2))
    estimator = LogisticRegression(regParam=1 / count, maxIter=50, tol=1e-5)
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
