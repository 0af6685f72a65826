"""Logistic regression on column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

_REGULARIZATION = 0.01


def with_probability(
    df: DataFrame, training_df: DataFrame, features: Sequence[Column], label_col: str
) -> DataFrame:
    """Fit on `training_df` and add the predicted `probability` of a boolean label to `df`.

    If either class is missing from the training data, all rows get the Laplace-smoothed base rate.
    """
    num_rows, num_positive = training_df.agg(count("*"), count_if(label_col)).first()
    if num_positive in (0, num_rows):
        return df.withColumn("probability", lit((num_positive + 1) / (num_rows + 2)))
    numeric_features = [feature.cast("double") for feature in features]
    examples = training_df.select(
        array_to_vector(array(*numeric_features)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARIZATION).fit(examples)
    weights = model.coefficients.toArray().tolist()
    terms = (feature * weight for feature, weight in zip(numeric_features, weights))
    return df.withColumn("probability", 1 / (1 + exp(-sum(terms, model.intercept))))
