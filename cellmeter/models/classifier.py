"""Binary classifier shared by the prediction models."""

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ALL_CATEGORIES = 2**31 - 1


def fit_predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Mapping[str, Column],
    l2_penalty: float = 1.0,
) -> DataFrame:
    """Fit on the boolean `actual` label in `train_df` and add `probability` to `scoring_df`.

    The model is a logistic regression on `features`. String features are one-hot encoded and nulls
    contribute nothing. `l2_penalty` shrinks the coefficients towards zero, with less effect as the
    training set grows.

    If either class is missing from `train_df`, every row gets the Laplace-smoothed base rate.
    """
    num_rows, num_positive = train_df.agg(F.count("*"), F.count_if("actual")).first()
    if num_positive in (0, num_rows):
        return scoring_df.withColumn(
            "probability", F.lit((num_positive + 1) / (num_rows + 2))
        )

    feature_types = dict(
        train_df.select(*(value.alias(name) for name, value in features.items())).dtypes
    )
    categorical_names = [name for name in features if feature_types[name] == "string"]
    numeric_cols = {
        f"feature_{name}": F.coalesce(value, F.lit(0))
        for name, value in features.items()
        if name not in categorical_names
    }
    category_tokens = F.array(
        *(F.concat(F.lit(f"{name}="), features[name]) for name in categorical_names)
    )
    input_cols = {
        **numeric_cols,
        "categories": F.array_compact(category_tokens.cast("array<string>")),
    }
    stages = [
        CountVectorizer(
            vocabSize=_ALL_CATEGORIES, inputCol="categories", outputCol="one_hot"
        ),
        VectorAssembler(inputCols=[*numeric_cols, "one_hot"], outputCol="features"),
        LogisticRegression(
            regParam=l2_penalty / num_rows, standardization=False, tol=1e-4
        ),
    ]
    labeled_df = train_df.withColumns(
        {**input_cols, "label": F.col("actual").cast("double")}
    )
    predictions = (
        Pipeline(stages=stages)
        .fit(labeled_df)
        .transform(scoring_df.withColumns(input_cols))
    )
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )
