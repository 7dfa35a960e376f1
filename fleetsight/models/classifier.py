"""Train a classifier on earlier examples and score later ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    signum,
)

from fleetsight.sources.workspace import stage

_REGULARISATION = 1e-3
_TOLERANCE = 1e-4


def signed_log(value: Column) -> Column:
    """Compress a heavy-tailed value so that one outlier cannot dominate a linear model."""
    return signum(value) * log1p(F.abs(value))


def fit_and_score(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[Column],
    label_col: str,
    is_training: Column,
) -> DataFrame:
    """Fit a logistic regression on the training rows and return the rest with a `score` in [0, 1].

    Null features are imputed as 0. If either class is missing from the training set, every score
    is the Laplace-smoothed positive rate of that set.
    """
    values = array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    )
    prepared_df = stage(
        df.select(
            *id_cols,
            label_col,
            values.alias("values"),
            is_training.alias("is_training"),
        )
    )
    prepared_df = prepared_df.withColumns(
        {"features": array_to_vector("values"), "label": col(label_col).cast("double")}
    )
    train_df = prepared_df.filter("is_training")
    test_df = prepared_df.filter(~col("is_training"))

    num_rows, num_positives = train_df.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return test_df.select(
            *id_cols,
            label_col,
            lit((num_positives + 1) / (num_rows + 2)).alias("score"),
        )
    model = LogisticRegression(regParam=_REGULARISATION, tol=_TOLERANCE).fit(train_df)
    score = vector_to_array("probability")[1].alias("score")
    return model.transform(test_df).select(*id_cols, label_col, score)
