"""Ridge regressions fitted with Spark ML and returned as column expressions for scoring."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import Operand, as_column

# L2 regularization strength, roughly equivalent to adding this many uninformative rows.
PRIOR_ROWS = 2.0

# Partial sums are merged in nondeterministic order, adding floating-point noise to the fit.
# Rounding keeps scores reproducible for the same training data.
COEFFICIENT_DECIMALS = 6


def log_amount(column: str) -> Column:
    """Return the natural log of an amount, or null if it is not positive."""
    return F.ln(F.col(column).cast("double"))


def one_hot(column: str, categories: Sequence[str]) -> dict[str, Column]:
    """One-hot encode a column as one boolean feature per category."""
    return {
        f"{column}_{i}": F.col(column) == category
        for i, category in enumerate(categories)
    }


def fit_probability(
    training_data: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    weight: Operand = 1,
) -> Column:
    """Fit a logistic regression and return its probability. Null features are mean-imputed."""
    return 1 / (
        1
        + F.exp(
            -_fit_linear_predictor(
                training_data, features, label, as_column(weight), binary=True
            )
        )
    )


def fit_mean(
    training_data: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a linear regression and return its prediction. Null features are mean-imputed."""
    return _fit_linear_predictor(training_data, features, label, F.lit(1), binary=False)


def _fit_linear_predictor(
    training_data: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    weight: Column,
    binary: bool,
) -> Column:
    numeric_features = {
        name: feature.cast("double") for name, feature in features.items()
    }
    examples = training_data.withColumns(
        {
            **numeric_features,
            "label": label.cast("double"),
            "weight": weight.cast("double"),
        }
    )
    total_weight, label_sum, min_label, max_label, *means = examples.selectExpr(
        "sum(weight)",
        "sum(weight * label)",
        "min(label)",
        "max(label)",
        *(f"avg({name})" for name in numeric_features),
    ).first()
    if min_label == max_label:
        # With no rows or a single label value there is nothing to fit, so return a constant.
        if not total_weight:
            return F.lit(0.0)
        return F.lit(
            math.log((label_sum + 1) / (total_weight - label_sum + 1))
            if binary
            else min_label
        )

    imputed_features = [
        F.coalesce(feature, F.lit(round(mean or 0.0, COEFFICIENT_DECIMALS)))
        for feature, mean in zip(numeric_features.values(), means)
    ]
    estimator = LogisticRegression if binary else LinearRegression
    model = estimator(regParam=PRIOR_ROWS / total_weight, weightCol="weight").fit(
        examples.select(
            array_to_vector(F.array(*imputed_features)).alias("features"),
            "label",
            "weight",
        )
    )
    coefficients = model.coefficients.toArray().round(COEFFICIENT_DECIMALS).tolist()
    terms = (
        feature * coefficient
        for feature, coefficient in zip(imputed_features, coefficients)
    )
    return sum(terms, F.lit(round(model.intercept, COEFFICIENT_DECIMALS)))
