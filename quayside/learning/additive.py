"""Generalized linear models over categorical codes and weight, fitted on pre-aggregated orders.

Orders with identical features collapse into one weighted row, called a profile. The number of profiles is bounded
by the combinations of carriers, ports, services and weight classes, so the orders are scanned once for aggregation
and once for scoring, regardless of the number of training iterations.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_sql_columns
from quayside.runtime import create_scratch_folder, snapshot

# Spark's maximum vector length, so the vocabulary is never truncated.
_MAX_VOCAB_SIZE = 2**31 - 1
_TOLERANCE = 1e-5
_PROFILES_PER_TASK = 200_000


def predict_with_additive_model(
    orders: DataFrame,
    target: str,
    effects: Sequence[Sequence[str]],
    slope: str,
    family: str,
    untrained: float,
) -> DataFrame:
    """Add a `prediction` column for `target`, training on the rows where `target` is not null.

    Each entry in `effects` is a set of non-null columns. Every value combination seen in training gets a coefficient;
    unseen combinations contribute zero. `slope` is a low-cardinality numeric column, and `family` is
    'gaussian' or 'binomial'. If there are no training rows, all predictions default to `untrained`.
    """
    feature_columns = sorted(
        {slope, *(column for effect in effects for column in effect)}
    )
    profiles = snapshot(
        aggregate(
            orders, feature_columns, label=f"avg({target})", examples=f"count({target})"
        )
    )
    example_count = profiles.selectExpr("sum(examples)").first()[0]
    if not example_count:
        return with_sql_columns(orders, prediction=f"{untrained}D")

    token_exprs = ", ".join(
        f"concat_ws('|', '{'*'.join(effect)}', {', '.join(effect)})"
        for effect in effects
    )
    # Spark sums partitions in completion order, so a fit that needs only one partition is deterministic.
    repartitioned = profiles.repartition(
        1 + profiles.count() // _PROFILES_PER_TASK, *feature_columns
    )
    profiles = with_sql_columns(
        snapshot(repartitioned.sortWithinPartitions(*feature_columns)),
        tokens=f"array({token_exprs})",
    )
    encoded = _encode_features(profiles, slope)
    # Regularization has the weight of one example, which is enough to stabilize the coefficients of rare categories.
    settings = {
        "weightCol": "examples",
        "regParam": 1 / example_count,
        "standardization": False,
        "tol": _TOLERANCE,
    }
    scored = {"gaussian": _fit_mean, "binomial": _fit_predict_probability}[family](
        encoded, settings
    )
    # Round off floating-point noise, which depends on the order in which partitions were summed.
    return orders.join(
        snapshot(
            scored.selectExpr(*feature_columns, "round(prediction, 6) AS prediction")
        ),
        feature_columns,
    )


def _encode_features(profiles: DataFrame, slope: str) -> DataFrame:
    """Add a `features` vector with one entry per token seen in training, followed by the `slope` column."""
    vectorizer = CountVectorizer(inputCol="tokens", vocabSize=_MAX_VOCAB_SIZE).fit(
        profiles.filter("examples > 0")
    )
    # Sort the vocabulary: Spark breaks frequency ties arbitrarily, and a fit's rounding errors depend on feature order.
    encoder = CountVectorizerModel.from_vocabulary(
        sorted(vectorizer.vocabulary), "tokens", "effects"
    )
    return VectorAssembler(
        inputCols=["effects", slope], outputCol="features"
    ).transform(encoder.transform(profiles))


def _fit_mean(profiles: DataFrame, settings: dict) -> DataFrame:
    """Fit a linear regression and score all profiles.

    L-BFGS handles sparse vectors of any length, while the normal equation solver is limited to 4,096 coefficients.
    """
    return (
        LinearRegression(solver="l-bfgs", **settings)
        .fit(profiles.filter("examples > 0"))
        .transform(profiles)
    )


def _fit_predict_probability(profiles: DataFrame, settings: dict) -> DataFrame:
    outcomes_expr = "stack(2, 1D, examples * label, 0D, examples * (1 - label)) AS (label, examples)"
    weighted_examples = (
        profiles.filter("examples > 0")
        .selectExpr("features", outcomes_expr)
        .filter("examples > 0")
    )
    # A newly fitted model's training summary references the session, which is not serializable once it has observed
    # metrics. Saving and reloading the model drops the summary.
    model_path = f"{create_scratch_folder(profiles.sparkSession, 'model')}/logistic"
    LogisticRegression(family="binomial", **settings).fit(weighted_examples).save(
        model_path
    )
    scored = LogisticRegressionModel.load(model_path).transform(profiles)
    return scored.withColumn("prediction", vector_to_array("probability")[1])
