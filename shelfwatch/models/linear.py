"""Regularised linear models over tokens such as `brand=acme`.

Training DataFrames have `tokens` and `label` columns. Feature hashing is used, so rare tokens are
never dropped. The feature vector has `SLOTS_PER_TOKEN` slots per distinct token, capped at
`max_width`; beyond that, hash collisions become more frequent.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.frames import local_frame
from shelfwatch.sources.files import Materializer, scratch

SLOTS_PER_TOKEN = 16
MIN_WIDTH, MAX_WIDTH = 1 << 15, 1 << 22
_SOLVER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 40,
    "tol": 1e-4,
}


def tokens(**features: str) -> Column:
    """Build an array with one token per named SQL expression. Null is its own category."""
    token_exprs = (
        f"concat_ws('=', '{name}', string({sql}))" for name, sql in features.items()
    )
    return F.expr(f"array({', '.join(token_exprs)})")


def fit_classifier(
    examples: DataFrame, prior_strength: float = 3.0, max_width: int = MAX_WIDTH
) -> PipelineModel:
    """Fit a logistic regression. A token needs about `prior_strength` examples to have much effect."""
    return _fit(
        LogisticRegression(**_SOLVER_PARAMS), examples, prior_strength, max_width
    )


def fit_regressor(
    examples: DataFrame, prior_strength: float = 3.0, max_width: int = MAX_WIDTH
) -> PipelineModel:
    """Fit a ridge regression. A token needs about `prior_strength` examples to have much effect."""
    return _fit(
        LinearRegression(solver="l-bfgs", **_SOLVER_PARAMS),
        examples,
        prior_strength,
        max_width,
    )


def positive_probability() -> Column:
    """Extract the positive-class probability from a fitted classifier's output."""
    return vector_to_array(F.col("probability"))[1]


def _build_weighted_examples(
    examples: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Aggregate duplicate examples into weighted rows in a deterministic order.

    Two low-weight synthetic examples allow a model to be fitted even when the training data
    is empty or has only one label value.
    """
    synthetic_examples = local_frame(
        examples.sparkSession,
        [([""], 0.0, 0.01), ([""], 1.0, 0.01)],
        "tokens array<string>, label double, weight double",
    )
    return checkpoint(
        examples.selectExpr("tokens", "double(label) AS label", "1D AS weight")
        .union(synthetic_examples)
        .groupBy("tokens", "label")
        .agg(F.expr("sum(weight) AS weight"))
        .sortWithinPartitions("tokens", "label")
    )


def _fit(
    estimator: Estimator, examples: DataFrame, prior_strength: float, max_width: int
) -> PipelineModel:
    with scratch(examples.sparkSession) as checkpoint:
        train_df = _build_weighted_examples(examples, checkpoint)
        estimator.setRegParam(prior_strength / train_df.agg(F.sum("weight")).first()[0])
        tokens_df = train_df.select(F.explode("tokens").alias("token"))
        num_slots = (
            SLOTS_PER_TOKEN * tokens_df.agg(F.approx_count_distinct("token")).first()[0]
        )
        num_features = min(max(1 << num_slots.bit_length(), MIN_WIDTH), max_width)
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        )
        return Pipeline(stages=[hashing_tf, estimator]).fit(train_df)
