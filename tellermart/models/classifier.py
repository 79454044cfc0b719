"""Logistic regression training and out-of-time evaluation."""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart.functions.aggregates import total
from tellermart.operators.sampling import uniform
from tellermart.session import run_concurrently
from tellermart.sources.scratch import cached

# Light regularization keeps coefficients finite for rare categories and tiny training sets.
REGULARIZATION = 1e-4
TOLERANCE = 1e-3
MAX_ROWS_PER_CLASS = 1_000_000


class ScoringResult(NamedTuple):
    """Per-record scores and a single row of evaluation metrics for the holdout set."""

    scores: DataFrame
    quality: DataFrame


def one_hot(column: str, categories: Iterable[str]) -> list[Column]:
    """Return one indicator per category. Unlisted values and nulls set no indicator."""
    return [F.col(column) == category for category in categories]


def log_amount(value: Column | str) -> Column:
    """Return log(1 + value), treating null and negative amounts as zero."""
    return F.log1p(F.greatest(value, F.lit(0)))


def fit_probability(
    train_df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    key: str,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
) -> Column:
    """Fit a logistic regression and return P(label = 1) as an expression over the features.

    A class with more than ``max_rows_per_class`` rows is downsampled to roughly that size by
    hashing ``key``, then reweighted to keep the probabilities calibrated. Null features are treated
    as 0. If either class is missing, no model is fitted and the constant base rate is returned.
    """
    class_counts = dict(train_df.groupBy(label_col).count().collect())
    if len(class_counts) < 2:
        return F.lit(float(1 in class_counts))
    class_weights = F.lit(
        [max(class_counts[label] / max_rows_per_class, 1.0) for label in (0, 1)]
    )
    feature_cols = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    ]
    sampled_df = (
        train_df.withColumn("weight", class_weights[F.col(label_col)])
        .where(uniform(0, key) * F.col("weight") <= 1)
        .select(
            label_col,
            "weight",
            array_to_vector(F.array(*feature_cols)).alias("features"),
        )
    )
    # With few features, Newton's method (IRLS) needs a tenth as many passes as LogisticRegression.
    estimator = GeneralizedLinearRegression(
        family="binomial", labelCol=label_col, regParam=REGULARIZATION, tol=TOLERANCE
    )
    with cached(sampled_df):
        model = estimator.setWeightCol("weight").fit(sampled_df)
    terms = (
        float(coef) * feature for coef, feature in zip(model.coefficients, feature_cols)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def evaluate_auc(
    df: DataFrame, label_col: str, score_col: str, baseline_col: str
) -> DataFrame:
    """Return a single row comparing the ROC AUC of ``score_col`` and ``baseline_col``.

    The AUC values are null unless both classes are present.
    """

    def compute_auc(column: str) -> float:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=column, labelCol=label_col, numBins=0
        )
        return evaluator.evaluate(df.select(label_col, F.col(column).cast("double")))

    prediction_cols = {"auc": score_col, "baseline_auc": baseline_col}
    aucs = run_concurrently(
        df.sparkSession,
        {
            name: partial(compute_auc, column)
            for name, column in prediction_cols.items()
        },
    )
    has_both_classes = F.min(label_col) < F.max(label_col)
    return df.agg(
        F.count("*").alias("records"),
        total(label_col).alias("positives"),
        F.avg(score_col).alias("mean_score"),
        F.lit(baseline_col).alias("baseline"),
        *(F.when(has_both_classes, auc).alias(name) for name, auc in aucs.items()),
    )
