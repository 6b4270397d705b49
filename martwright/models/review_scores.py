"""Predict a review's overall score from its text."""

from datetime import date

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, least, lit

from martwright.functions.columns import is_true
from martwright.functions.text import words
from martwright.functions.times import time_literal
from martwright.models.fitting import fit_to_convergence
from martwright.plans.reviews.courses import HIGHEST_SCORE, LOWEST_SCORE, valid_score
from martwright.plans.reviews.selection import (
    DEFAULT_POLICY,
    SelectionPolicy,
    usable_reviews,
)
from martwright.sources.scratch import materialize_with_metrics

NUM_WORD_FEATURES = 1 << 16


def _with_features(reviews: DataFrame) -> DataFrame:
    """Add ``features``: the comment's hashed term frequencies, L2-normalized."""
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="_counts", numFeatures=NUM_WORD_FEATURES
    )
    term_freqs = hashing_tf.transform(reviews.withColumn("_words", words("comment")))
    return Normalizer(inputCol="_counts", outputCol="features").transform(term_freqs)


def predict_impressions(
    reviews: DataFrame,
    trained_before: date,
    policy: SelectionPolicy = DEFAULT_POLICY,
    reg_param: float = 0.2,
) -> DataFrame:
    """Return each usable review with its ``given_score``, if valid, and a ``predicted_score``.

    A ridge regression is fitted to the text of scored reviews written before ``trained_before``.
    If there are none, the prediction is null.
    """
    given_score = valid_score("general_impression")
    is_training = given_score.isNotNull() & is_true(
        col("review_dttm") < time_literal(trained_before)
    )
    featurized = _with_features(usable_reviews(reviews, policy)).select(
        "response_id",
        given_score.alias("given_score"),
        is_training.alias("is_training"),
        "features",
    )
    # Materialize: fitting and predicting take several passes, and tokenizing costs more than any.
    df, metrics = materialize_with_metrics(
        featurized, "features", examples=count_if("is_training")
    )
    if not metrics["examples"]:
        return df.withColumn("predicted_score", lit(None).cast("double")).drop(
            "features"
        )
    estimator = LinearRegression(
        labelCol="given_score", solver="l-bfgs", regParam=reg_param, tol=1e-4
    )
    clipped_score = greatest(least("prediction", lit(HIGHEST_SCORE)), lit(LOWEST_SCORE))
    predictions = fit_to_convergence(estimator, df.where("is_training")).transform(df)
    return predictions.withColumn("predicted_score", clipped_score).drop(
        "features", "prediction"
    )
