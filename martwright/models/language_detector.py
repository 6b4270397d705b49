"""Detect resume languages with a classifier trained on recruiters' labels.

Counting characters by script cannot distinguish Russian from Kazakh, or English from French, but
Naive Bayes on character unigrams and trigrams can. The n-grams are hashed, so the model has a
fixed size and inference needs no shuffle.
"""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_union,
    col,
    concat,
    lit,
    split,
    upper,
    when,
)

from martwright.functions.columns import is_true
from martwright.functions.text import character_ngrams, words
from martwright.functions.times import time_literal
from martwright.plans.resumes.language import VERSION_KEY, full_text
from martwright.sources.scratch import materialize

NUM_NGRAM_FEATURES = 1 << 16


def _with_features(df: DataFrame, text: Column) -> DataFrame:
    """Add binary n-gram ``features``, L2-normalized so that long texts do not dominate training."""
    # Uppercase first so that ß normalizes to ss, as it does in uppercase text.
    unique_words = array_join(array_distinct(words(upper(text))), "  ")
    padded = concat(lit(" "), "_words", lit(" "))
    ngrams = array_union(split("_words", ""), character_ngrams(padded, 3))
    with_ngrams = df.withColumn("_words", unique_words).withColumn("_grams", ngrams)
    hashing_tf = HashingTF(
        inputCol="_grams",
        outputCol="_seen",
        numFeatures=NUM_NGRAM_FEATURES,
        binary=True,
    )
    normalizer = Normalizer(inputCol="_seen", outputCol="features")
    return normalizer.transform(hashing_tf.transform(with_ngrams))


def predict_language(
    df: DataFrame, text: Column, labelled_df: DataFrame, label_col: str
) -> DataFrame:
    """Train on ``labelled_df`` and add the predicted label to ``df`` as ``predicted_lang``.

    The prediction is null if the text has no letters or ``labelled_df`` is empty. ``text`` must
    resolve against both ``df`` and ``labelled_df``.
    """
    if labelled_df.isEmpty():
        return df.withColumn("predicted_lang", lit(None).cast("string"))
    indexer = StringIndexer(inputCol=label_col, outputCol="_class").fit(labelled_df)
    train_df = indexer.transform(_with_features(labelled_df, text))
    model = NaiveBayes(labelCol="_class", probabilityCol="", smoothing=1e-3).fit(
        train_df
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="_lang", labels=indexer.labelsArray[0]
    )
    predictions = label_decoder.transform(model.transform(_with_features(df, text)))
    lang = when(col("_words") != "", col("_lang"))
    return predictions.select(*df.columns, lang.alias("predicted_lang"))


def flag_foreign_resumes(
    resumes: DataFrame, trained_before: date, home_lang: str = "ru"
) -> DataFrame:
    """Predict each resume version's language and flag those that differ from ``home_lang``.

    Only labelled versions saved before ``trained_before`` are used for training.
    """
    is_before_cutoff = col("saved_dttm") < time_literal(trained_before)
    texts = resumes.select(
        *VERSION_KEY,
        "checked_lang",
        (is_before_cutoff & col("checked_lang").isNotNull()).alias("is_training"),
        full_text().alias("text"),
    )
    labelled_df = materialize(texts.where("is_training").distinct(), "examples")
    is_foreign = is_true(col("predicted_lang") != home_lang).alias("is_foreign")
    predictions = predict_language(texts, col("text"), labelled_df, "checked_lang")
    return predictions.select(
        *VERSION_KEY, "is_training", "predicted_lang", is_foreign
    ).distinct()
