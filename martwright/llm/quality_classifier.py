"""An NBSVM text classifier: an SVM over naive Bayes features (Wang and Manning, 2012).

Binary n-gram features are scaled by their log-count ratios between the classes and used to fit a
linear model with hinge loss. Features include both word and word-shape n-grams. Word shapes let
signals such as all caps, markup and repetition generalize to out-of-vocabulary words.

Training uses a bounded sample of the labelled rows. Scoring is a single pass with no shuffle, using
a fixed-size broadcast model.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    xxhash64,
)

from martwright.llm import arrays, linear, tasks
from martwright.llm.arrays import RaggedArray
from martwright.llm.texts import (
    WordSpans,
    select_text_bytes,
    hash_ngrams,
    text_or_empty,
)

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_NUM_FOLDS = 3
_BLOCK_BYTES = 1 << 19
_FOLD_MODEL_SCHEMA = "fold int, ratios binary, weights binary, bias double, margins binary, labels binary"

# Map each byte to its shape: uppercase to "A", digits to "0", lowercase and non-ASCII to "a".
_CHAR_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
)


@dataclass(frozen=True)
class TrainingPolicy:
    """Training sample limits (labelled rows and text bytes) and the misclassification penalty."""

    max_examples: int = 20_000
    max_text_bytes: int = 32_000_000
    penalty: float = 1.0


@dataclass(frozen=True)
class _LinearModel:
    """A fitted linear model."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: RaggedArray) -> np.ndarray:
        ratios = self.ratios[features.values]
        dot_products = features.sums(ratios * self.weights[features.values])
        return dot_products / linear.row_norms(features, ratios) + self.bias


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the Platt scaling parameters that map its margins to probabilities."""

    machine: _LinearModel
    slope: float
    shift: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        policy: TrainingPolicy = TrainingPolicy(),
    ) -> QualityClassifier:
        """Train on ``labels``, which has a ``doc_id`` and a ``label`` of 0 or 1.

        The final model and three cross-validation models are fitted in parallel. The out-of-fold
        margins are used to calibrate the probabilities.

        Null labels, conflicting labels and labels with no matching document are ignored, and
        duplicate labels count once. With only one class, every text scores close to that class's
        probability. With no usable labels, every text scores 0.5.
        """
        examples = tasks.map_blocks(
            _sample_training_docs(docs, labels, policy),
            _featurize_block,
            "lot long, label boolean, features binary",
        )
        folds = explode(sequence(lit(0), lit(_NUM_FOLDS)))
        replicated_df = examples.withColumn("fold", folds).repartitionById(
            _NUM_FOLDS + 1, "fold"
        )
        fit_fold = partial(_fit_fold, penalty=policy.penalty)
        fold_results = (
            tasks.map_groups(replicated_df, "fold", fit_fold, _FOLD_MODEL_SCHEMA)
            .toArrow()
            .sort_by("fold")
        )
        if not len(fold_results):
            return cls(
                _LinearModel(*np.zeros((2, _NUM_FEATURES), np.float32), 0.0), 0.0, 0.0
            )
        ratios, weights, margins = (
            RaggedArray.from_arrow(fold_results[name], np.float32).values
            for name in ("ratios", "weights", "margins")
        )
        platt_params = linear.fit_platt_scaling(
            margins, RaggedArray.from_arrow(fold_results["labels"], bool).values
        )
        return cls(
            _LinearModel(ratios, weights, fold_results["bias"][-1].as_py()),
            *platt_params,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability of label 1.

        The score depends only on the row's full text, and null text is treated as empty. Ids may be
        null or duplicated, other columns are ignored, and empty input returns an empty result.
        """
        return docs.select("doc_id", self._chance().alias("score"))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.where(self._chance() >= threshold)

    def _chance(self) -> Column:
        def predict_proba(column: pa.Array) -> pa.Array:
            texts = RaggedArray.from_arrow(column)
            margins = np.empty(len(column))
            for block in arrays.slices(texts.lengths, _BLOCK_BYTES):
                margins[block] = self.machine.margins(extract_features(texts[block]))
            return pa.array(linear.sigmoid(self.slope * margins + self.shift))

        return arrow_udf(predict_proba, "double")(text_or_empty().cast("binary"))


def extract_features(texts: RaggedArray) -> RaggedArray:
    """Return each text's distinct hashed features: its n-grams and a log-scale length bucket."""
    word_spans = WordSpans.of(texts)
    words = word_spans.hashes()
    starts = word_spans.starts.values
    lengths = word_spans.lengths
    repeats_previous = ~arrays.changes(words.values, words.rows)
    shape_codes = repeats_previous.astype(np.uint32)
    for positions in (starts, starts + lengths // 2, starts + lengths - 1):
        shape_codes = shape_codes << 8 | _CHAR_SHAPE_TABLE[texts.values[positions]]
    shapes = RaggedArray(arrays.mix_hash64(shape_codes), words.offsets)
    length_buckets = RaggedArray(
        arrays.mix_hash64(np.frexp(words.lengths)[1]), np.arange(len(texts) + 1)
    )

    feature_groups = (
        words,
        hash_ngrams(words, 2),
        shapes,
        hash_ngrams(shapes, 2),
        hash_ngrams(shapes, 3),
        length_buckets,
    )
    key_dtype = np.min_scalar_type(len(texts) << _FEATURE_BITS)
    packed_keys = np.concatenate(
        [
            group.rows << _FEATURE_BITS | (group.values % _NUM_FEATURES).view(np.int64)
            for group in feature_groups
        ],
        dtype=key_dtype,
        casting="unsafe",
    )
    packed_keys.sort()
    packed_keys = packed_keys[arrays.changes(packed_keys)]
    features = (packed_keys % _NUM_FEATURES).astype(np.int32)
    return RaggedArray.of_rows(features, packed_keys >> _FEATURE_BITS, len(texts))


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, policy: TrainingPolicy
) -> DataFrame:
    """Sample labelled texts in order of id hash, within the policy's row and byte limits."""
    texts = select_text_bytes(docs)
    label = col("label").cast("int")
    consistent_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(
            (F.min(label) == 1).alias("label"),
            (F.min(label) == F.max(label)).alias("is_agreed"),
        )
        .where("is_agreed")
    )
    doc_sizes = texts.groupBy("doc_id").agg(
        count("*").alias("rows"), F.sum(length("text")).alias("bytes")
    )
    candidates_df = (
        consistent_labels.join(doc_sizes, "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(policy.max_examples)
    )
    sampled_rows = []
    rows_left = policy.max_examples
    bytes_left = policy.max_text_bytes
    for row in candidates_df.collect():
        if row.rows <= rows_left and row.bytes <= bytes_left:
            sampled_rows.append({"doc_id": row.doc_id, "label": row.label})
            rows_left = rows_left - row.rows
            bytes_left = bytes_left - row.bytes
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.bool_()})
    sample_df = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(sampled_rows, schema)
    )
    # Folds are assigned by text hash ("lot"), so duplicate texts cannot leak across folds.
    return texts.join(broadcast(sample_df), "doc_id").withColumn(
        "lot", xxhash64("text")
    )


def _featurize_block(block: pa.RecordBatch) -> tasks.Columns:
    features = extract_features(RaggedArray.from_arrow(block["text"]))
    return {
        "lot": block["lot"],
        "label": block["label"],
        "features": features.to_arrow(),
    }


def _fit_fold(examples: pa.Table, penalty: float) -> tasks.Columns:
    """Train on the other folds and return the margins of the held-out fold.

    Fold ``_NUM_FOLDS`` holds out no rows, so it trains on all examples and returns the final model.
    """
    examples = examples.sort_by([("lot", "ascending"), ("label", "ascending")])
    fold = examples["fold"][0].as_py()
    is_held_out = examples["lot"].to_numpy() % _NUM_FOLDS == fold
    train = examples.filter(~is_held_out)
    validation = examples.filter(is_held_out)

    features = RaggedArray.from_arrow(train["features"], np.int32)
    is_positive = np.asarray(train["label"])
    ratios = linear.log_count_ratios(features, is_positive, _NUM_FEATURES).astype(
        np.float32
    )
    weights, bias = linear.dual_coordinate_descent(
        features, ratios, is_positive, penalty
    )
    model = _LinearModel(ratios, weights.astype(np.float32), bias)
    margins = model.margins(RaggedArray.from_arrow(validation["features"], np.int32))
    return {
        "fold": [fold],
        "ratios": [model.ratios.tobytes() if fold == _NUM_FOLDS else b""],
        "weights": [model.weights.tobytes() if fold == _NUM_FOLDS else b""],
        "bias": [bias],
        "margins": [margins.astype(np.float32).tobytes()],
        "labels": [np.asarray(validation["label"]).tobytes()],
    }
