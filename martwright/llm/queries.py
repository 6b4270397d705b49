"""Row-level reports that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    sha2,
    size,
    transform,
)

from martwright.functions.columns import alias_columns, with_struct_fields
from martwright.llm import quality_rules, secret_scan
from martwright.llm.cascade import RuleCascade, draw_sample
from martwright.llm.lm_scoring import score_texts
from martwright.llm.mixing import CorpusMix
from martwright.llm.norm_buckets import quantize, top_inner_products
from martwright.llm.packing import pack_pieces
from martwright.llm.prefix_doubling import remove_repeated_bytes
from martwright.llm.quality_classifier import QualityClassifier
from martwright.llm.quality_rules import TextMetrics
from martwright.llm.suffix_trees import remove_repeated_words
from martwright.llm.texts import text_or_empty
from martwright.llm.token_groups import find_similar_components
from martwright.llm.tokenizing import tokenize_into_pieces
from martwright.sources.inputs import input_path

QUALITY_THRESHOLD = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of a row's id assigns it to ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind, a digest of regex matches, and all spans."""

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda secret: secret.kind == kind)).cast(
            "long"
        )

    pattern_matches = F.filter(
        "secrets", lambda secret: secret.kind != secret_scan.RANDOM
    )
    return secret_scan.find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *alias_columns(
            n_assign=count_secrets(secret_scan.ASSIGN),
            n_access=count_secrets(secret_scan.ACCESS),
            n_hex=count_secrets(secret_scan.HEX),
            base_sha256=sha2(format_spans(pattern_matches), 256),
            spans=format_spans(col("secrets")),
            n_random=count_secrets(secret_scan.RANDOM),
        ),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it fails a base rule, and whether it is kept.

    Null text has no words and is rejected like empty text. Each row is evaluated independently on
    its full text, regardless of its id or other columns. Empty input returns an empty result.
    """

    def with_metrics(docs: DataFrame) -> DataFrame:
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        return with_struct_fields(texts, TextMetrics.all_at_once(col("text")))

    # The report needs every metric for every row, so the rules can reuse them at no extra cost.
    docs = read_table(spark, data_dir)
    metrics = TextMetrics.from_columns()
    rules = quality_rules.standard_rules(col("text"), metrics)
    cascade = RuleCascade.measured_on(with_metrics(draw_sample(docs)), rules)
    base_failed = greatest(*quality_rules.base_rules(metrics).values())
    report_columns = alias_columns(
        **vars(metrics), base_failed=base_failed, kept=cascade.rejected_by().isNull()
    )
    return with_metrics(docs).select("doc_id", *report_columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the corpus mix takes from each document, and its source's target."""
    return CorpusMix.plan(read_table(spark, data_dir)).report()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability under language models trained on 6/7 of the corpus."""
    return score_texts(read_table(spark, data_dir), held_out=_in_fold(2, 7))


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a classifier on ``docs`` with the quality labels in ``data_dir``, holding out 20%."""
    labels = read_table(docs.sparkSession, data_dir, "labels").where(~_in_fold(0, 5))
    return QualityClassifier.fit(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality and its predicted label."""
    docs = read_table(spark, data_dir)
    scores = fit_quality_classifier(docs, data_dir).score(docs)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    vector = quantize(col("embedding")).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors)


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, and report counts and a digest."""
    deduped_df = remove_repeated_bytes(read_table(spark, data_dir))
    summary_columns = alias_columns(
        n_spans=size("spans").cast("long"), kept_sha256=sha2("kept", 256)
    )
    return deduped_df.select("doc_id", "n_bytes", "n_removed", *summary_columns)


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences that have an earlier occurrence, and report counts and a digest."""
    deduped_df = remove_repeated_words(read_table(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its connected component at similarity >= 0.8."""
    return find_similar_components(read_table(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's packed position, with a checksum in place of its token ids."""
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece after packing into 2048-token sequences."""
    return build_packing_manifest(read_table(spark, data_dir))
