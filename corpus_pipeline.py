"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last pass every column through, regardless of its name or null values. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from martwright.cli import main
from martwright.llm import queries
from martwright.llm.mixing import CorpusMix
from martwright.llm.secret_scan import redact_secrets
from martwright.llm.tasks import store
from martwright.llm.token_groups import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string. Rows with identical text are all kept or all dropped.
    """
    return queries.fit_quality_classifier(docs, sf_dir).keep(
        docs, queries.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact and near duplicates.

    Null IDs sort last. Null and blank texts are not grouped. Duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from every text and recompute ``n_chars``. No documents are dropped.

    Null text stays null and gets a null length. Duplicate rows are preserved.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source matches its target weight.

    Null counts as its own source. Texts with no words are dropped, and duplicate rows are sampled
    the same number of times.
    """
    return CorpusMix.plan(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences. Upsampled documents are packed once per copy.

    Null or empty text yields one single-token chunk. Only ``doc_id`` and ``text`` are read.
    """
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main(offered=[run])
