"""Turn raw documents into a tokenized training mix: filter, deduplicate, mask PII, mix sources and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input data directory. All but the last stage
preserve the input schema. Every stage treats null and empty texts as having no words, the second stage removes
duplicate rows, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from wardlens.functions.quoting import identifier
from wardlens.llm.mixing import assign_cyclic_weights, mix_sources
from wardlens.llm.pii import fit_span_classifier, mask_personal_data
from wardlens.llm.quality import drop_low_quality
from wardlens.llm.queries import read_table, train_quality_model, with_token_digests
from wardlens.llm.simhash import drop_near_duplicates
from wardlens.runtime import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.7 on a quality classifier trained on the labelled documents in `sf_dir`."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest ID in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`. No documents are dropped."""
    return mask_personal_data(docs, fit_span_classifier(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights (1, 2, 3, 1, ...). Each document appears zero to three times."""
    packed_df = docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("others")
    )
    mixed_df = mix_sources(packed_df, assign_cyclic_weights(docs)).rows
    return mixed_df.select("text", "others.*").select(*map(identifier, docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids`, the token count, and digests of the tokens and the decoded text."""
    return with_token_digests(docs, "token_ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("personal_data", mask_private),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
