"""Predefined queries that apply each operator to a full table in a data directory: `documents`, `labels` or `embeddings`."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    expr,
    floor,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlens.llm import bpe
from wardlens.llm.embedding_dedup import group_by_cosine_similarity
from wardlens.llm.expressions import is_finite, word_count
from wardlens.llm.language import fit_language_filters, identify_languages
from wardlens.llm.mixing import assign_cyclic_weights, mix_sources
from wardlens.llm.pii import find_personal_data, fit_span_classifier
from wardlens.llm.pii_labelers import BASE_PII_TYPES
from wardlens.llm.quality import QualityModel, fit_quality_model, score_quality
from wardlens.llm.search import top_inner_products
from wardlens.llm.sharding import shuffle_table
from wardlens.llm.simhash import assign_simhash_groups
from wardlens.llm.toxicity import fit_severity_model, grade_toxicity
from wardlens.operators.joins import lookup_join
from wardlens.runtime import ensure_parallelism


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,257-token byte-level vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.load_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    )


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_in_fold(2, 4))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on 75% of the labels in `data_dir`. The rest are held out for testing."""
    return fit_quality_model(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. `held_out` flags the 20% excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    filters = fit_language_filters(docs.filter(~_is_in_fold(0, 5)))
    return identify_languages(ensure_parallelism(docs), filters).select(
        "doc_id", _is_in_fold(0, 5), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and pass/fail prediction. `held_out` flags the 25% excluded from training."""
    scored = score_quality(
        ensure_parallelism(read_table(spark, data_dir, "documents")),
        train_quality_model(spark, data_dir),
    )
    return scored.select("doc_id", _is_in_fold(2, 4), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and the minimum id in its component (Hamming distance <= 4)."""
    groups = assign_simhash_groups(
        ensure_parallelism(read_table(spark, data_dir, "documents")),
        shingle_words=4,
        max_distance=4,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (`score`) and `predicted` grade. `held_out` flags the 25% excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    graded = grade_toxicity(
        ensure_parallelism(docs),
        fit_severity_model(docs, _read_training_labels(spark, data_dir)),
    )
    return graded.select(
        "doc_id",
        _is_in_fold(2, 4),
        col("expected_severity").alias("score"),
        col("grade").alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into 16 shards of equal row count and return each one's shard, slot and text checksum."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shuffle_table(spark, f"{data_dir}/documents.parquet", shards=16).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label match count (cosine >= 0.98), its component, and whether it is the representative."""
    return group_by_cosine_similarity(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th vector, with components quantized in steps of 1/256."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * 256))
    vectors = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").cast("bigint"),
        when(is_finite(col("embedding")), quantized).alias("embedding"),
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, count=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights (1, 2, 3, 1, ...) and return each document's `taken` word count and source target.

    Returns one row per row of `documents`, including rows with a null or duplicate id.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixture = mix_sources(docs, assign_cyclic_weights(docs))
    source_key = struct("source").alias("source")
    row_key = struct("doc_id", "source", xxhash64("text").alias("digest")).alias("row")
    copy_counts = mixture.rows.groupBy(row_key).agg(
        size(collect_set("epoch")).alias("copies")
    )
    doc_sizes = docs.select(
        "doc_id", row_key, source_key, word_count("text").alias("size")
    )
    with_targets = lookup_join(
        doc_sizes,
        mixture.sources.select(source_key, "source_size", "target"),
        ["source"],
    )
    return lookup_join(with_targets, copy_counts, ["row"], "left").selectExpr(
        "doc_id", "size", "source_size", "target", "size * coalesce(copies, 0) AS taken"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the types detected by pattern matching alone."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    docs = read_table(spark, data_dir, "documents")
    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_TYPES
        ],
        sha2(serialize_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def with_token_digests(docs: DataFrame, *forms: str) -> DataFrame:
    """Replace each text with the requested encoding `forms`, its token count, and digests of the ids and decoded text."""
    digests = {
        "n_tokens": expr("length(token_bytes) DIV 4"),
        "ids_sha256": sha2("token_bytes", 256),
        "decoded_sha256": sha2("decoded_text", 256),
    }
    encoded = bpe.encode_texts(
        docs, load_standard_vocabulary(), [*forms, "token_bytes", "decoded_text"]
    )
    return encoded.withColumns(digests).drop("token_bytes", "decoded_text")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return with_token_digests(
        ensure_parallelism(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
