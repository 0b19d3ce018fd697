"""Size-limited sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, lit

from wardlens.llm.expressions import text_or_empty, deterministic_uniform
from wardlens.operators.joins import lookup_join
from wardlens.runtime import materialize

# Extra candidates, so that sampling variance does not leave a very small sample with too few rows.
OVERSAMPLING_MARGIN = 50


def select_sample_candidates(
    labels: DataFrame, max_rows: int, balanced: bool
) -> DataFrame:
    """Return the distinct `key` and `label` pairs that may rank in the top `max_rows`, with their expected rank (`turn`).

    A top-k sends k rows from every partition to a single task. This prefilter limits that task's input to about
    twice `max_rows` in total (per label if `balanced`), regardless of the number of partitions.
    """
    key_count = approx_count_distinct("key").alias("keys")
    if balanced:
        with_counts = lookup_join(
            labels, materialize(labels.groupBy("label").agg(key_count)), ["label"]
        )
    else:
        with_counts = labels.withColumn("keys", lit(labels.agg(key_count).first()[0]))
    ranked = with_counts.select(
        "key", "label", (deterministic_uniform("key") * col("keys")).alias("turn")
    )
    return ranked.filter(col("turn") < 2 * max_rows + OVERSAMPLING_MARGIN).distinct()


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    key_col: str,
    text_col: str,
    balanced: bool = False,
) -> DataFrame:
    """Sample up to `max_rows` labelled documents and materialize their distinct `text` and `label` to shared storage.

    Documents are sampled by key hash, either uniformly or, if `balanced`, in roughly equal numbers per label.
    Only the sampled keys are broadcast, so the corpus is scanned once and never shuffled. Rows with a null key or
    label are dropped, null text is treated as empty, and texts are deduplicated per label. A duplicate key is
    sampled like any other and resolves to its lexicographically smallest text.
    """
    valid_labels = labels.select(
        col(key_col).alias("key"), col(label_col).alias("label")
    ).dropna()
    sampled_keys = (
        select_sample_candidates(valid_labels, max_rows, balanced)
        .orderBy("turn", "key", "label")
        .limit(max_rows)
    )
    texts = docs.select(col(key_col).alias("key"), col(text_col).alias("text")).join(
        broadcast(sampled_keys), "key"
    )
    examples = texts.groupBy("key", "label").agg(
        F.min(text_or_empty("text")).alias("text")
    )
    return materialize(examples.select("text", "label").distinct())
