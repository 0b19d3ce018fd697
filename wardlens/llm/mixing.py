"""Mix sources to target weights with a multivariate hypergeometric splitting tree, using only SQL functions.

Each source's documents are ordered randomly by hash and divided into blocks. A source reaches its target through a
number of full epochs plus one partial epoch, which determines its exact block quota. The quotas are split between
the two halves of the shard range by a multivariate hypergeometric draw, recursively down to single shards. Each
shard then takes its own contiguous range of every source's permuted blocks and randomly orders those documents.

The number of sources is assumed to be small, as each tree node stores one count per source. Source sizes may be
arbitrarily skewed.
"""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wardlens.llm.expressions import (
    unique_column_name,
    range_partition,
    let,
    permute_index,
    scan_array,
    deterministic_uniform,
    word_count,
)
from wardlens.operators.joins import lookup_join
from wardlens.operators.ranking import cumulative_weights
from wardlens.runtime import materialize


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. The output has `share` times the input word count and at most `max_repeats` copies per document."""

    share: float = 1.0
    max_repeats: int = 3
    shards: int = 16
    block_words: int = 1 << 14
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """Mixing result. `rows` has one row per document copy. `sources` lists each `source`, `source_size` and `target`."""

    rows: DataFrame
    sources: DataFrame


DEFAULT_MIX_CONFIG = MixConfig()


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3), source: str = "source"
) -> DataFrame:
    """Assign each source a `weight` from `cycle` round-robin, with sources sorted by code point and nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last(source))) - 1
    return (
        docs.select(source)
        .distinct()
        .withColumn("weight", lit(list(cycle))[source_index % len(cycle)])
    )


def compute_capped_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target`, proportional to its `weight`, redistributing any excess over a source's cap.

    This is water-filling with sources sorted by cap per unit weight. Each source gives a candidate level (words per
    unit weight), assuming all earlier sources are capped. The maximum is the true level, so no iteration is needed.
    """
    cap = col("source_size") * float(config.max_repeats)
    window = Window.orderBy(try_divide(cap, col("weight")).asc_nulls_last(), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_words = (
        F.sum("source_size").over(full_window) * config.share
        - F.sum(cap).over(running_window)
        + cap
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    with_levels = sources.withColumn(
        "level", when(col("weight") > 0, try_divide(remaining_words, remaining_weight))
    )
    level = coalesce(F.max("level").over(full_window), lit(0.0))
    return with_levels.withColumn("target", least(cap, col("weight") * level)).drop(
        "level"
    )


def hypergeometric(
    successes: Column, failures: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement.

    Log-probabilities of successive counts are computed by recurrence, and a count is sampled with the Gumbel-max
    trick. By Hoeffding's bound, less than 1e-21 of the probability mass lies outside the evaluated range.
    """
    mean = draws.cast("double") * successes / greatest(successes + failures, lit(1))
    radius = 5 * sqrt(least(draws, successes))
    min_count = greatest(lit(0), draws - failures, floor(mean - radius))
    max_count = least(draws, successes, ceil(mean + radius))

    def make_state(log_mass: Column, best_score: Column, best_count: Column) -> Column:
        return struct(
            log_mass.alias("log_mass"),
            best_score.alias("record"),
            best_count.alias("winner"),
        )

    def step(acc: Column, count: Column) -> Column:
        gumbel_score = acc["log_mass"] - log(-log(deterministic_uniform(seed, count)))
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * ((draws - count) / (failures - draws + count + 1))
        )
        best_count = when(gumbel_score > acc["record"], count).otherwise(acc["winner"])
        return make_state(
            acc["log_mass"] + log(pmf_ratio),
            greatest(acc["record"], gumbel_score),
            best_count,
        )

    return aggregate(
        sequence(min_count, max_count),
        make_state(lit(0.0), lit(float("-inf")), min_count),
        step,
    )["winner"]


def multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the count per category in `draws` draws without replacement from `total` items."""

    def make_state(
        num_drawn: Column, remaining_draws: Column, remaining_items: Column
    ) -> Column:
        return struct(num_drawn, remaining_draws, remaining_items).cast(
            "struct<taken: bigint, wanted: bigint, rest: bigint>"
        )

    def step(acc: Column, count: Column) -> Column:
        remaining_draws = acc["wanted"]
        remaining_items = acc["rest"] - count
        sample = hypergeometric(
            count, remaining_items, remaining_draws, xxhash64(seed, remaining_items)
        )
        return let(
            sample,
            lambda num_drawn: make_state(
                num_drawn, remaining_draws - num_drawn, remaining_items
            ),
        )

    return F.slice(
        scan_array(counts, step, make_state(lit(0), draws, total))["taken"],
        2,
        size(counts),
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Distribute each source's `quota` across shards so that shard totals differ by at most one.

    `number` is the zero-based source index. Shard i gets a source's blocks from `bounds[i]` up to `bounds[i + 1]`.
    """
    ordered_quotas = sort_array(collect_list(struct("number", "quota")))["quota"]
    nodes = quotas.agg(
        F.sum("quota").alias("total"),
        lit(0).alias("low"),
        lit(shards).alias("high"),
        ordered_quotas.alias("counts"),
    )
    for _ in range((shards - 1).bit_length()):
        left_counts = multivariate_hypergeometric(
            col("counts"),
            expr(f"total * high DIV {shards} - total * low DIV {shards}"),
            expr(f"total * middle DIV {shards} - total * low DIV {shards}"),
            xxhash64(lit(seed), "low", "high"),
        )
        children_expr = """inline(array(
            struct(low, middle AS high, taken AS counts),
            struct(middle AS low, high, zip_with(counts, taken, (whole, part) -> whole - part) AS counts)))"""
        split_nodes = nodes.withColumn(
            "middle", expr("int((low + high) / 2)")
        ).withColumn("taken", left_counts)
        nodes = split_nodes.selectExpr("total", children_expr).filter("low < high")
    allocations = nodes.select("low", posexplode("counts").alias("number", "blocks"))
    blocks_by_shard = sort_array(collect_list(struct("low", "blocks")))["blocks"]
    return allocations.groupBy("number").agg(
        scan_array(blocks_by_shard, add).alias("bounds")
    )


def _compute_block_quotas(
    draws: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Convert each source's target to full epochs (`passes`) of `blocks` blocks and a partial-epoch cutoff (`cut`)."""
    cumulative = materialize(cumulative_weights(draws, ["source"], "draw", "size"))
    sizes = cumulative.groupBy("source").agg(F.sum("weight_at").alias("source_size"))
    targets = compute_capped_targets(
        sizes.join(weights, "source", "left").fillna({"weight": 0.0}), config
    )
    targets = materialize(
        targets.withColumn("passes", expr("floor(target / greatest(source_size, 1))"))
    )

    # Include a document if its midpoint is before the target, so each source's error is at most half a document.
    within_target = "weight_through - weight_at / 2 < target - passes * source_size"
    cutoffs = (
        lookup_join(cumulative, targets, ["source"], condition=within_target)
        .groupBy("source")
        .agg(F.max("draw").alias("cut"))
    )
    return (
        targets.join(cutoffs, "source", "left")
        .withColumn("blocks", expr(f"source_size DIV {config.block_words} + 1"))
        .withColumn(
            "quota", expr("passes * blocks + coalesce(floor(cut * blocks) + 1, 0)")
        )
        .withColumn("number", row_number().over(Window.orderBy("source")) - 1)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = DEFAULT_MIX_CONFIG,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> Mixture:
    """Upsample and downsample whole documents so that each source's share of the words matches its `weight`.

    Each copy keeps the input columns and gains `epoch` (zero-based), `shard` and `turn`, a sort key between 0 and 1
    within the shard. Existing columns with these names are overwritten. The result depends only on the rows and the
    seed, and the only shuffle of the texts is the partitioning into shards.

    A null source is treated like any other source, and a null text has zero words. Sources with no words or no
    positive weight are excluded. Rows with the same key and text are kept or dropped together.
    """
    source_struct = struct(col(source).alias("name"))
    draw = deterministic_uniform(lit(config.seed), key, text)
    draws = docs.select(
        source_struct.alias("source"),
        draw.alias("draw"),
        word_count(text).alias("size"),
    )
    weight = greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight")
    quotas = materialize(
        _compute_block_quotas(
            draws, weights.groupBy(source_struct.alias("source")).agg(weight), config
        )
    )

    join_key = unique_column_name(docs, "source")
    plan_col = unique_column_name(docs, "plan")
    plans = quotas.join(
        split_quotas(quotas, config.shards, config.seed), "number"
    ).select(
        col("source").alias(join_key),
        struct("number", "passes", "cut", "blocks", "quota", "bounds").alias(plan_col),
    )
    plan = col(plan_col)
    draw_col = unique_column_name(docs, "draw")
    num_copies = plan["passes"] + when(col(draw_col) <= plan["cut"], 1).otherwise(0)
    block_index = col("epoch") * plan["blocks"] + floor(col(draw_col) * plan["blocks"])
    permuted_index = permute_index(
        block_index, plan["quota"], xxhash64(lit(config.seed), plan["number"])
    )
    sharded = (
        lookup_join(
            docs.withColumns({join_key: source_struct, draw_col: draw}),
            materialize(plans),
            [join_key],
        )
        .filter(num_copies > 0)
        .withColumn("epoch", explode(sequence(lit(0), num_copies.cast("int") - 1)))
        .withColumn(
            "shard",
            let(
                permuted_index,
                lambda index: size(
                    F.filter(plan["bounds"], lambda bound: bound <= index)
                )
                - 1,
            ),
        )
        .withColumn("turn", deterministic_uniform(draw_col, "epoch"))
        .drop(join_key, plan_col, draw_col)
    )
    rows = range_partition(
        sharded, (col("shard") + col("turn")) / config.shards
    ).sortWithinPartitions("shard", "turn")
    return Mixture(
        rows, quotas.select(col("source.name").alias("source"), "source_size", "target")
    )
