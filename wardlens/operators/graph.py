"""Connected components using randomized contraction.

Each iteration replaces every node with the lowest-hash node known to be connected to it, which shrinks the
graph by a constant factor regardless of its topology. The number of iterations is therefore logarithmic in
component size rather than dependent on path length (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). This implementation considers every node reachable within one batch of edges, not
just direct neighbours, which avoids a long tail of iterations on a nearly empty graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from wardlens.operators.joins import lookup_join
from wardlens.operators.kernels import local_roots
from wardlens.runtime import materialize, checkpoint_df


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving nodes without a root unchanged."""
    root_lookup = roots.toDF(column, "_root")
    return (
        lookup_join(df, root_lookup, [column], "left")
        .withColumn(column, coalesce("_root", column))
        .drop("_root")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right"
    )
    return materialize(ordered.filter("left != right").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` connected by the (`left`, `right`) edges to a `root`, an arbitrary node of its component."""
    node_type = edges.schema["left"].dataType.simpleString()
    edges, root_mappings = _normalize_edges(edges), []
    while not edges.isEmpty():
        priorities = {
            f"{side}_priority": xxhash64(side, lit(len(root_mappings)))
            for side in ("left", "right")
        }
        roots = materialize(
            edges.withColumns(priorities)
            .mapInArrow(
                local_roots, f"node {node_type}, root {node_type}, priority bigint"
            )
            .groupBy("node")
            .agg(F.min(struct("priority", "root"))["root"].alias("root"))
        )
        root_mappings.append(roots)
        edges = _normalize_edges(
            _replace_with_roots(
                _replace_with_roots(edges, "left", roots), "right", roots
            )
        )

    components = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    while root_mappings:
        components = materialize(
            _replace_with_roots(root_mappings.pop(), "root", components)
        )
    return components


def group_by_shared_token(df: DataFrame, member: str, token: str) -> DataFrame:
    """Group members that are transitively connected through shared tokens. Null tokens create no edges.

    Returns one row per member with its `group_id` (the group's minimum member) and `group_size`. Members that
    share a token are linked to their minimum rather than pairwise, so a frequent token adds one edge per member.
    """
    member_tokens = checkpoint_df(df.select(member, token).distinct())
    hubs = (
        member_tokens.filter(isnotnull(token))
        .groupBy(token)
        .agg(F.min(member).alias("right"), count("*").alias("_holders"))
        .filter("_holders > 1")
    )
    components = connected_components(
        lookup_join(member_tokens, hubs, [token]).withColumnRenamed(member, "left")
    )
    groups = components.groupBy("root").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    member_groups = lookup_join(components, groups, ["root"]).withColumnRenamed(
        "node", member
    )
    return (
        member_tokens.select(member)
        .distinct()
        .join(member_groups, member, "left")
        .select(
            member,
            coalesce("group_id", member).alias("group_id"),
            expr("coalesce(group_size, 1) AS group_size"),
        )
    )
