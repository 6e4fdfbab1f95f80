"""Find connected components of entities linked directly or transitively by shared values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.keys import fingerprint
from tidemark.functions.sql import all_not_null, to_aliased_columns
from tidemark.operators.joins import lookup_join
from tidemark.sources.scratch import materialize


def find_linked_groups(df: DataFrame, member: str, shared: str) -> DataFrame:
    """Return each ``member`` with its ``group_name`` (the minimum member) and ``group_size``.

    Members with the same non-null ``shared`` value are linked. Each gets an edge only to that
    value's minimum member, so a value shared by n members produces n edges instead of n squared.
    """
    pairs_df = df.filter(all_not_null(member)).selectExpr(
        f"{member} AS node", f"{shared} AS value"
    )
    pairs_df = materialize(pairs_df.distinct(), "links")
    min_node_df = pairs_df.groupBy("value").agg(*to_aliased_columns(other="min(node)"))
    edges_df = lookup_join(pairs_df, min_node_df, ["value"]).selectExpr("node", "other")

    nodes_df = pairs_df.select("node").distinct()
    labeled_df = nodes_df.join(
        connected_components(edges_df), "node", "left"
    ).selectExpr("node", "coalesce(label, node) AS label")
    groups_df = labeled_df.groupBy("label").agg(
        *to_aliased_columns(group_name="min(node)", group_size="count(*)")
    )
    return lookup_join(labeled_df, groups_df, ["label"]).selectExpr(
        f"node AS {member}", "group_name", "group_size"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` linked to some ``other``, with its component's representative ``label``.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020). Each iteration merges every node into its neighbor with the lowest hash,
    which shrinks even a long chain by a constant factor, until no edges remain. Each hash function
    is used for two consecutive iterations, enough to contract a star of any size. Every iteration
    is materialized to avoid recomputation.
    """
    merge_dfs: list[DataFrame] = []
    edges_df = _simplify_edges(edges_df)
    while not edges_df.isEmpty():
        bidirectional_df = edges_df.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        node_rank, neighbor_rank = (
            f"struct({fingerprint(str(len(merge_dfs) // 2), endpoint)} AS draw, {endpoint} AS node)"
            for endpoint in ("node", "other")
        )
        representatives_df = bidirectional_df.groupBy("node").agg(
            *to_aliased_columns(label=f"min(least({node_rank}, {neighbor_rank})).node")
        )
        merge_dfs.append(materialize(representatives_df, "merges"))
        for _ in ("one end", "the other end"):
            edges_df = edges_df.join(merge_dfs[-1], "node").selectExpr(
                "other AS node", "label AS other"
            )
        edges_df = _simplify_edges(edges_df)

    labels_df = (
        merge_dfs.pop() if merge_dfs else edges_df.selectExpr("node", "other AS label")
    )
    for merge_df in reversed(merge_dfs):
        final_labels_df = labels_df.selectExpr("node AS label", "label AS final")
        labels_df = merge_df.join(final_labels_df, "label", "left").selectExpr(
            "node", "nvl(final, label) label"
        )
    return labels_df


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loop_df = edges_df.filter("node != other")
    normalized_df = non_loop_df.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return materialize(normalized_df.distinct(), "edges")
