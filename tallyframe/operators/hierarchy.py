"""Subtree totals for parent-child hierarchies of any depth, including those with cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.values import zero_if_null
from tallyframe.sources.workspace import staged


def roll_up(
    df: DataFrame, node_col: str, parent_col: str, amounts: Sequence[str]
) -> DataFrame:
    """Sum `amounts` over each node and all of its descendants.

    `node_col` must be unique, and `parent_col` must be null or reference an existing node. Each
    node is counted once per total, so the members of a cycle share the same totals.

    Uses pointer jumping: each iteration doubles the distance an ancestor pointer spans, so depth d
    takes about log2(d) iterations. The state stays at one row per node; the transitive closure is
    never materialised.
    """
    state_df = staged(
        df.select(
            F.col(node_col).alias("_node"),
            F.col(parent_col).alias("_ancestor"),
            F.col(node_col).alias("_lowest"),
            F.struct(*amounts).alias("_own"),
            *amounts,
        )
    )
    prev_reached_count = None
    while True:
        state_df = staged(_pointer_jump(state_df, amounts))
        pointer_count, reached_count, unconverged_count = state_df.agg(
            F.count("_ancestor"),
            F.count_if("_reached"),
            F.count_if(F.col("_reached") & F.col("_lowered")),
        ).first()
        if pointer_count == 0:
            return state_df.select(F.col("_node").alias(node_col), *amounts)
        # The set of pointer targets shrinks until it contains only nodes on cycles.
        if reached_count == prev_reached_count and unconverged_count == 0:
            return _recompute_cycle_totals(state_df, amounts).withColumnRenamed(
                "_node", node_col
            )
        prev_reached_count = reached_count


def _pointer_jump(state_df: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping iteration.

    Invariant: when pointers span k levels, amounts cover k levels of the subtree and `_lowest` is
    the minimum id among the first k nodes on the path upwards.
    """
    descendant_totals_df = (
        state_df.filter(F.col("_ancestor").isNotNull())
        .groupBy(F.col("_ancestor").alias("_node"))
        .agg(F.struct(*[F.sum(name).alias(name) for name in amounts]).alias("_below"))
    )
    ancestors_df = state_df.select(
        F.col("_node").alias("_ancestor"),
        F.struct("_ancestor", "_lowest").alias("_above"),
    )
    return (
        state_df.join(ancestors_df, "_ancestor", "left")
        .join(descendant_totals_df, "_node", "left")
        .select(
            "_node",
            "_own",
            "_above._ancestor",
            F.least("_lowest", "_above._lowest").alias("_lowest"),
            (F.col("_above._lowest") < F.col("_lowest")).alias("_lowered"),
            F.col("_below").isNotNull().alias("_reached"),
            *[
                (zero_if_null(name) + zero_if_null(f"_below.{name}")).alias(name)
                for name in amounts
            ],
        )
    )


def _recompute_cycle_totals(state_df: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Recompute each cycle's totals from all nodes that reach it, as pointer jumping overcounts."""
    cycle_nodes_df = state_df.filter("_reached").select(
        "_node", F.col("_lowest").alias("_cycle")
    )
    cycle_totals_df = (
        state_df.select(F.col("_ancestor").alias("_node"), "_own")
        .join(cycle_nodes_df, "_node")
        .groupBy("_cycle")
        .agg(*[zero_if_null(F.sum(f"_own.{name}")).alias(name) for name in amounts])
    )
    non_cycle_df = state_df.filter(~F.col("_reached")).select("_node", *amounts)
    return non_cycle_df.unionByName(
        cycle_nodes_df.join(cycle_totals_df, "_cycle").drop("_cycle")
    )
