"""Running totals, ranks, lags and sorted string aggregation over groups of any size.

A standard window sorts each group in one task. These operators first range-partition the rows into
slices of roughly equal size, so a large group spans many slices. A group's rows within one slice
are called a piece. Windows run within a slice, and cross-slice state comes from a broadcast lookup
table with at most two rows per slice. Its size is bounded by the number of shuffle partitions,
regardless of data volume.

`order` must be unique within a group: end it with an id as a tiebreaker. Sampling the range bounds
takes an extra pass, so checkpoint input that costs more than a scan or a final aggregation step.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.rounding import integer_divide
from tallyframe.functions.values import ColumnOrName, zero_if_null
from tallyframe.sources.workspace import eager_checkpoint

_SLICE_COL = "_slice"
_PIECE_COL = "_piece"


def with_running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
    keys: Sequence[str] = (),
    piece_filter: Callable[[Column, Column, Column], Column] | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<name>` and the group total `total_<name>`.

    Null amounts count as 0. An amount of `lit(1)` gives the row number and the group size.

    `piece_filter` is an optional predicate that selects which pieces of a multi-slice group to keep
    before sorting. It receives three sums of the first amount: before the piece, through the end
    of the piece, and over the whole group.
    """
    sliced_df, num_slices = _assign_range_slices(df, keys, order)
    sums = {name: F.sum(zero_if_null(amount)) for name, amount in amounts.items()}
    offsets_df = _sum_cross_slice_groups(sliced_df, keys, sums)
    joined_df = _join_piece_aggregates(sliced_df, offsets_df, keys)
    if piece_filter:
        first_amount = next(iter(sums))
        start_offset = zero_if_null(f"_before_{first_amount}")
        group_total = F.col(f"_whole_{first_amount}")
        end_offset = start_offset + F.col(f"_sum_{first_amount}")
        joined_df = joined_df.filter(
            group_total.isNull() | piece_filter(start_offset, end_offset, group_total)
        )
    piece_window = Window.partitionBy(_SLICE_COL, *keys).orderBy(*order)
    running_window = piece_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = piece_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_cols = {
        f"running_{n}": sums[n].over(running_window) + zero_if_null(f"_before_{n}")
        for n in sums
    }
    total_cols = {
        f"total_{n}": F.coalesce(f"_whole_{n}", sums[n].over(full_window)) for n in sums
    }
    totals_df = _repartition_by_slice(joined_df, num_slices).withColumns(
        running_cols | total_cols
    )
    return totals_df.drop(_SLICE_COL, *offsets_df.columns)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the previous `value_col` in the group by ascending `order`, or null."""
    sliced_df, num_slices = _assign_range_slices(df, keys, order)
    piece_window = Window.partitionBy(_SLICE_COL, *keys).orderBy(*order)
    lagged_df = _repartition_by_slice(sliced_df, num_slices).withColumns(
        {
            output_col: F.lag(value_col).over(piece_window),
            "_opens": F.row_number().over(piece_window) == 1,
        }
    )
    boundary_df = (
        sliced_df.groupBy(_SLICE_COL)
        .agg(
            F.max_by(F.struct(*keys, value_col), F.struct(*keys, *order)).alias("_last")
        )
        .select(
            F.lead(_SLICE_COL).over(Window.orderBy(_SLICE_COL)).alias(_SLICE_COL),
            "_last.*",
        )
        .select(
            F.struct(_SLICE_COL, *keys).alias(_PIECE_COL),
            F.col(value_col).alias("_handed_over"),
        )
    )
    prev_value = F.when(F.col("_opens"), F.col("_handed_over")).otherwise(
        F.col(output_col)
    )
    return _join_piece_aggregates(lagged_df, boundary_df, keys).select(
        *df.columns, prev_value.alias(output_col)
    )


def with_rank(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add `output_col`: the rank by descending `value`, with gaps after ties and nulls last.

    Only distinct values are sorted, so any number of rows may tie. The input is computed once.
    """
    keyed_df = eager_checkpoint(df.withColumn("_value", F.struct(value.alias("value"))))
    counts_df = eager_checkpoint(keyed_df.groupBy("_value").count())
    ranks_df = with_running_totals(
        counts_df, [F.desc("_value.value")], {"rows": "count"}
    ).select("_value", (F.col("running_rows") - F.col("count") + 1).alias(output_col))
    return keyed_df.join(ranks_df, "_value").drop("_value")


def ntile_from_position(position: Column, row_count: Column, num_tiles: int) -> Column:
    """Return the `ntile(num_tiles)` bucket for a 1-based `position` among `row_count` rows."""
    base_size = integer_divide(row_count, F.lit(num_tiles))
    num_large_tiles = row_count % num_tiles
    in_large_tile = position <= num_large_tiles * (base_size + 1)
    tile_index = F.when(
        in_large_tile, integer_divide(position - 1, base_size + 1)
    ).otherwise(integer_divide(position - 1 - num_large_tiles, base_size))
    return (tile_index + 1).cast("int")


def sorted_string_agg_paged(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    id_col: str,
    page_size: int,
    separator: str,
) -> DataFrame:
    """Concatenate each group's non-null strings in code point order, `page_size` entries per page.

    Returns the keys, `page_no` (1-based), `entries` and `listed`. Duplicate strings are kept.
    """
    non_null_df = df.filter(F.col(text_col).isNotNull()).select(*keys, text_col, id_col)
    numbered_df = with_running_totals(
        non_null_df, [text_col, id_col], {"rows": F.lit(1)}, keys
    )
    page_no = integer_divide(F.col("running_rows") - 1, F.lit(page_size)) + 1
    return numbered_df.groupBy(*keys, page_no.alias("page_no")).agg(
        *_string_agg_columns(text_col, separator)
    )


def sorted_string_agg(
    df: DataFrame, keys: Sequence[str], text_col: str, id_col: str, separator: str
) -> DataFrame:
    """Concatenate each group's non-null strings in code point order into a single string.

    Returns the keys, `entries` and `listed`. Each slice is sorted and concatenated separately, and
    only the partial results are merged. The result must still fit in one value (2 GB at most); use
    `sorted_string_agg_paged` for larger groups.
    """
    sliced_df, num_slices = _assign_range_slices(
        df.select(*keys, text_col, id_col), keys, [text_col, id_col]
    )
    pieces_df = (
        _repartition_by_slice(sliced_df, num_slices)
        .groupBy(_SLICE_COL, *keys)
        .agg(*_string_agg_columns(text_col, separator))
    )
    non_empty_piece = F.when(F.col("entries") > 0, F.struct(_SLICE_COL, "listed"))
    sorted_pieces = F.sort_array(F.collect_list(non_empty_piece))["listed"]
    return pieces_df.groupBy(*keys).agg(
        F.sum("entries").alias("entries"),
        F.array_join(sorted_pieces, separator).alias("listed"),
    )


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Range-partition `df` and return it with a slice id column, along with the slice count."""
    # Range bounds are sampled, so checkpoint to ensure every consumer sees the same partitioning.
    partitioned_df = df.repartitionByRange(*keys, *order)
    sliced_df = eager_checkpoint(
        partitioned_df.withColumn(_SLICE_COL, F.spark_partition_id())
    )
    return sliced_df, sliced_df.rdd.getNumPartitions()


def _repartition_by_slice(sliced_df: DataFrame, num_slices: int) -> DataFrame:
    """Give each slice its own partition; hash partitioning would spread slices unevenly."""
    return sliced_df.repartitionById(max(num_slices, 1), _SLICE_COL)


def _sum_cross_slice_groups(
    sliced_df: DataFrame, keys: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Compute the subtotal, preceding sum and group total for each piece of a multi-slice group."""
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_SLICE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sliced_df.groupBy(_SLICE_COL, *keys)
        .agg(*[expr.alias(f"_sum_{name}") for name, expr in sums.items()])
        .select(
            F.struct(_SLICE_COL, *keys).alias(_PIECE_COL),
            F.count("*").over(group_window).alias("_pieces"),
            *[f"_sum_{name}" for name in sums],
            *[
                F.sum(f"_sum_{name}").over(preceding_window).alias(f"_before_{name}")
                for name in sums
            ],
            *[
                F.sum(f"_sum_{name}").over(group_window).alias(f"_whole_{name}")
                for name in sums
            ],
        )
        .filter(F.col("_pieces") > 1)
    )


def _join_piece_aggregates(
    sliced_df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join the per-piece aggregates. The struct join key makes the join null-safe."""
    return sliced_df.join(
        F.broadcast(aggregates_df),
        F.struct(_SLICE_COL, *keys) == F.col(_PIECE_COL),
        "left",
    )


def _string_agg_columns(text_col: str, separator: str) -> list[Column]:
    return [
        F.count(text_col).alias("entries"),
        F.array_join(F.sort_array(F.collect_list(text_col)), separator).alias("listed"),
    ]
