"""Ranking operators that avoid shuffling an entire group or table to a single task."""

from collections.abc import Sequence
from itertools import accumulate
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    rank,
    shiftright,
)

from trendmart.operators.joins import lookup_join
from trendmart.session import estimate_num_partitions
from trendmart.sources.scratch import materialize

# Bucket width for ranking integer counters; a task sorts at most this many distinct values per bucket.
COUNTER_BUCKET_WIDTH = 65_536

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_BITS = 33

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    group_cols: SortOrder,
    order_by: SortOrder,
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``output_col``.

    Spark applies the limit within each input partition before the shuffle (a partial
    ``WindowGroupLimit``), so even a heavily skewed group shuffles at most ``limit`` rows per partition.
    """
    numbered = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return numbered.filter(col(output_col) <= limit)


def first_per_group(
    df: DataFrame, group_cols: SortOrder, order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group. Unlike ``min_by`` on a struct, this allows column pruning."""
    return top_n_per_group(df, group_cols, order_by, 1, "_place").drop("_place")


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers and materialize the result. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row counts of
    the preceding partitions. The sorted partitions are materialized first because recomputing them would
    sample different range boundaries. If ``num_partitions`` is omitted, Spark chooses the partition count.
    """
    sorted_df = (
        df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(*order_by)
        if num_partitions
        else df.orderBy(*order_by)
    )
    indexed = materialize(sorted_df.withColumn("_place", monotonically_increasing_id()))
    row_number = col("_place").bitwiseAND(2**_ROW_BITS - 1) + 1
    if len(indexed.inputFiles()) > 1:
        partition_id = shiftright("_place", _ROW_BITS).cast("int")
        partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes))), initial=0
        )
        row_number += expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
            partition_id
        ]
    return indexed.select(row_number.alias(output_col), *df.columns)


def with_row_number_by_integers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Apply :func:`with_row_number` to a large, narrow DataFrame, sorted ascending by integer columns.

    Spark can sort on a single numeric key without reading the rows, which is much faster than comparing columns.
    The sort columns are therefore packed into one key, unless they contain nulls or their ranges overflow 64 bits.
    """
    row_count, *stats = df.agg(
        count("*"), *(array(count(c), F.min(c), F.max(c)) for c in order_by)
    ).first()
    num_partitions = estimate_num_partitions(df.sparkSession, row_count)
    if (
        not row_count
        or any(non_null < row_count for non_null, _, _ in stats)
        or prod(hi - lo + 1 for _, lo, hi in stats) >= 2**63
    ):
        return with_row_number(df, order_by, output_col, num_partitions)
    packed_key = lit(0)
    unpacked_cols = {}
    multiplier = 1
    for column, (_, min_value, max_value) in zip(order_by[::-1], stats[::-1]):
        span = max_value - min_value + 1
        packed_key += (col(column).cast("bigint") - min_value) * multiplier
        unpacked_cols[column] = (
            expr(f"_order div {multiplier}") % span + min_value
        ).cast(df.schema[column].dataType)
        multiplier *= span
    numbered = with_row_number(
        df.withColumn("_order", packed_key).drop(*order_by),
        ["_order"],
        output_col,
        num_partitions,
    )
    return numbered.withColumns(unpacked_cols).select(output_col, *df.columns)


def rank_distinct_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    bucket_width: int | None = None,
    top: int | None = None,
) -> DataFrame:
    """Return each group's distinct ``value_col`` values with their row count (``ties``) and descending ``rank``.

    Only distinct values are sorted, which is sufficient for scores (a few thousand values). For high-cardinality
    counters, ``bucket_width`` splits the values into buckets that are sorted independently and offset by the row
    counts of the higher buckets. If ``top`` is set, only ranks up to ``top`` are computed.
    """
    counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("ties"))
    if top is not None:
        top_values = top_n_per_group(counts, group_cols, [desc(value_col)], top, "rank")
        return top_values.withColumn(
            "rank", _count_rows_above(group_cols, value_col) + 1
        ).filter(col("rank") <= top)
    if bucket_width is None:
        return counts.withColumn("rank", _count_rows_above(group_cols, value_col) + 1)

    bucketed = counts.withColumn("band", floor(col(value_col) / bucket_width))
    bucket_sizes = bucketed.groupBy(*group_cols, "band").agg(
        F.sum("ties").alias("ties")
    )
    offsets = bucket_sizes.select(
        *group_cols, "band", _count_rows_above(group_cols, "band").alias("above_band")
    )
    return (
        bucketed.withColumn(
            "above_in_band", _count_rows_above([*group_cols, "band"], value_col)
        )
        .join(offsets, [*group_cols, "band"])
        .select(
            *group_cols,
            value_col,
            "ties",
            (col("above_band") + col("above_in_band") + 1).alias("rank"),
        )
    )


def _count_rows_above(group_cols: Sequence[str], value_col: str) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc(value_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("ties").over(window) - col("ties")


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    bucket_width: int | None = None,
    top: int | None = None,
) -> DataFrame:
    """Add SQL ``RANK()`` by descending ``value_col``, for groups too large for a window. Scans ``df`` more than once.

    See :func:`rank_distinct_values` for ``bucket_width`` and ``top``. Rows with a rank greater than ``top`` are dropped.
    """
    ranks = rank_distinct_values(df, group_cols, value_col, bucket_width, top).select(
        *group_cols, value_col, col("rank").alias(output_col)
    )
    return lookup_join(df, materialize(ranks), *group_cols, value_col)


def topic_rank(period_col: str) -> Column:
    """Return the rank by trend score within each period. Expects one row per period and topic."""
    return (
        rank()
        .over(Window.partitionBy(period_col).orderBy(desc("trend_score")))
        .cast("bigint")
    )
