"""Top-N and row numbering helpers that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    monotonically_increasing_id,
    negative,
    row_number,
    shiftright,
    struct,
    when,
)

from tenderloom.session import materialize

SortOrder = Sequence[Column | str]

# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `place`.

    For `n` up to 1,000, Spark applies the limit both before and after the shuffle, so a skewed group
    shuffles only `n` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(f"place <= {n:d}")


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group. Handles skew in the same way as `top_n_per_group`."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def top_n_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first `n` rows in sort order, numbered from 1 in a leading `place` column."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")


def argmax(value_col: str, score_col: str) -> Column:
    """Aggregate to the non-null value with the highest score, breaking ties by the smallest value."""
    return F.min(when(isnotnull(value_col), struct(negative(score_col), value_col)))[
        value_col
    ]


def add_row_index(df: DataFrame, order_by: SortOrder, index_col: str) -> DataFrame:
    """Add a global zero-based row index. `order_by` must not produce ties.

    Range partitions are numbered in parallel, and only their row counts are moved to a single partition.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright("_id", _ROW_BITS))
    preceding_row_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        sorted_df.groupBy("_range")
        .count()
        .select("_range", preceding_row_count.alias("_offset"))
    )
    # The offsets are safe to broadcast: there is one row per partition.
    return (
        sorted_df.join(broadcast(offsets), "_range")
        .withColumn(index_col, col("_offset") + col("_id") % 2**_ROW_BITS)
        .drop("_id", "_range", "_offset")
    )
