"""Skew-resistant window operations on ordered, keyed sequences.

A window partitioned only by key would sort a hot key in a single task. Instead, rows are split into
bounded blocks by their unique sequence number. Blocks are processed in parallel, and the per-key
window runs over just one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    last,
    max_by,
    min_by,
    shiftright,
    struct,
)

from tenderloom.operators.joins import join_dimension
from tenderloom.session import materialize

# A block covers 2**22 consecutive sequence numbers.
BLOCK_BITS = 22


def number_consecutive_runs(
    df: DataFrame,
    key_col: str,
    order_col: str,
    value_cols: Sequence[str],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Number each key's runs of consecutive rows with equal `value_cols`, using null-safe equality.

    Adds `stretch`, the 1-based run number, and `stretches`, the total number of runs for the key.
    """
    value_struct = struct(*value_cols)
    block_window = Window.partitionBy(key_col, "_block").orderBy(order_col)
    local_runs = materialize(
        df.withColumn("_block", shiftright(order_col, block_bits))
        .withColumn("_previous", lag(value_struct).over(block_window))
        .withColumn(
            "_local",
            count_if(~value_struct.eqNullSafe(col("_previous"))).over(block_window),
        )
    )

    key_window = Window.partitionBy(key_col).orderBy("_block")
    full_key_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    continues_previous_run = col("first").eqNullSafe(lag("last").over(key_window))
    offsets = (
        local_runs.groupBy(key_col, "_block")
        .agg(
            min_by(value_struct, order_col).alias("first"),
            max_by(value_struct, order_col).alias("last"),
            F.max("_local").alias("inside"),
        )
        .withColumn("opened", col("inside") - continues_previous_run.cast("int"))
        .select(
            key_col,
            "_block",
            (F.sum("opened").over(key_window) - col("inside")).alias("_offset"),
            F.sum("opened").over(full_key_window).alias("stretches"),
        )
    )
    return join_dimension(local_runs, offsets, [key_col, "_block"]).selectExpr(
        *df.columns, "_offset + _local AS stretch", "stretches"
    )


def forward_fill(
    df: DataFrame,
    key_col: str,
    order_col: str,
    value_cols: Sequence[str],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Fill nulls in `value_cols` with the last preceding non-null value for the same key."""
    block_window = Window.partitionBy(key_col, "_block").orderBy(order_col)
    filled_blocks = materialize(
        df.withColumn("_block", shiftright(order_col, block_bits)).withColumns(
            {
                name: last(name, ignorenulls=True).over(block_window)
                for name in value_cols
            }
        )
    )

    preceding_window = (
        Window.partitionBy(key_col)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_values = (
        filled_blocks.groupBy(key_col, "_block")
        .agg(*[max_by(name, order_col).alias(name) for name in value_cols])
        .withColumns(
            {
                f"_earlier_{name}": last(name, ignorenulls=True).over(preceding_window)
                for name in value_cols
            }
        )
        .drop(*value_cols)
    )
    fill_exprs = {name: coalesce(name, f"_earlier_{name}") for name in value_cols}
    return (
        join_dimension(filled_blocks, preceding_values, [key_col, "_block"])
        .withColumns(fill_exprs)
        .selectExpr(*df.columns)
    )
