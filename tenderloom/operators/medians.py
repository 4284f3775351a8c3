"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    isnotnull,
    lag,
    lit,
    log,
    row_number,
)

from tenderloom.functions.numbers import mean_price
from tenderloom.operators.hot_keys import split_hot_keys
from tenderloom.operators.joins import join_dimension

# Each bucket spans a price range of about 3 percent, so the full `MONEY` range fits in 1,500 buckets.
_BUCKETS_PER_LOG_UNIT = 32


def compute_median_price(
    df: DataFrame,
    key_cols: Sequence[str],
    aggregates: Sequence[Column] = (),
    **distinct_counts: str,
) -> DataFrame:
    """Compute `median_price`, the exact median of a positive `price` per non-null key, rounded half up to cents.

    Except for hot keys, rows are shuffled only once, and additional metrics can reuse that shuffle:
    `aggregates` are aggregate expressions, and each `distinct_counts` entry counts a column's distinct non-null values.
    """
    valid_rows = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in key_cols))
    regular_rows, hot_rows = split_hot_keys(valid_rows, key_cols)
    hot_key_stats = _median_by_histogram(hot_rows, key_cols)
    if aggregates or distinct_counts:
        counts = [
            count_distinct(source_col).alias(name)
            for name, source_col in distinct_counts.items()
        ]
        hot_key_stats = (
            hot_rows.groupBy(*key_cols)
            .agg(*aggregates, *counts)
            .join(hot_key_stats, list(key_cols))
        )
    return _median_by_sorting(
        regular_rows, key_cols, aggregates, distinct_counts
    ).unionByName(hot_key_stats)


def _median_by_sorting(
    df: DataFrame,
    key_cols: Sequence[str],
    aggregates: Sequence[Column],
    distinct_counts: dict[str, str],
) -> DataFrame:
    """Compute the median and additional aggregates for groups small enough to sort in one task."""
    # Sorting uses less memory here than `count_distinct`, which buffers every aggregate per distinct value.
    for name, source_col in distinct_counts.items():
        previous = lag(source_col).over(
            Window.partitionBy(*key_cols).orderBy(source_col)
        )
        df = df.withColumn(
            f"_adds_to_{name}",
            isnotnull(source_col) & ~previous.eqNullSafe(col(source_col)),
        )
    counts = [count_if(f"_adds_to_{name}").alias(name) for name in distinct_counts]

    window = Window.partitionBy(*key_cols).orderBy("price")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {"_rank": row_number().over(window), "_size": count("*").over(full_window)}
    )
    low = expr("max(price) FILTER (WHERE _rank = (_size + 1) div 2)")
    high = expr("max(price) FILTER (WHERE _rank = _size div 2 + 1)")
    return ranked.groupBy(*key_cols).agg(
        *aggregates, *counts, mean_price(low + high, lit(2)).alias("median_price")
    )


def _median_by_histogram(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute the median for a small number of hot keys.

    Spark's built-in median collects a group's values in one task. Instead, a coarse histogram locates
    the two middle ranks, and only the distinct prices in the buckets containing them are shuffled.
    Those buckets, at most two per group, are broadcast.
    """
    bucketed = df.select(
        *key_cols, "price", floor(log("price") * _BUCKETS_PER_LOG_UNIT).alias("bucket")
    )
    bucket_key = [*key_cols, "bucket"]

    window = Window.partitionBy(*key_cols).orderBy("bucket")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_buckets = (
        bucketed.groupBy(*bucket_key)
        .count()
        .withColumns(
            {
                "below": F.sum("count").over(window) - col("count"),
                "size": F.sum("count").over(full_window),
            }
        )
        .selectExpr(
            *bucket_key,
            "count",
            "(size + 1) div 2 - below AS low_rank",
            "size div 2 + 1 - below AS high_rank",
        )
        .filter("low_rank <= count AND high_rank >= 1")
        .drop("count")
    )

    ranked_prices = (
        join_dimension(bucketed, broadcast(median_buckets), bucket_key)
        .groupBy(*bucket_key, "low_rank", "high_rank", "price")
        .count()
        .withColumn(
            "last_rank",
            F.sum("count").over(Window.partitionBy(*bucket_key).orderBy("price")),
        )
    )
    low, high = (
        expr(
            f"max(price) FILTER (WHERE {rank} > last_rank - count AND {rank} <= last_rank)"
        )
        for rank in ("low_rank", "high_rank")
    )
    return ranked_prices.groupBy(*key_cols).agg(
        mean_price(low + high, lit(2)).alias("median_price")
    )
