"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
)

from tenderloom.session import materialize_with_metrics

# Maximum size in bytes for an explicit broadcast, as measured in an earlier pass.
BROADCAST_LIMIT = 64 * 2**20

# Per-row overhead in a broadcast table, excluding the column values.
_ROW_OVERHEAD_BYTES = 48


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension with few rows per key.

    Spark broadcasts the dimension only if it is small enough. Otherwise adaptive query execution
    splits the skewed fact partitions across tasks, but only if both sides come directly from a
    shuffle, which a dimension just grouped by the join key does not. Wrapping the key in an identity
    expression hides that partitioning from the planner and forces a separate shuffle of the dimension.
    """
    rekeyed_dimension = dimension.withColumns(
        {name: expr(f"greatest({name}, {name})") for name in key_cols}
    )
    return facts.join(rekeyed_dimension, list(key_cols), how)


def fits_broadcast(rows: int, value_bytes: int) -> bool:
    """Return whether `rows` rows with values totaling `value_bytes` fit within the broadcast limit."""
    return rows * _ROW_OVERHEAD_BYTES + value_bytes <= BROADCAST_LIMIT


def materialize_with_keys(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Materialize a subset and return it with its keys, for use in a semi-join against a large table.

    The planner estimates a subset's size from its source table and would shuffle the large table even
    for a few keys. To avoid this, the keys are measured here and broadcast if they fit within the limit.
    """
    key_bytes = coalesce(F.sum(octet_length(concat_ws("", *key_cols))), lit(0))
    df, metrics = materialize_with_metrics(df, rows=count("*"), value_bytes=key_bytes)
    keys = df.select(*key_cols)
    return df, broadcast(keys) if fits_broadcast(**metrics) else keys.distinct()


def filter_by_keys(
    table: DataFrame, subset: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter a large table to rows whose key occurs in `subset`, which is usually, but not always, small."""
    _, keys = materialize_with_keys(subset.select(*key_cols).distinct(), key_cols)
    return join_dimension(table, keys, key_cols, "left_semi")
