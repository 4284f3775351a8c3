"""Skew-aware partitioning that separates out hot keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tenderloom.session import materialize_with_metrics

# After repartitioning by key, each task does the work of several stages, so halve the usual partition size.
_TASKS_PER_PARTITION = 2


def split_hot_keys(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into regular-key rows, repartitioned by key, and hot-key rows, left unshuffled.

    Aggregations and windows over a regular key then need no further shuffle. A key is hot if it has
    more than half the rows of an average task. This guarantees fewer than two hot keys per task
    regardless of data size, and only the list of hot keys is broadcast. A null key is never hot.
    """
    num_tasks = _TASKS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts, metrics = materialize_with_metrics(
        df.groupBy(*key_cols).count(), rows=F.sum("count")
    )
    hot_keys = broadcast(
        key_counts.filter(col("count") * 2 * num_tasks > metrics["rows"]).select(
            *key_cols
        )
    )
    regular_rows = df.join(hot_keys, list(key_cols), "left_anti")
    return regular_rows.repartition(num_tasks, *key_cols), df.join(
        hot_keys, list(key_cols), "left_semi"
    )
