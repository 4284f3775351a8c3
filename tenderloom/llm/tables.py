"""Input tables, intermediate ones in the shared folder, and the few ways in which bounded data leaves the cluster."""

import json
import math
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, from_json, lit, pmod, xxhash64

from tenderloom.llm.arrays import (
    VECTOR_SLICE_SCHEMA,
    sum_vector_slices,
    to_vector_slices,
)
from tenderloom.operators.joins import fits_broadcast
from tenderloom.session import changed_settings, configure_session, new_scratch_dir
from tenderloom.sources.files import get_file_system, to_hadoop_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MaterializedTable:
    """A table that survives executor loss, with the metrics observed while writing it."""

    rows: DataFrame
    count: int
    value_bytes: int
    measures: dict[str, Any]
    _folder: str

    @property
    def sized(self) -> DataFrame:
        """The DataFrame, with a broadcast join hint if its measured size is small enough."""
        return (
            broadcast(self.rows)
            if fits_broadcast(self.count, self.value_bytes)
            else self.rows
        )

    def discard(self) -> None:
        """Delete the directory written by `save`. Call only when no query plan still reads from it."""
        spark = self.rows.sparkSession
        get_file_system(spark, self._folder).delete(
            to_hadoop_path(spark, self._folder), True
        )


def save(
    df: DataFrame, extra_bytes: Column | None = None, **metrics: Column
) -> MaterializedTable:
    """Compute a frame once into a new folder under `spark.checkpoint.dir`, and release its shuffle files.

    `extra_bytes` is what a row's strings and arrays take; it is needed if the table is used as `sized`.
    """
    spark = configure_session(df.sparkSession)
    path = new_scratch_dir(spark)
    observation = Observation()
    row_bytes = lit(8 * len(df.columns)) + (0 if extra_bytes is None else extra_bytes)
    aggregates = {"count": F.count("*"), "value_bytes": F.sum(row_bytes), **metrics}
    observed_df = df.observe(
        observation, *[value.alias(name) for name, value in aggregates.items()]
    )
    with changed_settings(spark, {_SHUFFLE_CLEANUP_CONF: True}):
        observed_df.write.parquet(path, compression="zstd")
    metric_values = dict(observation.get)
    saved_df = spark.read.schema(df.schema).parquet(path)
    return MaterializedTable(
        saved_df,
        metric_values.pop("count"),
        metric_values.pop("value_bytes") or 0,
        metric_values,
        path,
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from its Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given Spark type."""
    return from_json(lit(json.dumps(value)), data_type)


def compute_num_partitions(
    spark: SparkSession, num_rows: int, rows_per_task: int
) -> int:
    """Return the partition count needed for `rows_per_task`, but at least the default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / rows_per_task)
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by the hash of `key`, so the result is independent of partitioning."""
    hash_fraction = pmod(xxhash64(key, lit("sample")), lit(2**40)) / 2**40
    # Prefilter to avoid sending `max_rows` rows from every partition to the final merge.
    candidates = df.filter(hash_fraction * df.count() < 2 * max_rows + 100)
    return candidates.orderBy(hash_fraction).limit(max_rows)


def sum_vectors(slices: DataFrame, length: int) -> np.ndarray:
    """Sum fixed-length vectors emitted with `to_vector_slices`, reducing each slice in a single task."""
    sums = slices.repartition("start").mapInArrow(
        lambda batches: [to_vector_slices(sum_vector_slices(batches, length))],
        VECTOR_SLICE_SCHEMA,
    )
    return sum_vector_slices(sums.toArrow().to_batches(), length)
