"""Read-only input tables, stored as files or directories at `<data_dir>/<table>.<format>`."""

from pyspark.sql import DataFrame, SparkSession

from tenderloom.schemas import FEEDS, INPUT_TABLES
from tenderloom.sources.files import READ_OPTIONS, exists


def get_input_path(data_dir: str, table: str, format: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.{format}"


def detect_input_format(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return "json" if the table is a feed landed as JSON Lines, otherwise "parquet"."""
    return (
        "json"
        if table in FEEDS and exists(spark, get_input_path(data_dir, table, "json"))
        else "parquet"
    )


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    format = detect_input_format(spark, data_dir, table)
    reader = (
        spark.readStream.format(format)
        .schema(INPUT_TABLES[table].ddl)
        .options(**READ_OPTIONS[format])
    )
    # By default, Spark ignores late files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a literal path to be a directory; a glob also matches a single file.
    return reader.load(get_input_path(data_dir, "{" + table + "}", format))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before CPU-intensive processing.

    Compressed JSON and free text fit into a few row groups, each of which is read by a single task.
    A scan with enough partitions to use most cores is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
