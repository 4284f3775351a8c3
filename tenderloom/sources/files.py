"""File format options and Hadoop file system helpers."""

from typing import Any

from pyspark.sql import SparkSession

# Preserve whitespace, quotes and line breaks when reports are opened in a spreadsheet.
_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

WRITE_OPTIONS: dict[str, dict[str, Any]] = {"parquet": {}, "json": {}, "csv": _CSV}

READ_OPTIONS: dict[str, dict[str, Any]] = {
    "parquet": {},
    # Fail on malformed records, which would otherwise be silently parsed as all-null rows.
    "json": {"mode": "FAILFAST"},
    # Use a sentinel nullValue so that unquoted empty fields read as null while `""` stays an empty string.
    "csv": _CSV | {"multiLine": True, "nullValue": "\0"},
}


def to_hadoop_path(spark: SparkSession, path: str) -> Any:
    """Convert a path string to a Hadoop `Path`."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_file_system(spark: SparkSession, path: str) -> Any:
    """Return the Hadoop `FileSystem` for a path, using the session's credentials and configuration."""
    return to_hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    return get_file_system(spark, path).exists(to_hadoop_path(spark, path))
