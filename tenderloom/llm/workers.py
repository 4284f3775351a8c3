"""Spark session setup for operators that run NumPy on Python workers."""

import io
import threading
import zipfile
from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession

from tenderloom.session import configure_session, new_scratch_dir
from tenderloom.sources.files import get_file_system, to_hadoop_path

# A task needs about 20 times the size of its text batch in working memory.
BATCH_BYTES = 2 * 2**20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-code.zip"
_PACKAGE_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size and make this package importable on Python workers."""
    configure_session(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )
    with _PACKAGE_LOCK:
        # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            _distribute_package(spark)
    return spark


def _distribute_package(spark: SparkSession) -> None:
    path = f"{new_scratch_dir(spark)}/{_ARCHIVE_NAME}"
    with closing(
        get_file_system(spark, path).create(to_hadoop_path(spark, path))
    ) as stream:
        stream.write(_zip_package())
    spark.sparkContext.addPyFile(path)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    return buffer.getvalue()
