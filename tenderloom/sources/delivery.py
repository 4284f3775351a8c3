"""Publish files to fixed paths for external consumers: messages in `outbox/` and reports in `reports/`.

A step stages its files before committing and renames them to their final paths only after the
commit, so consumers never see output from an aborted attempt.
"""

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tenderloom.sources.files import exists, get_file_system, to_hadoop_path


@dataclass(frozen=True)
class StagedOutput:
    """The staging and destination paths of a file or directory, both relative to the store root."""

    staged: str
    address: str

    def complete(self, spark: SparkSession, root: str) -> None:
        """Idempotently move the output to its destination, backing up existing output next to the staging path."""
        staged_path = f"{root}/{self.staged}"
        target_path = f"{root}/{self.address}"
        if not exists(spark, staged_path):
            return
        if exists(spark, target_path):
            _rename(spark, target_path, f"{staged_path}-predecessor")
        _rename(spark, staged_path, target_path)


def make_run_name(step_name: str, run_id: str) -> str:
    """Build a readable file name that is unique to the step and run."""
    digest = hashlib.sha256(f"{step_name}\0{run_id}".encode()).hexdigest()
    return (
        f"{re.sub('[^A-Za-z0-9_]+', '-', f'{step_name} {run_id}')[:120]}-{digest[:16]}"
    )


def copy_single_part_file(spark: SparkSession, folder: str, target: str) -> None:
    """Copy the part file of a small, single-partition table to `target`."""
    fs = get_file_system(spark, folder)
    (part_file,) = fs.globStatus(to_hadoop_path(spark, f"{folder}/part-*"))
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    copy(
        fs, part_file.getPath(), fs, to_hadoop_path(spark, target), False, fs.getConf()
    )


def _rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` unless `target` exists, as a concurrent job may have already published the same output."""
    fs = get_file_system(spark, source)
    target_path = to_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if (
        not fs.exists(target_path)
        and not fs.rename(to_hadoop_path(spark, source), target_path)
        and not fs.exists(target_path)
    ):
        raise OSError(f"cannot rename {source} to {target}")
