"""Transactional storage for tables persisted between runs, backed by plain Parquet directories.

Parquet files cannot be updated in place, and a job may fail at any time. Every write therefore goes
to a new directory, and a step commits by adding one commit log entry that lists each table's current
directories. Readers see the previous snapshot until the commit, and all of the changes after it.
Table data is never overwritten or deleted.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, reduce
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from tenderloom.operators.ranking import first_per_group
from tenderloom.schemas import INPUT_TABLES, Schema
from tenderloom.session import configure_session, new_scratch_dir
from tenderloom.sources.delivery import (
    StagedOutput,
    copy_single_part_file,
    make_run_name,
)
from tenderloom.sources.files import READ_OPTIONS, WRITE_OPTIONS
from tenderloom.sources.inputs import detect_input_format, get_input_path
from tenderloom.sources.journal import CommitLog

log = logging.getLogger(__name__)

# Maximum number of upsert patches a table can accumulate before it is compacted.
MAX_PATCHES = 8

# Tiered compaction merges this many appended directories per level, keeping the directory count logarithmic.
FOLDERS_PER_MERGE = 8

_MERGED_MARKER = "-merged-"


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modifies a table that this step is rewriting. The step is safe to retry."""


@dataclass(frozen=True)
class TableManifest:
    """The schema and data files of a table.

    Attributes:
        columns: Column names mapped to Spark types. Columns missing from older files read as null.
        folders: Data directories, relative to the store root.
        includes_input: Whether the table includes the input table of the same name.
        patches: Upsert directories, oldest first. Their rows replace earlier rows with the same `key`.
    """

    columns: dict[str, str]
    folders: list[str] = field(default_factory=list)
    includes_input: bool = False
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    format: str = "parquet"


# Maps a table's manifest at commit time to its manifest after a write.
ManifestUpdate = Callable[[TableManifest], TableManifest]


class Store:
    """A consistent snapshot of all tables: the inputs in `data_dir` plus the changes in `store_dir`.

    If `store_dir` is omitted, changes are written to a new scratch directory.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self.data_dir = data_dir
        self._store_dir = store_dir
        self._number = 0
        self._layouts: dict[str, TableManifest] = {}
        self._last_entry: dict[str, Any] | None = None
        if store_dir:
            self._catch_up()

    @cached_property
    def root(self) -> str:
        """The directory that changes are written to."""
        return self._store_dir or new_scratch_dir(self.spark)

    @property
    def tables(self) -> list[str]:
        """The sorted names of all input tables and tables written by jobs."""
        return sorted(INPUT_TABLES | self._layouts)

    def read(self, table: str, with_input: bool = True) -> DataFrame:
        """Read a table. If `with_input` is False, return only the rows written by jobs."""
        manifest = self._layout(table)
        if not manifest.columns:
            raise KeyError(f"no job has written a table named {table!r}")
        return self._scan(
            table, manifest if with_input else replace(manifest, includes_input=False)
        )

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table, or return an empty DataFrame with `schema` if the table does not exist yet."""
        return (
            self.read(table)
            if table in self.tables
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def paths(self, table: str) -> list[str]:
        """Return the paths of a table's current files and directories."""
        manifest = self._layout(table)
        return self._base_paths(table, manifest) + [
            f"{self.root}/{patch}" for patch in manifest.patches
        ]

    def format(self, table: str) -> str:
        """Return the file format of a table."""
        return self._layout(table).format

    def step(self, name: str, run_id: str | None = None) -> "Step":
        """Begin a transaction. The step is marked `done` if it was already committed under `run_id`."""
        self._complete_last_step()
        version = self._finished_as(name, run_id)
        return Step(
            self,
            name,
            run_id,
            (
                self._journal.read(version)
                if version and version <= self._number
                else None
            ),
        )

    def publish(
        self, table: str, rows: DataFrame, run_id: str | None = None, **options: Any
    ) -> DataFrame:
        """Replace a table in its own transaction; see `Step.replace`."""
        step = self.step(f"replace {table}", run_id)
        if not step.done:
            step.replace(table, rows, **options)
            step.commit()
        return step.written(table)

    def report(
        self,
        table: str,
        rows: DataFrame,
        run_id: str | None = None,
        format: str = "csv",
    ) -> DataFrame:
        """Replace a report in its own transaction; see `Step.report`."""
        step = self.step(f"replace {table}", run_id)
        if not step.done:
            step.report(table, rows, format)
            step.commit()
        return step.written(table)

    def history(self, limit: int = 20) -> list[dict[str, Any]]:
        """Return the most recently committed steps and their metrics, oldest first."""
        versions = range(max(self._number - limit, 0) + 1, self._number + 1)
        return [
            {key: entry[key] for key in ("step", "run_id", "metrics")}
            for entry in map(self._journal.read, versions)
        ]

    @cached_property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/_journal")

    def _layout(self, table: str) -> TableManifest:
        if table in self._layouts:
            return self._layouts[table]
        if table in INPUT_TABLES:
            format = detect_input_format(self.spark, self.data_dir, table)
            return TableManifest(
                INPUT_TABLES[table].types, includes_input=True, format=format
            )
        return TableManifest({})

    def _base_paths(self, table: str, manifest: TableManifest) -> list[str]:
        input_paths = (
            [get_input_path(self.data_dir, table, manifest.format)]
            if manifest.includes_input
            else []
        )
        return input_paths + [f"{self.root}/{folder}" for folder in manifest.folders]

    def _scan(self, table: str, manifest: TableManifest) -> DataFrame:
        reader = self.spark.read.format(manifest.format).schema(
            Schema(manifest.columns).ddl
        )
        rows = reader.options(**READ_OPTIONS[manifest.format]).load(
            self._base_paths(table, manifest)
        )
        if manifest.patches:
            patches = [
                reader.load(f"{self.root}/{folder}").withColumn(
                    "_patch", lit(patch_index)
                )
                for patch_index, folder in enumerate(manifest.patches)
            ]
            latest_updates = first_per_group(
                reduce(DataFrame.union, patches), manifest.key, [desc("_patch")]
            )
            rows = rows.join(latest_updates, manifest.key, "left_anti").unionByName(
                latest_updates.drop("_patch")
            )
        return rows.selectExpr(*manifest.columns)

    def _catch_up(self) -> None:
        version = self._journal.last_number()
        if version > self._number:
            entry = self._journal.read(version)
            self._number = version
            self._layouts = {
                table: TableManifest(**manifest)
                for table, manifest in entry["tables"].items()
            }
            self._last_entry = entry

    def _finished_as(self, name: str, run_id: str | None) -> int | None:
        return (
            None
            if run_id is None or not self._number
            else self._journal.find(make_run_name(name, run_id))
        )

    def _complete_last_step(self) -> None:
        """Run post-commit actions. If the committing job fails first, the next step of any job runs them."""
        if entry := self._last_entry:
            for delivery in entry.get("deliveries", []):
                StagedOutput(**delivery).complete(self.spark, self.root)
            if entry["run_id"] is not None:
                self._journal.name(
                    self._number, make_run_name(entry["step"], entry["run_id"])
                )
            self._last_entry = None

    def _commit(
        self, commit_info: dict[str, Any], updates: dict[str, ManifestUpdate]
    ) -> None:
        """Append a commit log entry, rebasing the updates onto any concurrent commits."""
        name = commit_info["step"]
        run_id = commit_info["run_id"]
        while True:
            self._catch_up()
            self._complete_last_step()
            if self._finished_as(name, run_id):
                raise ConcurrentModificationError(
                    f"another attempt has finished {name} for {run_id}"
                )
            manifests = self._layouts | {
                table: update(self._layout(table)) for table, update in updates.items()
            }
            entry = commit_info | {
                "tables": {
                    table: asdict(manifest) for table, manifest in manifests.items()
                }
            }
            if self._journal.add(self._number + 1, entry):
                self._number, self._layouts, self._last_entry = (
                    self._number + 1,
                    manifests,
                    entry,
                )
                self._complete_last_step()
                return


class Step:
    """A multi-table transaction whose writes become visible atomically on `commit`.

    Each write returns a DataFrame backed by the new files, so later writes in the step can reuse
    it without recomputation. Different tables may be written from different threads.
    The write methods share two options:

    * `notes` lists run metadata columns. They are written and returned, but are not added to
      the table schema.
    * `measures` are aggregates observed during the write and added to `metrics`.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        run_id: str | None,
        commit_info: dict[str, Any] | None,
    ) -> None:
        self.name = name
        self.done = commit_info is not None
        self._store, self._root = store, store.root
        self._receipt = commit_info or {
            "step": name,
            "run_id": run_id,
            "metrics": {},
            "written": {},
            "deliveries": [],
        }
        self._changes: dict[str, ManifestUpdate] = {}

    @property
    def metrics(self) -> dict[str, Any]:
        """The metrics recorded by this step."""
        return self._receipt["metrics"]

    def written(self, table: str) -> DataFrame:
        """Return the rows this step wrote to a table, even if they were committed by an earlier attempt."""
        return self._store._scan(
            table, TableManifest(**self._receipt["written"][table])
        )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        *,
        notes: Sequence[str] = (),
        measures: dict[str, Column] | None = None,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
    ) -> DataFrame:
        """Replace the contents of the table with `rows`."""
        written = self._write(table, rows, measures, partition_by, format)
        self._rewrite(
            table, replace(written, columns=_drop_columns(written.columns, notes))
        )
        return self.written(table)

    def append(
        self,
        table: str,
        rows: DataFrame,
        *,
        notes: Sequence[str] = (),
        measures: dict[str, Column] | None = None,
        format: str = "parquet",
        blind: bool = False,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append `rows` without rewriting the table.

        By default, any concurrent change to the table is a conflict, since `rows` may depend on its
        contents. Set `blind` when they do not, so that multiple jobs can append concurrently.
        Earlier appends are periodically compacted and sorted by `sort_by` to enable data skipping.
        """
        written = self._write(table, rows, measures, (), format)
        source_folders, compacted_folders = self._merge_appends(table, sort_by)

        def apply_append(current: TableManifest) -> TableManifest:
            columns = current.columns | _drop_columns(written.columns, notes)
            folders = current.folders
            if set(source_folders) <= set(folders):
                folders = [
                    folder for folder in folders if folder not in source_folders
                ] + compacted_folders
            return replace(
                current,
                columns=columns,
                folders=folders + written.folders,
                format=format,
            )

        if blind:
            self._changes[table] = apply_append
        else:
            self._rewrite(table, apply_append(self._store._layout(table)))
        return self.written(table)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        *,
        notes: Sequence[str] = (),
        measures: dict[str, Column] | None = None,
    ) -> DataFrame:
        """Insert `rows`, replacing existing rows with the same key. Writes only `rows` unless compaction is due."""
        written = self._write(table, rows, measures, (), "parquet")
        current = self._store._layout(table)
        columns = current.columns | _drop_columns(written.columns, notes)
        if not current.columns:
            manifest = replace(written, columns=columns)
        else:
            manifest = replace(
                current,
                columns=columns,
                patches=current.patches + written.folders,
                key=list(key),
            )
        if len(manifest.patches) > MAX_PATCHES:
            manifest = self._save(
                table, self._store._scan(table, manifest), (), "parquet"
            )
        self._rewrite(table, manifest)
        return self.written(table)

    def report(self, table: str, rows: DataFrame, format: str = "csv") -> DataFrame:
        """Replace a table and export it to `reports/<table>.<format>` as one file, or a directory for Parquet."""
        self.replace(
            table, rows if format == "parquet" else rows.coalesce(1), format=format
        )
        return self._deliver(table, f"reports/{table}.{format}")

    def send(self, message: DataFrame) -> DataFrame:
        """Append a one-row message to the `outbox` table and export it to a per-run JSON file in `outbox/`."""
        self.append("outbox", message.coalesce(1), format="json", blind=True)
        run_name = make_run_name(self.name, self._receipt["run_id"] or uuid.uuid4().hex)
        return self._deliver("outbox", f"outbox/{run_name}.json")

    def clear(self, table: str) -> None:
        """Truncate a table, preserving its schema."""
        self._rewrite(table, TableManifest(self._store._layout(table).columns))

    def commit(self, **metrics: Any) -> None:
        """Commit all writes atomically and record `metrics` in the commit log."""
        self.metrics.update(metrics)
        self._store._commit(self._receipt, self._changes)
        self.done = True
        log.info(
            "%s finished in %s: %s", self._receipt["step"], self._root, self.metrics
        )

    def _deliver(self, table: str, target_path: str) -> DataFrame:
        written = TableManifest(**self._receipt["written"][table])
        root = self._root
        staging_path = f"{written.folders[0]}-copy"
        if written.format == "parquet":
            self.written(table).write.parquet(f"{root}/{staging_path}")
        else:
            copy_single_part_file(
                self._store.spark,
                f"{root}/{written.folders[0]}",
                f"{root}/{staging_path}",
            )
        self._receipt["deliveries"].append(
            asdict(StagedOutput(staging_path, target_path))
        )
        return self.written(table)

    def _merge_appends(
        self, table: str, sort_by: Sequence[str]
    ) -> tuple[list[str], list[str]]:
        """Compact the lowest level that has enough directories, if any. Return the source and output directories."""
        manifest = self._store._layout(table)
        for level, group in groupby(
            sorted(manifest.folders, key=_get_merge_count), _get_merge_count
        ):
            if len(folders := list(group)) >= FOLDERS_PER_MERGE:
                rows = self._store._scan(
                    table,
                    TableManifest(manifest.columns, folders, format=manifest.format),
                )
                compacted = (
                    rows.orderBy(*sort_by) if sort_by else rows.hint("rebalance")
                )
                return (
                    folders,
                    self._save(
                        table,
                        compacted,
                        (),
                        manifest.format,
                        f"{_MERGED_MARKER}{level + 1}",
                    ).folders,
                )
        return [], []

    def _rewrite(self, table: str, manifest: TableManifest) -> None:
        expected = self._store._layout(table)

        def replace_if_unchanged(current: TableManifest) -> TableManifest:
            if current != expected:
                raise ConcurrentModificationError(
                    f"{table} changed while {self.name} was running"
                )
            return manifest

        self._changes[table] = replace_if_unchanged

    def _write(
        self,
        table: str,
        rows: DataFrame,
        measures: dict[str, Column] | None,
        partition_by: Sequence[str],
        format: str,
    ) -> TableManifest:
        if self.done or table in self._changes:
            raise ValueError(
                f"a step writes {table} at most once, and before it commits"
            )
        observation = Observation()
        if measures:
            rows = rows.observe(
                observation, *[expr.alias(name) for name, expr in measures.items()]
            )
        written = self._save(table, rows, partition_by, format)
        if measures:
            self.metrics.update(observation.get)
        self._receipt["written"][table] = asdict(written)
        return written

    def _save(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        format: str,
        suffix: str = "",
    ) -> TableManifest:
        folder = f"tables/{table}/{self._store._number + 1:010d}-{uuid.uuid4().hex[:12]}{suffix}"
        writer = rows.write.format(format).options(**WRITE_OPTIONS[format])
        writer.save(f"{self._root}/{folder}", partitionBy=list(partition_by) or None)
        return TableManifest(dict(rows.dtypes), [folder], format=format)


def _get_merge_count(folder: str) -> int:
    return int(folder.partition(_MERGED_MARKER)[2] or 0)


def _drop_columns(columns: dict[str, str], names: Sequence[str]) -> dict[str, str]:
    return {name: dtype for name, dtype in columns.items() if name not in names}
