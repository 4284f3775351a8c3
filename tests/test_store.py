"""Tests for the store's guarantees: atomic commits, idempotent retries and no lost updates."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from tenderloom.session import changed_settings, get_checkpoint_dir, materialize
from tenderloom.sources.delivery import StagedOutput
from tenderloom.sources.store import MAX_PATCHES, ConcurrentModificationError
from tests.world import values


def test_writes_become_visible_atomically_on_commit(world, spark):
    world.store.publish("first", spark.range(1))
    step = world.store.step("job")
    step.replace("first", spark.range(2))
    step.append("second", spark.range(3))
    assert values(world.store.read("first"), "id") == [0]
    assert "second" not in world.store.tables
    step.commit()
    assert [world.store.read(table).count() for table in ("first", "second")] == [2, 3]


def test_retried_step_returns_original_output_after_later_runs(world, spark):
    for run_id, row_count in (("monday", 2), ("tuesday", 5)):
        step = world.store.step("job", run_id)
        step.replace(
            "table",
            spark.range(row_count).withColumn("note", lit(run_id)),
            notes=["note"],
        )
        step.commit(rows=row_count)
    retry = world.store.step("job", "monday")
    assert retry.done and retry.metrics == {"rows": 2}
    assert values(retry.written("table")) == [(0, "monday"), (1, "monday")]
    assert world.store.read("table").columns == ["id"]
    assert (
        not world.store.step("job").done
        and not world.store.step("other job", "monday").done
    )


def test_append_does_not_modify_input_files(world):
    world.land("chat_history", [{"seq": 1}])
    files_before = {
        path: path.read_bytes() for path in Path(world.data_dir).glob("*/*")
    }
    step = world.store.step("job")
    step.append(
        "chat_history",
        world.store.read("chat_history").withColumn("seq", col("seq") + 1),
    )
    step.commit()
    assert values(world.store.read("chat_history"), "seq") == [1, 2]
    assert {
        path: path.read_bytes() for path in Path(world.data_dir).glob("*/*")
    } == files_before


def test_upserts_replace_by_key_and_are_compacted(world, spark):
    expected = {}
    for i in range(MAX_PATCHES + 4):
        rows = {i % 3: i, i + 10: None}
        step = world.store.step("job")
        step.upsert(
            "table", spark.createDataFrame(rows.items(), "key int, value int"), ["key"]
        )
        step.commit()
        expected |= rows
    assert values(world.store.read("table")) == sorted(expected.items())
    assert len(world.store.paths("table")) == 3


def test_concurrent_jobs_conflict_only_when_updates_would_be_lost(world, spark):
    world.store.publish("log", spark.range(1))
    slow, other, appender, fast = (
        world.store.step(name) for name in ("slow", "other", "appender", "fast")
    )
    slow.replace("log", spark.range(0))
    other.replace("unrelated", spark.range(5))
    appender.append("log", spark.range(20, 21), blind=True)
    fast.append("log", spark.range(10, 11))
    for step in (fast, other, appender):
        step.commit()
    with pytest.raises(ConcurrentModificationError):
        slow.commit()
    assert values(world.store.read("log"), "id") == [0, 10, 20]
    assert world.store.read("unrelated").count() == 5


def test_csv_report_round_trips_special_characters(world, spark):
    cells = [" padded ", 'a "quoted", word', "two\nlines", "кириллица"]
    world.store.publish(
        "report", spark.createDataFrame([cells], list("abcd")).coalesce(1), format="csv"
    )
    (csv_path,) = Path(*world.store.paths("report")).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [list("abcd"), cells]


def test_compaction_preserves_rows_in_single_directory(world):
    world.land("contracts", [{"reg_num": "old", "published_at": None}])
    world.land("contract_pages", [{"body": [{"reg_num": "new"}]}])
    world.run("collect_contracts")
    rows_before = values(world.store.read("contracts"))
    world.run("compact_table", table="contracts")
    assert values(world.store.read("contracts")) == rows_before
    assert len(world.store.paths("contracts")) == 1
    with pytest.raises(ValueError, match="is a feed"):
        world.run("compact_table", table="notices")


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    with changed_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with changed_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert materialize(spark.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_cluster_requires_shared_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster)


def test_retry_is_idempotent_after_many_later_runs(world):
    world.land("active_purchases", [{}])
    world.run("append_alert_log")
    store = world.store
    for i in range(600):
        store.step("append_alert_log", f"later {i}").commit()
    world.run("append_alert_log")
    assert world.store.read("alert_log").count() == 1


def test_digest_is_written_to_outbox_exactly_once_despite_failures(
    world, stop_before_commit
):
    world.land("active_purchases", [{}])
    outbox_dir = Path(world.base_run.store_dir, "outbox")
    with stop_before_commit("monitor_tenders"):
        world.run("monitor_tenders")
    with patch.object(StagedOutput, "complete", side_effect=OSError), pytest.raises(
        OSError
    ):
        world.run("monitor_tenders")
    assert not outbox_dir.exists()
    for _ in range(2):
        world.run("monitor_tenders")
        (message_path,) = outbox_dir.glob("[!.]*")
        assert message_path.name.startswith("monitor_tenders-2026-03-01")
        assert json.loads(message_path.read_text())["alert_count"] == 1


def test_reports_are_overwritten_at_stable_paths(world, spark):
    reports_dir = Path(world.base_run.store_dir, "reports")
    for count in (3, 0, 1):
        world.store.report("top", spark.range(count))
        world.store.report("export", spark.range(count), format="parquet")
        assert sorted(path.name for path in reports_dir.glob("[!.]*")) == [
            "export.parquet",
            "top.csv",
        ]
        assert (reports_dir / "top.csv").read_text().split() == [
            "id",
            *map(str, range(count)),
        ]
        assert spark.read.parquet(str(reports_dir / "export.parquet")).count() == count


def test_directory_count_stays_bounded_across_appends(world, spark):
    store = world.store
    with patch("tenderloom.sources.store.FOLDERS_PER_MERGE", 3):
        for i in range(30):
            step = store.step("job")
            step.append("table", spark.range(i, i + 1, numPartitions=1), sort_by=["id"])
            step.commit()
            assert len(store.paths("table")) <= 7
    assert values(world.store.read("table"), "id") == list(range(30))
