"""Tests that streaming results match batch results regardless of batch boundaries, arrival order and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest

from tenderloom.plans.collection_sql import COLLECTION_PROGRESS
from tenderloom.schemas import INPUT_TABLES
from tenderloom.streaming.runner import TriggerConfig
from tests.compare import assert_matches_sql
from tests.expected import EXPECTED_SQL
from tests.messy import populate_messy_data
from tests.world import DataEnvironment, values

# Input tables for each stream, mapped to the column that defines their required arrival order (None for any order).
FEEDS = {
    "stream_contract_ingest": {"contract_pages": "page_id"},
    "stream_notice_monitor": {"notices": "arrival_id"},
    "stream_monthly_stats": {"contracts": None},
    "stream_contract_discounts": {"contracts": None, "purchase_details": None},
    "stream_niche_activity": {"notices": None},
    "stream_chat_memory": {"chat_history": None},
}
PARTS = 3


@pytest.mark.parametrize("name", FEEDS)
def test_stream_matches_sql_across_restarts(
    spark, world, tmp_path, stop_before_commit, stop_after_commit, name
):
    source = DataEnvironment(spark, tmp_path / "source")
    populate_messy_data(source, seed=4)
    tables = {
        table: pq.read_table(f"{source.data_dir}/{table}.parquet")
        for table in INPUT_TABLES
    }
    for table, sort_column in FEEDS[name].items():
        rows = tables[table]
        shuffled = rows.take(random.Random(4).sample(range(len(rows)), len(rows)))
        tables[table] = rows.sort_by(sort_column) if sort_column else shuffled
    for table in tables.keys() - FEEDS[name].keys():
        world.land_file(table, tables[table])

    def write_batch(batch_index):
        for table in FEEDS[name]:
            batch_size = len(tables[table]) // PARTS + 1
            world.land_file(
                table, tables[table].slice(batch_index * batch_size, batch_size)
            )

    write_batch(0)
    with stop_after_commit(name):
        world.run(name)
    write_batch(1)
    with stop_before_commit(name):
        world.run(name)
    write_batch(2)
    assert assert_matches_sql(
        world.run(name, pace=TriggerConfig(files_per_batch=1)),
        EXPECTED_SQL[name],
        source.data_dir,
    )
    assert [step["run_id"] for step in world.store.history()] == ["0", "1", "2"]
    if name == "stream_contract_ingest":
        assert_matches_sql(
            world.store.read("collection_progress"),
            COLLECTION_PROGRESS,
            source.data_dir,
        )


def test_monitor_evicts_tender_at_deadline_and_deduplicates_late_notices(world):
    def make_notice(purchase_number, poll_day, deadline_day):
        timestamps = {
            "polled_at": f"2026-02-{poll_day}",
            "collecting_finished_at": f"2026-02-{deadline_day}",
        }
        return {"purchase_number": purchase_number, **timestamps}

    world.land("target_niches", [{"status": "verified"}])
    batches = [
        (
            [
                make_notice("T", 10, 12),
                make_notice("T", 12, 20),
                make_notice("closed", 12, 11),
            ],
            ["T"],
        ),
        ([make_notice("U", 15, 28)], ["U"]),
        ([make_notice("T", 11, 20)], ["U"]),
        ([make_notice("T", 16, 20)], ["T", "U"]),
    ]
    for notices, expected_tracked in batches:
        world.land("notices", notices)
        alerts_df = world.run("stream_notice_monitor")
        assert (
            values(world.store.read("tracked_tenders"), "purchase_number")
            == expected_tracked
        )
    alert_days = [
        (number, polled_at.day)
        for number, polled_at in values(alerts_df, "purchase_number", "polled_at")
    ]
    assert alert_days == [("T", 10), ("T", 16), ("U", 15)]
    assert values(world.store.read("outbox"), "alert_count") == [1, 1, 1]


def test_running_monitor_picks_up_newly_verified_niches(world, spark):
    world.land("target_niches", [{"avg_dumping": 5}])
    world.land("supplier_candidates", [{}])
    world.land("notices", [{"purchase_number": "before"}])

    def wait_for_batch(batch_id):
        deadline = monotonic() + 180
        while not world.store.step("stream_notice_monitor", batch_id).done:
            assert monotonic() < deadline and not monitor_future.done(), monitor_future
            sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        monitor_future = pool.submit(
            world.run,
            "stream_notice_monitor",
            pace=TriggerConfig(every="200 milliseconds"),
        )
        try:
            wait_for_batch("0")
            world.run("verify_niches")
            world.land("notices", [{"purchase_number": "after"}])
            wait_for_batch("1")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(monitor_future.result(), "purchase_number", "supplier_inn") == [
        ("after", "s1")
    ]


def test_streamed_alerts_use_shared_log_and_are_not_duplicated_by_batch_job(world):
    world.land("target_niches", [{"status": "verified"}])
    world.land("notices", [{"purchase_number": "T"}])
    world.run("stream_notice_monitor")
    assert world.run("monitor_tenders").isEmpty()
    assert values(world.run("alert_delivery_audit")) == [("T", "alerted", 1, "ok")]


def test_new_niche_includes_earlier_activity_and_session_conf_is_unchanged(
    world, spark
):
    conf_before = spark.conf.getAll
    world.land("notices", [{"polled_at": "2026-02-20"}])
    assert world.run("stream_niche_activity").isEmpty()
    world.land("target_niches", [{}])
    world.land("notices", [{"polled_at": "2026-02-21"}])
    assert [
        poll_date.day
        for poll_date in values(world.run("stream_niche_activity"), "poll_date")
    ] == [20, 21]
    assert spark.conf.getAll == conf_before


def test_contract_is_buffered_until_purchase_details_arrive(world):
    world.land(
        "contracts", [{"purchase_number": number} for number in ("answered", "waiting")]
    )
    world.run("stream_contract_discounts")
    world.land(
        "purchase_details",
        [{"purchase_number": "answered", "body": {"maxPrice": 100_000}}],
    )
    assert values(world.run("stream_contract_discounts"), "purchase_number") == [
        "answered"
    ]
    assert values(world.store.read("early_contracts"), "purchase_number") == ["waiting"]


def test_directory_count_stays_bounded_across_batches(world, monkeypatch):
    monkeypatch.setattr("tenderloom.sources.store.FOLDERS_PER_MERGE", 2)
    for i in range(9):
        world.land(
            "contract_pages",
            [{"body": [{"reg_num": str(i)}, {"reg_num": str(i // 2)}]}],
        )
    loaded_df = world.run(
        "stream_contract_ingest", pace=TriggerConfig(files_per_batch=1)
    )
    assert values(loaded_df, "reg_num") == list("012345678")
    assert len(world.store.paths("contracts")) <= 5
