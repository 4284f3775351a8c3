"""Test that interrupted job chains resume from the last committed stage."""

import pytest

from tenderloom import Run, Store
from tenderloom.catalog import PLANS
from tests.compare import assert_same_rows, require_shared_tables


@pytest.mark.parametrize("chain", ["pages_to_alerts", "qualify_niches_from_scratch"])
def test_chain_resumed_after_each_stage_matches_uninterrupted_run(
    spark, tmp_path, stop_after_commit, chain
):
    data_dir = require_shared_tables("sf0.001")
    baseline_run, interrupted_run = (
        Run(store_dir=str(tmp_path / name)) for name in ("unbroken", "broken")
    )
    expected_rows = PLANS[chain](spark, data_dir, baseline_run).collect()
    baseline_store = Store(spark, data_dir, baseline_run.store_dir)

    for stage in baseline_store.history():
        with stop_after_commit(stage["step"]):
            PLANS[chain](spark, data_dir, interrupted_run)
    assert expected_rows
    assert_same_rows(
        PLANS[chain](spark, data_dir, interrupted_run).collect(), expected_rows
    )

    resumed_store = Store(spark, data_dir, interrupted_run.store_dir)
    assert resumed_store.history() == baseline_store.history()
    for table in baseline_store.tables:
        assert_same_rows(
            resumed_store.read(table).collect(), baseline_store.read(table).collect()
        )


def test_interrupted_rebuild_preserves_live_niches(world, stop_before_commit):
    world.land("target_niches", [{"status": "verified"}])
    with stop_before_commit("adopt_niches"):
        world.run("qualify_niches_from_scratch")
    assert world.run("watched_markets").count() == 1
    assert world.run("qualify_niches_from_scratch").isEmpty()
