"""Every entry point must handle empty input, since a new installation starts with empty tables."""

from concurrent.futures import ThreadPoolExecutor

from tenderloom.catalog import PLANS

EMPTY_INPUT_ROW_COUNTS = {
    "collection_progress": 99 * 14,
    "collection_backlog": 10,
    "collection_summary": 1,
    "niche_refresh_counts": 1,
    "niche_threshold_sweep": 27,
    "supplier_coverage": 1,
    "result_preview": 1,
}


def test_every_entry_point_runs_on_empty_tables(world):
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda name: len(world.run(name, {"store_dir": None}).collect()), PLANS
        )
        assert {
            name: count for name, count in zip(PLANS, row_counts) if count
        } == EMPTY_INPUT_ROW_COUNTS
