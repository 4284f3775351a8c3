"""Compare every SQL-expressible result against DuckDB, on both realistic and messy data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tenderloom.catalog import PLANS
from tenderloom.plans.collection_sql import CONTRACTS_AFTER_LOAD
from tests.compare import assert_matches_sql, require_shared_tables
from tests.expected import EXPECTED_SQL
from tests.messy import populate_messy_data
from tests.world import DataEnvironment


@pytest.fixture(scope="module", params=["shared", "messy"])
def data_dir(request, spark, tmp_path_factory):
    if request.param == "shared":
        extra_nulls_dir = require_shared_tables("odd")
        return (
            extra_nulls_dir
            if Path(extra_nulls_dir).exists()
            else require_shared_tables("sf0.01")
        )
    env = DataEnvironment(spark, tmp_path_factory.mktemp("messy"))
    populate_messy_data(env, seed=1)
    return env.data_dir


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since small queries leave most cores idle."""

    def compare(name):
        return assert_matches_sql(
            PLANS[name](spark, data_dir), EXPECTED_SQL[name], data_dir
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in dict.fromkeys(selected)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_result_matches_sql(comparisons, name):
    assert comparisons[name].result() > 0, "two empty results prove nothing"


def test_loaded_contracts_match_sql(spark, data_dir):
    assert_matches_sql(
        PLANS["collect_contracts"](spark, data_dir).drop("source"),
        CONTRACTS_AFTER_LOAD,
        data_dir,
    )


@pytest.mark.parametrize(
    "name",
    ["incremental_stats_refresh", "record_dumping_checks", "stream_contract_ingest"],
)
def test_result_matches_sql_when_selection_is_too_large_to_broadcast(
    world, many_partitions, name
):
    populate_messy_data(world, seed=5)
    assert assert_matches_sql(world.run(name), EXPECTED_SQL[name], world.data_dir)
