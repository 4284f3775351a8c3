"""Tests that sketch-based estimates stay within their error bounds, even for groups that exceed sketch capacity."""

import random

import pytest

from tenderloom.catalog import PLANS
from tenderloom.plans.dumping_sql import DISCOUNTS_PER_CODE
from tenderloom.plans.statistics_sql import EXACT_MARKET_PARTICIPANTS
from tenderloom.plans.suppliers_sql import REGIONAL_WINS
from tests.compare import connect_duckdb
from tests.messy import populate_messy_data
from tests.world import DataEnvironment


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    world = DataEnvironment(spark, tmp_path_factory.mktemp("crowded"))
    populate_messy_data(world, seed=2)
    rng = random.Random(2)
    world.land(
        "purchase_details",
        [{"purchase_number": "crowded", "body": {"maxPrice": 150_000}}],
    )
    world.land("contracts", [{"okpd2": ["99.99"], "suppliers": None, "customer": None}])
    for _ in range(4):
        contracts = [
            {
                "purchase_number": "crowded",
                "price": rng.randrange(10_000, 200_000),
                "okpd2": ["11.11.1", "11.11.2"],
                "suppliers": [str(int(rng.paretovariate(0.1)))],
                "customer": str(rng.randrange(10**6)),
            }
            for _ in range(10_000)
        ]
        world.land("contracts", contracts)
    return world.data_dir


def test_distinct_participants(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in connect_duckdb(data_dir)
        .execute(EXACT_MARKET_PARTICIPANTS)
        .fetchall()
    }
    estimated = {
        row[:2]: row[2:]
        for row in PLANS["approx_market_participants"](spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, (contract_count, *participant_counts) in exact.items():
        assert estimated[key] == (
            contract_count,
            *[pytest.approx(count, rel=0.05) for count in participant_counts],
        )


def test_discount_quantiles(spark, data_dir):
    discounts = dict(connect_duckdb(data_dir).execute(DISCOUNTS_PER_CODE).fetchall())
    estimated = PLANS["approx_discount_quantiles"](spark, data_dir).collect()
    assert {row.ktru_code: row.measured for row in estimated} == {
        code: len(sample) for code, sample in discounts.items()
    }
    for code, sample_size, *quantiles in estimated:
        for rank, estimate in zip((0.1, 0.5, 0.9), quantiles):
            assert (
                sum(value < estimate - 1e-6 for value in discounts[code])
                <= (rank + 0.01) * sample_size
            )
            assert (
                sum(value <= estimate + 1e-6 for value in discounts[code])
                >= (rank - 0.01) * sample_size
            )


def test_leading_suppliers(spark, data_dir):
    estimated = {
        row[:2]: row[2:]
        for row in PLANS["approx_leading_suppliers"](spark, data_dir).collect()
    }
    for region, inn, wins, region_wins in (
        connect_duckdb(data_dir).execute(REGIONAL_WINS).fetchall()
    ):
        if (region, inn) in estimated:
            assert wins >= 0.005 * region_wins
            assert estimated.pop((region, inn)) == (
                pytest.approx(wins, abs=0.005 * region_wins),
                region_wins,
            )
        else:
            assert wins <= 0.01 * region_wins
    assert not estimated
