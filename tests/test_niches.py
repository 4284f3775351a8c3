"""Boundary tests for low-competition niche detection and the toxic flag."""

import math
import random
import statistics
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from tenderloom import Rules
from tenderloom.operators.niches import low_competition_niches
from tests.world import values


def make_market_contracts(code, region, contracts, suppliers, **fields):
    common_fields = {"ktru": [code], "region_code": region, **fields}
    return [
        {"suppliers": [f"s{n % suppliers}"], **common_fields} for n in range(contracts)
    ]


def make_regional_contracts(code, *sizes, **fields):
    return [
        row
        for region, size in enumerate(sizes, 1)
        for row in make_market_contracts(code, region, *size, **fields)
    ]


def test_price_range_and_lookback_bounds_are_inclusive(world):
    prices = ("9999.99", "10000", "200000", "200000.01")
    world.land("contracts", [{"reg_num": price, "price": price} for price in prices])
    world.land(
        "contracts",
        [
            {"reg_num": day, "published_at": day}
            for day in ("2025-02-28T23:59:59", "2025-03-01")
        ],
    )
    assert values(world.run("eligible_contracts"), "reg_num") == [
        "10000",
        "200000",
        "2025-03-01",
    ]
    assert (
        world.run(
            "eligible_contracts", {"as_of": datetime(2026, 3, 1, 0, 0, 1)}
        ).count()
        == 2
    )


def test_low_competition_thresholds(world):
    world.land(
        "contracts",
        make_regional_contracts("on the line", (6, 3), (6, 3), (6, 2))
        + make_regional_contracts(
            "on the line, where doubles err", (6, 5), (6, 5), (9, 5)
        )
        + make_regional_contracts("five suppliers", (6, 3), (12, 6), (20, 5))
        + make_regional_contracts("six suppliers", (6, 3), (6, 3), (24, 6))
        + make_regional_contracts("two active regions", (4, 4), (5, 5), (20, 1))
        + make_regional_contracts("interpolated", (5, 5), (6, 3), (9, 4), (10, 1)),
    )
    assert values(world.run("low_competition_niches")) == [
        (3, "five suppliers", 20, 5, "4.00", "2.00"),
        (4, "interpolated", 10, 1, "10.00", "2.13"),
    ]
    assert (
        world.run(
            "low_competition_niches", {"rules": Rules(median_factor=Decimal("1.49"))}
        ).count()
        == 4
    )


@pytest.mark.parametrize("factor", ["1.5", "1.125"])
def test_low_competition_filter_matches_exact_arithmetic(spark, factor):
    rng = random.Random(1)
    market_rows, expected = [], []
    for code in range(3000):
        scale = rng.choice([1, 1, 1, 10**9])
        sizes = [
            (rng.randint(5, 12) * scale, rng.randint(1, 6))
            for _ in range(rng.randint(3, 6))
        ]
        median = statistics.median(Fraction(*size) for size in sizes)
        rounded_median = (
            f"{Decimal(math.floor(median * 100 + Fraction(1, 2))) / 100:.2f}"
            if median < 10**8
            else None
        )
        for region, (contracts, suppliers) in enumerate(sizes):
            market_rows.append((code, region, contracts, suppliers))
            if (
                suppliers <= 5
                and Fraction(contracts, suppliers) > Fraction(factor) * median
            ):
                expected.append((code, region, rounded_median))
    markets_df = spark.createDataFrame(
        market_rows, ["ktru_code", "region_code", "total_contracts", "unique_suppliers"]
    )
    niches_df = low_competition_niches(markets_df, Rules(median_factor=Decimal(factor)))
    assert values(niches_df, "ktru_code", "region_code", "median_ratio") == expected


def test_toxic_status_requires_share_above_threshold_and_is_permanent(world):
    win_counts = {
        "at the limit": (7, 3),
        "shown as the limit": (701, 300),
        "recovered": (1, 1),
    }
    for code, (top_wins, other_wins) in win_counts.items():
        world.land(
            "contracts",
            [{"ktru": [code], "suppliers": ["b"] * top_wins + ["a"] * other_wins}],
        )
    statuses = dict.fromkeys([*win_counts, "idle"], "verified") | {"recovered": "toxic"}
    world.land(
        "target_niches",
        [{"ktru_code": code, "status": status} for code, status in statuses.items()],
    )
    assert values(
        world.run("refresh_target_niches"),
        "ktru_code",
        "winner_inn",
        "winner_concentration",
        "status",
    ) == [
        ("at the limit", "b", "70.0", "verified"),
        ("idle", None, None, "verified"),
        ("recovered", "a", "50.0", "toxic"),
        ("shown as the limit", "b", "70.0", "toxic"),
    ]


def test_refresh_is_atomic_and_preserves_existing_findings(world, stop_before_commit):
    world.land(
        "contracts",
        make_regional_contracts("A", (8, 2), (8, 2), (5, 5), (5, 5), (5, 5)),
    )
    world.land("target_niches", [{"status": "risky", "avg_dumping": 30}])
    rows_before = values(world.store.read("target_niches"))
    with stop_before_commit("refresh_target_niches"):
        world.run("refresh_target_niches")
    assert values(world.store.read("target_niches")) == rows_before

    refreshed_df = world.run("refresh_target_niches")
    assert values(
        refreshed_df, "region_code", "total_contracts", "avg_dumping", "status"
    ) == [
        (1, 8, "30.0", "risky"),
        (2, 8, None, "pending"),
    ]
    assert world.metrics == {"inserted": 1, "updated": 1}
    assert world.store.read("top_niches_report").count() == 2
    assert values(world.run("refresh_target_niches")) == values(refreshed_df)


def test_streak_resets_after_gap(world):
    for day in ("2025-10-31", "2025-11-01", "2026-01-15"):
        world.land(
            "contracts",
            make_regional_contracts("A", (5, 1), (5, 5), (5, 5), published_at=day),
        )
    history_df = world.run("niche_history", {"rules": Rules(history_months=1)})
    streaks = values(history_df, "run_date", "streak")
    assert streaks == [
        (date(2025, 11, 1), 1),
        (date(2025, 12, 1), 2),
        (date(2026, 2, 1), 1),
    ]
