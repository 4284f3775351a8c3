"""Hand-computed test cases for risk scores, price screens, backtests and user decisions. Chat data is synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.world import values

FIRST, SECOND, UNTRACKED = (f"{n:019}" for n in (1, 2, 3))


def make_contract(code, suppliers, price):
    return {
        "purchase_number": "P",
        "ktru": [code, code],
        "suppliers": suppliers,
        "price": price,
    }


@pytest.fixture
def dumped(world):
    """Set up price dumping data: supplier x dumps twice in code A, y once each in A and B, and z only once."""
    world.land(
        "purchase_details",
        [{"purchase_number": "P", "body": {"maxPrice": 100_000}}] * 2,
    )
    low_bid = "74999.99"
    awards = [
        ("A", ["x", "y"], low_bid),
        ("A", ["x"], low_bid),
        ("A", ["x"], 75_000),
        ("B", ["y", "y"], low_bid),
    ]
    world.land(
        "contracts",
        [
            make_contract(*row)
            for row in [*awards, ("B", None, low_bid), ("C", ["z", "z"], low_bid)]
        ],
    )
    tenders = {"1": None, "2": ["C", "A", "B"], "3": ["B", "unscored"], "4": ["C"]}
    world.land(
        "active_purchases",
        [
            {"purchase_number": n, "subject": n, "ktru_codes": c}
            for n, c in tenders.items()
        ],
    )
    return world


def test_only_repeat_dumpers_increase_code_risk(dumped):
    expected = [
        ("A", 3, 2, 2, "66.7", True),
        ("B", 2, 1, 1, "50.0", False),
        ("C", 1, 0, 0, "0.0", False),
    ]
    assert (
        values(dumped.run("score_code_risk"))
        == values(dumped.store.read("code_risks"))
        == expected
    )


def test_digests_sort_tenders_by_ascending_risk_with_nulls_last(dumped):
    for _ in range(2):
        assert values(dumped.run("rank_alerts_by_risk")) == [
            ("1", 4, None, None, None),
            ("2", 3, "66.7", "A", True),
            ("3", 2, "50.0", "B", False),
            ("4", 1, "0.0", "C", False),
        ]
    dumped.run("score_code_risk")
    dumped.run("monitor_tenders", order="risk")
    digests = values(dumped.store.read("outbox"), "digest")
    assert [
        [entry[0] for entry in digest.split("\n\n")[1:-1]] for digest in digests
    ] == [list("4321")] * 2


def test_latest_decision_persists_after_message_is_removed_from_feed(world):
    world.land(
        "active_purchases",
        [{"purchase_number": FIRST}, {"purchase_number": SECOND, "status": None}],
    )
    texts = [
        f"#bidding {FIRST} #Skip #bid",
        f"{FIRST}, {FIRST} и {UNTRACKED}: #BID!",
        f"#skip {SECOND}0",
    ]
    world.land(
        "chat_questions", [{"text": text, "session_id": "anna"} for text in texts]
    )
    expected = [
        (FIRST, "new", "bid", 2, datetime(2026, 3, 1), "anna"),
        (SECOND, None, None, 0, None, None),
    ]
    assert values(world.run("record_tender_decisions")) == expected
    assert values(
        world.store.read("stray_decisions"), "purchase_number", "decision"
    ) == [(UNTRACKED, "bid")]

    max(Path(world.data_dir, "chat_questions.parquet").iterdir()).unlink()
    world.land(
        "chat_questions", [{"text": f"#reviewed {FIRST}", "asked_at": "2026-02-01"}]
    )
    for _ in range(2):
        assert values(world.run("record_tender_decisions"), "decisions", "status") == [
            (0, None),
            (3, "bid"),
        ]
    assert values(world.store.read("active_purchases"), "status") == [None, "bid"]


def test_price_verdict_is_stable_up_to_threshold_and_unknown_for_small_samples(world):
    stats_by_code = {
        "at limit": [(5, 100, 50)],
        "above": [(5, 100, "50.01")],
        "drifting": [(3, 100, None), (2, 600, None)],
        "few": [(4, 100, 0), (9, 0, 0)],
        "toxic": [(5, 100, 0)],
        "none": [],
    }
    world.land(
        "target_niches", [{"ktru_code": code, "status": code} for code in stats_by_code]
    )
    world.land(
        "contract_stats",
        [{"classifier_code": "none", "period_month": "2025-02-01", "avg_price": 1}],
    )
    for code, monthly_stats in stats_by_code.items():
        fields = ("period_month", "contracts_count", "avg_price", "stddev_price")
        rows = [
            dict(zip(fields, (f"2025-0{n}-01", *stats)))
            for n, stats in enumerate(monthly_stats, 3)
        ]
        world.land("contract_stats", [row | {"classifier_code": code} for row in rows])
    assert values(
        world.run("screen_niche_prices"),
        "ktru_code",
        "mean_price",
        "price_variation",
        "verdict",
    ) == [
        ("above", 100, pytest.approx(0.5001), "volatile"),
        ("at limit", 100, 0.5, "stable"),
        ("drifting", 300, pytest.approx(75_000**0.5 / 300), "volatile"),
        ("few", 100, 0, "unknown"),
        ("none", None, None, "unknown"),
        ("toxic", 100, 0, "stable"),
    ]
    assert values(world.store.read("niche_shortlist"), "ktru_code") == ["at limit"]


def test_joint_contract_counts_once_per_market_and_once_per_supplier(world):
    joint = {"suppliers": ["a", "b", "a"], "ktru": ["A", "A"], "price": 0}
    world.land(
        "contracts",
        [
            joint,
            {"suppliers": ["a"], "region_code": 2, "price": 7},
            {"suppliers": [None]},
        ],
    )
    assert values(
        world.run("market_win_rates"),
        "region_code",
        "inn",
        "market_contracts",
        "min_price",
        "win_pct",
    ) == [
        (None, "a", 2, "7.00", 100),
        (None, "b", 2, "7.00", 50),
        (1, "a", 1, None, 100),
        (1, "b", 1, None, 100),
        (2, "a", 1, "7.00", 100),
    ]


def test_missed_tender_is_attributed_to_furthest_filter_reached(world):
    cases = {
        "stage": [{"stage": None, "max_price": 1}],
        "price": [{"stage": 2}, {"max_price": "200000.01"}],
        "deadline": [{"collecting_finished_at": "soon"}],
        "niche": [{"ktru": [None]}, {"region": "2", "ktru": None}],
        "matched": [
            {"stage": 2, "polled_at": "2026-02-01"},
            {"ktru": [], "collecting_finished_at": "2020-01-01"},
        ],
        "never_polled": [],
    }
    world.land(
        "target_niches",
        [{"status": "verified"}, {"status": "verified", "ktru_code": "B"}],
    )
    lots = [
        {"purchase_number": name, "ktru": ["A", "B"], "published_at": "2026-02-01"}
        for name in cases
    ]
    world.land(
        "contracts",
        lots * 2 + [{"purchase_number": "too old", "published_at": "2026-01-31T23:59"}],
    )
    world.land(
        "notices",
        [
            {"purchase_number": name} | notice
            for name, notices in cases.items()
            for notice in notices
        ],
    )
    assert values(world.run("audit_monitor_recall")) == [
        (
            name,
            "100000.00",
            len(notices),
            name,
            datetime(2026, 2, 20) if name == "matched" else None,
        )
        for name, notices in sorted(cases.items())
    ]


def test_backtest_requires_strictly_lower_bid_and_selects_highest_revenue(world):
    world.land(
        "target_niches",
        [{"status": "verified"}, {"status": "verified", "ktru_code": "B"}],
    )
    world.land(
        "purchase_details", [{"purchase_number": "P", "body": {"maxPrice": 100_000}}]
    )
    world.land(
        "contracts",
        [make_contract("A", None, price) for price in (95_000, "85000.01", 75_000)]
        + [{}],
    )
    assert values(world.run("backtest_bid_strategies").drop("region_code")) == [
        ("A", 5, 3, 0, "0.00", "0.00", False),
        ("A", 15, 3, 2, "170000.00", "10000.01", True),
        ("A", 25, 3, 2, "150000.00", "30000.01", False),
        *[("B", pct, 0, 0, "0.00", "0.00", False) for pct in (5, 15, 25)],
    ]
