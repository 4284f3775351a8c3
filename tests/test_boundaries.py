"""Test thresholds, ties and nulls in the review and reporting queries against hand-computed results."""

from datetime import timedelta

from tenderloom import Rules
from tests.world import NOW, values


def make_market_contracts(region, contracts, suppliers, **fields):
    return [
        {"region_code": region, "suppliers": [f"s{n % suppliers}"], **fields}
        for n in range(contracts)
    ]


def test_six_watchlist_codes_split_into_two_groups_with_all_regions(world):
    watchlist = [(2, code) for code in "FEDCBA"] + [(1, "A")]
    world.land(
        "target_niches",
        [
            {"region_code": r, "ktru_code": code, "status": "verified"}
            for r, code in watchlist
        ],
    )
    world.land("target_niches", [{"region_code": 3, "ktru_code": "0"}])
    assert values(world.run("watchlist_groups")) == [
        (0, list("ABCDE"), [1, 2]),
        (1, ["F"], [1, 2]),
    ]

    notices = [
        {
            "purchase_number": "both groups",
            "ktru": ["F", "A", "B"],
            "published_at": "2026-02-10",
        },
        {"purchase_number": "no codes", "ktru": None, "published_at": "2026-02-11"},
        {"purchase_number": "undated", "published_at": None},
        {"purchase_number": "closed since"},
        {"purchase_number": "closed since", "stage": 2},
        {"purchase_number": "other region", "region": "3"},
    ]
    world.land("notices", notices)
    matches = values(
        world.run("search_notices", newest=2), "group_id", "place", "purchase_number"
    )
    assert matches == [(0, 1, "no codes"), (0, 2, "both groups"), (1, 1, "both groups")]


def test_ratio_at_threshold_is_stale_and_qualifies_only_with_lower_factor(world):
    baseline_contracts = [
        contract
        for region in (1, 2, 3)
        for contract in make_market_contracts(region, 6, 3)
    ]
    world.land(
        "contracts",
        baseline_contracts
        + make_market_contracts(4, 6, 2)
        + make_market_contracts(5, 7, 2)
        + make_market_contracts(6, 2, 1),
    )
    world.land("target_niches", [{"region_code": region} for region in (4, 5, 6, 7)])
    reasons = values(world.run("stale_niches"), "region_code", "reason")
    assert reasons == [(4, "low_ratio"), (6, "few_contracts"), (7, "no_contracts")]
    sweep = world.run("niche_threshold_sweep").filter(
        "min_contracts = 5 AND max_suppliers = 5"
    )
    assert values(sweep, "factor", "niches") == [("1.25", 2), ("1.50", 1), ("2.00", 0)]


def test_delivery_audit_classifies_every_state(world):
    delivery_cutoff = NOW - timedelta(minutes=35)
    purchases = {
        "waiting": {},
        "missed": {"first_seen_at": delivery_cutoff},
        "unmarked": {},
    }
    purchases |= {
        name: {"status": "alerted"} for name in ("ok", "unlogged", "repeated")
    }
    world.land(
        "active_purchases",
        [{"purchase_number": name, **row} for name, row in purchases.items()],
    )
    logged_purchases = ["ok", "unmarked", "repeated", "repeated", "untracked", "", None]
    world.land("alert_log", [{"purchase_number": name} for name in logged_purchases])
    findings = values(world.run("alert_delivery_audit"), "purchase_number", "finding")
    assert findings == [(name, name) for name in sorted([*purchases, "untracked"])]


def test_award_outcome_checks_first_suggested_supplier_across_all_lots(world):
    alerts = [
        ("won", "b"),
        ("won", "x"),
        ("lost", "x"),
        ("open", "a"),
        ("none suggested", ""),
    ]
    world.land(
        "alert_log",
        [{"purchase_number": number, "supplier_inn": inn} for number, inn in alerts],
    )
    awards = [
        ("won", ["a", "b"], 10),
        ("won", None, 5),
        ("lost", ["a"], None),
        ("none suggested", ["a"], 1),
    ]
    world.land(
        "contracts",
        [
            {"purchase_number": n, "suppliers": suppliers, "price": price}
            for n, suppliers, price in awards
        ],
    )
    outcomes = world.run("alert_award_outcomes")
    assert values(
        outcomes,
        "purchase_number",
        "contracts_count",
        "awarded_price",
        "suggestion_won",
    ) == [
        ("lost", 1, None, False),
        ("none suggested", 1, "1.00", None),
        ("open", 0, None, None),
        ("won", 2, "15.00", True),
    ]


def test_price_is_anomalous_beyond_three_stddevs_from_latest_prior_month_mean(world):
    monthly_stats = [
        ("2025-11-01", 500, 1),
        ("2025-12-01", 100, 10),
        ("2026-01-01", 900, 0),
        ("2026-02-01", 900, 1),
    ]
    world.land(
        "contract_stats",
        [
            {"period_month": month, "avg_price": mean, "stddev_price": stddev}
            for month, mean, stddev in monthly_stats
        ],
    )
    world.land(
        "notices", [{"max_price": price} for price in (70, 130, "69.50", "130.50")]
    )
    anomalies = values(
        world.run("notice_price_anomalies"), "max_price", "avg_price", "z_score"
    )
    assert anomalies == [("69.50", "100.00", -3.05), ("130.50", "100.00", 3.05)]


def test_group_captures_niche_when_only_combined_share_exceeds_threshold(world):
    winners = {1: "aaaabbbbcc", 2: "aaaabbbccc", 3: "aaaaaaaabc"}
    world.land("target_niches", [{"region_code": region} for region in winners])
    world.land(
        "contracts",
        [
            {"region_code": r, "suppliers": [inn]}
            for r, inns in winners.items()
            for inn in inns
        ],
    )
    world.land(
        "contracts",
        [
            {"suppliers": co_suppliers, "ktru": None}
            for co_suppliers in (["a", "link"], ["link", "b"])
        ],
    )
    captured_niches = values(
        world.run("group_captured_niches"),
        "region_code",
        "group_inn",
        "group_pct",
        "top_supplier_pct",
    )
    assert captured_niches == [(1, "a", "80.0", "40.0")]


def test_discount_band_boundaries(world):
    world.land(
        "dumping_checks",
        [{"dumping_pct": pct} for pct in (-5, "4.9", 5, 15, "15.1", 25, "25.1", None)],
    )
    world.land("dumping_checks", [{"dumping_pct": 0, "max_price": 0}])
    assert values(world.run("discount_bands")) == [
        ("aggressive", 2, "20.1"),
        ("anti_dumping", 1, "25.1"),
        ("minimal", 2, "-0.1"),
        ("safe", 2, "10.0"),
    ]


def test_prunes_only_checks_referencing_missing_niches(world):
    world.land("target_niches", [{"status": "toxic"}])
    checks = {
        "kept": {},
        "no code": {"ktru_code": None},
        "gone": {"region_code": 2},
        "padded": {"ktru_code": "A "},
    }
    world.land(
        "dumping_checks",
        [{"purchase_number": name, **row} for name, row in checks.items()],
    )
    assert values(world.run("prune_orphan_checks"), "purchase_number") == [
        "kept",
        "no code",
    ]


def test_alert_log_retains_deadlines_equal_to_now_or_unparseable(world):
    retained_deadlines = [
        None,
        "",
        "01.01.2020",
        "2026-02-28T21:00-03:00",
        "2026-03-01",
    ]
    expired_deadlines = ["2026-02-28", "2026-03-01T02:59:59+03:00"]
    world.land(
        "alert_log",
        [
            {"collecting_end": deadline}
            for deadline in retained_deadlines + expired_deadlines
        ],
    )
    assert values(world.run("expire_alert_log"), "collecting_end") == retained_deadlines


def test_customer_is_captured_above_70_percent_share_with_at_least_five_contracts(
    world,
):
    winners = {"seventy": "aaaaaaabbb", "eighty": "aaaab", "few": "aaaa", "tied": "ba"}
    world.land(
        "contracts",
        [
            {"customer": name, "suppliers": [inn, inn]}
            for name in winners
            for inn in winners[name]
        ],
    )
    assert values(
        world.run("customer_profiles"),
        "customer",
        "top_supplier",
        "top_share",
        "captured",
    ) == [
        ("eighty", "a", "80.0", True),
        ("few", "a", "100.0", False),
        ("seventy", "a", "70.0", False),
        ("tied", "a", "50.0", False),
    ]


def test_supplier_profile_counts_each_contract_once_and_ignores_nulls(world):
    world.land(
        "contracts",
        [
            {
                "suppliers": ["s1", "s1", None],
                "ktru": list("ABA"),
                "customer": "z",
                "stage": "ET",
            }
        ],
    )
    world.land(
        "contracts",
        [
            {"region_code": 2},
            dict.fromkeys(["price", "customer", "ktru", "region_code", "stage"]),
        ],
    )
    (profile,) = values(
        world.run("supplier_profiles").drop("first_published", "last_published")
    )
    assert profile == ("s1", 3, "100000.00", 2, 2, 2, 1, 1, "buyer")


def test_session_context_selects_latest_messages_by_seq_not_timestamp(world):
    messages = [
        (5, "tg_1", "2020-01-01"),
        (3, "tg_1", NOW),
        (4, "tg_1", None),
        (1, "", NOW),
        (2, "TG_1", NOW),
    ]
    world.land(
        "chat_history",
        [
            {"seq": seq, "session_id": session_id, "created_at": created_at}
            for seq, session_id, created_at in messages
        ],
    )
    context_rows = values(
        world.run("session_context", {"rules": Rules(memory_messages=2)}),
        "seq",
        "session_id",
        "place",
    )
    assert context_rows == [
        (1, "chat_ui_default", 1),
        (2, "TG_1", 1),
        (4, "tg_1", 1),
        (5, "tg_1", 2),
    ]
