"""Tests for supplier candidates and relationships between contract parties."""

from tests.world import values


def test_supplier_from_other_regions_verifies_dumping_checked_niche(
    world, stop_before_commit
):
    world.land(
        "target_niches",
        [{"avg_dumping": 5}, {"region_code": 2, "avg_dumping": 5}, {"region_code": 3}],
    )
    world.land(
        "contracts",
        [{"region_code": 9, "suppliers": ["s1", "once"]}, {"region_code": None}],
    )
    world.land(
        "contracts", [{"suppliers": ["once"], "published_at": "2025-11-30T23:59:59"}]
    )
    with stop_before_commit("refresh_supplier_candidates"):
        world.run("refresh_supplier_candidates")
    assert world.store.read("supplier_candidates").isEmpty()
    assert set(values(world.store.read("target_niches"), "status")) == {"pending"}

    candidates_df = world.run("refresh_supplier_candidates")
    assert values(candidates_df.drop("refreshed_at")) == [
        ("s1", "A", 2, "100000.00", 1, 0, True)
    ]
    niches_df = world.store.read("target_niches")
    assert values(niches_df, "region_code", "status") == [
        (1, "verified"),
        (2, "verified"),
        (3, "pending"),
    ]
    assert world.metrics == {
        "inserted": 1,
        "updated": 0,
        "newly_verified": 2,
        "total_suppliers": 1,
        "verified_niches": 2,
        "ktru_covered": 1,
    }
    assert not any(values(world.run("verify_niches"), "changed"))


def test_distinguishes_producers_from_resellers(world):
    codes = {
        "maker": ["34.11", "34.12", "34.19", "40.11"],
        "reseller": ["34.11", "40.11", "57.21"],
        "maker of something else": ["40.11"] * 4,
        "little known": ["40.11"],
    }
    world.land(
        "contracts",
        [{"suppliers": [inn], "okpd2": [code]} for inn in codes for code in codes[inn]],
    )
    candidate = {"ktru_code": "34.11.00.010-00000001", "is_likely_producer": True}
    world.land(
        "supplier_candidates",
        [{"inn": inn, **candidate} for inn in [*codes, "unknown"]],
    )
    world.run("flag_likely_producers")
    assert values(
        world.store.read("supplier_candidates"),
        "inn",
        "okpd2_groups",
        "is_likely_producer",
    ) == [
        ("little known", 1, True),
        ("maker", 2, True),
        ("maker of something else", 1, False),
        ("reseller", 3, False),
        ("unknown", 0, True),
    ]


def test_split_purchase_must_exceed_limit_within_thirty_days(world):
    purchases = {
        "day thirty": [("2026-01-01", 600_000), ("2026-01-30T23:59:59", "0.01")],
        "day thirty-one": [("2026-01-01T23:59:59", 600_000), ("2026-01-31", 600_000)],
        "at the limit": [("2026-01-01", 300_000)] * 2,
    }
    for customer, parts in purchases.items():
        world.land(
            "contracts",
            [
                {"customer": customer, "published_at": day, "price": price}
                for day, price in parts
            ],
        )
    assert values(world.run("split_purchase_suspects"), "customer", "total_price") == [
        ("day thirty", "600000.01")
    ]


def test_large_consortium_is_grouped_without_enumerating_pairs(world):
    members = [f"m{n:05}" for n in range(20_000)]
    consortia = [
        members,
        [members[1], members[2], "x"],
        ["x", "y", "", None],
        ["alone", "alone", ""],
    ]
    world.land("contracts", [{"suppliers": inns} for inns in consortia])
    groups = {row[0]: row[1:] for row in values(world.run("supplier_groups"))}
    assert len(groups) == 20_003
    assert [groups[inn] for inn in ("m00000", "m00001", "x", "y", "alone")] == [
        ("m00000", 20_002, 19_999),
        ("m00000", 20_002, 20_000),
        ("m00000", 20_002, 3),
        ("m00000", 20_002, 1),
        ("alone", 1, 0),
    ]


def test_partners_in_large_overlapping_consortia_are_counted_without_enumerating_pairs(
    world,
):
    members = [f"s{n:05}" for n in range(30_000)]
    small_consortia = [[inn, f"mate of {inn}"] for inn in members[::10]] + [
        ["s00001", "s00002"],
        ["s00003", "s29999"],
    ]
    world.land(
        "contracts",
        [
            {"suppliers": inns}
            for inns in [members[:20_000], members[10_000:], *small_consortia]
        ],
    )
    expected = {
        inn: (29_999 if 10_000 <= n < 20_000 else 19_999) + (n % 10 == 0)
        for n, inn in enumerate(members)
    }
    expected |= {f"mate of {inn}": 1 for inn in members[::10]} | {
        "s00003": 20_000,
        "s29999": 20_000,
    }
    assert (
        dict(world.run("supplier_groups").select("inn", "partners").collect())
        == expected
    )


def test_producer_rule_calibration_uses_latest_non_null_review_per_supplier(world):
    groups = {"maker": "1112", "reseller": "1122", "newcomer": "11"}
    world.land(
        "supplier_candidates", [{"inn": inn, "ktru_code": "10.1"} for inn in groups]
    )
    world.land(
        "contracts",
        [
            {"suppliers": [inn], "okpd2": [f"10.{n}"]}
            for inn in groups
            for n in groups[inn]
        ],
    )
    reviews = [
        ("maker", False),
        ("maker", True),
        ("maker", None),
        ("reseller", False),
        ("newcomer", True),
    ]
    world.land(
        "supplier_reviews",
        [{"inn": inn, "is_producer": is_producer} for inn, is_producer in reviews],
    )
    assert values(world.run("calibrate_producer_rule", focuses=(50, 51, 75, 76))) == [
        (50, 2, 1, 0, 1, "50.0", False),
        (51, 2, 1, 0, 0, "100.0", True),
        (75, 2, 1, 0, 0, "100.0", False),
        (76, 2, 1, 1, 0, "50.0", False),
    ]
