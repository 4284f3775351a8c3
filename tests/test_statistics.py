"""Tests for monthly statistics and spending summaries."""

from datetime import date, datetime

import pytest

from tests.world import NOW, values


def test_price_stats_aggregate_over_contract_supplier_pairs(world):
    sales = [(100, ["a", "b"]), (400, ["a"]), (900, []), (900, [None])]
    world.land(
        "contracts",
        [{"price": price, "suppliers": suppliers} for price, suppliers in sales],
    )
    (row,) = values(world.run("refresh_contract_stats"))
    assert row == (
        1,
        "ktru",
        "A",
        date(2026, 1, 1),
        2,
        "600.00",
        "200.00",
        pytest.approx(173.2050808),
        2,
        1,
        NOW,
    )
    assert values(world.store.read("contract_stats"), "stddev_price") == ["173.21"]
    assert values(world.store.read("top_stats_report"), "place", "total_sum") == [
        (1, "600.00")
    ]


def test_refresh_overwrites_with_nulls_preserves_other_groups_and_is_idempotent(world):
    world.land(
        "contract_stats",
        [{"classifier_code": code, "total_sum": 7, "stddev_price": 5} for code in "AB"],
    )
    world.land("contracts", [{"price": None}, {"ktru": ["C"]}])
    rows = values(world.run("refresh_contract_stats"))
    assert [(row[2], row[5], row[7]) for row in rows] == [
        ("A", None, None),
        ("B", "7.00", 5),
        ("C", "50000.00", None),
    ]
    assert world.metrics == {"inserted": 1, "updated": 1}
    assert values(world.run("refresh_contract_stats")) == rows


def test_incremental_refresh_includes_late_contracts_and_matches_full_refresh(
    world, stop_before_commit
):
    world.land(
        "contracts",
        [{"published_at": "2025-01-31T23:59:59"}, {"published_at": "2025-02-01"}],
    )
    assert values(world.run("incremental_stats_refresh"), "is_insert") == [True, True]

    world.land(
        "contracts",
        [
            {
                "published_at": "2025-01-05",
                "created_at": "2026-03-02",
                "suppliers": ["late"],
            }
        ],
    )
    later_run = {"as_of": datetime(2026, 3, 3)}
    with stop_before_commit("incremental_stats_refresh"):
        world.run("incremental_stats_refresh", later_run)
    updated_df = world.run("incremental_stats_refresh", later_run)
    assert values(updated_df, "period_month", "contracts_count", "is_insert") == [
        (date(2025, 1, 1), 2, False)
    ]
    assert world.run("incremental_stats_refresh", later_run).isEmpty()

    incremental_df = world.store.read("contract_stats")
    assert values(incremental_df, "refreshed_at") == [NOW, later_run["as_of"]]
    world.run("refresh_contract_stats")
    assert values(incremental_df.drop("refreshed_at")) == values(
        world.store.read("contract_stats").drop("refreshed_at")
    )


def test_report_sorts_numerically_and_overwrites_previous_report(world):
    totals = {"A": 90_000, "B": 100_000, "C": None}
    world.land(
        "contract_stats",
        [
            {"classifier_code": code, "total_sum": total}
            for code, total in totals.items()
        ],
    )
    for _ in range(2):
        world.run("top_stats_report")
    in_file_order = [
        (row.place, row.code, row.total_sum)
        for row in world.store.read("top_stats_report").collect()
    ]
    assert in_file_order == [
        (1, "B", "100000.00"),
        (2, "A", "90000.00"),
        (3, "C", "0.00"),
    ]


def test_spend_rollup_counts_contract_once_per_node(world):
    world.land(
        "contracts", [{"price": 10, "okpd2": ["34.11.1", "34.11.2", "34.11.2", None]}]
    )
    assert values(world.run("spend_rollup"), "tier", "node", "total_price") == [
        ("all", "", "10.00"),
        ("class", "34", "10.00"),
        ("code", "34.11.1", "10.00"),
        ("code", "34.11.2", "10.00"),
        ("group", "34.11", "10.00"),
    ]


def test_spend_rollup_handles_nulls_blanks_and_duplicates(world):
    duplicate = {
        "reg_num": "twice",
        "okpd2": ["34.11.1", None, "34.11.1"],
        "price": 10,
        "stage": "ET",
    }
    rows = [
        duplicate,
        duplicate,
        {"okpd2": ["34.11.2"], "price": -1, "stage": None},
        {"okpd2": ["34.11.2", ""], "price": None, "customer": None},
        {"okpd2": None, "price": 100, "customer": ""},
        {"okpd2": [], "price": 100, "customer": " buyer"},
        {"okpd2": [None], "price": None, "published_at": "2025-12-31T23:59:59"},
        {"okpd2": ["99"], "published_at": None},
    ]
    world.land("contracts", rows)
    quarter = date(2026, 1, 1)
    assert values(world.run("spend_rollup")) == [
        (date(2025, 10, 1), "all", "", 1, 0, None, 1),
        (quarter, "all", "", 6, 2, "219.00", 3),
        (quarter, "class", "", 1, 0, None, 0),
        (quarter, "class", "34", 4, 2, "19.00", 1),
        (quarter, "code", "", 1, 0, None, 0),
        (quarter, "code", "34.11.1", 2, 2, "20.00", 1),
        (quarter, "code", "34.11.2", 2, 0, "-1.00", 1),
        (quarter, "group", "", 1, 0, None, 0),
        (quarter, "group", "34.11", 4, 2, "19.00", 1),
    ]


@pytest.fixture(params=[0, 1000], ids=["hot codes", "ordinary codes"])
def odd_contracts(request, world):
    """Write contracts with nulls, empty strings and duplicates.

    The second variant adds a dominant code `Z` so that the other codes are not treated as hot keys.
    """
    duplicate = {
        "reg_num": "twice",
        "ktru": ["A", None, "A"],
        "suppliers": [None, "a", "", "a"],
        "price": "10.01",
    }
    rows = [
        duplicate,
        duplicate,
        {"suppliers": ["a"], "price": 20, "customer": None},
        {"suppliers": ["b"], "price": 0, "region_code": 2},
        {"suppliers": None, "price": 30, "customer": ""},
        {"ktru": [""], "okpd2": ["A"], "price": None},
        {
            "ktru": None,
            "okpd2": ["A"],
            "price": 5,
            "customer": None,
            "region_code": None,
        },
        {"ktru": [], "okpd2": [None]},
        {"published_at": None, "price": -1},
    ]
    world.land("contracts", rows + [{"ktru": ["Z"]}] * request.param)


def test_win_rates_handle_nulls_blanks_and_duplicates(world, odd_contracts):
    month = date(2026, 1, 1)
    assert values(world.run("market_win_rates").filter("classifier_code != 'Z'")) == [
        ("ktru", "", None, None, "s1", 1, None, None, 1, 100),
        ("ktru", "", 1, month, "s1", 1, None, None, 1, 100),
        ("ktru", "A", None, None, "", 4, "10.01", "20.00", 2, 50),
        ("ktru", "A", None, None, "a", 4, "10.01", "20.00", 3, 75),
        ("ktru", "A", None, None, "b", 4, "10.01", "20.00", 1, 25),
        ("ktru", "A", 1, month, "", 3, "10.01", "20.00", 2, 200 / 3),
        ("ktru", "A", 1, month, "a", 3, "10.01", "20.00", 3, 100),
        ("ktru", "A", 2, month, "b", 1, None, None, 1, 100),
        ("okpd2", "A", None, None, "s1", 1, None, None, 1, 100),
        ("okpd2", "A", 1, month, "s1", 1, None, None, 1, 100),
    ]


def test_price_profiles_handle_nulls_blanks_and_duplicates(world, odd_contracts):
    assert values(
        world.run("classifier_price_profile").filter("classifier_code != 'Z'")
    ) == [
        (
            "ktru",
            "A",
            4,
            2,
            "10.01",
            "30.00",
            "17.51",
            "15.01",
            pytest.approx(0.5466466),
        ),
        ("okpd2", "A", 1, 0, "5.00", "5.00", "5.00", "5.00", None),
    ]
