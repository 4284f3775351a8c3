"""Tests for dumping checks, run once or iterated until every niche is settled."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

from tenderloom.plans import dumping_sql
from tenderloom.plans.dumping import settle_niche_dumping
from tests.compare import assert_same_rows, connect_duckdb, require_shared_tables
from tests.world import values


def make_contracts(*purchase_numbers, **fields):
    """Build one contract per purchase number, ordered from newest to oldest."""
    latest_published_at = datetime(2026, 2, 1)
    return [
        {
            "purchase_number": number,
            "published_at": latest_published_at - timedelta(minutes=age_minutes),
            **fields,
        }
        for age_minutes, number in enumerate(purchase_numbers)
    ]


def make_purchase_details(*purchase_numbers):
    return [
        {"purchase_number": number, "body": {"max_price": 100_000}}
        for number in purchase_numbers
    ]


def run_checks_sequentially(data_dir):
    """Compute the reference result by repeating the single-run check in DuckDB until the sample is empty."""
    conn = connect_duckdb(data_dir)
    run_counts = Counter()
    new_check_counts = Counter()
    new_check_counts.subtract(
        conn.execute("SELECT region_code, ktru_code FROM dumping_checks").fetchall()
    )
    sampled_niches = True
    while sampled_niches:
        sampled_niches = {
            row[:2] for row in conn.execute(dumping_sql.DUMPING_SAMPLE).fetchall()
        }
        run_counts.update(sampled_niches)
        queries = {
            "target_niches": dumping_sql.NICHES_AFTER_CHECK,
            "dumping_checks": dumping_sql.RECORD_DUMPING_CHECKS,
        }
        for table, query in queries.items():
            conn.execute(f"CREATE OR REPLACE TABLE next_{table} AS {query}")
        for table in queries:
            conn.execute(f"CREATE OR REPLACE TABLE last_{table} AS FROM next_{table}")
            conn.execute(f"CREATE OR REPLACE VIEW {table} AS FROM last_{table}")
    new_check_counts.update(
        conn.execute("SELECT region_code, ktru_code FROM dumping_checks").fetchall()
    )
    niches = conn.execute(
        "SELECT region_code, ktru_code, avg_dumping, status FROM target_niches"
    ).fetchall()
    return [
        (*niche, new_check_counts[niche[:2]], run_counts[niche[:2]]) for niche in niches
    ]


def test_checked_tenders_are_excluded_before_ranking(world):
    world.land("target_niches", [{}])
    world.land("contracts", make_contracts("checked", None, "a", "b", "c", "d"))
    world.land(
        "dumping_checks",
        [{"purchase_number": "checked", "ktru_code": "another niche", "max_price": 0}],
    )
    assert values(world.run("dumping_sample"), "place", "purchase_number") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_records_successful_and_failed_lookups(world):
    world.land("target_niches", [{}, {"ktru_code": "B"}])
    world.land(
        "contracts",
        make_contracts("under", price=75_000, ktru=["B", "A"])
        + make_contracts("over", "absent", price=112_250),
    )
    world.land("purchase_details", make_purchase_details("under", "under", "over"))
    assert values(
        world.run("record_dumping_checks"),
        "purchase_number",
        "ktru_code",
        "max_price",
        "dumping_pct",
    ) == [
        ("absent", "A", "0.00", "0.0"),
        ("over", "A", "100000.00", "-12.2"),
        ("under", "A", "100000.00", "25.0"),
    ]


def test_extreme_starting_prices_are_not_treated_as_missing(world):
    world.land("target_niches", [{}])
    world.land("contracts", make_contracts("huge", "negative", "tiny"))
    prices = {"huge": "1e18", "negative": "-1e-400", "tiny": "0.0000000000001"}
    bodies = {
        number: f'{{"maxPrice": {price}, "max_price": 100000}}'
        for number, price in prices.items()
    }
    world.land(
        "purchase_details",
        [{"purchase_number": number, "body": body} for number, body in bodies.items()],
    )
    assert values(
        world.run("record_dumping_checks"),
        "purchase_number",
        "max_price",
        "dumping_pct",
    ) == [
        ("huge", None, "100.0"),
        ("negative", "0.00", "0.0"),
        ("tiny", "0.00", None),
    ]


def test_risk_status_uses_rounded_mean(world):
    checks = {"A": [25, 25, 25.1], "B": [25, 25.1], "C": [40, None]}
    world.land("target_niches", [{"ktru_code": code} for code in checks])
    world.land(
        "dumping_checks",
        [
            {"ktru_code": code, "dumping_pct": pct}
            for code in checks
            for pct in checks[code]
        ],
    )
    world.land("dumping_checks", [{"ktru_code": "C", "max_price": 0, "dumping_pct": 0}])
    assert values(world.run("check_niche_dumping").drop("region_code")) == [
        ("A", "25.0", "pending", True),
        ("B", "25.1", "risky", True),
        ("C", None, "pending", False),
    ]


def test_retry_is_idempotent_and_next_run_checks_older_contracts(
    world, stop_before_commit
):
    world.land("target_niches", [{}])
    world.land("contracts", make_contracts(*"abcde"))
    world.land("purchase_details", make_purchase_details("d", "e"))
    with stop_before_commit("check_niche_dumping"):
        world.run("check_niche_dumping")
    for _ in range(2):
        world.run("check_niche_dumping")
        assert values(world.store.read("dumping_checks"), "purchase_number") == [
            "a",
            "b",
            "c",
        ]
    next_run_df = world.run(
        "check_niche_dumping", {"as_of": datetime(2026, 3, 1, 0, 30)}
    )
    assert values(next_run_df, "avg_dumping", "status") == [("50.0", "risky")]


def test_settling_matches_sequential_checks(spark):
    data_dir = require_shared_tables("sf0.01")
    assert_same_rows(
        settle_niche_dumping(spark, data_dir).collect(),
        run_checks_sequentially(data_dir),
    )


def test_niches_sharing_tenders_match_sequential_checks_after_restart(
    world, stop_before_commit
):
    rng = random.Random(3)
    codes = "ABCDEFGH"
    world.land(
        "target_niches",
        [{"ktru_code": code} for code in codes]
        + [{"ktru_code": "Z", "avg_dumping": 1}],
    )
    world.land(
        "dumping_checks", [{"ktru_code": code, "dumping_pct": 30} for code in "AABZZ"]
    )
    world.land(
        "purchase_details", make_purchase_details(*[f"P{n}" for n in range(0, 90, 7)])
    )
    contracts = [
        {
            "purchase_number": f"P{rng.randrange(90)}",
            "ktru": rng.choices(codes, k=rng.choice([1, 1, 2])),
            "price": rng.randrange(60_000, 100_000),
            "published_at": date(2026, 1, rng.randrange(1, 20)),
        }
        for _ in range(130)
    ]
    world.land("contracts", contracts)
    with stop_before_commit("settle_niche_dumping", after=1):
        world.run("settle_niche_dumping")
    assert_same_rows(
        world.run("settle_niche_dumping").collect(),
        run_checks_sequentially(world.data_dir),
    )
    assert world.run("dumping_sample").isEmpty()


def test_many_consecutive_failed_lookups_require_few_passes(world):
    world.land("target_niches", [{}])
    world.land(
        "contracts",
        make_contracts(
            *[f"failed {n}" for n in range(300)], "a", "b", "c", "never reached"
        ),
    )
    world.land("purchase_details", make_purchase_details("a", "b", "never reached"))
    assert values(world.run("settle_niche_dumping")) == [
        (1, "A", "50.0", "risky", 303, 101)
    ]
    assert len(world.store.history()) <= 3


def test_multi_lot_tenders_require_no_extra_passes(world):
    world.land(
        "target_niches",
        [{}, {"ktru_code": "B"}, {"ktru_code": "untouched", "status": "toxic"}],
    )
    world.land(
        "contracts", make_contracts(*[f"failed {n // 2}" for n in range(600)], "a", "b")
    )
    world.land(
        "contracts",
        make_contracts(
            *random.Random(1).choices([f"B{n}" for n in range(40)], k=150), ktru=["B"]
        ),
    )
    world.land("purchase_details", make_purchase_details("a", "b"))
    assert_same_rows(
        world.run("settle_niche_dumping").collect(),
        run_checks_sequentially(world.data_dir),
    )
    assert len(world.store.history()) <= 3
