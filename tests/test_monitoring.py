"""Tests for notice matching, alert deduplication and outgoing message formatting."""

from datetime import datetime, timedelta

from tests.world import NOW, values


def land_verified_niches(world, *markets):
    world.land(
        "target_niches",
        [
            {"region_code": r, "ktru_code": code, "status": "verified"}
            for r, code in markets
        ],
    )


def test_matches_notices_by_monitored_market_or_by_region_when_uncoded(world):
    land_verified_niches(world, (1, "A"), *[(2, code) for code in "FEDCB"])
    notices = {
        "other region's code": ("1", ["B"]),
        "one code watched": ("1", ["B", "A", "A"]),
        "no codes": (" 01x", []),
        "only a null code": ("1", [None]),
        "unwatched region": ("3", None),
    }
    world.land(
        "notices",
        [
            {"purchase_number": n, "region": r, "ktru": codes}
            for n, (r, codes) in notices.items()
        ],
    )
    assert values(world.run("match_notices"), "purchase_number", "ktru_codes") == [
        ("no codes", ["A", "B", "C", "D", "E"]),
        ("one code watched", ["B", "A", "A"]),
    ]


def test_expires_strictly_after_deadline_and_alerts_only_recent_tenders(world):
    tracked = {
        "past": {"collecting_end": NOW - timedelta(microseconds=1)},
        "ends now": {"collecting_end": NOW},
        "seen 35 minutes ago": {"first_seen_at": NOW - timedelta(minutes=35)},
        "skipped": {"status": "skip"},
    }
    world.land(
        "active_purchases",
        [{"purchase_number": number, **row} for number, row in tracked.items()],
    )
    assert values(
        world.run("update_active_purchases"), "purchase_number", "status"
    ) == [
        ("ends now", "alerted"),
        ("seen 35 minutes ago", "new"),
        ("skipped", "skip"),
    ]
    assert values(world.store.read("expired_purchases"), "purchase_number") == ["past"]


def test_alerts_exactly_once_across_failures_retries_and_later_runs(
    world, stop_before_commit
):
    land_verified_niches(world, (1, "A"))
    world.land(
        "notices",
        [{"purchase_number": "T", "max_price": price} for price in (5, 20_000, 30_000)],
    )
    world.land(
        "supplier_candidates",
        [{"inn": inn, "total_volume": 12_500} for inn in ("9", "10")],
    )
    world.land(
        "alert_log",
        [
            {
                "row_id": 7,
                "purchase_number": "edited",
                "collecting_end": "to be confirmed",
            }
        ],
    )
    world.land(
        "alert_log",
        [{"row_id": 8, "purchase_number": "expired", "collecting_end": "2026-02-28"}],
    )

    with stop_before_commit("monitor_tenders"):
        world.run("monitor_tenders")
    assert "outbox" not in world.store.tables
    for _ in range(2):
        alerts_df = world.run("monitor_tenders")
        assert values(alerts_df, "max_price", "supplier_inn", "total_volume_k") == [
            ("20000.00", "10", 13)
        ]
    assert world.run(
        "monitor_tenders", {"as_of": datetime(2026, 3, 1, 0, 30)}
    ).isEmpty()

    edited_row, new_row = values(
        world.store.read("alert_log"), "row_id", "purchase_number"
    )
    assert edited_row == (7, "edited") and new_row[0] > 8 and new_row[1] == "T"
    assert values(world.store.read("outbox"), "alert_count") == [1]
    assert values(world.store.read("active_purchases"), "status") == ["alerted"]


def test_alert_log_append_is_idempotent(world):
    world.land("alert_log", [{"subject": "earlier"}])
    world.land("active_purchases", [{"subject": ' two\r\n"lines" '}])
    assert values(world.run("append_alert_log")) == values(
        world.run("append_alert_log")
    )
    assert values(world.store.read("alert_log"), "subject") == [
        ' two\r\n"lines" ',
        "earlier",
    ]


def test_digest_lists_ten_alerts_and_counts_remainder(world):
    assert world.run("alert_digest").isEmpty() and "outbox" not in world.store.tables
    world.land("supplier_candidates", [{"total_volume": 1_234_500}])
    detailed_tender = {
        "subject": "я" * 71,
        "max_price": "12344.50",
        "collecting_end": "2026-03-05T23:59",
    }
    world.land("active_purchases", [detailed_tender])
    world.land(
        "active_purchases",
        [{"ktru_codes": None, "max_price": None, "region_code": None}] * 11,
    )
    ((count, digest),) = values(world.run("alert_digest"))
    assert count == 12
    assert digest.split("\n\n") == [
        "New tenders: 12",
        "я" * 70
        + "\n12 345 RUB | Region 1 | Due 2026-03-05\nSupplier s1 (2 contracts, 1235k RUB)",
        *["No description\n0 RUB | Region  | Due \nNo supplier found"] * 9,
        "...and 2 more",
        "Report: https://tenders.example/report",
    ]


def test_writes_valid_and_rejected_notices_to_separate_partitions(world):
    world.land("notices", [{"arrival_id": 1, "purchase_number": "T"}] * 2)
    world.land("notices", [{"arrival_id": 2, "collecting_finished_at": "soon"}])
    validated_df = world.run("validate_notices")
    assert values(validated_df, "arrival_id", "reject_reason") == [
        (1, None),
        (2, "bad_deadline"),
    ]
    assert {path.split("/")[-2] for path in validated_df.inputFiles()} == {
        "verdict=valid",
        "verdict=rejected",
    }


def test_reverting_to_earlier_terms_creates_new_version(world):
    deadlines = ["2026-03-10", "2026-03-10T03:00:00+03:00", "soon", None, "2026-03-10"]
    world.land(
        "notices",
        [
            {"purchase_number": "T", "collecting_finished_at": deadline}
            for deadline in deadlines
        ],
    )
    history_df = world.run("notice_change_history")
    assert values(history_df, "version_no", "sightings", "is_current") == [
        (1, 2, False),
        (2, 2, False),
        (3, 1, True),
    ]
