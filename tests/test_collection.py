"""Tests for contract feed ingestion. All malformed pages and records are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.world import NOW, values


def test_casts_fields_and_preserves_raw_record(world):
    record = """{"reg_num": 17, "purchase_number": "", "subject": " Бумага\\n", "price": 1234567890123456.785,
                 "customer": "1234567890123", "suppliers": ["b", null, "b", 5], "ktru": null, "okpd2": "34.11",
                 "region": "077", "published_at": "2025-12-31T23:00:00-02:00", "updated_at": "soon",
                 "exe_start": "2026-01-02", "exe_end": "2026-02-30", "unknown": {"nested": [1.25]}}"""
    world.land(
        "contract_pages", [{"body": f'[null, "withheld", {{"price": 1}}, {record}]'}]
    )
    (row,) = (row.asDict() for row in world.run("collect_contracts").collect())
    assert json.loads(row.pop("source"), parse_float=Decimal) == json.loads(
        record, parse_float=Decimal
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "reg_num": "17",
        "subject": " Бумага\n",
        "price": Decimal("1234567890123456.79"),
        "currency_code": "RUB",
        "stage": "",
        "customer": "123456789012",
        "suppliers": ["b", None, "b", "5"],
        "ktru": [],
        "okpd2": [],
        "region_code": 77,
        "published_at": datetime(2026, 1, 1, 1),
        "exe_start": date(2026, 1, 2),
        "created_at": NOW,
    }


def test_first_write_wins_and_rerun_inserts_only_new_records(world):
    world.land("contracts", [{"reg_num": "stored", "price": 10}])
    world.land(
        "contract_pages",
        [
            {"page_id": 9, "body": [{"reg_num": "a", "price": 3}]},
            {
                "page_id": 8,
                "body": [
                    {"reg_num": key, "price": n}
                    for n, key in enumerate(["stored", "a", "a"])
                ],
            },
            {"page_id": 7, "status_code": 500, "body": [{"reg_num": "a", "price": 4}]},
        ],
    )
    assert values(world.run("audit_contract_pages")) == [
        (7, "failed", 0, 0, 0, 0, 0),
        (8, "ok", 3, 0, 1, 1, 1),
        (9, "ok", 1, 0, 0, 0, 1),
    ]
    assert values(world.run("collect_contracts"), "reg_num", "price") == [
        ("a", "1.00"),
        ("stored", "10.00"),
    ]
    world.land(
        "contract_pages", [{"page_id": 1, "body": [{"reg_num": "a"}, {"reg_num": "b"}]}]
    )
    reloaded_df = world.run("collect_contracts")
    assert values(reloaded_df, "reg_num", "price") == [
        ("a", "1.00"),
        ("b", None),
        ("stored", "10.00"),
    ]
    assert world.metrics == {"inserted": 1}
    assert (
        sum(values(world.store.read("collection_progress"), "records_collected")) == 6
    )


@pytest.mark.parametrize("job", ["collect_contracts", "stream_contract_ingest"])
def test_ingests_pages_from_json_lines(world, job):
    page = {
        "page_id": 1,
        "region_code": 7,
        "month_start": "2025-01-01",
        "page_skip": 0,
        "status_code": 200,
    }
    page["body"] = '[{"reg_num": "я", "price": 1234567890123456.78}]'
    Path(world.data_dir, "contract_pages.json").write_text(json.dumps(page) + "\n")
    assert values(world.run(job), "reg_num", "price") == [("я", "1234567890123456.78")]
    assert values(
        world.store.read("collection_progress").filter("status = 'done'"), "region_code"
    ) == [7]


def test_unpacked_records_round_trip_to_original_page(world):
    page = [{"reg_num": "a", "text": 'я "\U0001f600"\n'}, None, 5, [], {}]
    world.land(
        "contract_pages",
        [{"body": body} for body in (page, [], "oops", {"reg_num": "error"}, None)],
    )
    unpacked = values(world.run("unpack_contract_pages"), "record_index", "record")
    assert [(index, json.loads(record)) for index, record in unpacked] == list(
        enumerate(page)
    )


def test_progress_tracks_highest_page_offset(world):
    page_sizes = {
        1: {0: 100, 100: 100, 200: 37},
        2: {0: 100},
        3: {0: 100, 100: 0},
        4: {900: 100},
        5: {0: 3, 1000: 100},
    }
    world.land(
        "contract_pages",
        [
            {"region_code": region, "page_skip": offset, "body": [0] * size}
            for region, pages in page_sizes.items()
            for offset, size in pages.items()
        ],
    )
    january_df = world.run("collection_progress").filter(
        "month_end = '2025-01-31' AND region_code <= 6"
    )
    assert values(january_df.drop("month_start", "month_end")) == [
        (1, 200, "done", 237, False),
        (2, 100, "pending", 100, False),
        (3, 100, "done", 100, False),
        (4, 1000, "pending", 100, False),
        (5, 1100, "pending", 103, True),
        (6, 0, "pending", 0, False),
    ]


def test_quarantines_invalid_records(world):
    bad_record = {
        "reg_num": "a",
        "stage": "x" * 11,
        "ktru": "A",
        "price": "1 000",
        "region": "",
        "exe_end": None,
    }
    world.land(
        "contract_pages", [{"body": [{"price": "no key"}, bad_record, {"reg_num": ""}]}]
    )
    assert values(world.run("contract_field_errors").drop("page_id")) == [
        (0, "reg_num", "missing"),
        (1, "ktru", "not_list"),
        (1, "price", "unreadable"),
        (1, "stage", "too_long"),
    ]
    assert (
        json.loads(
            world.store.read("quarantine").filter("field = 'price'").first().raw_record
        )
        == bad_record
    )


def test_backfill_is_idempotent_and_ingestion_continues_with_new_schema(world):
    world.land(
        "contracts",
        [
            {
                "source": {
                    "method": "auction",
                    "funding": {"level": 1, "advance_pct": "12.25"},
                }
            }
        ],
    )
    (original_row,) = values(world.store.read("contracts"))
    for _ in range(2):
        world.run("backfill_source_fields")
        assert values(world.store.read("contracts")) == [
            (*original_row, "auction", None, "12.3")
        ]
    world.land("contract_pages", [{"body": [{"reg_num": "later"}]}])
    assert world.run("collect_contracts").count() == 2
    assert values(world.store.read("contracts"), "method") == [None, "auction"]


def test_forty_digit_keys_stay_distinct_without_precision_loss(world):
    records = [f'{{"reg_num":{"1" * 39}{last_digit}}}' for last_digit in (1, 2)]
    world.land("contract_pages", [{"body": f"[{', '.join(records)}]"}])
    loaded = values(world.run("collect_contracts"), "reg_num", "source")
    assert loaded == [(record[11:-1], record) for record in records]
