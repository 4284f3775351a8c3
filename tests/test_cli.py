"""Tests for the command-line interface."""

import json
import shutil

import pytest

from tenderloom.catalog import PLANS
from tenderloom.cli import main
from tests.world import values


def test_passes_paths_rules_and_options_to_job(world, tmp_path, capsys):
    world.land(
        "contracts",
        [
            {"reg_num": "cheap", "price": 5},
            {"reg_num": "dear"},
            {"price": 5, "region_code": 2},
        ],
    )
    path_args = ["--data", world.data_dir, "--store", world.base_run.store_dir]
    option_args = [
        "--region",
        "1",
        "--first-day",
        "2026-01-01",
        "--last-day",
        "2026-01-31",
    ]
    rule_args = ["--rule", "min_price=1", "--rule", "max_price=9.99"]
    main(
        [
            "export_contract_slice",
            *path_args,
            *option_args,
            *rule_args,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert values(world.spark.read.parquet(str(tmp_path / "result")), "reg_num") == [
        "cheap"
    ]

    main(["status", *path_args])
    assert json.loads(capsys.readouterr().out)["tables"][
        "contract_export"
    ] == world.store.paths("contract_export")


def test_new_store_requires_only_source_feeds(world, tmp_path):
    world.land("contract_pages", [{"body": [{"reg_num": "first"}]}])
    shutil.copytree(
        f"{world.data_dir}/contract_pages.parquet",
        tmp_path / "feeds" / "contract_pages.parquet",
    )
    path_args = ["--data", str(tmp_path / "feeds"), "--store", world.base_run.store_dir]
    main(["init", *path_args])
    main(["stream_contract_ingest", *path_args, "--files-per-batch", "5"])
    assert values(world.store.read("contracts"), "reg_num") == ["first"]
    with pytest.raises(ValueError, match="already in use"):
        main(["init", *path_args])


def test_as_of_accepts_timezone_offset(world, capsys):
    world.land(
        "active_purchases",
        [{"purchase_number": "still-open", "collecting_end": "2026-03-01T01:00"}],
    )
    main(
        [
            "tender_bid_advice",
            "--data",
            world.data_dir,
            "--as-of",
            "2026-03-01T04:00+03:00",
        ]
    )
    assert "still-open" in capsys.readouterr().out


@pytest.mark.parametrize("rule", ["no_such_rule=1", "min_price=cheap"])
def test_rejects_invalid_rule(rule):
    with pytest.raises(SystemExit, match="2"):
        main(["niche_scorecard", "--data", "anywhere", "--rule", rule])


def test_every_command_has_help(capsys):
    for command in ([], *[[name] for name in PLANS]):
        with pytest.raises(SystemExit, match="0"):
            main([*command, "--help"])
        assert "usage: tenderloom" in capsys.readouterr().out
