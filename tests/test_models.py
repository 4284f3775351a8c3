"""Tests that the models beat their baselines on held-out data and have no target leakage."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from tenderloom import Run, Store
from tenderloom.catalog import PLANS
from tenderloom.models.discount import predict_discounts
from tests.compare import connect_duckdb, require_shared_tables
from tests.messy import populate_messy_data
from tests.world import DataEnvironment, values


@pytest.fixture
def fit(spark, tmp_path):
    """Provide a function that runs a model job on the shared tables and returns its rows, metrics and store."""

    def run_job(job_name):
        rows = PLANS[job_name](
            spark, require_shared_tables("sf0.01"), Run(store_dir=str(tmp_path))
        ).collect()
        store = Store(spark, require_shared_tables("sf0.01"), str(tmp_path))
        return rows, store.history(1)[0]["metrics"], store

    return run_job


@pytest.fixture
def twins(spark, tmp_path):
    """Return two data environments seeded with identical messy historical data."""
    environments = [
        DataEnvironment(spark, tmp_path / name) for name in ("one", "other")
    ]
    for world in environments:
        populate_messy_data(world, seed=3)
    return environments


def test_discount_model_beats_median_baseline(fit):
    rows, metrics, store = fit("predict_discount")
    mae = statistics.mean(
        abs(row.actual_discount - row.predicted_discount) for row in rows
    )
    assert (
        mae == pytest.approx(metrics["error"])
        and mae <= 0.85 * metrics["baseline_error"]
    )

    tenders_df = store.read("active_purchases")
    scored_df = predict_discounts(
        store.read("discount_model"), tenders_df, ["purchase_number"], "ktru_codes"
    )
    assert (
        scored_df.filter("predicted_discount BETWEEN 0 AND 100").count()
        == tenders_df.count()
    )


def test_suggested_bid_uses_market_discount_with_national_mean_fallback(world):
    historical = {"purchase_number": "past", "published_at": "2025-06-01"}
    world.land(
        "purchase_details", [{"purchase_number": "past", "body": {"maxPrice": 100}}]
    )
    world.land(
        "contracts",
        [{"price": 60, **historical}, {"price": 100, "region_code": 2, **historical}]
        * 2,
    )
    world.land(
        "active_purchases",
        [{}, {"region_code": 2}, {"ktru_codes": None}, {"max_price": None}],
    )
    expected = [
        (4.0, "96000.00", False),
        (20.0, "80000.00", False),
        (36.0, "64000.00", True),
    ]
    assert (
        values(world.run("suggest_bids").drop("purchase_number", "max_price"))
        == expected
    )

    world.run("predict_discount")
    world.land("contracts", [{"price": 1, **historical}])
    assert (
        values(world.run("suggest_bids").drop("purchase_number", "max_price"))
        == expected
    )


def test_classifies_uncoded_tender_by_subject(world):
    world.land("target_niches", [{"status": "verified"}])
    world.land(
        "contracts",
        [{"subject": "office paper"}, {"subject": "office chairs", "ktru": ["B"]}] * 3,
    )
    world.land(
        "notices",
        [
            {"object_info": text, "ktru": [""]}
            for text in ("Paper", "chairs", "office", None)
        ],
    )
    world.land(
        "notices",
        [
            {"object_info": "coded paper"},
            {"object_info": "far paper", "ktru": None, "region": "2"},
        ],
    )
    world.land(
        "notices",
        [
            {
                "object_info": "closed paper",
                "ktru": None,
                "collecting_finished_at": "2026-02-28",
            }
        ],
    )
    predictions_df = world.run("match_uncoded_notices")
    assert values(predictions_df, "subject") == [
        "",
        "Paper",
        "chairs",
        "far paper",
        "office",
    ]
    assert values(predictions_df.filter("is_match"), "subject", "ktru_code") == [
        ("Paper", "A")
    ]


def test_contract_award_does_not_leak_into_discount_predictions(twins):
    for world, award in zip(
        twins, [{"price": 10, "suppliers": ["a"]}, {"price": 90, "suppliers": None}]
    ):
        world.land(
            "purchase_details", [{"purchase_number": "new", "body": {"maxPrice": 100}}]
        )
        markets = [{}, {"ktru": None}, {"ktru": ["unseen"], "region_code": None}]
        world.land(
            "contracts",
            [{"purchase_number": "new", **award, **market} for market in markets],
        )
    predictions_a, predictions_b = (
        values(world.run("predict_discount"), "reg_num", "predicted_discount")
        for world in twins
    )
    assert predictions_a == predictions_b and all(
        0 <= discount <= 100 for _, discount in predictions_a
    )


def test_codes_are_predicted_from_subjects(fit):
    rows, metrics, store = fit("predict_notice_code")
    latest_codes_sql = """SELECT purchase_number, last(ktru ORDER BY arrival_id)
                FROM notices WHERE purchase_number <> '' GROUP BY purchase_number"""
    labels = dict(connect_duckdb(store.data_dir).execute(latest_codes_sql).fetchall())
    assert sorted(row[:2] for row in rows) == sorted(
        (number, any(codes or [])) for number, codes in labels.items()
    )
    accuracy = statistics.mean(
        row.predicted_code in labels[row.purchase_number]
        for row in rows
        if row.has_codes
    )
    assert accuracy == pytest.approx(metrics["accuracy"]) and accuracy >= 0.65


def test_predicts_code_from_full_text_for_every_tender_with_tokens(world):
    world.land("contracts", [{"subject": "office paper", "ktru": ["paper"]}] * 3)
    world.land(
        "contracts", [{"subject": "office chairs", "ktru": ["chairs", "", None]}] * 2
    )
    texts = {
        "late clue": "unseen " * 2000 + "CHAIRS",
        "unseen": "7",
        "wordless": "?!",
        "without text": None,
    }
    world.land(
        "notices",
        [
            {"purchase_number": number, "object_info": text}
            for number, text in texts.items()
        ],
    )
    assert values(world.run("predict_notice_code").drop("has_codes")) == [
        ("late clue", "chairs", 2 / 4),
        ("unseen", "paper", 3 / 7),
        ("without text", None, None),
        ("wordless", None, None),
    ]


def test_terminated_contracts_get_higher_risk_scores(fit):
    rows, metrics, _ = fit("predict_termination")
    terminated, completed = (
        [row.risk for row in rows if row.was_terminated is outcome]
        for outcome in (True, False)
    )
    roc_auc = (np.sign(np.subtract.outer(terminated, completed)).mean() + 1) / 2
    assert (
        roc_auc == pytest.approx(metrics["ranking_quality"], abs=0.005)
        and roc_auc >= 0.62
    )


def test_contract_outcome_does_not_leak_into_risk_scores(twins):
    null_fields = dict.fromkeys(
        ["price", "customer", "suppliers", "ktru", "region_code"]
    )
    for world, stage in zip(twins, ["ET", "EC"]):
        world.land(
            "contracts", [{"stage": stage}] * 20 + [{"stage": stage, **null_fields}]
        )
    predictions_a, predictions_b = (
        values(world.run("predict_termination"), "reg_num", "risk") for world in twins
    )
    assert predictions_a == predictions_b and all(
        0 <= risk <= 1 for _, risk in predictions_a
    )


def test_recommendations_exclude_incumbents_and_meet_popularity_baseline(fit):
    rows, metrics, store = fit("recommend_suppliers")
    train_pairs, test_pairs = set(), set()
    for row in (
        store.read("contracts")
        .dropna(subset=["published_at", "ktru", "suppliers"])
        .collect()
    ):
        pairs = {
            (code, inn)
            for code in row.ktru
            for inn in row.suppliers
            if None not in (code, inn)
        }
        (
            train_pairs if row.published_at < datetime(2025, 12, 1) else test_pairs
        ).update(pairs)
    codes = {code for code, _ in train_pairs} & set(
        values(store.read("target_niches"), "ktru_code")
    )
    code_counts = Counter(inn for _, inn in train_pairs)
    ranked_inns = sorted(code_counts, key=lambda inn: (-code_counts[inn], inn))
    baseline = {
        (code, inn)
        for code in codes
        for inn in [i for i in ranked_inns if (code, i) not in train_pairs][:5]
    }

    recommended = {(row.ktru_code, row.inn) for row in rows}
    assert sorted(row[:2] for row in rows) == [
        (code, rank) for code in sorted(codes) for rank in range(1, 6)
    ]
    assert len(recommended) == len(rows) and not recommended & train_pairs
    assert metrics == {
        "hits": len(recommended & test_pairs),
        "baseline_hits": len(baseline & test_pairs),
    }
    assert metrics["hits"] >= metrics["baseline_hits"]


def test_recommends_new_suppliers_regardless_of_incumbent_count(world):
    historical = {"published_at": "2025-06-01"}
    world.land("target_niches", [{}, {"ktru_code": "never sold"}])
    world.land(
        "contracts",
        [{"suppliers": [f"insider {n}" for n in range(300)], **historical}] * 3,
    )
    candidates = {"B": ["y"], "C": ["y", "x", None]}
    world.land(
        "contracts",
        [
            {"ktru": [code], "suppliers": inns, **historical}
            for code, inns in candidates.items()
        ],
    )
    assert values(world.run("recommend_suppliers").drop("score")) == [
        ("A", 1, "y"),
        ("A", 2, "x"),
    ]


def test_forecast_beats_previous_month_baseline(fit):
    rows, metrics, _ = fit("forecast_code_demand")
    assert metrics["error"] == pytest.approx(
        sum(abs(row.forecast - row.actual_count) for row in rows)
    )
    assert metrics["error"] <= 0.9 * sum(
        abs(row.previous_count - row.actual_count) for row in rows
    )


def test_forecast_month_is_used_only_for_actual_counts(world):
    world.land(
        "contracts",
        [
            {"published_at": day, "ktru": ["A", "A"]}
            for day in ("2025-12-15", "2026-01-15")
        ]
        * 4,
    )
    world.land(
        "contracts",
        [
            {"published_at": day, "ktru": ["A", "B"]}
            for day in ("2026-02-01", "2026-03-01", None)
        ],
    )
    assert values(world.run("forecast_code_demand")) == [("A", 4, 1, 4.0)]


def test_segments_have_low_variance_and_are_ordered_by_supplier_size(fit):
    rows, metrics, _ = fit("segment_suppliers")
    points = defaultdict(list)
    for _, *counts, segment in rows:
        points[segment].append([math.log1p(count) for count in counts])

    def compute_inertia(cluster):
        return len(cluster) * np.var(cluster, axis=0).sum()

    assert sum(map(compute_inertia, points.values())) <= 0.4 * compute_inertia(
        sum(points.values(), [])
    )
    assert sorted(points, key=lambda segment: np.mean(points[segment], axis=0)[0]) == [
        0,
        1,
        2,
        3,
    ]
    assert [segment["suppliers"] for segment in metrics["segments"]] == [
        len(points[n]) for n in range(4)
    ]


@pytest.mark.parametrize("sizes", [(1,), (1, 2), (1, 50, 51, 52)])
def test_few_distinct_supplier_profiles_get_separate_segments(world, sizes):
    world.land(
        "contracts",
        [
            {"suppliers": [f"{size}", f"twin of {size}"]}
            for size in sizes
            for _ in range(size)
        ],
    )
    segments = values(world.run("segment_suppliers"), "contracts_count", "segment")
    assert segments == [
        (size, segment) for segment, size in enumerate(sizes) for _ in range(2)
    ]
