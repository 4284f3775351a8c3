"""Tests for the physical plan properties that let jobs scale to large, skewed input."""

import re

import pytest
from pyspark.sql.functions import expr

from tenderloom.catalog import PLANS
from tenderloom.models import termination
from tenderloom.operators import statistics
from tenderloom.operators.discounts import get_contracts_with_start_price
from tenderloom.operators.dumping import get_unique_start_prices
from tenderloom.operators.joins import join_dimension
from tenderloom.session import changed_settings
from tests.compare import require_shared_tables


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with changed_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_niche_search_uses_single_pruned_scan_with_pushdown_and_no_joins(
    spark, plan_of
):
    plan = plan_of(
        PLANS["low_competition_niches"](spark, require_shared_tables("sf0.001"))
    )
    (scan,) = re.findall(r"FileScan.*", plan)
    assert "GreaterThanOrEqual(published_at" in scan and "LessThanOrEqual(price" in scan
    columns_read = re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])
    assert columns_read == ["price", "suppliers", "ktru", "region_code", "published_at"]
    assert "Join" not in plan and plan.count("Exchange") == 3


@pytest.mark.parametrize(
    "name", ["session_context", "dumping_sample", "search_notices", "due_alerts"]
)
def test_window_group_limit_is_applied_before_each_shuffle(spark, plan_of, name):
    limits = re.findall(
        r"WindowGroupLimit .*, (Partial|Final)",
        plan_of(PLANS[name](spark, require_shared_tables("sf0.001"))),
    )
    assert limits and limits.count("Partial") == limits.count("Final")


@pytest.mark.parametrize(
    "name", ["typed_feed_records", "niche_dumping_census", "normalize_messages"]
)
def test_json_is_parsed_once(spark, plan_of, name):
    assert (
        plan_of(PLANS[name](spark, require_shared_tables("sf0.001"))).count("parseJson")
        == 1
    )


def test_join_dimension_splits_skewed_partition_unlike_plain_join(spark, plan_of):
    fact_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS fill"
    )
    dim_df = spark.range(90_000).groupBy(expr("id div 2 AS key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with changed_settings(spark, skew_join_conf):
        plain_df = fact_df.join(dim_df, "key", "left")
        optimized_df = join_dimension(fact_df, dim_df, ["key"], "left")
        assert sorted(plain_df.collect()) == sorted(optimized_df.collect())
    assert "skew=true" in plan_of(optimized_df) and "skew=true" not in plan_of(plain_df)


@pytest.fixture
def plans_during(spark):
    """Return a helper that runs a job and captures the physical plans of all its queries and writes."""

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    def capture_plans(job):
        spark.range(1).count()
        baseline_id = get_executions().last().executionId()
        explain_conf = {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.adaptive.enabled": False,
        }
        with changed_settings(
            spark, explain_conf | {"spark.sql.maxMetadataStringLength": 2000}
        ):
            job()
        executions = get_executions().takeRight(
            get_executions().last().executionId() - baseline_id
        )
        return "\n".join(
            executions.apply(index).physicalPlanDescription()
            for index in range(executions.size())
        )

    return capture_plans


def test_loading_parses_each_page_once_and_deduplicates_keys_only(world, plans_during):
    world.land("contract_pages", [{"body": [{"reg_num": "first"}]}])
    plans = plans_during(lambda: world.run("collect_contracts"))
    assert plans.count("parseJson") == 1
    (dedup_plan,) = [
        plan
        for plan in plans.split("== Physical Plan ==")
        if "WindowGroupLimit" in plan
    ]
    assert "source" not in dedup_plan
    world.land("contract_pages", [{"page_id": 1000, "body": [{"reg_num": "second"}]}])
    world.run("collect_contracts", {"run_id": "later"})
    assert world.store.step("collect_contracts", "later").written(
        "loaded_pages"
    ).collect() == [(1000,)]


def test_incremental_refresh_scans_from_earliest_affected_month(world, plans_during):
    world.land("contract_stats", [{}])
    late_contract = {"published_at": "2025-11-20", "created_at": "2026-02-25"}
    world.land("contracts", [{"published_at": "2025-01-10"}, late_contract])
    plans = plans_during(lambda: world.run("incremental_stats_refresh"))
    scans = re.findall(r"FileScan.*contracts.parquet.*", plans)
    assert len(scans) == 2 and "GreaterThanOrEqual(published_at,2025-11-01" in scans[1]


@pytest.mark.parametrize(
    "name",
    [
        "approx_discount_quantiles",
        "niche_dumping_census",
        "predict_termination",
        "predict_discount",
        "score_code_risk",
        "rank_alerts_by_risk",
        "repeat_dumpers",
        "suggest_bids",
    ],
)
def test_start_prices_are_not_broadcast_despite_small_size_estimate(
    world, plans_during, name
):
    world.land("contracts", [{"purchase_number": "P1"}])
    world.land(
        "purchase_details", [{"purchase_number": "P1", "body": {"max_price": 100_000}}]
    )
    world.land("target_niches", [{}])
    world.land("active_purchases", [{}])
    plans = plans_during(lambda: world.run(name).collect())
    (parse_plan,) = [
        plan for plan in plans.split("== Physical Plan ==") if "parseJson" in plan
    ]
    assert re.findall(
        r"(\w+Join) \[purchase_number#.*(?:Inner|LeftOuter)", parse_plan
    ) == ["SortMergeJoin"]


def test_start_price_filter_does_not_repeat_variant_extraction(world, plan_of):
    contracts_df = world.store.read("contracts")
    details_df = world.store.read("purchase_details")
    extractions = plan_of(get_unique_start_prices(details_df)).count("variant_get")
    assert (
        0
        < extractions
        == plan_of(get_contracts_with_start_price(contracts_df, details_df)).count(
            "variant_get"
        )
    )


def test_contract_scoring_avoids_skew_on_feature_buckets(spark, plan_of):
    contracts_df = spark.range(20_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS reg_num",
        "timestamp'2026-01-15' AS published_at",
        "false AS was_terminated",
        "array(string(id)) AS suppliers",
        "string(id) AS customer",
        "int(id) AS region_code",
        "array('A') AS ktru",
        "50000 AS price",
        "100000 AS start_price",
        "date'2026-02-01' AS exe_start",
        "date'2026-03-01' AS exe_end",
    )
    scorecard_rows = [
        ("base", "", -1.0),
        ("discount", "10", 0.5),
        ("term", "4", 0.3),
        ("price", "15", 0.2),
    ]
    scorecard_df = spark.createDataFrame(
        scorecard_rows, "trait string, value string, points double"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with changed_settings(spark, skew_join_conf):
        scored_df = termination.score_contracts(
            scorecard_df, termination.extract_features(contracts_df)
        )
        assert [row.risk for row in scored_df.collect()] == [0.5] * 20_000
    assert "skew=true" not in plan_of(scored_df)


@pytest.fixture
def shuffles_of(plan_of):
    """Return a helper that executes a DataFrame and lists the keys of each hash shuffle in its final plan."""

    def get_shuffle_keys(df):
        assert df.collect()
        final_plan = plan_of(df).split("== Initial Plan ==")[0]
        return sorted(
            re.findall(r"(\w+)#", keys)
            for keys in re.findall(r"Exchange hashpartitioning(.*)", final_plan)
        )

    return get_shuffle_keys


def test_win_rates_use_one_shuffle_for_unskewed_codes(
    world, many_partitions, shuffles_of
):
    world.land(
        "contracts",
        [{"ktru": [f"K{n % 100}"], "region_code": n % 3} for n in range(400)],
    )
    assert shuffles_of(statistics.compute_win_rates(world.store.read("contracts"))) == [
        ["classifier_type", "classifier_code"]
    ]


def test_price_profiles_use_one_shuffle_for_unskewed_codes(
    world, many_partitions, shuffles_of
):
    world.land(
        "contracts",
        [
            {"ktru": [f"K{n % 100}"], "price": n + 1, "customer": str(n % 3)}
            for n in range(400)
        ],
    )
    assert shuffles_of(world.run("classifier_price_profile")) == [
        ["classifier_type", "classifier_code"]
    ]


def test_spend_rollup_avoids_shuffle_by_node_and_customer(
    world, many_partitions, shuffles_of
):
    world.land(
        "contracts",
        [{"okpd2": [f"34.1{n % 5}.{n}"], "customer": str(n % 3)} for n in range(30)],
    )
    assert shuffles_of(world.run("spend_rollup")) == [
        ["quarter_start", "customer"],
        ["quarter_start", "tier", "node"],
    ]
