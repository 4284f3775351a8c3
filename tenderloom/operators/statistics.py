"""Monthly market statistics and other spending aggregates by product."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    posexplode,
    rank,
    row_number,
    stddev_samp,
    struct,
    trunc,
    when,
    xxhash64,
)

from tenderloom.functions.lists import (
    distinct_non_null,
    explode_classifiers,
    explode_distinct,
    empty_if_null,
    extract_prefixes,
)
from tenderloom.functions.numbers import mean_price
from tenderloom.functions.times import truncate_to_month
from tenderloom.operators.contracts import explode_code_supplier_pairs
from tenderloom.operators.hot_keys import split_hot_keys
from tenderloom.operators.joins import join_dimension, filter_by_keys
from tenderloom.operators.medians import compute_median_price
from tenderloom.operators.merge import mark_inserts, upsert
from tenderloom.operators.ranking import top_n_rows
from tenderloom.schemas import CLASSIFIERS, CONTRACT_STATS, MONEY, STATS_KEY
from tenderloom.session import materialize, materialize_with_metrics
from tenderloom.settings import Rules

# The code prefix length for each level of the OKPD2 hierarchy.
OKPD2_LEVELS = {"class": 2, "subclass": 4, "group": 5}

# 2**14 registers keep the standard error of a HyperLogLog sketch below 1 percent.
_SKETCH_BITS = 14


def get_monthly_supplier_pairs(
    contracts: DataFrame, classifiers: Sequence[str] = CLASSIFIERS
) -> DataFrame:
    """Return code-supplier pairs with their statistics key, for contracts with a region and publication time."""
    valid_contracts = contracts.filter(
        "region_code IS NOT NULL AND published_at IS NOT NULL"
    )
    by_classifier = explode_classifiers(
        valid_contracts.withColumn("period_month", truncate_to_month("published_at")),
        classifiers,
    )
    return explode_code_supplier_pairs(by_classifier, "codes", "classifier_code")


def _aggregate_stats(pairs: DataFrame, as_of: datetime) -> DataFrame:
    stats = pairs.groupBy(*STATS_KEY).agg(
        count_if("opens_contract").alias("contracts_count"),
        F.sum("price").try_cast(MONEY).alias("total_sum"),
        mean_price(F.sum("price"), count("price")).alias("avg_price"),
        stddev_samp("price").alias("stddev_unrounded"),
        count_distinct("inn").alias("unique_suppliers"),
    )
    # Two distinct counts in one aggregate would triple every row. Computed separately, the results
    # are co-partitioned, so joining them needs neither a shuffle nor a broadcast.
    contract_rows = pairs.filter("opens_contract")
    customer_counts = contract_rows.groupBy(*STATS_KEY).agg(
        count_distinct("customer").alias("unique_customers")
    )
    derived_cols = {
        "stddev_price": col("stddev_unrounded").try_cast(MONEY),
        "refreshed_at": lit(as_of),
    }
    return (
        stats.join(customer_counts.hint("merge"), STATS_KEY)
        .withColumns(derived_cols)
        .selectExpr(*CONTRACT_STATS.names)
    )


def compute_monthly_stats(
    contracts: DataFrame, as_of: datetime, classifiers: Sequence[str] = CLASSIFIERS
) -> DataFrame:
    """Aggregate contracts, prices and participants by region, product code and month, with no price or age filter.

    Prices are aggregated over code-supplier pairs: a contract of 100 with two suppliers counts once
    and sums to 200. Distinct counts shuffle by both group key and value, which mitigates skew.
    """
    return _aggregate_stats(get_monthly_supplier_pairs(contracts, classifiers), as_of)


def refresh_stats(stats: DataFrame, contracts: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert recomputed statistics. Existing groups that no longer have contracts are retained."""
    update_cols = [name for name in CONTRACT_STATS.names if name not in STATS_KEY]
    return upsert(
        stats, compute_monthly_stats(contracts, as_of), STATS_KEY, update_cols
    )


def compute_incremental_stats(
    stats: DataFrame, contracts: DataFrame, as_of: datetime
) -> DataFrame:
    """Recompute statistics for groups with contracts ingested since the last refresh, adding `is_insert`.

    Filtering on ingestion time rather than publication time captures late-arriving data for past months.
    """
    last_refresh = stats.agg(F.max("refreshed_at")).scalar()
    new_contracts = contracts.filter(
        coalesce(col("created_at") > last_refresh, lit(True))
    )
    affected_keys = (
        get_monthly_supplier_pairs(new_contracts).select(*STATS_KEY).distinct()
    )
    affected_keys, metrics = materialize_with_metrics(
        affected_keys, first=expr("string(min(period_month))")
    )
    # A literal allows predicate pushdown to skip older months; other regions and months are filtered before the explode.
    recent_contracts = contracts.filter(
        col("published_at") >= lit(metrics["first"]).cast("timestamp")
    )
    contracts_with_month = recent_contracts.withColumn(
        "period_month", truncate_to_month("published_at")
    )
    candidate_contracts = filter_by_keys(
        contracts_with_month, affected_keys, ["region_code", "period_month"]
    )
    pairs = filter_by_keys(
        get_monthly_supplier_pairs(candidate_contracts), affected_keys, STATS_KEY
    )
    pairs = materialize(
        pairs.select(*STATS_KEY, "price", "inn", "customer", "opens_contract")
    )
    return mark_inserts(stats, _aggregate_stats(pairs, as_of), STATS_KEY)


def with_precise_deviation(stats: DataFrame) -> DataFrame:
    """Coalesce the standard deviation columns into `stddev_price` as a double, preferring the unrounded value."""
    return stats.withColumn(
        "stddev_price", coalesce("stddev_unrounded", "stddev_price")
    ).drop("stddev_unrounded")


def top_stats_report(
    stats: DataFrame, as_of: datetime, rules: Rules = Rules(), min_contracts: int = 2
) -> DataFrame:
    """Report the largest monthly markets, ranking them numerically before casting the values to strings."""
    eligible_stats = stats.filter(col("contracts_count") >= min_contracts)
    return top_n_rows(
        eligible_stats, [desc_nulls_last("total_sum"), *STATS_KEY], rules.report_rows
    ).selectExpr(
        "place",
        f"'{as_of:%Y-%m-%d}' AS refreshed_at",
        "string(region_code) AS region_code",
        "classifier_type AS type",
        "classifier_code AS code",
        "string(period_month) AS period_month",
        "string(contracts_count) AS contracts_count",
        "coalesce(string(total_sum), '0.00') AS total_sum",
        "coalesce(string(avg_price), '0.00') AS avg_price",
        "string(unique_suppliers) AS unique_suppliers",
    )


def build_price_profile(contracts: DataFrame) -> DataFrame:
    """Compute each product code's nationwide price range, median, coefficient of variation and customer count."""
    code_cols = ["classifier_type", "classifier_code"]
    priced_contracts = explode_distinct(
        explode_classifiers(contracts.filter("price > 0")), "codes", "classifier_code"
    )
    agg_exprs = [
        count("*").alias("contracts_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        mean_price(F.sum("price"), count("*")).alias("avg_price"),
        expr("stddev_samp(price) * count(*) / sum(price) AS price_variation"),
    ]
    profile = compute_median_price(
        priced_contracts, code_cols, agg_exprs, unique_customers="customer"
    )
    price_cols = ["min_price", "max_price", "avg_price", "median_price"]
    return profile.select(
        *code_cols,
        "contracts_count",
        "unique_customers",
        *price_cols,
        "price_variation",
    )


def compute_win_rates(contracts: DataFrame) -> DataFrame:
    """Compute each supplier's share of a code's contracts, by region and month and overall (both null).

    A joint contract counts once for the market and once for each of its suppliers. All markets for
    a code are processed in one task after a single shuffle, unless the code is a hot key.
    """
    code_cols = ["classifier_type", "classifier_code"]
    valid_contracts = contracts.filter(
        "region_code IS NOT NULL AND published_at IS NOT NULL"
    )
    awards = (
        explode_distinct(
            explode_classifiers(valid_contracts), "codes", "classifier_code"
        )
        .select(
            "*", posexplode(distinct_non_null("suppliers")).alias("position", "inn")
        )
        .withColumns(
            {
                "period_month": truncate_to_month("published_at"),
                "price": expr("if(price > 0, price, NULL)"),
            }
        )
    )
    regular_awards, hot_key_awards = split_hot_keys(awards, code_cols)
    return (
        _count_wins_by_sorting(regular_awards, code_cols)
        .unionByName(_count_wins_by_joining(hot_key_awards, code_cols))
        .select(
            *code_cols,
            "region_code",
            "period_month",
            "inn",
            "market_contracts",
            "min_price",
            "max_price",
            "wins",
        )
        .withColumn("win_pct", expr("100 * wins / market_contracts"))
    )


def _count_wins_by_sorting(awards: DataFrame, code_cols: list[str]) -> DataFrame:
    """Compute wins and market totals with a single sort, for awards already partitioned by code."""
    market_levels_expr = (
        "stack(2, region_code, period_month, NULL, NULL) AS (region_code, period_month)"
    )
    ordered_window = Window.partitionBy(*STATS_KEY).orderBy("inn")
    market_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A supplier's awards are contiguous after sorting; these are its first and last row numbers.
    first_row = rank().over(ordered_window)
    last_row = count("*").over(ordered_window)
    return (
        awards.selectExpr(*code_cols, "inn", "position", "price", market_levels_expr)
        .select(
            *STATS_KEY,
            "inn",
            (last_row - first_row + 1).alias("wins"),
            expr("count_if(position = 0)")
            .over(market_window)
            .alias("market_contracts"),
            F.min("price").over(market_window).alias("min_price"),
            F.max("price").over(market_window).alias("max_price"),
            (row_number().over(ordered_window) == first_row).alias("is_first"),
        )
        .filter("is_first")
        .drop("is_first")
    )


def _count_wins_by_joining(awards: DataFrame, code_cols: list[str]) -> DataFrame:
    """Compute wins and market totals for codes of any size, rolling up overall totals from the monthly ones."""
    count_cols = ["wins", "market_contracts"]
    agg_exprs = [F.sum(name).alias(name) for name in count_cols]
    agg_exprs += [
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]
    monthly_stats = materialize(
        awards.groupBy(*STATS_KEY, "inn").agg(
            expr("count(*) AS wins"),
            expr("count_if(position = 0) AS market_contracts"),
            expr("min(price) AS min_price"),
            expr("max(price) AS max_price"),
        )
    )

    def with_market_totals(
        supplier_stats: DataFrame, market_cols: list[str]
    ) -> DataFrame:
        return join_dimension(
            supplier_stats.select(*market_cols, "inn", "wins"),
            supplier_stats.groupBy(*market_cols).agg(*agg_exprs).drop("wins"),
            market_cols,
        )

    overall_stats = with_market_totals(
        monthly_stats.groupBy(*code_cols, "inn").agg(*agg_exprs), code_cols
    )
    return with_market_totals(monthly_stats, STATS_KEY).unionByName(
        overall_stats, allowMissingColumns=True
    )


def spend_rollup(contracts: DataFrame) -> DataFrame:
    """Aggregate quarterly spending at every level of the OKPD2 hierarchy.

    A contract counts once, at its full price, in each node it belongs to. `rollup` would count it
    once per code instead, so each contract is exploded directly to its distinct nodes.

    Customers are counted the same way, from their distinct codes for the quarter. That set is bounded
    by the classifier size regardless of contract count, and avoids shuffling a row per node and customer.
    """
    codes = empty_if_null("okpd2")
    tiers = {
        "all": array(lit("")),
        "class": extract_prefixes(codes, OKPD2_LEVELS["class"]),
        "group": extract_prefixes(codes, OKPD2_LEVELS["group"]),
        "code": codes,
    }
    tier_nodes = array(
        *[
            struct(lit(tier).alias("tier"), distinct_non_null(nodes).alias("nodes"))
            for tier, nodes in tiers.items()
        ]
    )
    contracts_with_quarter = contracts.filter("published_at IS NOT NULL").withColumn(
        "quarter_start", trunc("published_at", "quarter")
    )
    customer_codes = (
        contracts_with_quarter.filter("customer IS NOT NULL")
        .withColumn("code", explode_outer("okpd2"))
        .groupBy("quarter_start", "customer")
        .agg(collect_set("code").alias("okpd2"))
    )
    return (
        contracts_with_quarter.selectExpr(
            "quarter_start", "okpd2", "stage", "price", "true AS is_contract"
        )
        .unionByName(
            customer_codes.selectExpr("quarter_start", "okpd2", "false AS is_contract"),
            allowMissingColumns=True,
        )
        .select("quarter_start", "stage", "price", "is_contract", inline(tier_nodes))
        .withColumn("node", explode("nodes"))
        .groupBy("quarter_start", "tier", "node")
        .agg(
            expr("count_if(is_contract) AS contracts_count"),
            expr("count_if(stage = 'ET') AS terminated_count"),
            F.sum("price").alias("total_price"),
            expr("count_if(NOT is_contract) AS unique_customers"),
        )
    )


def approx_market_participants(contracts: DataFrame) -> DataFrame:
    """Estimate distinct suppliers and customers per OKPD2 group, by region and nationwide (null region).

    Only bounded-size HyperLogLog sketches are shuffled. National sketches are unions of the regional ones.
    """

    def build_sketch(col_name: str) -> Column:
        # Hash values first: the sketch ignores empty strings, which are valid values here.
        return hll_sketch_agg(
            when(isnotnull(col_name), xxhash64(col_name)), _SKETCH_BITS
        )

    contracts_with_groups = contracts.filter("region_code IS NOT NULL").withColumn(
        "groups", extract_prefixes("okpd2", OKPD2_LEVELS["group"])
    )
    regional_sketches = (
        explode_distinct(contracts_with_groups, "groups", "product_group")
        .selectExpr(
            "product_group",
            "region_code",
            "customer",
            "posexplode_outer(suppliers) AS (position, inn)",
        )
        .groupBy("product_group", "region_code")
        .agg(
            expr("count_if(coalesce(position, 0) = 0) AS contracts"),
            build_sketch("inn").alias("suppliers"),
            build_sketch("customer").alias("customers"),
        )
    )
    return (
        regional_sketches.withColumn(
            "region_code", expr("explode(array(region_code, NULL))")
        )
        .groupBy("product_group", "region_code")
        .agg(
            F.sum("contracts").alias("contracts_count"),
            hll_sketch_estimate(hll_union_agg("suppliers")).alias("suppliers_estimate"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
        )
    )
