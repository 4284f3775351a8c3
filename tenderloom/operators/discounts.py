"""Discount analysis over all contracts with a known starting price, without sampling."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode_outer,
    row_number,
    when,
)

from tenderloom.functions.lists import distinct_non_null, explode_distinct
from tenderloom.functions.numbers import discount_pct, dumping_pct
from tenderloom.operators.contracts import eligible_contracts, join_contracts_to_niches
from tenderloom.operators.dumping import (
    join_start_prices,
    mean_dumping,
    with_start_price_for_subset,
)
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.monitor import build_watchlist
from tenderloom.schemas import MARKET_KEY, MONEY, MONEY_TOTAL
from tenderloom.session import materialize
from tenderloom.settings import Rules

# Accuracy for `percentile_approx`. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def get_contracts_with_start_price(
    contracts: DataFrame, details: DataFrame
) -> DataFrame:
    """Join contracts to their tender's `start_price`, keeping only rows where it is positive."""
    return join_start_prices(contracts, details).filter("start_price > 0")


def compute_contract_discounts(
    priced_contracts: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Compute the rounded discount for each contract with a positive `price` and `start_price`."""
    discounts = priced_contracts.filter("price > 0 AND start_price > 0").select(
        "reg_num",
        "purchase_number",
        col("start_price").try_cast(MONEY).alias("max_price"),
        col("price").alias("contract_price"),
        dumping_pct(col("price"), col("start_price")).alias("dumping_pct"),
    )
    return discounts.withColumn(
        "is_dumping", coalesce(col("dumping_pct") > rules.dumping_discount, lit(False))
    )


def _get_priced_niche_contracts(
    niches: DataFrame,
    contracts: DataFrame,
    details: DataFrame,
    as_of: datetime,
    rules: Rules,
) -> DataFrame:
    niche_contracts = join_contracts_to_niches(
        eligible_contracts(contracts, as_of, rules), niches
    )
    return with_start_price_for_subset(
        niche_contracts.select(*MARKET_KEY, "purchase_number", "price", "suppliers"),
        details,
    )


def compare_full_and_sampled_dumping(
    niches: DataFrame,
    contracts: DataFrame,
    details: DataFrame,
    as_of: datetime,
    rules: Rules = Rules(),
) -> DataFrame:
    """Compare each niche's mean discount over all eligible contracts with its stored sample mean."""
    full_stats = (
        _get_priced_niche_contracts(niches, contracts, details, as_of, rules)
        .withColumn("dumping_pct", dumping_pct(col("price"), col("start_price")))
        .groupBy(*MARKET_KEY)
        .agg(count("dumping_pct").alias("measured"), mean_dumping().alias("mean"))
    )
    comparison = niches.join(full_stats, MARKET_KEY, "left").selectExpr(
        *MARKET_KEY,
        "coalesce(measured, 0) AS measured",
        f"if(measured >= {rules.min_checks:d}, mean, NULL) AS census_dumping",
        "avg_dumping AS stored_dumping",
    )
    threshold = rules.dumping_discount
    return comparison.withColumn(
        "disagrees",
        (col("census_dumping") > threshold) != (col("stored_dumping") > threshold),
    )


def is_dumping_price(rules: Rules) -> Column:
    """Return whether `price` is below `start_price` by more than the dumping threshold, without rounding."""
    return col("price") * 100 < col("start_price") * (100 - rules.dumping_discount)


def repeat_dumpers(
    contracts: DataFrame, details: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Find suppliers with repeated dumping wins per KTRU code, and those wins' share of the code's contracts."""
    priced_contracts = get_contracts_with_start_price(
        eligible_contracts(contracts, as_of, rules), details
    )
    priced_contracts = priced_contracts.withColumn("is_dumped", is_dumping_price(rules))
    # Keep contracts without suppliers under a null `inn`, because they count toward the code's total.
    supplier_stats = materialize(
        explode_distinct(priced_contracts, "ktru", "ktru_code")
        .select(
            "*",
            posexplode_outer(distinct_non_null("suppliers")).alias("position", "inn"),
        )
        .groupBy("ktru_code", "inn")
        .agg(
            expr("count(*) AS measured_count"),
            expr("count_if(is_dumped) AS dumped_count"),
            expr("max(published_at) FILTER (WHERE is_dumped) AS last_dumped_at"),
            expr("count_if(coalesce(position, 0) = 0) AS contracts_led"),
        )
    )
    code_totals = supplier_stats.groupBy("ktru_code").agg(
        F.sum("contracts_led").alias("code_contracts")
    )
    dumpers = supplier_stats.filter(
        f"inn IS NOT NULL AND dumped_count >= {rules.min_dumped_contracts:d}"
    )
    return join_dimension(dumpers, code_totals, ["ktru_code"]).selectExpr(
        "* EXCEPT (contracts_led, code_contracts)",
        "100 * dumped_count / code_contracts AS code_share_pct",
    )


def compute_supplier_margins(
    niches: DataFrame,
    contracts: DataFrame,
    details: DataFrame,
    as_of: datetime,
    rules: Rules = Rules(),
) -> DataFrame:
    """Compute the mean and maximum discount per winning supplier in each verified niche."""
    niche_contracts = _get_priced_niche_contracts(
        build_watchlist(niches), contracts, details, as_of, rules
    )
    discounts = niche_contracts.withColumn(
        "discount", discount_pct(col("price"), col("start_price"))
    )
    return (
        explode_distinct(discounts, "suppliers", "inn")
        .groupBy(*MARKET_KEY, "inn")
        .agg(
            count("*").alias("contracts_count"),
            count("discount").alias("measured_count"),
            avg("discount").alias("avg_discount"),
            F.max("discount").alias("max_discount"),
        )
    )


def backtest_bids(
    niches: DataFrame,
    contracts: DataFrame,
    details: DataFrame,
    discounts: Sequence[int],
    as_of: datetime,
    rules: Rules = Rules(),
) -> DataFrame:
    """Backtest bidding a fixed percentage below the starting price in each verified niche.

    A bid wins if it is below the actual winning price. `is_best` flags the highest-revenue strategy.
    """
    strategy_discount = explode(lit(sorted(set(discounts))))
    watchlist = build_watchlist(niches)
    key_cols = [*MARKET_KEY, "discount_pct"]
    bid = F.round(
        col("start_price")
        * (100 - col("discount_pct")).cast("decimal(3,0)")
        * Decimal("0.01"),
        2,
    )
    outcomes = (
        _get_priced_niche_contracts(watchlist, contracts, details, as_of, rules)
        .filter("start_price > 0")
        .withColumn("discount_pct", strategy_discount)
        .withColumn("won_at", when(bid < col("price"), bid))
        .groupBy(*key_cols)
        .agg(
            count("*").alias("contests"),
            count("won_at").alias("wins"),
            F.sum("won_at").cast(MONEY_TOTAL).alias("revenue"),
            F.sum(col("price") - col("won_at"))
            .cast(MONEY_TOTAL)
            .alias("left_on_table"),
        )
    )
    results = (
        watchlist.withColumn("discount_pct", strategy_discount)
        .join(outcomes, key_cols, "left")
        .fillna(0)
    )
    revenue_rank = row_number().over(
        Window.partitionBy(*MARKET_KEY).orderBy(desc("revenue"), "discount_pct")
    )
    return results.withColumn("is_best", (revenue_rank == 1) & (col("revenue") > 0))


def approx_discount_quantiles(
    contracts: DataFrame, details: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Estimate the 10th, 50th and 90th discount percentiles per KTRU code using mergeable quantile sketches."""
    priced_contracts = get_contracts_with_start_price(
        eligible_contracts(contracts, as_of, rules), details
    )
    discounts = priced_contracts.withColumn(
        "discount", discount_pct(col("price"), col("start_price"))
    )
    return (
        explode_distinct(discounts, "ktru", "ktru_code")
        .groupBy("ktru_code")
        .agg(
            count("*").alias("measured"),
            percentile_approx("discount", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "ktru_code",
            "measured",
            "quantiles[0] AS p10",
            "quantiles[1] AS p50",
            "quantiles[2] AS p90",
        )
    )
