"""Bid recommendations and comparable contracts for tracked tenders."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    sort_array,
)

from tenderloom.functions.lists import distinct_non_null, empty_if_null
from tenderloom.functions.numbers import mean_price
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.monitor import expire_purchases
from tenderloom.operators.ranking import first_per_group
from tenderloom.schemas import MARKET_KEY, MONEY
from tenderloom.session import materialize
from tenderloom.settings import Rules


def build_bid_advice(
    active: DataFrame, niches: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Recommend bid, skip or review for each open tender based on its niches, and compute its safe bid range."""
    open_tenders, _ = expire_purchases(active, as_of)
    tender_codes = open_tenders.drop("status").withColumn(
        "ktru_code", explode_outer(distinct_non_null("ktru_codes"))
    )
    advice = """CASE WHEN any(status IN ('toxic', 'risky')) THEN 'skip'
                     WHEN any(status = 'verified') THEN 'bid'
                     ELSE 'review' END AS advice"""
    discounts = {
        "safe_high": rules.safe_discount_from,
        "safe_low": rules.safe_discount_to,
        "dumping_floor": rules.dumping_discount,
    }
    return (
        join_dimension(tender_codes, niches, MARKET_KEY, "left")
        .groupBy("purchase_number", "max_price")
        .agg(
            count("status").alias("niches"),
            expr(advice),
            (count_if(col("avg_dumping") > rules.price_war_discount) > 0).alias(
                "price_war"
            ),
        )
        .withColumns(
            {
                name: (col("max_price") * (100 - pct) / 100).cast(MONEY)
                for name, pct in discounts.items()
            }
        )
        .drop("max_price")
    )


def tender_precedents(active: DataFrame, contracts: DataFrame) -> DataFrame:
    """For each tracked tender, summarize the contracts with a positive price that contain all of its codes.

    To avoid a row-level join, tenders and contracts are both reduced to their distinct code sets.
    Each tender code set is joined on a single code: the one that occurs in the fewest tender code sets.
    """
    tenders = active.select(
        "purchase_number",
        "region_code",
        sort_array(distinct_non_null(empty_if_null("ktru_codes"))).alias("wanted"),
    )
    required_codes = (
        tenders.select("wanted").distinct().withColumn("code", explode("wanted"))
    )
    code_counts = required_codes.groupBy("code").count()
    rarest_codes = first_per_group(
        join_dimension(required_codes, code_counts, ["code"]),
        ["wanted"],
        ["count", "code"],
    ).drop("count")

    # The minimum of this sort key is the latest contract; contracts with a null date sort last.
    recency_key = expr(
        "struct(published_at IS NULL AS undated, -unix_micros(published_at) AS age, reg_num, price)"
    )
    agg_exprs = [
        F.sum("contracts").alias("contracts"),
        F.sum("spent").alias("spent"),
        F.min("latest").alias("latest"),
    ]
    contract_stats = (
        contracts.filter("price > 0")
        .select(
            sort_array(distinct_non_null("ktru")).alias("covered"),
            "region_code",
            lit(1).alias("contracts"),
            col("price").alias("spent"),
            recency_key.alias("latest"),
        )
        .groupBy("covered", "region_code")
        .agg(*agg_exprs)
        .withColumn("code", explode("covered"))
    )
    regional_stats = materialize(
        join_dimension(contract_stats, rarest_codes, ["code"])
        .filter("size(array_except(wanted, covered)) = 0")
        .groupBy("wanted", "region_code")
        .agg(*agg_exprs)
    )

    local_counts = regional_stats.selectExpr(
        "wanted", "region_code", "contracts AS local_contracts"
    )
    with_local_counts = join_dimension(
        tenders, local_counts, ["wanted", "region_code"], "left"
    )
    return join_dimension(
        with_local_counts,
        regional_stats.groupBy("wanted").agg(*agg_exprs),
        ["wanted"],
        "left",
    ).select(
        "purchase_number",
        expr("coalesce(contracts, 0) AS precedents"),
        expr("coalesce(local_contracts, 0) AS local_precedents"),
        mean_price(col("spent"), col("contracts")).alias("avg_price"),
        col("latest.reg_num").alias("latest_reg_num"),
        col("latest.price").alias("latest_price"),
    )
