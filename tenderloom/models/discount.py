"""Predict the discount needed to win a tender.

Price pressure depends mostly on the market, but markets have few samples. Each market's mean discount
is therefore shrunk toward its product code's mean, which is shrunk toward the national mean. The fewer
contracts a market has, the stronger the shrinkage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, expr, posexplode_outer

from tenderloom.functions.lists import distinct_non_null
from tenderloom.functions.numbers import discount_pct
from tenderloom.operators.discounts import get_contracts_with_start_price
from tenderloom.operators.joins import join_dimension
from tenderloom.schemas import MARKET_KEY, MONEY
from tenderloom.settings import Rules

# Prior strength at each level: the weight of the parent estimate, as a pseudo-count of contracts.
CODE_PRIOR = 5.0
MARKET_PRIOR = 0.5

# Sum discounts as decimals so that predictions do not depend on row order.
_DISCOUNT_TYPE = "decimal(9,6)"


def build_discount_examples(contracts: DataFrame, details: DataFrame) -> DataFrame:
    """Return dated contracts signed at or below their starting price, with their `actual_discount`."""
    with_start_price = get_contracts_with_start_price(
        contracts.filter("published_at IS NOT NULL AND price > 0"), details
    )
    actual_discount = discount_pct(col("price"), col("start_price"))
    return with_start_price.filter("price <= start_price").withColumn(
        "actual_discount", actual_discount
    )


def fit_discounts(examples: DataFrame) -> DataFrame:
    """Fit the model by aggregating the `examples` count and `total` discount per market, per code and overall.

    A null key denotes a rollup over all regions or all codes.
    """
    levels = """stack(3, region_code, code, region_code IS NOT NULL AND code IS NOT NULL,
                         NULL, code, code IS NOT NULL,
                         NULL, NULL, coalesce(position, 0) = 0) AS (region_code, ktru_code, applies)"""
    return (
        examples.select(
            "*", posexplode_outer(distinct_non_null("ktru")).alias("position", "code")
        )
        .selectExpr(f"cast(actual_discount AS {_DISCOUNT_TYPE}) AS discount", levels)
        .filter("applies")
        .groupBy(*MARKET_KEY)
        .agg(
            count("*").alias("examples"),
            F.sum("discount").cast("double").alias("total"),
        )
    )


def predict_discounts(
    model: DataFrame, tenders: DataFrame, key_cols: list[str], codes_col: str = "ktru"
) -> DataFrame:
    """Return `key_cols`, which must identify a tender, and the mean `predicted_discount` across its markets."""
    national_mean = (
        model.filter("ktru_code IS NULL")
        .selectExpr("coalesce(max(total / examples), 0)")
        .scalar()
    )
    per_code = model.filter("region_code IS NULL").selectExpr(
        "ktru_code", "examples AS code_n", "total AS code_total"
    )
    tender_markets = tenders.withColumn(
        "ktru_code", explode_outer(distinct_non_null(codes_col))
    )
    return (
        join_dimension(
            join_dimension(tender_markets, model, MARKET_KEY, "left"),
            per_code,
            ["ktru_code"],
            "left",
        )
        .withColumn("national", national_mean)
        .selectExpr(
            "*",
            f"(nvl(code_total, 0) + {CODE_PRIOR} * national) / (nvl(code_n, 0) + {CODE_PRIOR}) AS wider",
        )
        .selectExpr(
            *key_cols,
            f"(nvl(total, 0) + {MARKET_PRIOR} * wider) / (nvl(examples, 0) + {MARKET_PRIOR}) AS local",
        )
        .groupBy(*key_cols)
        .agg(
            expr(f"double(avg(cast(local AS {_DISCOUNT_TYPE}))) AS predicted_discount")
        )
    )


def suggest_bids(
    model: DataFrame, tenders: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Compute `suggested_bid` for tracked tenders with a starting price by applying the predicted discount."""
    predictions = predict_discounts(
        model,
        tenders.filter("max_price > 0"),
        ["purchase_number", "max_price"],
        "ktru_codes",
    )
    return predictions.withColumns(
        {
            "suggested_bid": expr(
                f"max_price * (100 - cast(predicted_discount AS {_DISCOUNT_TYPE})) / 100"
            ).cast(MONEY),
            "is_dumping": col("predicted_discount") > rules.dumping_discount,
        }
    )
