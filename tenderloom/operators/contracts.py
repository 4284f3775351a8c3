"""Shared helpers for filtering and exploding the contracts table."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    explode,
    isnull,
    lit,
    when,
)

from tenderloom.functions.lists import explode_distinct, explode_non_null, has_non_null
from tenderloom.functions.numbers import in_price_band
from tenderloom.functions.times import subtract_months
from tenderloom.operators.ingest import LIST_FIELDS
from tenderloom.operators.joins import join_dimension
from tenderloom.schemas import MARKET_KEY
from tenderloom.settings import Rules


def eligible_contracts(
    contracts: DataFrame,
    as_of: datetime,
    rules: Rules = Rules(),
    months: int | None = None,
) -> DataFrame:
    """Filter to contracts in the price band published at most `months` (default `rules.history_months`) before `as_of`."""
    cutoff = subtract_months(as_of, rules.history_months if months is None else months)
    return contracts.filter(
        (col("published_at") >= cutoff) & in_price_band("price", rules)
    )


def filter_published_between(
    contracts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter to contracts published from `start_date` (inclusive) to `end_date` (exclusive)."""
    return contracts.filter(
        f"published_at >= TIMESTAMP '{start_date:%Y-%m-%d}' AND published_at < TIMESTAMP '{end_date:%Y-%m-%d}'"
    )


def get_contract_slice(
    contracts: DataFrame,
    region: int,
    first_day: date,
    last_day: date,
    rules: Rules = Rules(),
) -> DataFrame:
    """Return one region's contracts in the price band, published from `first_day` to `last_day` inclusive."""
    in_period = filter_published_between(
        contracts, first_day, last_day + timedelta(days=1)
    )
    return in_period.filter(
        (col("region_code") == region) & in_price_band("price", rules)
    )


def contracts_containing(
    contracts: DataFrame, searches: dict[str, Sequence[str]]
) -> DataFrame:
    """Return one row per search and contract whose array column contains all of the search values.

    `searches` maps an array column to its required values; the column name is added as
    `searched_list`. All searches run in a single scan.
    """
    if (
        not searches
        or not set(searches) <= set(LIST_FIELDS)
        or not all(searches.values())
    ):
        raise ValueError(
            f"a search needs one of the lists {', '.join(LIST_FIELDS)} and at least one value"
        )
    match_exprs = []
    for column, values in searches.items():
        contains_all = lit(True)
        for value in values:
            contains_all &= array_contains(column, value)
        match_exprs.append(when(contains_all, column))
    return contracts.withColumn("searched_list", explode(array(*match_exprs))).filter(
        "searched_list IS NOT NULL"
    )


def explode_code_supplier_pairs(
    contracts: DataFrame, array_col: str = "ktru", output_col: str = "ktru_code"
) -> DataFrame:
    """Explode each contract into one row per pair of non-null code and non-null supplier (`inn`).

    Wins and volumes are measured at this grain: duplicate elements produce duplicate pairs, each
    co-supplier is attributed the full price, and a contract without suppliers produces no rows.
    `opens_contract` is true on exactly one row per contract and distinct code.
    """
    pairs = explode_non_null(
        explode_non_null(contracts, array_col, output_col), "suppliers", "inn"
    )
    return pairs.selectExpr(
        "*", f"{output_col}_is_first AND inn_leads AS opens_contract"
    )


def join_contracts_to_niches(contracts: DataFrame, niches: DataFrame) -> DataFrame:
    """Return one row per contract and matching niche, with the niche's code as `ktru_code`."""
    return join_dimension(
        explode_distinct(contracts, "ktru", "ktru_code"),
        niches.select(*MARKET_KEY),
        MARKET_KEY,
        "left_semi",
    )


def compute_eligibility_funnel(
    contracts: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Count contracts and sum their prices by region and the first niche search filter they fail, if any."""
    eligibility_status = (
        when(isnull("region_code"), "no_region")
        .when(isnull("published_at"), "no_date")
        .when(
            col("published_at") < subtract_months(as_of, rules.history_months),
            "too_old",
        )
        .when(isnull("price"), "no_price")
        .when(col("price") < rules.min_price, "below_band")
        .when(col("price") > rules.max_price, "above_band")
        .when(~has_non_null("ktru"), "no_code")
        .when(~has_non_null("suppliers"), "no_supplier")
        .otherwise("eligible")
    )
    return contracts.groupBy("region_code", eligibility_status.alias("verdict")).agg(
        count("*").alias("contracts_count"), F.sum("price").alias("total_price")
    )
