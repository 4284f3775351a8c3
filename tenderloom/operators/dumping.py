"""Sample-based dumping checks that estimate how far a niche's winning bids fall below the starting price."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from tenderloom.functions.documents import DOCUMENT, with_parsed_json
from tenderloom.functions.numbers import dumping_pct, mean_pct, parse_start_price
from tenderloom.operators.contracts import eligible_contracts
from tenderloom.operators.joins import join_dimension, materialize_with_keys
from tenderloom.operators.ranking import first_per_group, top_n_per_group
from tenderloom.schemas import DUMPING_CHECKS, MARKET_KEY, MONEY, PERCENT
from tenderloom.settings import Rules

# Field names that may hold the starting price in a lookup response, in order of precedence.
START_PRICE_FIELDS = ("maxPrice", "max_price")

# Failed lookups are stored with a starting price of 0 and carry no discount information.
USABLE_CHECK_FILTER = "max_price > 0 AND dumping_pct IS NOT NULL"

AWAITING_CHECK_FILTER = "status = 'pending' AND avg_dumping IS NULL"


def parse_start_prices(details: DataFrame) -> DataFrame:
    """Parse `start_price` from each lookup response as the first non-zero price field, or null."""
    price_fields = {
        f"_price_{i}": DOCUMENT[name].number()
        for i, name in enumerate(START_PRICE_FIELDS)
    }
    first_non_zero = coalesce(*[parse_start_price(col(name)) for name in price_fields])
    parsed = with_parsed_json(details, "body").withColumns(price_fields)
    # The single-element `explode` stops predicate pushdown from duplicating the parsing in a price filter.
    return parsed.select(
        "purchase_number", explode(array(first_non_zero)).alias("start_price")
    )


def get_unique_start_prices(details: DataFrame) -> DataFrame:
    """Return one `start_price` per tender, deduplicating repeated copies of its lookup response."""
    return parse_start_prices(details).distinct()


def join_start_prices(
    contracts: DataFrame, details: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows to their tender's `start_price` using a sort-merge join, which can spill to disk.

    The planner estimates a parsed JSON field at a tiny fraction of the size of its source files.
    Without the hint, it would broadcast the prices of tens of millions of tenders.
    """
    return join_dimension(
        contracts,
        get_unique_start_prices(details).hint("merge"),
        ["purchase_number"],
        how,
    )


def with_start_price(contracts: DataFrame, details: DataFrame) -> DataFrame:
    """Add the `start_price` of each row's tender, or null if unknown. Use when processing most of a table."""
    # Rows with a null join key bypass the join, as they would all be shuffled to one partition.
    has_tender = isnotnull("purchase_number")
    priced_contracts = join_start_prices(contracts.filter(has_tender), details, "left")
    return priced_contracts.unionByName(
        contracts.filter(~has_tender), allowMissingColumns=True
    )


def with_start_price_for_subset(contracts: DataFrame, details: DataFrame) -> DataFrame:
    """Like `with_start_price`, but for a small subset: parse only the matching lookup responses."""
    contracts, tender_keys = materialize_with_keys(contracts, ["purchase_number"])
    return join_start_prices(
        contracts,
        join_dimension(details, tender_keys, ["purchase_number"], "left_semi"),
        "left",
    )


def get_unchecked_contracts(
    niches: DataFrame,
    contracts: DataFrame,
    checks: DataFrame,
    as_of: datetime,
    rules: Rules = Rules(),
) -> DataFrame:
    """Return eligible contracts whose niche awaits a check and whose tender has never been looked up.

    A contract that lists the niche's code twice appears twice.
    """
    market_contracts = (
        eligible_contracts(contracts, as_of, rules)
        .filter("purchase_number IS NOT NULL")
        .selectExpr(
            "region_code",
            "explode(ktru) AS ktru_code",
            "reg_num",
            "purchase_number",
            "price AS contract_price",
            "published_at",
        )
    )
    return filter_unchecked(market_contracts, niches, checks)


def filter_unchecked(
    market_contracts: DataFrame, niches: DataFrame, checks: DataFrame
) -> DataFrame:
    """Filter per-market contract rows to unchecked tenders in niches awaiting a check."""
    niche_contracts = join_dimension(
        market_contracts,
        niches.filter(AWAITING_CHECK_FILTER).select(*MARKET_KEY),
        MARKET_KEY,
        "left_semi",
    )
    return join_dimension(
        niche_contracts,
        checks.select("purchase_number"),
        ["purchase_number"],
        "left_anti",
    )


def sample_latest_per_niche(unchecked: DataFrame, sample_size: int) -> DataFrame:
    """Return the latest `sample_size` rows per niche from `get_unchecked_contracts`, ranked in `place`."""
    return top_n_per_group(
        unchecked, MARKET_KEY, [desc("published_at"), "reg_num"], sample_size
    )


def with_check_result(
    sample: DataFrame, details: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the lookup result columns `max_price`, `dumping_pct` and `checked_at` to each sampled contract."""
    start_price = coalesce("start_price", lit(0))
    discount = when(
        start_price > 0, dumping_pct(col("contract_price"), start_price)
    ).otherwise(0)
    result_cols = {
        "max_price": start_price.try_cast(MONEY),
        "dumping_pct": discount.cast(PERCENT),
        "checked_at": lit(as_of),
    }
    return (
        with_start_price_for_subset(sample, details)
        .withColumns(result_cols)
        .drop("start_price")
    )


def build_new_checks(
    sample: DataFrame, details: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one check per sampled tender, attributed to the first niche that sampled it.

    Failed lookups are also recorded as checks, so that the next sample moves on to older contracts.
    """
    deduplicated = first_per_group(sample, ["purchase_number"], [*MARKET_KEY, "place"])
    return with_check_result(deduplicated, details, as_of).selectExpr(
        *DUMPING_CHECKS.names
    )


def mean_dumping() -> Column:
    """Return an aggregate expression for the rounded mean of the already rounded `dumping_pct`."""
    return mean_pct(F.sum("dumping_pct"), count("dumping_pct"))


def compute_niche_dumping(checks: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Compute the mean discount (`avg_dumping`) for each niche with enough usable checks (`samples`)."""
    return (
        checks.filter(USABLE_CHECK_FILTER)
        .dropna(subset=MARKET_KEY)
        .groupBy(*MARKET_KEY)
        .agg(mean_dumping().alias("avg_dumping"), count("*").alias("samples"))
        .filter(f"samples >= {rules.min_checks:d}")
    )


def flag_risky(
    niches: DataFrame, dumping_stats: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Update pending niches from `compute_niche_dumping`, marking those above the threshold 'risky'. Adds `changed`."""
    avg_discounts = dumping_stats.selectExpr(*MARKET_KEY, "avg_dumping AS measured")
    is_risky = col("changed") & (col("measured") > rules.dumping_discount)
    return (
        niches.join(avg_discounts, MARKET_KEY, "left")
        .selectExpr("*", "status = 'pending' AND measured IS NOT NULL AS changed")
        .withColumns(
            {
                "avg_dumping": expr("if(changed, measured, avg_dumping)"),
                "status": when(is_risky, "risky").otherwise(col("status")),
            }
        )
        .drop("measured")
    )


def prune_orphan_checks(checks: DataFrame, niches: DataFrame) -> DataFrame:
    """Drop checks whose niche no longer exists. Checks with a null in the market key are kept."""
    return (
        join_dimension(
            checks,
            niches.selectExpr(*MARKET_KEY, "true AS has_niche"),
            MARKET_KEY,
            "left",
        )
        .filter("has_niche OR region_code IS NULL OR ktru_code IS NULL")
        .selectExpr(*checks.columns)
    )


def discount_bands(checks: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Compute the count and mean discount of usable checks in each discount band."""
    pct = col("dumping_pct")
    band = (
        when(pct < rules.safe_discount_from, "minimal")
        .when(pct <= rules.safe_discount_to, "safe")
        .when(pct <= rules.dumping_discount, "aggressive")
        .otherwise("anti_dumping")
    )
    usable_checks = checks.filter(USABLE_CHECK_FILTER)
    return usable_checks.groupBy(band.alias("band")).agg(
        count("*").alias("checks"), mean_dumping().alias("avg_pct")
    )
