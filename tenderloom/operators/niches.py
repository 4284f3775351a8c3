"""Detect niches: markets (a region and a KTRU code) with unusually low competition.

A market's ratio is its contracts per supplier, so a higher ratio means less competition. It is
compared with the median ratio for the same code across regions.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    when,
)

from tenderloom.functions.numbers import rounded_ratio, share_pct
from tenderloom.operators.contracts import (
    eligible_contracts,
    explode_code_supplier_pairs,
)
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.merge import upsert
from tenderloom.operators.ranking import argmax, top_n_rows
from tenderloom.schemas import MARKET_KEY, RATIO
from tenderloom.session import materialize
from tenderloom.settings import Rules

_COMPETITION_COLUMNS = [
    "total_contracts",
    "unique_suppliers",
    "competition_ratio",
    "median_ratio",
]


def get_market_supplier_pairs(
    contracts: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Explode eligible contracts that have a region into one row per supplier win in a market."""
    return explode_code_supplier_pairs(
        eligible_contracts(contracts, as_of, rules).filter("region_code IS NOT NULL")
    )


def count_supplier_wins(supplier_pairs: DataFrame) -> DataFrame:
    """Count `wins` per market and supplier. `contracts` sums to the market's distinct contract count."""
    return supplier_pairs.groupBy(*MARKET_KEY, "inn").agg(
        count("*").alias("wins"), count_if("opens_contract").alias("contracts")
    )


def summarize_market_wins(wins: DataFrame) -> DataFrame:
    """Aggregate each market's distinct contracts and suppliers, total wins, and top winner with its win count."""
    return wins.groupBy(*MARKET_KEY).agg(
        F.sum("contracts").alias("total_contracts"),
        count("*").alias("unique_suppliers"),
        F.sum("wins").alias("total_wins"),
        argmax("inn", "wins").alias("top_inn"),
        F.max("wins").alias("top_wins"),
    )


def summarize_markets(
    contracts: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Apply `summarize_market_wins` to all markets. Pre-aggregating by supplier reduces skew."""
    return summarize_market_wins(
        count_supplier_wins(get_market_supplier_pairs(contracts, as_of, rules))
    )


def filter_active_markets(summary: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Keep markets that meet the minimum contract count and add their rounded `competition_ratio`."""
    ratio = rounded_ratio(col("total_contracts"), col("unique_suppliers"), 2).try_cast(
        RATIO
    )
    return summary.filter(f"total_contracts >= {rules.min_contracts:d}").withColumn(
        "competition_ratio", ratio
    )


def with_peer_median(
    markets: DataFrame, peer_cols: Sequence[str] = ("ktru_code",)
) -> DataFrame:
    """Add the number of `regions` in each market's peer group and the group's interpolated median ratio.

    The median is kept as the exact fraction `median_numerator / median_denominator`, because many
    markets fall exactly on a multiple of it; `median_ratio` is rounded. Each window partition has
    one row per region, regardless of the number of contracts.
    """
    # 25 decimal places distinguish any two ratios of counts below a trillion.
    ratio = expr(
        "cast(total_contracts AS decimal(38,25)) / cast(unique_suppliers AS decimal(12,0))"
    )
    rank_window = Window.partitionBy(*peer_cols).orderBy("_ratio")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = markets.withColumn("_ratio", ratio).withColumns(
        {
            "_rank": row_number().over(rank_window),
            "regions": count("*").over(full_window),
        }
    )
    median_cols = {
        f"_{side}_{metric}": expr(f"max(if(_rank = {rank}, {column}, NULL))")
        .over(full_window)
        .cast("decimal(13,0)")
        for side, rank in (
            ("low", "(regions + 1) div 2"),
            ("high", "regions div 2 + 1"),
        )
        for metric, column in (
            ("contracts", "total_contracts"),
            ("suppliers", "unique_suppliers"),
        )
    }
    median_fractions = ranked.withColumns(median_cols).selectExpr(
        *markets.columns,
        "regions",
        "_low_contracts * _high_suppliers + _high_contracts * _low_suppliers AS median_numerator",
        "2 * _low_suppliers * _high_suppliers AS median_denominator",
    )
    median = rounded_ratio(col("median_numerator"), col("median_denominator"), 2)
    return median_fractions.withColumn("median_ratio", median.try_cast(RATIO))


def competition_failure_reason(
    rules: Rules, max_suppliers: Column | None = None, factor: Column | None = None
) -> Column:
    """Return the first competition check that a `with_peer_median` row fails, or null if it passes all.

    `max_suppliers` and `factor` are per-row overrides of the rules.
    """
    max_suppliers = lit(rules.max_suppliers) if max_suppliers is None else max_suppliers
    factor = lit(rules.median_factor) if factor is None else factor
    # Cross-multiply to compare the ratios. The casts leave room for the factor's decimal places:
    # with 38 integer digits, Spark would round them away before comparing.
    scaled_ratio = expr("cast(total_contracts * median_denominator AS decimal(32,0))")
    scaled_median = expr("cast(unique_suppliers * median_numerator AS decimal(32,0))")
    return (
        when(col("regions") < rules.min_regions, "few_regions")
        .when(col("unique_suppliers") > max_suppliers, "many_suppliers")
        .when(scaled_ratio <= scaled_median * factor, "low_ratio")
    )


def code_median_ratios(summary: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Compute the median ratio of every code that is actively traded in enough regions."""
    markets_with_median = with_peer_median(
        filter_active_markets(summary, rules)
    ).filter(f"regions >= {rules.min_regions:d}")
    return markets_with_median.select("ktru_code", "regions", "median_ratio").distinct()


def low_competition_niches(summary: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return markets that pass the competition test. Those with too many suppliers still count toward the median."""
    markets_with_median = with_peer_median(filter_active_markets(summary, rules))
    return markets_with_median.filter(
        competition_failure_reason(rules).isNull()
    ).select(*MARKET_KEY, *_COMPETITION_COLUMNS)


def is_toxic(wins_col: str, total_wins_col: str, rules: Rules) -> Column:
    """Check whether a party's unrounded percentage of wins exceeds `rules.toxic_share`."""
    return col(wins_col) * 100 > col(total_wins_col) * rules.toxic_share


def flag_toxic(
    niches: DataFrame, summary: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Update each niche's top winner. A share above the threshold permanently changes any status to 'toxic'.

    Niches without wins in `summary` are left unchanged.
    """
    winners = summary.select(*MARKET_KEY, "top_inn", "top_wins", "total_wins")
    updates = {
        "winner_inn": coalesce("top_inn", "winner_inn"),
        "winner_concentration": coalesce(
            share_pct(col("top_wins"), col("total_wins")), "winner_concentration"
        ),
        "status": when(is_toxic("top_wins", "total_wins", rules), "toxic").otherwise(
            col("status")
        ),
    }
    return (
        niches.join(winners, MARKET_KEY, "left")
        .withColumns(updates)
        .selectExpr(*niches.columns)
    )


def refresh_niches(
    niches: DataFrame, contracts: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Upsert qualifying markets (new ones as 'pending') and apply `flag_toxic`, scanning contracts once.

    Niches that no longer qualify are retained, and a refresh never resets a status or a dumping metric.
    """
    summary = materialize(summarize_markets(contracts, as_of, rules))
    qualifying_markets = low_competition_niches(summary, rules).withColumns(
        {"status": lit("pending"), "refreshed_at": lit(as_of)}
    )
    return flag_toxic(
        upsert(
            niches,
            qualifying_markets,
            MARKET_KEY,
            [*_COMPETITION_COLUMNS, "refreshed_at"],
        ),
        summary,
        rules,
    )


def count_niche_wins(
    niches: DataFrame, contracts: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Return `count_supplier_wins` for the given niches only.

    If `niches` is small enough to broadcast, Spark pushes the semi join below the aggregation.
    """
    wins = count_supplier_wins(get_market_supplier_pairs(contracts, as_of, rules))
    return join_dimension(wins, niches.select(*MARKET_KEY), MARKET_KEY, "left_semi")


def get_top_winners(wins: DataFrame) -> DataFrame:
    """Return the supplier with the most wins in each market and its unrounded win percentage."""
    return summarize_market_wins(wins).selectExpr(
        *MARKET_KEY,
        "top_inn AS winner_inn",
        "top_wins AS wins",
        "100 * top_wins / total_wins AS win_pct",
    )


def compute_supplier_shares(wins: DataFrame) -> DataFrame:
    """Compute each supplier's share of its market's wins and flag the top supplier.

    Totals are joined back, since a window would put all suppliers of a skewed market in one task.
    """
    wins = materialize(wins)
    return join_dimension(wins, summarize_market_wins(wins), MARKET_KEY).selectExpr(
        *MARKET_KEY,
        "inn",
        "wins",
        "100 * wins / total_wins AS win_pct",
        "inn = top_inn AS is_top",
    )


def top_niches_report(niches: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Report the least competitive non-toxic niches. Values are ranked numerically, then cast to strings."""
    order_by = [desc_nulls_last("competition_ratio"), *MARKET_KEY]
    return top_n_rows(
        niches.filter("status <> 'toxic'"), order_by, rules.report_rows
    ).selectExpr(
        "place",
        "string(region_code) AS region_code",
        "ktru_code",
        "string(total_contracts) AS total_contracts",
        "string(unique_suppliers) AS unique_suppliers",
        "string(competition_ratio) AS competition_ratio",
        "coalesce(string(median_ratio), '0') AS median_ratio",
        "coalesce(winner_inn, '') AS winner_inn",
        "coalesce(string(winner_concentration), '0') AS winner_pct",
        "status",
    )
