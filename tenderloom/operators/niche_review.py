"""Niche analytics: scorecards, price stability, threshold sensitivity, history and demand."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    try_divide,
    when,
)

from tenderloom.functions.numbers import in_price_band
from tenderloom.functions.times import truncate_to_month, month_series, shift_month
from tenderloom.operators.contracts import (
    join_contracts_to_niches,
    explode_code_supplier_pairs,
    filter_published_between,
)
from tenderloom.operators.monitor import build_watchlist
from tenderloom.operators.niches import (
    filter_active_markets,
    competition_failure_reason,
    with_peer_median,
)
from tenderloom.schemas import MARKET_KEY, MONEY, RATIO
from tenderloom.settings import Rules


def build_scorecard(
    niches: DataFrame,
    rules: Rules = Rules(),
    supplier_threshold: int = 3,
    ratio_threshold: int = 3,
) -> DataFrame:
    """Compute five heuristic flags from each niche's stored metrics. A null metric gives a null flag."""
    flags = {
        "low_competition": col("unique_suppliers") < supplier_threshold,
        "good_odds": col("competition_ratio") > ratio_threshold,
        "price_war": col("avg_dumping") > rules.price_war_discount,
        "aggressive_dumping": col("avg_dumping") > rules.dumping_discount,
        "captured": col("winner_concentration") > rules.toxic_share,
    }
    return niches.withColumns(flags).select(*MARKET_KEY, "status", *flags)


def price_screen(
    niches: DataFrame, stats: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Pool recent monthly statistics into each niche's price coefficient of variation and assign a `verdict`.

    A niche is `shortlisted` if it has stable prices, has few suppliers and is not toxic.
    """
    start_month = shift_month(as_of.date(), -rules.history_months)
    valid_stats = stats.filter(
        "classifier_type = 'ktru' AND contracts_count > 0 AND avg_price > 0"
    )
    monthly_stats = valid_stats.filter(col("period_month") >= start_month).selectExpr(
        "region_code",
        "classifier_code AS ktru_code",
        "contracts_count AS n",
        "avg_price",
        "double(coalesce(stddev_price, 0)) AS deviation",
    )
    # Subtract the niche's lowest mean price so that equal means differ by exactly 0. The window has one row per month.
    niche_window = Window.partitionBy(*MARKET_KEY)
    pooled_stats = (
        monthly_stats.withColumn(
            "excess",
            (col("avg_price") - F.min("avg_price").over(niche_window)).cast("double"),
        )
        .withColumn(
            "mean_excess",
            F.sum(expr("n * excess")).over(niche_window)
            / F.sum("n").over(niche_window),
        )
        .groupBy(*MARKET_KEY)
        .agg(
            expr("count(*) AS months"),
            expr("sum(n) AS contracts_count"),
            expr("min(avg_price) + min(mean_excess) AS mean_price"),
            expr(
                "sum((n - 1) * pow(deviation, 2) + n * pow(excess - mean_excess, 2)) AS squares"
            ),
        )
        .withColumn(
            "price_variation",
            expr("sqrt(try_divide(squares, contracts_count - 1)) / mean_price"),
        )
    )
    verdict = (
        when(col("contracts_count") < rules.min_contracts, "unknown")
        .when(col("price_variation") > rules.max_price_variation, "volatile")
        .otherwise("stable")
    )
    is_eligible = (col("unique_suppliers") <= rules.max_suppliers) & (
        col("status") != "toxic"
    )
    niche_stats = niches.join(pooled_stats, MARKET_KEY, "left").fillna(
        0, ["months", "contracts_count"]
    )
    return niche_stats.select(
        *MARKET_KEY,
        "months",
        "contracts_count",
        "mean_price",
        "price_variation",
        verdict.alias("verdict"),
        ((verdict == "stable") & is_eligible).alias("shortlisted"),
    )


def stale_niches(
    niches: DataFrame, summary: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return stored niches that fail the competition test on the current summary, with the `reason`."""
    # Keep inactive markets for their counts, but in separate peer groups.
    flagged_markets = summary.withColumn(
        "is_active", col("total_contracts") >= rules.min_contracts
    )
    evaluated_markets = with_peer_median(
        flagged_markets, ["ktru_code", "is_active"]
    ).select(
        *MARKET_KEY,
        col("total_contracts").alias("contracts_now"),
        col("unique_suppliers").alias("suppliers_now"),
        when(col("is_active"), competition_failure_reason(rules))
        .otherwise("few_contracts")
        .alias("reason"),
    )
    return (
        niches.select(*MARKET_KEY, "status")
        .join(evaluated_markets, MARKET_KEY, "left")
        .filter("contracts_now IS NULL OR reason IS NOT NULL")
        .fillna({"contracts_now": 0, "suppliers_now": 0, "reason": "no_contracts"})
    )


def sweep_thresholds(
    summary: DataFrame,
    min_contracts: Sequence[int],
    max_suppliers: Sequence[int],
    factors: Sequence[Decimal],
    rules: Rules = Rules(),
) -> DataFrame:
    """Summarize the competition test results for every combination of the given thresholds."""
    threshold_cols = ["min_contracts", "max_suppliers", "factor"]
    min_contracts_expr = f"explode(array({', '.join(f'{threshold:d}' for threshold in set(min_contracts))})) AS min_contracts"
    structs = (
        f"named_struct('max_suppliers', {supplier_limit:d}, 'factor', cast({factor:f} AS {RATIO}))"
        for supplier_limit, factor in product(set(max_suppliers), set(factors))
    )
    grid_expr = f"inline(array({', '.join(structs)}))"

    active_markets = summary.selectExpr("*", min_contracts_expr).filter(
        "total_contracts >= min_contracts"
    )
    qualifying_markets = (
        with_peer_median(active_markets, ["ktru_code", "min_contracts"])
        .selectExpr("*", grid_expr)
        .filter(
            competition_failure_reason(
                rules, col("max_suppliers"), col("factor")
            ).isNull()
        )
        .select(*threshold_cols, "ktru_code", "total_contracts")
    )
    # Add one placeholder row per combination so that those without matches stay in the result.
    placeholders = (
        summary.sparkSession.range(1, numPartitions=1)
        .selectExpr(min_contracts_expr)
        .selectExpr("*", grid_expr)
    )
    return (
        qualifying_markets.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*threshold_cols)
        .agg(
            count("ktru_code").alias("niches"),
            count_distinct("ktru_code").alias("codes"),
            expr("coalesce(sum(total_contracts), 0) AS total_contracts"),
        )
    )


def niche_history(
    contracts: DataFrame, as_of: datetime, num_runs: int, rules: Rules = Rules()
) -> DataFrame:
    """Compute month-start niche snapshots for the last `num_runs` months. `streak` counts consecutive runs.

    Each run uses only contracts published before its date. The runs share one scan and are aggregated
    into one column each, so contracts are not shuffled once per run.
    """
    run_dates = [shift_month(as_of, offset) for offset in range(1 - num_runs, 1)]
    periods = [
        (shift_month(run_date, -rules.history_months), run_date)
        for run_date in run_dates
    ]
    valid_contracts = contracts.filter(
        isnotnull("region_code") & in_price_band("price", rules)
    )
    supplier_pairs = explode_code_supplier_pairs(
        filter_published_between(valid_contracts, periods[0][0], periods[-1][1])
    )

    # A sum over no rows is null, so counting the non-null sums gives a run's supplier count.
    run_aggs = [
        expr(
            f"sum(int(opens_contract)) FILTER (WHERE published_at >= '{start}' AND published_at < '{end}') AS run_{run}"
        )
        for run, (start, end) in enumerate(periods)
    ]
    snapshot_structs = ", ".join(
        f"""named_struct('run', {run}, 'run_date', DATE '{run_date}',
                         'total_contracts', sum(run_{run}), 'unique_suppliers', count(run_{run}))"""
        for run, run_date in enumerate(run_dates)
    )
    summary = (
        supplier_pairs.groupBy(*MARKET_KEY, "inn")
        .agg(*run_aggs)
        .groupBy(*MARKET_KEY)
        .agg(expr(f"array({snapshot_structs}) AS snapshots"))
        .selectExpr(*MARKET_KEY, "inline(snapshots)")
    )
    niches = with_peer_median(
        filter_active_markets(summary, rules), ["ktru_code", "run"]
    ).filter(competition_failure_reason(rules).isNull())

    run_window = Window.partitionBy(*MARKET_KEY).orderBy("run")
    is_streak_start = ~lag("run").over(run_window).eqNullSafe(col("run") - 1)
    return (
        niches.withColumn("streak_start", when(is_streak_start, col("run")))
        .withColumn("streak", col("run") - F.max("streak_start").over(run_window) + 1)
        .select(
            "run_date", *MARKET_KEY, "total_contracts", "unique_suppliers", "streak"
        )
    )


def compute_demand_trends(
    niches: DataFrame,
    contracts: DataFrame,
    rules: Rules = Rules(),
    trailing_months: int = 3,
) -> DataFrame:
    """Compute monthly contract count and value per verified niche, zero-filled over the collection period."""
    watchlist = build_watchlist(niches)
    period_contracts = filter_published_between(
        contracts, shift_month(rules.first_month, 0), shift_month(rules.last_month, 1)
    )
    sales = join_contracts_to_niches(
        period_contracts.filter(in_price_band("price", rules)), watchlist
    ).select(
        *MARKET_KEY, truncate_to_month("published_at").alias("period_month"), "price"
    )
    date_spine = watchlist.withColumn(
        "period_month", explode(month_series(rules.first_month, rules.last_month))
    )
    monthly_totals = (
        sales.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*MARKET_KEY, "period_month")
        .agg(
            expr("count(price) AS contracts_count"),
            expr(f"cast(nvl(sum(price), 0) AS {MONEY}) AS total_price"),
        )
    )
    month_window = Window.partitionBy(*MARKET_KEY).orderBy("period_month")
    previous_total = lag("total_price").over(month_window)
    return monthly_totals.withColumns(
        {
            "trailing_price": F.sum("total_price")
            .over(month_window.rowsBetween(1 - trailing_months, 0))
            .cast(MONEY),
            "change_pct": try_divide(
                (col("total_price") - previous_total).cast("double") * 100,
                previous_total,
            ),
        }
    )


def find_expiring_contracts(
    niches: DataFrame, contracts: DataFrame, as_of: datetime, months: int
) -> DataFrame:
    """Return active contracts in verified niches that expire within `months`, signaling repeat purchases."""
    as_of_date = lit(as_of.date())
    expiring_contracts = contracts.filter("stage = 'E'").filter(
        (col("exe_end") >= as_of_date)
        & (col("exe_end") < add_months(as_of_date, months))
    )
    return join_contracts_to_niches(expiring_contracts, build_watchlist(niches)).select(
        "reg_num",
        "ktru_code",
        "region_code",
        "customer",
        "suppliers",
        "price",
        "exe_end",
        datediff("exe_end", as_of_date).alias("days_left"),
    )
