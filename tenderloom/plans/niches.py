"""Jobs that identify, persist and review low-competition niches."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tenderloom.operators import contracts, niche_review, niches
from tenderloom.operators.merge import (
    MERGE_ACTION_COLUMN,
    action_counts,
    count_upsert_actions,
)
from tenderloom.schemas import MARKET_KEY
from tenderloom.session import materialize
from tenderloom.settings import Run
from tenderloom.sources.store import Store


def _load_market_summary(store: Store, run: Run) -> DataFrame:
    return niches.summarize_markets(store.read("contracts"), run.as_of, run.rules)


def _load_niche_wins(store: Store, run: Run) -> DataFrame:
    return niches.count_niche_wins(
        store.read("target_niches"), store.read("contracts"), run.as_of, run.rules
    )


def low_competition_niches(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Find the regional product markets with unusually low competition."""
    return niches.low_competition_niches(
        _load_market_summary(Store(spark, data_dir, run.store_dir), run), run.rules
    )


def refresh_target_niches(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Upsert low-competition niches, flag those dominated by one supplier as toxic and overwrite the report."""
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("refresh_target_niches", run.run_id)
    if not step.done:
        merged = niches.refresh_niches(
            store.read("target_niches"), store.read("contracts"), run.as_of, run.rules
        )
        stored = step.replace(
            "target_niches",
            merged,
            notes=[MERGE_ACTION_COLUMN],
            measures=action_counts(),
        )
        step.report("top_niches_report", niches.top_niches_report(stored, run.rules))
        step.commit()
    return store.read("target_niches")


def eligible_contracts(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """List the recent contracts in the price band, used as input to the niche search and dumping checks."""
    store = Store(spark, data_dir, run.store_dir)
    eligible = contracts.eligible_contracts(
        store.read("contracts"), run.as_of, run.rules
    )
    return eligible.select(
        "reg_num",
        "purchase_number",
        "region_code",
        "ktru",
        "suppliers",
        "price",
        "published_at",
    )


def contract_eligibility_funnel(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Report the count and total value of contracts excluded from the niche search, by region and reason."""
    return contracts.compute_eligibility_funnel(
        Store(spark, data_dir, run.store_dir).read("contracts"), run.as_of, run.rules
    )


def market_competition(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute the contracts-per-supplier ratio for every active market, including non-niche markets."""
    active = niches.filter_active_markets(
        _load_market_summary(Store(spark, data_dir, run.store_dir), run), run.rules
    )
    return active.select(
        *MARKET_KEY, "total_contracts", "unique_suppliers", "competition_ratio"
    )


def code_median_ratios(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute each code's median contracts-per-supplier ratio across regions, the baseline for its markets."""
    return niches.code_median_ratios(
        _load_market_summary(Store(spark, data_dir, run.store_dir), run), run.rules
    )


def niche_refresh_counts(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Count the niches a refresh would insert and update, without writing anything."""
    store = Store(spark, data_dir, run.store_dir)
    candidates = niches.low_competition_niches(
        _load_market_summary(store, run), run.rules
    )
    return count_upsert_actions(store.read("target_niches"), candidates, MARKET_KEY)


def niche_supplier_shares(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute each supplier's share of wins in every stored niche."""
    return niches.compute_supplier_shares(
        _load_niche_wins(Store(spark, data_dir, run.store_dir), run)
    )


def niche_top_winners(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Return the current top supplier by win count in each stored niche, with its share of wins."""
    return niches.get_top_winners(
        _load_niche_wins(Store(spark, data_dir, run.store_dir), run)
    )


def flag_toxic_niches(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Update stored niches' top winners and flag those dominated by one supplier as toxic, without adding niches."""
    store = Store(spark, data_dir, run.store_dir)
    summary = niches.summarize_market_wins(_load_niche_wins(store, run))
    return store.publish(
        "target_niches",
        niches.flag_toxic(store.read("target_niches"), summary, run.rules),
    )


def top_niches_report(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Overwrite the CSV report of the non-toxic niches with the lowest competition."""
    store = Store(spark, data_dir, run.store_dir)
    report = niches.top_niches_report(store.read("target_niches"), run.rules)
    return store.report("top_niches_report", report, run.run_id)


def niche_scorecard(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Evaluate every stored niche against five heuristics."""
    return niche_review.build_scorecard(
        Store(spark, data_dir, run.store_dir).read("target_niches"), run.rules
    )


def screen_niche_prices(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Screen stored niches for price stability and overwrite the shortlist of stable niches with few suppliers."""
    store = Store(spark, data_dir, run.store_dir)
    tables = store.read("target_niches"), store.read("contract_stats")
    screened = materialize(niche_review.price_screen(*tables, run.as_of, run.rules))
    store.report(
        "niche_shortlist",
        screened.filter("shortlisted").drop("shortlisted"),
        run.run_id,
        "parquet",
    )
    return screened


def stale_niches(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """List the stored niches that no longer qualify, with the reason. Refreshes never delete niches."""
    store = Store(spark, data_dir, run.store_dir)
    return niche_review.stale_niches(
        store.read("target_niches"), _load_market_summary(store, run), run.rules
    )


def niche_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    min_contracts: tuple[int, ...] = (3, 5, 10),
    max_suppliers: tuple[int, ...] = (3, 5, 8),
    factors: tuple[Decimal, ...] = (Decimal("1.25"), Decimal("1.5"), Decimal(2)),
) -> DataFrame:
    """Count the qualifying niches for each combination of competition thresholds."""
    summary = _load_market_summary(Store(spark, data_dir, run.store_dir), run)
    return niche_review.sweep_thresholds(
        summary, min_contracts, max_suppliers, factors, run.rules
    )


def niche_history(
    spark: SparkSession, data_dir: str, run: Run = Run(), *, months: int = 9
) -> DataFrame:
    """Rerun the niche search as of the start of each recent month to show which niches qualify consistently."""
    store = Store(spark, data_dir, run.store_dir)
    return niche_review.niche_history(
        store.read("contracts"), run.as_of, months, run.rules
    )


def niche_demand_trends(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Track monthly demand in each verified niche."""
    store = Store(spark, data_dir, run.store_dir)
    return niche_review.compute_demand_trends(
        store.read("target_niches"), store.read("contracts"), run.rules
    )


def expiring_niche_contracts(
    spark: SparkSession, data_dir: str, run: Run = Run(), *, months: int = 3
) -> DataFrame:
    """List active contracts in verified niches that expire soon, as leads for upcoming tenders."""
    store = Store(spark, data_dir, run.store_dir)
    return niche_review.find_expiring_contracts(
        store.read("target_niches"), store.read("contracts"), run.as_of, months
    )
