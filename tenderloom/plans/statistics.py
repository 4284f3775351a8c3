"""Jobs for monthly market statistics, the top markets report and spend summaries by product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tenderloom.operators import statistics
from tenderloom.operators.merge import MERGE_ACTION_COLUMN, action_counts
from tenderloom.schemas import STATS_KEY
from tenderloom.settings import Run
from tenderloom.sources.store import Store


def refresh_contract_stats(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Recompute and upsert monthly statistics for both classifiers, then overwrite the top markets report."""
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("refresh_contract_stats", run.run_id)
    if not step.done:
        merged = statistics.refresh_stats(
            store.read("contract_stats"), store.read("contracts"), run.as_of
        )
        stats = step.replace(
            "contract_stats",
            merged,
            notes=[MERGE_ACTION_COLUMN],
            measures=action_counts(),
        )
        step.report(
            "top_stats_report", statistics.top_stats_report(stats, run.as_of, run.rules)
        )
        step.commit()
    return statistics.with_precise_deviation(store.read("contract_stats"))


def incremental_stats_refresh(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Upsert and return only the statistics groups affected by contracts loaded since the last refresh.

    The groups and their new refresh timestamp are committed atomically, so an interrupted run cannot skip any.
    """
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("incremental_stats_refresh", run.run_id)
    if not step.done:
        updates = statistics.compute_incremental_stats(
            store.read("contract_stats"), store.read("contracts"), run.as_of
        )
        counts = {
            "inserted": expr("count_if(is_insert)"),
            "updated": expr("count_if(NOT is_insert)"),
        }
        step.upsert(
            "contract_stats", updates, STATS_KEY, notes=["is_insert"], measures=counts
        )
        step.commit()
    return statistics.with_precise_deviation(step.written("contract_stats")).drop(
        "refreshed_at"
    )


def ktru_monthly_stats(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute current statistics per region, KTRU code and month without persisting them."""
    return _compute_classifier_stats(Store(spark, data_dir, run.store_dir), run, "ktru")


def okpd2_monthly_stats(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute current statistics per region, OKPD2 code and month without persisting them."""
    return _compute_classifier_stats(
        Store(spark, data_dir, run.store_dir), run, "okpd2"
    )


def _compute_classifier_stats(store: Store, run: Run, classifier: str) -> DataFrame:
    stats = statistics.compute_monthly_stats(
        store.read("contracts"), run.as_of, [classifier]
    )
    return statistics.with_precise_deviation(stats).drop("refreshed_at")


def top_stats_report(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Overwrite the CSV report of the largest monthly markets."""
    store = Store(spark, data_dir, run.store_dir)
    report = statistics.top_stats_report(
        store.read("contract_stats"), run.as_of, run.rules
    )
    return store.report("top_stats_report", report, run.run_id)


def classifier_price_profile(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Return each product code's nationwide price range, price variation and distinct customer count."""
    return statistics.build_price_profile(
        Store(spark, data_dir, run.store_dir).read("contracts")
    )


def market_win_rates(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Overwrite the dashboard of supplier win rates and price ranges per code, by region and month and overall."""
    store = Store(spark, data_dir, run.store_dir)
    return store.report(
        "market_dashboard",
        statistics.compute_win_rates(store.read("contracts")),
        run.run_id,
        "parquet",
    )


def spend_rollup(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Roll up quarterly spend and termination counts at every level of the product hierarchy."""
    return statistics.spend_rollup(
        Store(spark, data_dir, run.store_dir).read("contracts")
    )


def approx_market_participants(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Estimate distinct supplier and customer counts per product group, by region and nationwide."""
    return statistics.approx_market_participants(
        Store(spark, data_dir, run.store_dir).read("contracts")
    )
