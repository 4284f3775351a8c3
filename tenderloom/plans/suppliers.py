"""Jobs for supplier candidates and for supplier and customer profiles."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from tenderloom.operators import participants, suppliers
from tenderloom.operators.merge import MERGE_ACTION_COLUMN, action_counts
from tenderloom.schemas import CANDIDATE_KEY, MARKET_KEY
from tenderloom.settings import Run
from tenderloom.sources.store import Step, Store


def _load_active_suppliers(store: Store, run: Run) -> DataFrame:
    return suppliers.find_active_suppliers(
        store.read("target_niches"), store.read("contracts"), run.as_of, run.rules
    )


def _write_verified_niches(
    step: Step, niches: DataFrame, candidates: DataFrame
) -> DataFrame:
    updated_niches = suppliers.verify_niches(niches, candidates)
    counts = {"newly_verified": count_if("changed")}
    return step.replace(
        "target_niches", updated_niches, notes=["changed"], measures=counts
    )


def refresh_supplier_candidates(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Upsert recently active suppliers as candidates and verify the niches they cover, in one commit."""
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("refresh_supplier_candidates", run.run_id)
    if not step.done:
        active_suppliers = _load_active_suppliers(store, run)
        merged = suppliers.refresh_candidates(
            store.read("supplier_candidates"), active_suppliers, run.as_of
        )
        candidates = step.replace(
            "supplier_candidates",
            merged,
            notes=[MERGE_ACTION_COLUMN],
            measures=action_counts(),
        )
        niches = _write_verified_niches(step, store.read("target_niches"), candidates)
        step.commit(**suppliers.supplier_coverage(candidates, niches).first().asDict())
    return store.read("supplier_candidates")


def active_niche_suppliers(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Return the recently active suppliers that `refresh_supplier_candidates` would upsert."""
    return _load_active_suppliers(Store(spark, data_dir, run.store_dir), run)


def verify_niches(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Mark dumping-checked niches as verified when their product code has a supplier candidate."""
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("verify_niches", run.run_id)
    if not step.done:
        _write_verified_niches(
            step, store.read("target_niches"), store.read("supplier_candidates")
        )
        step.commit()
    return step.written("target_niches").select(
        *MARKET_KEY, "avg_dumping", "status", "changed"
    )


def supplier_coverage(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Count the stored candidates, verified niches and covered codes."""
    store = Store(spark, data_dir, run.store_dir)
    return suppliers.supplier_coverage(
        store.read("supplier_candidates"), store.read("target_niches")
    )


def supplier_product_breadth(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Persist each candidate's product group count and return it with the candidate's main group."""
    store = Store(spark, data_dir, run.store_dir)
    extra_columns = ["main_group", "main_group_contracts"]
    product_breadth = suppliers.compute_product_breadth(
        store.read("supplier_candidates"), store.read("contracts")
    )
    return store.publish(
        "supplier_candidates", product_breadth, notes=extra_columns
    ).select(*CANDIDATE_KEY, "okpd2_groups", *extra_columns)


def flag_likely_producers(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    min_focus: Decimal = Decimal(70),
    min_sales: int = 3,
) -> DataFrame:
    """Flag candidates that are likely producers rather than resellers, and persist the result."""
    store = Store(spark, data_dir, run.store_dir)
    flagged = suppliers.flag_producers(
        store.read("supplier_candidates"), store.read("contracts"), min_focus, min_sales
    )
    candidates = store.publish("supplier_candidates", flagged, notes=["focus_pct"])
    return candidates.select(
        *CANDIDATE_KEY, "okpd2_groups", "focus_pct", "is_likely_producer"
    )


def calibrate_producer_rule(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    focuses: tuple[int, ...] = tuple(range(10, 101, 5)),
    min_sales: int = 3,
) -> DataFrame:
    """Evaluate the producer flag against manual supplier reviews to tune the `min_focus` threshold."""
    store = Store(spark, data_dir, run.store_dir)
    tables = (
        store.read("supplier_candidates"),
        store.read("contracts"),
        store.read("supplier_reviews"),
    )
    return suppliers.evaluate_producer_rule(*tables, focuses, min_sales)


def supplier_profiles(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Summarise each supplier's contract history: volume, market coverage, terminations and main customer."""
    return participants.supplier_profiles(
        Store(spark, data_dir, run.store_dir).read("contracts")
    )


def customer_profiles(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Summarise each customer's recent purchases and flag customers with a dominant supplier."""
    return participants.customer_profiles(
        Store(spark, data_dir, run.store_dir).read("contracts"), run.as_of, run.rules
    )


def split_purchase_suspects(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    limit: Decimal = Decimal(600_000),
    days: int = 30,
) -> DataFrame:
    """Find purchases that may have been split to stay under the small-purchase limit."""
    return participants.split_purchase_suspects(
        Store(spark, data_dir, run.store_dir).read("contracts"), limit, days
    )


def approx_leading_suppliers(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Estimate which suppliers win a large share of each region's contracts (heavy hitters)."""
    return participants.approx_leading_suppliers(
        Store(spark, data_dir, run.store_dir).read("contracts")
    )


def supplier_groups(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Group suppliers into connected components, using jointly won contracts as edges."""
    return participants.supplier_groups(
        Store(spark, data_dir, run.store_dir).read("contracts")
    )


def group_captured_niches(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Find niches where a supplier group's win share exceeds `toxic_share` but no single supplier's does."""
    store = Store(spark, data_dir, run.store_dir)
    niches = store.read("target_niches")
    contracts = store.read("contracts")
    return participants.group_captured_niches(niches, contracts, run.as_of, run.rules)
