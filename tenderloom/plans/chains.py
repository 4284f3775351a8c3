"""Job chains that run sequentially on one store. An interrupted chain resumes at its first incomplete job."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tenderloom.operators import dumping, niches, suppliers
from tenderloom.operators.merge import MERGE_ACTION_COLUMN
from tenderloom.plans.collection import collect_contracts
from tenderloom.plans.dumping import check_niche_dumping
from tenderloom.plans.monitoring import monitor_tenders
from tenderloom.plans.niches import refresh_target_niches
from tenderloom.plans.statistics import refresh_contract_stats
from tenderloom.plans.suppliers import refresh_supplier_candidates
from tenderloom.schemas import STATE_TABLES
from tenderloom.settings import Run
from tenderloom.sources.store import Step, Store

# Order matters: each job reads the output of earlier jobs. The last one also verifies niches.
_PRE_MONITORING_JOBS = (
    collect_contracts,
    refresh_contract_stats,
    refresh_target_niches,
    check_niche_dumping,
    refresh_supplier_candidates,
)


def qualify_niches_from_scratch(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Rebuild the niches, checks and candidates from contract history, overwriting the stored tables.

    The early stages write to staging tables. The last replaces the live tables in one commit, so monitors
    can keep running and an interrupted rebuild leaves the existing niches unchanged.
    """
    store = Store(spark, data_dir, run.store_dir)
    for stage in (_discover_niches, _screen_niches, _adopt_niches):
        step = store.step(stage.__name__.lstrip("_"), run.identity)
        if not step.done:
            stage(store, step, run)
            step.commit()
    return store.read("target_niches")


def _create_empty_table(store: Store, table: str) -> DataFrame:
    return store.spark.createDataFrame([], STATE_TABLES[table].ddl).limit(0)


def _discover_niches(store: Store, step: Step, run: Run) -> None:
    discovered = niches.refresh_niches(
        _create_empty_table(store, "target_niches"),
        store.read("contracts"),
        run.as_of,
        run.rules,
    )
    step.replace(
        "rebuilt_niches",
        discovered.drop(MERGE_ACTION_COLUMN),
        measures={"niches": count("*")},
    )


def _screen_niches(store: Store, step: Step, run: Run) -> None:
    discovered = store.read("rebuilt_niches")
    empty_checks = _create_empty_table(store, "dumping_checks")
    unchecked = dumping.get_unchecked_contracts(
        discovered, store.read("contracts"), empty_checks, run.as_of, run.rules
    )
    sample = dumping.sample_latest_per_niche(unchecked, run.rules.sample_size)
    checks = step.replace(
        "rebuilt_checks",
        dumping.build_new_checks(sample, store.read("purchase_details"), run.as_of),
    )
    screened = dumping.flag_risky(
        discovered, dumping.compute_niche_dumping(checks, run.rules), run.rules
    )
    step.replace("rebuilt_niches", screened.drop("changed"))


def _adopt_niches(store: Store, step: Step, run: Run) -> None:
    screened = store.read("rebuilt_niches")
    active_suppliers = suppliers.find_active_suppliers(
        screened, store.read("contracts"), run.as_of, run.rules
    )
    candidates = suppliers.refresh_candidates(
        _create_empty_table(store, "supplier_candidates"), active_suppliers, run.as_of
    )
    candidates = step.replace(
        "supplier_candidates", candidates.drop(MERGE_ACTION_COLUMN)
    )
    verified = step.replace(
        "target_niches", suppliers.verify_niches(screened, candidates).drop("changed")
    )
    step.replace("dumping_checks", store.read("rebuilt_checks"))
    step.report("top_niches_report", niches.top_niches_report(verified, run.rules))


def pages_to_alerts(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Load new pages, refresh statistics, niches, checks and suppliers, and return the resulting alerts."""
    # The jobs share one store and run ID, so a retry of the chain skips those already completed.
    run = replace(
        run,
        store_dir=Store(spark, data_dir, run.store_dir).root,
        run_id=f"pages_to_alerts/{run.identity}",
    )
    for job in _PRE_MONITORING_JOBS:
        job(spark, data_dir, run)
    return monitor_tenders(spark, data_dir, run)
