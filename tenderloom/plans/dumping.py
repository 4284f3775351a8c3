"""Niche dumping checks and discount analysis."""

from collections.abc import Iterator
from functools import cache, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit

from tenderloom.operators import discounts, dumping, risk
from tenderloom.operators.settlement import compute_next_batch
from tenderloom.schemas import MARKET_KEY
from tenderloom.session import materialize
from tenderloom.settings import Run
from tenderloom.sources.inputs import repartition_small_scan
from tenderloom.sources.store import Step, Store

# Initial and maximum lookahead of a settlement batch, in contracts per niche. The maximum is the
# largest per-group row limit that Spark still applies before a shuffle.
_INITIAL_LOOKAHEAD = 64
_MAX_LOOKAHEAD = 1_000

_VERDICT_COLUMNS = [*MARKET_KEY, "avg_dumping", "status", "changed"]


def _read_purchase_details(store: Store) -> DataFrame:
    return repartition_small_scan(store.read("purchase_details"))


def _load_unchecked_contracts(store: Store, run: Run) -> DataFrame:
    tables = (
        store.read("target_niches"),
        store.read("contracts"),
        store.read("dumping_checks"),
    )
    return dumping.get_unchecked_contracts(*tables, run.as_of, run.rules)


def _sample_unchecked_contracts(store: Store, run: Run) -> DataFrame:
    return dumping.sample_latest_per_niche(
        _load_unchecked_contracts(store, run), run.rules.sample_size
    )


def _append_checks(step: Step, checks: DataFrame) -> DataFrame:
    metrics = {
        "checked": F.count("*"),
        "failed_lookups": expr("count_if(max_price <= 0)"),
    }
    return step.append("dumping_checks", checks, measures=metrics)


def _evaluate_niches(store: Store, added: DataFrame, run: Run) -> DataFrame:
    mean_discounts = dumping.compute_niche_dumping(
        store.read("dumping_checks").unionByName(added), run.rules
    )
    return dumping.flag_risky(store.read("target_niches"), mean_discounts, run.rules)


def check_niche_dumping(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Check one sample from every unchecked niche, and flag heavily discounted niches as risky.

    A second run would sample older contracts, so a run with the same run time is treated as a retry.
    """
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("check_niche_dumping", run.identity)
    if not step.done:
        new_checks = _append_checks(
            step,
            dumping.build_new_checks(
                _sample_unchecked_contracts(store, run),
                store.read("purchase_details"),
                run.as_of,
            ),
        )
        evaluated_niches = _evaluate_niches(store, new_checks, run)
        step.replace(
            "target_niches",
            evaluated_niches,
            notes=["changed"],
            measures={"judged": count_if("changed")},
        )
        step.commit()
    return step.written("target_niches").select(*_VERDICT_COLUMNS)


def dumping_sample(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Select the latest unchecked contracts of each niche that has no mean discount yet."""
    sample = _sample_unchecked_contracts(Store(spark, data_dir, run.store_dir), run)
    return sample.select(
        *MARKET_KEY, "place", "reg_num", "purchase_number", "contract_price"
    )


def record_dumping_checks(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Look up one sample's starting prices, append the checks, and return all checks. Niches are not updated."""
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("record_dumping_checks", run.identity)
    if not step.done:
        _append_checks(
            step,
            dumping.build_new_checks(
                _sample_unchecked_contracts(store, run),
                store.read("purchase_details"),
                run.as_of,
            ),
        )
        step.commit()
    return store.read("dumping_checks")


def settle_niche_dumping(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Repeat the dumping check until every pending niche has a mean discount or nothing left to sample.

    Runs are processed in batches. Each batch is committed, and a retry resumes after the last commit.
    """
    store = Store(spark, data_dir, run.store_dir)
    batch_results = reduce(
        DataFrame.union,
        [step.written("target_niches") for step in _run_settlement_steps(store, run)],
    )
    niche_totals = batch_results.groupBy(*MARKET_KEY).agg(
        F.sum("new_checks").alias("new_checks"), F.sum("runs").cast("int").alias("runs")
    )
    niches = store.read("target_niches").select(*MARKET_KEY, "avg_dumping", "status")
    return niches.join(niche_totals, MARKET_KEY, "left").fillna(
        0, ["new_checks", "runs"]
    )


def _run_settlement_steps(store: Store, run: Run) -> Iterator[Step]:
    """Yield one committed step per batch until nothing is left to sample. Committed batches are not rerun."""

    @cache
    def load_candidate_checks() -> DataFrame:
        """Read the unchecked contracts and their lookup results once, for reuse across batches."""
        return materialize(
            dumping.with_check_result(
                _load_unchecked_contracts(store, run),
                store.read("purchase_details"),
                run.as_of,
            )
        )

    lookahead = _INITIAL_LOOKAHEAD
    for batch_number in count(1):
        step = store.step("settle_niche_dumping", f"{run.identity}/{batch_number}")
        if not step.done:
            niches = store.read("target_niches")
            checks = store.read("dumping_checks")
            batch = compute_next_batch(
                dumping.filter_unchecked(load_candidate_checks(), niches, checks),
                checks,
                lookahead,
                run.rules,
            )
            evaluated_niches = _evaluate_niches(
                store, _append_checks(step, batch.checks), run
            )
            updates = evaluated_niches.join(batch.effort, MARKET_KEY, "left")
            # The first run also sets the mean discount of niches with enough stored checks and no new samples.
            updates = updates.filter(
                isnotnull("runs") | col("changed") & lit(batch_number == 1)
            )
            step.upsert(
                "target_niches",
                updates,
                MARKET_KEY,
                notes=["changed", "new_checks", "runs"],
            )
            step.commit(settled=batch.is_last, short_sighted=batch.was_short_sighted)
        yield step
        if step.metrics["settled"]:
            return
        if step.metrics["short_sighted"]:
            lookahead = min(4 * lookahead, _MAX_LOOKAHEAD)


def niche_dumping_means(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute the mean discount of each niche that has enough stored checks."""
    return dumping.compute_niche_dumping(
        Store(spark, data_dir, run.store_dir).read("dumping_checks"), run.rules
    )


def flag_risky_niches(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Update pending niches' mean discounts from stored checks and flag the risky ones, without sampling."""
    store = Store(spark, data_dir, run.store_dir)
    mean_discounts = dumping.compute_niche_dumping(
        store.read("dumping_checks"), run.rules
    )
    evaluated_niches = dumping.flag_risky(
        store.read("target_niches"), mean_discounts, run.rules
    )
    return store.publish("target_niches", evaluated_niches, notes=["changed"]).select(
        *_VERDICT_COLUMNS
    )


def prune_orphan_checks(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Remove the dumping checks whose niche no longer exists, and return the rest."""
    store = Store(spark, data_dir, run.store_dir)
    remaining_checks = dumping.prune_orphan_checks(
        store.read("dumping_checks"), store.read("target_niches")
    )
    return store.publish("dumping_checks", remaining_checks)


def discount_bands(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Count the dumping checks by discount band."""
    return dumping.discount_bands(
        Store(spark, data_dir, run.store_dir).read("dumping_checks"), run.rules
    )


def niche_dumping_census(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute each niche's mean discount over all its contracts, and flag niches that the sample misclassifies."""
    store = Store(spark, data_dir, run.store_dir)
    tables = (
        store.read("target_niches"),
        store.read("contracts"),
        store.read("purchase_details"),
    )
    return discounts.compare_full_and_sampled_dumping(*tables, run.as_of, run.rules)


def repeat_dumpers(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Find the suppliers who repeatedly win contracts for a product code by dumping."""
    store = Store(spark, data_dir, run.store_dir)
    return discounts.repeat_dumpers(
        store.read("contracts"), _read_purchase_details(store), run.as_of, run.rules
    )


def niche_supplier_margins(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """List the past winners of each verified niche with their mean discount."""
    store = Store(spark, data_dir, run.store_dir)
    tables = (
        store.read("target_niches"),
        store.read("contracts"),
        store.read("purchase_details"),
    )
    return discounts.compute_supplier_margins(*tables, run.as_of, run.rules)


def approx_discount_quantiles(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute approximate quantiles of each product code's winning discounts, to guide bid pricing."""
    store = Store(spark, data_dir, run.store_dir)
    return discounts.approx_discount_quantiles(
        store.read("contracts"), _read_purchase_details(store), run.as_of, run.rules
    )


def score_code_risk(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Overwrite the dumping risk score of every product code. The monitor can use the scores to rank alerts."""
    store = Store(spark, data_dir, run.store_dir)
    return store.publish(
        "code_risks", compute_current_code_risks(store, run), run.run_id
    )


def compute_current_code_risks(store: Store, run: Run) -> DataFrame:
    """Compute risk scores from the current contracts, ignoring any stored scores."""
    return risk.code_risks(
        store.read("contracts"), _read_purchase_details(store), run.as_of, run.rules
    )


def backtest_bid_strategies(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    percentages: tuple[int, ...] = (5, 15, 25),
) -> DataFrame:
    """Backtest bids at the given percentages below the starting price on each verified niche's past awards."""
    store = Store(spark, data_dir, run.store_dir)
    tables = (
        store.read("target_niches"),
        store.read("contracts"),
        store.read("purchase_details"),
    )
    return discounts.backtest_bids(*tables, percentages, run.as_of, run.rules)
