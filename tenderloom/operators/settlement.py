"""Batch consecutive dumping-check runs, with the same result as executing them sequentially.

Each niche samples its unchecked contracts in order, once per run, until it has enough usable checks.
Its runs can therefore be planned from its own contracts alone, even accounting for additional lots
of a checked tender. Only a tender that is also queued for another niche can invalidate the plan.
Niches with no shared tenders execute all their planned runs in one batch, while the rest advance
together up to their first conflict.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tenderloom.operators.dumping import USABLE_CHECK_FILTER, sample_latest_per_niche
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.ranking import top_n_per_group
from tenderloom.schemas import DUMPING_CHECKS, MARKET_KEY
from tenderloom.session import materialize, materialize_with_metrics
from tenderloom.settings import Rules

# Assign a run number to each of a niche's contracts, in order. The run is null if the contract's tender
# first appeared before the current run began, since an earlier run has already checked it.
_PLAN_RUNS_EXPR = """
    aggregate(
        listed,
        named_struct('sampled', 0, 'began', 1, 'runs', cast(array() AS array<int>)),
        (walk, entry) -> if(
            entry.first_place < walk.began,
            named_struct('sampled', walk.sampled, 'began', walk.began, 'runs', array_append(walk.runs, int(NULL))),
            named_struct(
                'sampled', walk.sampled + 1,
                'began', if((walk.sampled + 1) % {size:d} = 0, entry.place + 1, walk.began),
                'runs', array_append(walk.runs, int(walk.sampled div {size:d}) + 1)
            )
        )
    ).runs
"""


@dataclass(frozen=True)
class RunBatch:
    """The result of a batch of consecutive runs.

    Attributes:
        is_last: Whether nothing remains to be sampled after this batch.
        was_short_sighted: Whether the lookahead limit truncated any niche's plan.
        checks: The checks added by this batch.
        effort: Per-niche counts of `new_checks` and sampling `runs`.
    """

    is_last: bool
    was_short_sighted: bool
    checks: DataFrame
    effort: DataFrame


def compute_next_batch(
    queue: DataFrame, checks: DataFrame, lookahead: int, rules: Rules = Rules()
) -> RunBatch:
    """Compute at least one run per niche, planning `lookahead` contracts ahead in each.

    `queue` holds the unchecked contracts with their precomputed check results.
    """
    plan = _plan_runs(queue, checks, max(lookahead, rules.sample_size), rules)
    plan = materialize(
        plan.join(_find_niches_sharing_tenders(queue), MARKET_KEY, "left").fillna(
            {"is_entangled": False}
        )
    )
    execution_order = struct("run", *MARKET_KEY, "place")
    first_claims = plan.groupBy("purchase_number").agg(
        F.min(execution_order).alias("claim")
    )
    attributed_plan, metrics = materialize_with_metrics(
        join_dimension(plan, first_claims, ["purchase_number"]).withColumn(
            "is_credited", execution_order == col("claim")
        ),
        unfinished=count("horizon"),
        at_horizon=expr("min(if(is_entangled, horizon, NULL))"),
        # A tender checked in an earlier run would not have been in this sample.
        before_stale_sample=expr("min(if(claim.run < run, run - 1, NULL))"),
        # A usable check credited to another niche leaves this niche with fewer checks than planned.
        at_lost_check=expr("min(if(is_usable AND NOT is_credited, run, NULL))"),
    )
    run_limits = [
        limit
        for name, limit in metrics.items()
        if name != "unfinished" and limit is not None
    ]
    batch_samples = (
        attributed_plan.filter(~col("is_entangled") | (col("run") <= min(run_limits)))
        if run_limits
        else attributed_plan
    )
    niche_counts = batch_samples.groupBy(*MARKET_KEY).agg(
        count_if("is_credited").alias("new_checks"), F.max("run").alias("runs")
    )
    new_checks = batch_samples.filter("is_credited").selectExpr(*DUMPING_CHECKS.names)
    return RunBatch(
        not run_limits and not metrics["unfinished"],
        metrics["unfinished"] > 0,
        new_checks,
        niche_counts,
    )


def _find_niches_sharing_tenders(queue: DataFrame) -> DataFrame:
    """The niches that wait on a tender together with another niche."""
    niche_key = struct(*MARKET_KEY)
    tender_flags = queue.groupBy("purchase_number").agg(
        (F.min(niche_key) != F.max(niche_key)).alias("is_entangled")
    )
    shared_tender_lots = join_dimension(
        queue, tender_flags.filter("is_entangled"), ["purchase_number"]
    )
    return shared_tender_lots.select(*MARKET_KEY, "is_entangled").distinct()


def _plan_runs(
    queue: DataFrame, checks: DataFrame, lookahead: int, rules: Rules
) -> DataFrame:
    """Plan each niche's samples independently of other niches, numbered by `run`.

    If a niche cannot finish within the lookahead, `horizon` holds its last planned run.
    """
    tender_key = [*MARKET_KEY, "purchase_number"]
    sample_size = rules.sample_size
    # A tender is checked in a single run, so at most `sample_size` of its lots can be sampled.
    lots = top_n_per_group(
        queue, tender_key, [desc("published_at"), "reg_num"], sample_size
    ).drop("place")
    first_place = F.min("place").over(Window.partitionBy(*tender_key))
    lookahead_lots = sample_latest_per_niche(lots, lookahead).withColumn(
        "first_place", first_place
    )
    entry = struct(
        "place",
        "first_place",
        *[name for name in DUMPING_CHECKS.names if name not in MARKET_KEY],
    )
    niche_window = Window.partitionBy(*MARKET_KEY)
    stored_counts = (
        checks.filter(USABLE_CHECK_FILTER)
        .groupBy(*MARKET_KEY)
        .agg(count("*").alias("stored"))
    )

    def needs_more_checks(window: WindowSpec) -> Column:
        return (
            coalesce("stored", lit(0)) + count_if("is_usable").over(window)
            < rules.min_checks
        )

    return (
        lookahead_lots.groupBy(*MARKET_KEY)
        .agg(sort_array(collect_list(entry)).alias("listed"))
        .withColumn("has_more", size("listed") == lookahead)
        .selectExpr(
            "*", f"posexplode({_PLAN_RUNS_EXPR.format(size=sample_size)}) AS (at, run)"
        )
        .filter("run IS NOT NULL")
        .selectExpr(*MARKET_KEY, "has_more", "run", "inline(array(listed[at]))")
        .withColumn("sampled", count("*").over(niche_window))
        # Drop a partial final sample if it could extend beyond the lookahead.
        .filter(f"NOT has_more OR run * {sample_size:d} <= sampled")
        .join(stored_counts, MARKET_KEY, "left")
        .withColumn("is_usable", expr(f"{USABLE_CHECK_FILTER} AND place = first_place"))
        .withColumn(
            "is_needed",
            needs_more_checks(
                niche_window.orderBy("run").rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "horizon",
            when(
                col("has_more") & needs_more_checks(niche_window),
                F.max("run").over(niche_window),
            ),
        )
        # The dumping metric is only set after a run, so even a niche with enough stored checks samples once.
        .filter("run = 1 OR is_needed")
    )
