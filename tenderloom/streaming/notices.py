"""Streaming jobs for notices: watchlist alerts and daily activity per niche."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    timestamp_micros,
)

from tenderloom.functions.lists import explode_distinct
from tenderloom.operators.alerts import (
    alert_digest,
    build_log_entries,
    with_best_supplier,
)
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.monitor import find_first_matches, build_watchlist
from tenderloom.operators.notices import is_biddable, parse_notices
from tenderloom.operators.ranking import first_per_group
from tenderloom.schemas import ACTIVE_PURCHASES, MARKET_KEY, MONEY, Schema
from tenderloom.session import materialize_with_metrics, run_concurrently
from tenderloom.settings import Rules, Run
from tenderloom.sources.inputs import stream_input
from tenderloom.sources.store import Step, Store
from tenderloom.streaming.runner import TriggerConfig, run_stream

_DAY_KEY = [*MARKET_KEY, "poll_date"]

_ALERT_SCHEMA = Schema(
    {
        "arrival_id": "bigint",
        "purchase_number": "string",
        "polled_at": "timestamp",
        "region_code": "int",
        "max_price": MONEY,
        "collecting_end": "timestamp",
        "supplier_inn": "string",
        "contracts_count": "bigint",
    }
)

# Fold over a tender's polls in arrival order, keeping those polled after the deadline
# of the previous alert.
_ALERTING_ARRIVALS_EXPR = """
    aggregate(
        polls,
        named_struct('quiet_until', quiet_until, 'arrivals', cast(array() AS array<bigint>)),
        (state, poll) -> if(
            state.quiet_until >= poll.polled_at,
            state,
            named_struct('quiet_until', poll.collecting_end, 'arrivals', array_append(state.arrivals, poll.arrival_id))
        )
    ).arrivals
"""


def select_alerting_notices(
    notices: DataFrame, niches: DataFrame, previous_alerts: DataFrame, rules: Rules
) -> DataFrame:
    """Return notices that match the watchlist, were open when polled and are not suppressed by a previous alert.

    An alert suppresses further alerts for its tender until its deadline; a tender reopened later alerts again.
    Only the first match in each poll can alert, so a tender's `polls` array has at most one entry
    per poll in the batch, regardless of duplicate deliveries.
    """
    open_notices = parse_notices(notices).filter("collecting_end >= polled_at")
    matches = find_first_matches(
        open_notices, build_watchlist(niches), ["purchase_number", "polled_at"], rules
    )
    matches, metrics = materialize_with_metrics(
        matches, first_poll=expr("min(unix_micros(polled_at))")
    )
    tender_polls = matches.groupBy("purchase_number").agg(
        expr(
            "sort_array(collect_list(struct(arrival_id, polled_at, collecting_end))) AS polls"
        )
    )
    suppressions = (
        # Alerts that expired before this batch cannot suppress anything; filtering them out enables data skipping.
        previous_alerts.filter(
            col("collecting_end")
            >= timestamp_micros(lit(metrics["first_poll"]).cast("long"))
        )
        .groupBy("purchase_number")
        .agg(F.max("collecting_end").alias("quiet_until"))
    )
    histories = tender_polls.join(suppressions, "purchase_number", "left")
    return matches.join(
        histories.selectExpr(f"explode({_ALERTING_ARRIVALS_EXPR}) AS arrival_id"),
        "arrival_id",
        "left_semi",
    )


def stream_notice_monitor(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Raise alerts for incoming notices in verified niches, and return all alerts raised so far.

    Uses event time (`polled_at`) so that replays are deterministic. `tracked_tenders` holds alerted tenders
    that are still open. Deduplication uses `notice_alerts` instead, since a notice may arrive days late,
    after its tender is no longer tracked. Alerts are also written to `alert_log` and `active_purchases`,
    shared with `monitor_tenders`, so that audits include them and that job does not duplicate them.
    """

    def process_batch(notices: DataFrame, store: Store, step: Step) -> None:
        previous_alerts = store.read_or_empty("notice_alerts", _ALERT_SCHEMA.ddl)
        alerting_notices = select_alerting_notices(
            notices, store.read("target_niches"), previous_alerts, run.rules
        )
        enriched = with_best_supplier(
            alerting_notices, store.read("supplier_candidates"), "arrival_id"
        )
        new_alerts = step.append(
            "notice_alerts",
            enriched,
            measures={"alerts": count("*")},
            sort_by=["collecting_end"],
        )
        writes = [partial(_update_tracked_tenders, new_alerts, notices, store, step)]
        if step.metrics["alerts"]:
            now = pace.batch_time(run)
            writes += [
                lambda: step.send(alert_digest(new_alerts, run.rules)),
                lambda: step.append(
                    "alert_log",
                    build_log_entries(
                        store.read("alert_log"), new_alerts, now, run.rules
                    ),
                ),
                lambda: step.append(
                    "active_purchases",
                    _get_new_active_purchases(
                        new_alerts, store.read("active_purchases"), now
                    ),
                ),
            ]
        run_concurrently(store.spark, *writes)

    store = Store(spark, data_dir, run.store_dir)
    notices = stream_input(spark, data_dir, "notices", pace.files_per_batch)
    store = run_stream("stream_notice_monitor", notices, process_batch, store, pace)
    return store.read_or_empty("notice_alerts", _ALERT_SCHEMA.ddl).selectExpr(
        *_ALERT_SCHEMA.names
    )


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    return first_per_group(alerts, ["purchase_number"], [desc("collecting_end")])


def _update_tracked_tenders(
    raised: DataFrame, notices: DataFrame, store: Store, step: Step
) -> None:
    latest_alerts = _get_latest_alerts(
        store.read_or_empty("tracked_tenders", raised.schema).unionByName(raised)
    )
    max_polled_at = notices.agg(F.max("polled_at")).scalar()
    step.replace(
        "tracked_tenders",
        latest_alerts.filter(
            coalesce(col("collecting_end") >= max_polled_at, lit(True))
        ),
    )


def _get_new_active_purchases(
    raised: DataFrame, active_purchases: DataFrame, now: datetime
) -> DataFrame:
    new_purchases = _get_latest_alerts(raised).join(
        active_purchases, "purchase_number", "left_anti"
    )
    return new_purchases.withColumns(
        {"first_seen_at": lit(now), "status": lit("alerted")}
    ).select(*ACTIVE_PURCHASES.names)


def aggregate_market_activity(notices: DataFrame, rules: Rules) -> DataFrame:
    """Compute exact daily counts of distinct listings and tenders per market by deduplicating before aggregating."""
    listings = explode_distinct(
        parse_notices(notices.filter(is_biddable(rules))), "ktru_codes", "ktru_code"
    )
    unpivoted = listings.selectExpr(
        *MARKET_KEY,
        "to_date(polled_at) AS poll_date",
        "max_price",
        "stack(2, 'sighting', string(arrival_id), 'tender', purchase_number) AS (role, member)",
    )
    return (
        unpivoted.dropDuplicates([*_DAY_KEY, "role", "member"])
        .groupBy(*_DAY_KEY)
        .agg(
            expr("count_if(role = 'sighting') AS sightings"),
            expr("count_if(role = 'tender') AS tenders"),
            expr("max(max_price) AS top_price"),
        )
    )


def stream_niche_activity(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain and return daily counts of open tenders for each stored niche.

    No watermark is used, so late notices count toward their original poll date. `market_activity`
    stores counts for all markets, so a niche discovered later already has its full history.
    """

    def upsert_batch(updates: DataFrame, _: Store, step: Step) -> None:
        step.upsert("market_activity", updates, _DAY_KEY)

    store = Store(spark, data_dir, run.store_dir)
    notices = stream_input(spark, data_dir, "notices", pace.files_per_batch)
    activity = aggregate_market_activity(notices, run.rules)
    store = run_stream(
        "stream_niche_activity", activity, upsert_batch, store, pace, "update"
    )
    niches = store.read("target_niches").select(*MARKET_KEY)
    return join_dimension(
        store.read_or_empty("market_activity", activity.schema),
        niches,
        MARKET_KEY,
        "left_semi",
    )
