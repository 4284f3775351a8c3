"""Jobs that monitor tenders in verified niches, send alerts and track their outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from tenderloom.operators import alerts, monitor, notices
from tenderloom.operators.decisions import apply_decisions, extract_tagged_decisions
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.risk import rank_by_risk
from tenderloom.plans.dumping import compute_current_code_risks
from tenderloom.session import materialize, materialize_with_metrics, run_concurrently
from tenderloom.settings import Run
from tenderloom.sources.store import Step, Store


def _load_watchlist(store: Store) -> DataFrame:
    return monitor.build_watchlist(store.read("target_niches"))


def _load_due_alerts(store: Store, run: Run) -> DataFrame:
    return alerts.due_alerts(
        store.read("active_purchases"),
        store.read("supplier_candidates"),
        run.as_of,
        run.rules,
    )


def _refresh_tracked_tenders(store: Store, step: Step, run: Run) -> DataFrame:
    """Remove expired tenders, add new ones and mark due ones as alerted. Return the newly marked rows."""
    active, expired = monitor.expire_purchases(
        store.read("active_purchases"), run.as_of
    )
    merged = monitor.track_new_tenders(
        active, store.read("notices"), store.read("target_niches"), run.as_of, run.rules
    )
    marked = monitor.mark_alerted(merged, run.as_of, run.rules)
    expired_keys = expired.select("purchase_number")
    tracked, _ = run_concurrently(
        store.spark,
        lambda: step.replace(
            "active_purchases",
            marked,
            notes=["changed"],
            measures={"alerts": count_if("changed")},
        ),
        lambda: step.replace(
            "expired_purchases", expired_keys, measures={"expired": count("*")}
        ),
    )
    return tracked.filter("changed")


def monitor_tenders(
    spark: SparkSession, data_dir: str, run: Run = Run(), *, order: str = "number"
) -> DataFrame:
    """Run one monitoring cycle and return its alerts.

    The tracked tenders, alert log and digest are committed atomically, so an interrupted run cannot lose
    or duplicate an alert. A rerun with the same run time returns the same alerts and writes nothing.
    `order` sorts the digest by purchase "number" or by the "risk" scores stored by `score_code_risk`.
    """
    if order not in ("number", "risk"):
        raise ValueError(f"alerts are ordered by number or risk, not by {order}")
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("monitor_tenders", run.identity)
    if not step.done:
        due = alerts.with_best_supplier(
            _refresh_tracked_tenders(store, step, run),
            store.read("supplier_candidates"),
        )
        latest_alerts = step.replace(
            "latest_alerts", due.selectExpr(*alerts.ALERT_COLUMNS)
        )
        alert_log = store.read("alert_log")
        entries = alerts.build_log_entries(
            alert_log, latest_alerts, run.as_of, run.rules
        )
        alert_log = alerts.expire_alert_log(alert_log, run.as_of).unionByName(entries)

        def send_digest() -> None:
            if step.metrics["alerts"] and order == "risk":
                step.send(
                    alerts.alert_digest(
                        rank_by_risk(due, store.read("code_risks")),
                        run.rules,
                        ["place"],
                    )
                )
            elif step.metrics["alerts"]:
                step.send(alerts.alert_digest(latest_alerts, run.rules))

        run_concurrently(
            spark, lambda: step.replace("alert_log", alert_log), send_digest
        )
        step.commit()
    return step.written("latest_alerts")


def update_active_purchases(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Refresh and return the tracked tenders without writing a digest or log entries."""
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("update_active_purchases", run.identity)
    if not step.done:
        _refresh_tracked_tenders(store, step, run)
        step.commit()
    return store.read("active_purchases")


def expire_purchases(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Remove tracked tenders whose deadline has passed and return the remaining rows."""
    store = Store(spark, data_dir, run.store_dir)
    active, _ = monitor.expire_purchases(store.read("active_purchases"), run.as_of)
    return store.publish("active_purchases", active)


def validate_notices(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Parse and validate polled notices, writing valid and rejected rows to separate partitions."""
    store = Store(spark, data_dir, run.store_dir)
    validated = notices.validate_notices(store.read("notices"), run.rules)
    classified = validated.selectExpr(
        "*", "if(reject_reason IS NULL, 'valid', 'rejected') AS verdict"
    )
    return store.publish(
        "validated_notices", classified, partition_by=["verdict"]
    ).drop("verdict")


def watched_markets(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """List the markets whose tenders raise alerts."""
    return _load_watchlist(Store(spark, data_dir, run.store_dir))


def watchlist_groups(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Batch the verified niches into groups of codes and regions for querying the tender feed."""
    return monitor.watchlist_groups(
        _load_watchlist(Store(spark, data_dir, run.store_dir)), run.rules
    )


def search_notices(
    spark: SparkSession, data_dir: str, run: Run = Run(), *, newest: int = 100
) -> DataFrame:
    """Find the newest open tenders for each group of watched codes."""
    store = Store(spark, data_dir, run.store_dir)
    return monitor.search_notices(
        store.read("notices"), _load_watchlist(store), newest, run.rules
    )


def match_notices(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """List all tenders in verified niches that qualify for tracking, including those already tracked."""
    store = Store(spark, data_dir, run.store_dir)
    return monitor.match_notices(
        store.read("notices"), _load_watchlist(store), run.as_of, run.rules
    )


def due_alerts(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """List the tracked tenders that are due for an alert, each with its best supplier."""
    return _load_due_alerts(Store(spark, data_dir, run.store_dir), run)


def append_alert_log(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Append the due alerts to the log, once per run time, and return the appended rows."""
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("append_alert_log", run.identity)
    if not step.done:
        entries = alerts.build_log_entries(
            store.read("alert_log"), _load_due_alerts(store, run), run.as_of, run.rules
        )
        step.append("alert_log", entries, measures={"alerts": count("*")})
        step.commit()
    return step.written("alert_log").drop("row_id")


def alert_digest(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Write a digest of the due alerts to the outbox, once per run time. Skip the write if none are due."""
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("alert_digest", run.identity)
    if not step.done:
        due, metrics = materialize_with_metrics(
            _load_due_alerts(store, run), alerts=count("*")
        )
        digest = alerts.alert_digest(due, run.rules)
        if not metrics["alerts"]:
            return digest
        step.send(digest)
        step.commit(**metrics)
    return step.written("outbox")


def rank_alerts_by_risk(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Rank the due alerts by their codes' dumping risk, lowest first, and write a digest to the outbox.

    Risk scores are computed from the current contracts. The digest is written once per run time.
    """
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("rank_alerts_by_risk", run.identity)
    if not step.done:
        due = store.read("active_purchases").filter(
            monitor.is_alert_due(run.as_of, run.rules)
        )
        due = alerts.with_best_supplier(due, store.read("supplier_candidates"))
        ranked = rank_by_risk(due, materialize(compute_current_code_risks(store, run)))
        ranked = step.replace("ranked_alerts", ranked, measures={"alerts": count("*")})
        if step.metrics["alerts"]:
            step.send(alerts.alert_digest(ranked, run.rules, ["place"]))
        step.commit()
    return step.written("ranked_alerts").select(
        "purchase_number", "place", "risk_score", "riskiest_code", "flagged"
    )


def record_tender_decisions(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Update each tracked tender's status from its latest user tag: reviewed, bid or skip.

    All decisions are retained in `tender_decisions`, so a late-arriving one cannot overwrite a newer one, even
    after old messages expire from the feed. Decisions on untracked tenders are reported in `stray_decisions`.
    """
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("record_tender_decisions", run.run_id)
    audit_cols = ["decisions", "decided_at", "decided_by"]
    if not step.done:
        incoming = extract_tagged_decisions(store.read("chat_questions"))
        active = store.read("active_purchases")
        existing = store.read_or_empty("tender_decisions", incoming.schema)
        new_decisions = incoming.join(existing, "question_id", "left_anti")
        decisions = existing.unionByName(
            step.append("tender_decisions", new_decisions, measures={"new": count("*")})
        )
        step.replace(
            "active_purchases",
            apply_decisions(active, decisions),
            notes=["previous_status", *audit_cols],
        )
        unmatched = join_dimension(
            decisions,
            active.select("purchase_number"),
            ["purchase_number"],
            "left_anti",
        )
        step.report("stray_decisions", unmatched, "parquet")
        step.commit()
    return step.written("active_purchases").select(
        "purchase_number", "previous_status", "status", *audit_cols
    )


def audit_monitor_recall(
    spark: SparkSession, data_dir: str, run: Run = Run(), *, months: int = 1
) -> DataFrame:
    """Report which monitoring filter, if any, excluded each recently awarded tender in a verified niche."""
    store = Store(spark, data_dir, run.store_dir)
    tables = store.read("contracts"), store.read("target_niches"), store.read("notices")
    return monitor.audit_recall(*tables, run.as_of, months, run.rules)


def mark_alerted(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Mark the due tenders as alerted, after their digest and log rows were written by separate jobs."""
    store = Store(spark, data_dir, run.store_dir)
    marked = monitor.mark_alerted(store.read("active_purchases"), run.as_of, run.rules)
    return store.publish("active_purchases", marked, notes=["changed"]).select(
        "purchase_number", "status", "changed"
    )


def expire_alert_log(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Remove alert log entries whose deadline has passed and return the remaining rows."""
    store = Store(spark, data_dir, run.store_dir)
    return store.publish(
        "alert_log", alerts.expire_alert_log(store.read("alert_log"), run.as_of)
    )


def alert_delivery_audit(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Reconcile tracked tenders with the alert log to find missed, duplicate or unmarked alerts."""
    store = Store(spark, data_dir, run.store_dir)
    return alerts.reconcile_deliveries(
        store.read("active_purchases"), store.read("alert_log"), run.as_of, run.rules
    )


def alert_award_outcomes(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Join logged alerts to their contracts to determine whether the suggested supplier won."""
    store = Store(spark, data_dir, run.store_dir)
    return alerts.get_award_outcomes(store.read("alert_log"), store.read("contracts"))


def notice_price_anomalies(
    spark: SparkSession, data_dir: str, run: Run = Run(), *, deviations: int = 3
) -> DataFrame:
    """Flag tenders whose starting price is an outlier relative to their market's recent contract prices."""
    store = Store(spark, data_dir, run.store_dir)
    return notices.detect_price_anomalies(
        store.read("notices"), store.read("contract_stats"), deviations
    )


def notice_change_history(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Build each tender's history of price, deadline and stage changes from polled snapshots."""
    return notices.build_change_history(
        Store(spark, data_dir, run.store_dir).read("notices")
    )
