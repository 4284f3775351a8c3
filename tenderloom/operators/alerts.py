"""Alerts on new tenders: supplier suggestions, digests, the alert log and outcome tracking."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc_nulls_last,
    explode_outer,
    expr,
    format_string,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    to_date,
    when,
)

from tenderloom.functions.text import format_thousands, null_if_empty, format_value
from tenderloom.functions.times import format_iso_timestamp, parse_iso_timestamp
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.monitor import is_alert_due
from tenderloom.operators.ranking import first_per_group
from tenderloom.settings import Rules

ALERT_COLUMNS = [
    "purchase_number",
    "region_code",
    "max_price",
    "subject",
    "collecting_end",
    "customer_inn",
    "supplier_inn",
    "contracts_count",
    "total_volume_k",
    "regions_count",
]

PURCHASE_NUMBER_ORDER = ("purchase_number", "collecting_end")

# Digest message templates.
DIGEST_HEADER = "New tenders: %d"
DIGEST_TERMS = "%s RUB | Region %s | Due %s"
DIGEST_SUPPLIER = "Supplier %s (%s contracts, %sk RUB)"
DIGEST_REST = "...and %d more"
DIGEST_FOOTER = "Report: %s"
NO_SUBJECT = "No description"
NO_SUPPLIER = "No supplier found"
DIGEST_SUBJECT_LENGTH = 70


def with_best_supplier(
    tenders: DataFrame, candidates: DataFrame, key: str = "purchase_number"
) -> DataFrame:
    """Enrich each tender with the candidate that has the most contracts among its `ktru_codes`, or nulls.

    Candidates are reduced to the top one per code before the join, which avoids fan-out on codes
    with thousands of candidates.
    """
    rank_order = [desc_nulls_last("contracts_count"), "supplier_inn", "ktru_code"]
    supplier_stats = candidates.selectExpr(
        "ktru_code",
        "inn AS supplier_inn",
        "contracts_count",
        "bigint(round(total_volume / 1000)) AS total_volume_k",
        "regions_count",
    )
    tender_codes = tenders.withColumn("ktru_code", explode_outer("ktru_codes"))
    joined = join_dimension(
        tender_codes,
        first_per_group(supplier_stats, ["ktru_code"], rank_order),
        ["ktru_code"],
        "left",
    )
    return first_per_group(joined, [key], rank_order).drop("ktru_code")


def due_alerts(
    active: DataFrame, candidates: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Return the tracked tenders that are due for an alert, each with its best supplier."""
    return with_best_supplier(
        active.filter(is_alert_due(as_of, rules)), candidates
    ).selectExpr(*ALERT_COLUMNS)


def _format_digest_entry() -> Column:
    subject = substring(
        coalesce(null_if_empty("subject"), lit(NO_SUBJECT)), 1, DIGEST_SUBJECT_LENGTH
    )
    price = format_thousands(coalesce("max_price", lit(0)))
    terms = format_string(
        DIGEST_TERMS,
        price,
        format_value("region_code"),
        format_value(to_date("collecting_end")),
    )
    supplier = format_string(
        DIGEST_SUPPLIER,
        "supplier_inn",
        format_value("contracts_count"),
        format_value("total_volume_k"),
    )
    return concat_ws(
        "\n",
        subject,
        terms,
        when(isnull("supplier_inn"), NO_SUPPLIER).otherwise(supplier),
    )


def alert_digest(
    alerts: DataFrame,
    rules: Rules = Rules(),
    order_by: Sequence[str] = PURCHASE_NUMBER_ORDER,
) -> DataFrame:
    """Build a one-row digest with the alert count and the first alerts by `order_by`; empty if there are none."""
    entries = sort_array(
        collect_list(struct(*order_by, _format_digest_entry().alias("text")))
    )["text"]
    summary = (
        alerts.orderBy(*order_by)
        .limit(rules.digest_entries)
        .agg(entries.alias("entries"))
        .withColumn("alert_count", alerts.agg(count("*")).scalar())
    )
    remaining_count = expr("alert_count - size(entries)")
    digest = concat_ws(
        "\n\n",
        format_string(DIGEST_HEADER, "alert_count"),
        "entries",
        when(remaining_count > 0, format_string(DIGEST_REST, remaining_count)),
        lit(DIGEST_FOOTER % rules.report_link),
    )
    return summary.filter("alert_count > 0").select(
        "alert_count", digest.alias("digest")
    )


def format_alert_rows(
    alerts: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Format each alert as a log row of string columns."""
    return alerts.select(
        format_iso_timestamp(lit(as_of)).alias("logged_at"),
        "purchase_number",
        format_value("subject").alias("subject"),
        col("max_price").cast("string"),
        col("region_code").cast("string"),
        format_value(format_iso_timestamp(col("collecting_end"))).alias(
            "collecting_end"
        ),
        format_value("customer_inn").alias("customer_inn"),
        format_value("supplier_inn").alias("supplier_inn"),
        col("contracts_count").cast("string"),
        col("total_volume_k").cast("string"),
        concat(lit(rules.notice_link), "purchase_number").alias("link"),
    )


def build_log_entries(
    log: DataFrame, alerts: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Build the alert rows to append to the log, each with a `row_id` above all existing ones. IDs may have gaps."""
    next_id = log.selectExpr("coalesce(max(row_id) + 1, 0)").scalar()
    return format_alert_rows(alerts, as_of, rules).select(
        (next_id + monotonically_increasing_id()).alias("row_id"), "*"
    )


def expire_alert_log(log: DataFrame, as_of: datetime) -> DataFrame:
    """Drop rows whose deadline has passed. The log is edited manually, so unparseable deadlines are kept."""
    return log.filter(
        coalesce(parse_iso_timestamp(col("collecting_end")) >= lit(as_of), lit(True))
    )


def reconcile_deliveries(
    active: DataFrame, log: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Reconcile tracked tenders with the alert log, returning one `finding` per tender in either input."""
    log_counts = (
        log.filter("purchase_number <> ''")
        .groupBy("purchase_number")
        .agg(count("*").alias("log_rows"))
    )
    tracked = active.filter("purchase_number <> ''").withColumn(
        "is_due", is_alert_due(as_of, rules)
    )
    finding = """CASE WHEN log_rows > 1 THEN 'repeated'
                      WHEN is_due IS NULL THEN 'untracked'
                      WHEN status = 'new' AND log_rows = 1 THEN 'unmarked'
                      WHEN is_due THEN 'waiting'
                      WHEN status = 'new' THEN 'missed'
                      WHEN log_rows = 0 THEN 'unlogged'
                      ELSE 'ok' END AS finding"""
    joined = tracked.join(log_counts, "purchase_number", "full_outer").fillna(
        {"log_rows": 0}
    )
    return joined.selectExpr("purchase_number", "status", "log_rows", finding)


def get_award_outcomes(log: DataFrame, contracts: DataFrame) -> DataFrame:
    """Summarize the contracts awarded for each logged tender and flag whether the suggested supplier won."""
    first_alerts = first_per_group(
        log.filter("purchase_number <> ''"), ["purchase_number"], ["row_id"]
    )
    suggestions = first_alerts.select(
        "purchase_number", null_if_empty("supplier_inn").alias("suggested_inn")
    )
    awards = (
        join_dimension(
            contracts,
            suggestions.select("purchase_number"),
            ["purchase_number"],
            "left_semi",
        )
        .selectExpr(
            "purchase_number",
            "price",
            "published_at",
            "posexplode_outer(suppliers) AS (position, inn)",
        )
        .withColumn("opens_contract", expr("coalesce(position, 0) = 0"))
        .groupBy("purchase_number")
        .agg(
            expr("count_if(opens_contract) AS contracts_count"),
            expr("sum(price) FILTER (WHERE opens_contract) AS awarded_price"),
            expr("min(published_at) AS first_awarded_at"),
            expr("sort_array(collect_set(inn)) AS winners"),
        )
    )
    return suggestions.join(awards, "purchase_number", "left").selectExpr(
        "purchase_number",
        "suggested_inn",
        "coalesce(contracts_count, 0) AS contracts_count",
        "awarded_price",
        "first_awarded_at",
        "coalesce(winners, array()) AS winners",
        "array_contains(winners, suggested_inn) AS suggestion_won",
    )
