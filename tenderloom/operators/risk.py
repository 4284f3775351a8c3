"""Score price dumping risk per product code and rank alerts by that risk."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    expr,
    posexplode,
    when,
)

from tenderloom.functions.lists import distinct_non_null, explode_distinct
from tenderloom.functions.numbers import share_pct
from tenderloom.operators.contracts import eligible_contracts
from tenderloom.operators.discounts import (
    is_dumping_price,
    get_contracts_with_start_price,
)
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.ranking import argmax, add_row_index
from tenderloom.session import materialize
from tenderloom.settings import Rules


def code_risks(
    contracts: DataFrame, details: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Compute, per KTRU code, the percentage of contracts with a start price that known dumpers won by dumping.

    A known dumper is a supplier that has dumped repeatedly across any codes. A code is `flagged` if a
    known dumper has dumped repeatedly within that code.
    """
    priced_contracts = get_contracts_with_start_price(
        eligible_contracts(contracts, as_of, rules), details
    )
    priced_contracts = materialize(
        priced_contracts.select(
            "reg_num",
            "ktru",
            when(is_dumping_price(rules), col("suppliers")).alias("by"),
        )
    )
    code_totals = (
        explode_distinct(priced_contracts, "ktru", "ktru_code")
        .groupBy("ktru_code")
        .agg(count("*").alias("measured_count"))
    )

    dumping_wins = explode_distinct(priced_contracts, "by", "inn").drop("by")
    known_dumpers = (
        dumping_wins.groupBy("inn")
        .count()
        .filter(col("count") >= rules.min_dumped_contracts)
    )
    dumper_contracts = (
        join_dimension(dumping_wins, known_dumpers, ["inn"], "left_semi")
        .groupBy("reg_num", "ktru")
        .agg(collect_list("inn").alias("by"))
    )
    dumper_stats = (
        explode_distinct(dumper_contracts, "ktru", "ktru_code")
        .select("ktru_code", posexplode("by").alias("position", "inn"))
        .groupBy("ktru_code", "inn")
        .agg(count("*").alias("wins"), expr("count_if(position = 0) AS contracts_led"))
        .groupBy("ktru_code")
        .agg(
            F.sum("contracts_led").alias("dumper_wins"),
            count("*").alias("dumpers"),
            (F.max("wins") >= rules.min_dumped_contracts).alias("flagged"),
        )
    )
    code_stats = code_totals.join(dumper_stats, "ktru_code", "left").fillna(
        {"dumper_wins": 0, "dumpers": 0, "flagged": False}
    )
    risk_score = share_pct(col("dumper_wins"), col("measured_count")).alias(
        "risk_score"
    )
    return code_stats.select(
        "ktru_code", "measured_count", "dumper_wins", "dumpers", risk_score, "flagged"
    )


def rank_by_risk(alerts: DataFrame, risks: DataFrame) -> DataFrame:
    """Rank alerts by the `risk_score` of their `riskiest_code`, lowest first, numbered from 1 in `place`.

    Alerts without a scored code get nulls, including `flagged`, and rank last, as unknown risk may be high.
    """
    alert_codes = alerts.select(
        "purchase_number", explode(distinct_non_null("ktru_codes")).alias("ktru_code")
    )
    max_risks = (
        join_dimension(alert_codes, risks, ["ktru_code"])
        .groupBy("purchase_number")
        .agg(
            F.max("risk_score").alias("risk_score"),
            argmax("ktru_code", "risk_score").alias("riskiest_code"),
            F.max("flagged").alias("flagged"),
        )
    )
    order_by = [asc_nulls_last("risk_score"), "purchase_number"]
    ranked_alerts = add_row_index(
        alerts.join(max_risks, "purchase_number", "left"), order_by, "place"
    )
    return ranked_alerts.withColumn("place", col("place") + 1)
