"""Match notices to verified niches and manage the lifecycle of tracked tenders."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc_nulls_last,
    element_at,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from tenderloom.functions.numbers import in_price_band
from tenderloom.operators.contracts import eligible_contracts, join_contracts_to_niches
from tenderloom.operators.joins import join_dimension, materialize_with_keys
from tenderloom.operators.merge import insert_if_absent
from tenderloom.operators.notices import (
    OPEN_STAGE,
    is_biddable,
    get_latest_notices,
    parse_notices,
)
from tenderloom.operators.ranking import first_per_group, add_row_index, top_n_per_group
from tenderloom.schemas import ACTIVE_PURCHASES, MARKET_KEY
from tenderloom.settings import Rules

_WATCHLIST_JOIN_KEY = [*MARKET_KEY, "has_codes"]


def build_watchlist(niches: DataFrame) -> DataFrame:
    """Return the market keys of verified niches, which are monitored for alerts."""
    return niches.filter("status = 'verified'").select(*MARKET_KEY)


def _assign_code_groups(watchlist: DataFrame, rules: Rules) -> DataFrame:
    """Assign a `group_id` to each watchlist code, since a tender feed search accepts only a few codes."""
    indexed_codes = add_row_index(
        watchlist.select("ktru_code").distinct(), ["ktru_code"], "position"
    )
    return indexed_codes.selectExpr(
        "ktru_code", f"position div {rules.codes_per_group:d} AS group_id"
    )


def watchlist_groups(watchlist: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Build one row per search group, with its `codes` and all watchlist `regions`."""
    regions = watchlist.agg(sort_array(collect_set("region_code"))).scalar()
    return (
        _assign_code_groups(watchlist, rules)
        .groupBy("group_id")
        .agg(sort_array(collect_list("ktru_code")).alias("codes"))
        .withColumn("regions", regions)
    )


def search_notices(
    notices: DataFrame, watchlist: DataFrame, limit: int, rules: Rules = Rules()
) -> DataFrame:
    """Return the latest `limit` open tenders per search group, across all watchlist regions.

    Tenders without codes are assigned to the first group only.
    """
    regions = watchlist.select("region_code").distinct()
    tenders = join_dimension(
        get_latest_notices(notices).filter(is_biddable(rules)),
        regions,
        ["region_code"],
        "left_semi",
    )
    tender_codes = tenders.withColumn("ktru_code", explode_outer("ktru_codes"))
    output_cols = ["purchase_number", "region_code", "max_price", "published_at"]
    matches = (
        join_dimension(
            tender_codes, _assign_code_groups(watchlist, rules), ["ktru_code"], "left"
        )
        .selectExpr("if(size(ktru_codes) = 0, 0, group_id) AS group_id", *output_cols)
        .filter("group_id IS NOT NULL")
        .distinct()
    )
    order_by = [desc_nulls_last("published_at"), "purchase_number"]
    return top_n_per_group(matches, ["group_id"], order_by, limit).select(
        "group_id", "place", *output_cols
    )


def _explode_notice_keys(parsed_notices: DataFrame) -> DataFrame:
    """Explode each notice into one row per `_WATCHLIST_JOIN_KEY` value that it can match on."""
    flagged = parsed_notices.selectExpr("*", "size(ktru_codes) > 0 AS has_codes")
    return flagged.selectExpr(
        "*", "explode(if(has_codes, ktru_codes, array(''))) AS ktru_code"
    )


def _build_watchlist_keys(watchlist: DataFrame) -> DataFrame:
    """Build each watchlist market's `_WATCHLIST_JOIN_KEY`, plus a region-only key for notices without codes."""
    stack_expr = "stack(2, true, ktru_code, false, '') AS (has_codes, ktru_code)"
    return watchlist.selectExpr("region_code", stack_expr).distinct()


def find_first_matches(
    parsed_notices: DataFrame,
    watchlist: DataFrame,
    group_cols: list[str],
    rules: Rules = Rules(),
) -> DataFrame:
    """Return the earliest notice per `group_cols` that is biddable, has a deadline and matches the watchlist.

    A notice with codes must match a watchlist market. A notice without codes matches on region alone
    and is assigned the codes of the first search group.
    """
    candidates = parsed_notices.filter(is_biddable(rules)).filter(
        "collecting_end IS NOT NULL"
    )
    matches = join_dimension(
        _explode_notice_keys(candidates),
        _build_watchlist_keys(watchlist),
        _WATCHLIST_JOIN_KEY,
        "left_semi",
    )

    first_codes = (
        watchlist.select("ktru_code")
        .distinct()
        .orderBy("ktru_code")
        .limit(rules.codes_per_group)
    )
    default_codes = first_codes.agg(sort_array(collect_list("ktru_code"))).scalar()
    return (
        first_per_group(matches, group_cols, ["arrival_id"])
        .withColumn(
            "ktru_codes",
            when(col("has_codes"), col("ktru_codes")).otherwise(default_codes),
        )
        .selectExpr(*candidates.columns)
    )


def match_notices(
    notices: DataFrame, watchlist: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Build a tracking row from each tender's first matching notice, with status 'new' and first seen at `as_of`."""
    matches = find_first_matches(
        parse_notices(notices), watchlist, ["purchase_number"], rules
    )
    new_purchases = matches.withColumns(
        {"first_seen_at": lit(as_of), "status": lit("new")}
    )
    return new_purchases.selectExpr(*ACTIVE_PURCHASES.names)


def expire_purchases(
    active_purchases: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split tracked tenders into active and expired by deadline. Tenders without a deadline stay active."""
    is_expired = col("collecting_end") < lit(as_of)
    return active_purchases.filter(
        isnull("collecting_end") | ~is_expired
    ), active_purchases.filter(is_expired)


def track_new_tenders(
    active_purchases: DataFrame,
    notices: DataFrame,
    niches: DataFrame,
    as_of: datetime,
    rules: Rules = Rules(),
) -> DataFrame:
    """Append matching tenders that are not tracked yet, leaving existing rows unchanged."""
    return insert_if_absent(
        active_purchases,
        match_notices(notices, build_watchlist(niches), as_of, rules),
        ["purchase_number"],
    )


def is_alert_due(as_of: datetime, rules: Rules = Rules()) -> Column:
    """Return whether a tracked tender has status 'new' and was first seen within the alert window."""
    cutoff = lit(as_of - timedelta(minutes=rules.alert_minutes))
    return coalesce(
        (col("status") == "new") & (col("first_seen_at") > cutoff), lit(False)
    )


def mark_alerted(
    active_purchases: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Set the status to 'alerted' for tenders that are due an alert. Adds `changed`."""
    flagged = active_purchases.withColumn("changed", is_alert_due(as_of, rules))
    return flagged.withColumn("status", expr("if(changed, 'alerted', status)"))


def audit_recall(
    contracts: DataFrame,
    niches: DataFrame,
    notices: DataFrame,
    as_of: datetime,
    months: int,
    rules: Rules = Rules(),
) -> DataFrame:
    """Report the notice filtering outcome for each tender awarded in a verified niche in the last `months`.

    The `outcome` is 'never_polled', 'matched', or the furthest filter that rejected one of its notices.
    """
    watchlist = build_watchlist(niches)
    recent_contracts = eligible_contracts(contracts, as_of, rules, months).filter(
        "purchase_number <> ''"
    )
    niche_contracts = (
        join_contracts_to_niches(recent_contracts, watchlist)
        .select("purchase_number", "reg_num", "price")
        .distinct()
    )
    awarded_tenders = niche_contracts.groupBy("purchase_number").agg(
        F.sum("price").alias("awarded_price")
    )
    awarded_tenders, tender_keys = materialize_with_keys(
        awarded_tenders, ["purchase_number"]
    )

    parsed_notices = parse_notices(
        join_dimension(notices, tender_keys, ["purchase_number"], "left_semi")
    )
    flagged_notices = join_dimension(
        _explode_notice_keys(parsed_notices),
        _build_watchlist_keys(watchlist).withColumn("is_watched", lit(True)),
        _WATCHLIST_JOIN_KEY,
        "left",
    )
    filters = {
        "stage": col("stage") == OPEN_STAGE,
        "price": in_price_band("max_price", rules),
        "deadline": isnotnull("collecting_end"),
        "niche": col("is_watched"),
        "matched": lit(False),
    }
    first_failure_pos = array_position(
        array(*[predicate.eqNullSafe(True) for predicate in filters.values()]), False
    )
    outcomes = flagged_notices.groupBy("purchase_number").agg(
        count_distinct("arrival_id").alias("sightings"),
        element_at(lit(list(filters)), F.max(first_failure_pos).cast("int")).alias(
            "outcome"
        ),
        F.min(when(first_failure_pos == len(filters), col("polled_at"))).alias(
            "first_matched_at"
        ),
    )
    return awarded_tenders.join(outcomes, "purchase_number", "left").fillna(
        {"sightings": 0, "outcome": "never_polled"}
    )
