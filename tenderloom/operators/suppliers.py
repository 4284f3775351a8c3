"""Identify candidate suppliers that could deliver a niche's product to an intermediary that wins the tender."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    nullif,
    substring,
    when,
)

from tenderloom.functions.lists import (
    explode_distinct,
    distinct_non_empty,
    extract_prefixes,
)
from tenderloom.functions.numbers import share_pct
from tenderloom.operators.contracts import (
    eligible_contracts,
    explode_code_supplier_pairs,
)
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.merge import upsert
from tenderloom.operators.ranking import argmax, top_n_rows
from tenderloom.operators.statistics import OKPD2_LEVELS
from tenderloom.schemas import CANDIDATE_KEY, MONEY
from tenderloom.session import materialize
from tenderloom.settings import Rules

AWAITING_SUPPLIER_FILTER = "status = 'pending' AND avg_dumping IS NOT NULL"

# The code prefix length that defines a product group when measuring a supplier's product breadth.
PRODUCT_GROUP_LENGTH = OKPD2_LEVELS["subclass"]


def find_active_suppliers(
    niches: DataFrame, contracts: DataFrame, as_of: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Find suppliers with recent repeat sales, in any region, of a code whose niche is awaiting a supplier.

    `total_volume` is summed over code-supplier pairs, so each co-supplier is credited the full price.
    """
    pending_codes = (
        niches.filter(AWAITING_SUPPLIER_FILTER).select("ktru_code").distinct()
    )
    recent_pairs = explode_code_supplier_pairs(
        eligible_contracts(contracts, as_of, rules, rules.supplier_months)
    )
    activity = recent_pairs.groupBy(*CANDIDATE_KEY).agg(
        expr("count_if(ktru_code_is_first AND inn_is_first) AS contracts_count"),
        F.sum("price").try_cast(MONEY).alias("total_volume"),
        count_distinct("region_code").alias("regions_count"),
    )
    repeat_suppliers = activity.filter(
        f"contracts_count >= {rules.min_supplier_contracts:d}"
    )
    return join_dimension(
        repeat_suppliers, pending_codes, ["ktru_code"], "left_semi"
    ).select(*activity.columns)


def refresh_candidates(
    candidates: DataFrame, active_suppliers: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert the output of `find_active_suppliers`. New candidates default to likely producers until evaluated."""
    updates = active_suppliers.withColumns(
        {
            "okpd2_groups": lit(0),
            "is_likely_producer": lit(True),
            "refreshed_at": lit(as_of),
        }
    )
    update_cols = ["contracts_count", "total_volume", "regions_count", "refreshed_at"]
    return upsert(candidates, updates, CANDIDATE_KEY, update_cols)


def verify_niches(niches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Mark checked, pending niches as 'verified' if their code has any candidate. Adds a `changed` flag."""
    covered_codes = candidates.selectExpr("ktru_code", "true AS is_covered").distinct()
    return (
        join_dimension(niches, covered_codes, ["ktru_code"], "left")
        .selectExpr(
            *niches.columns,
            f"{AWAITING_SUPPLIER_FILTER} AND is_covered IS NOT NULL AS changed",
        )
        .withColumn("status", expr("if(changed, 'verified', status)"))
    )


def supplier_coverage(candidates: DataFrame, niches: DataFrame) -> DataFrame:
    """Return a single row with counts of candidate rows, verified niches and codes that have a candidate."""
    verified_count = niches.filter("status = 'verified'").agg(count("*")).scalar()
    candidate_counts = candidates.selectExpr(
        "count(*) AS total_suppliers", "count(DISTINCT ktru_code) AS ktru_covered"
    )
    return candidate_counts.select(
        "total_suppliers", verified_count.alias("verified_niches"), "ktru_covered"
    )


def _count_group_sales(candidates: DataFrame, contracts: DataFrame) -> DataFrame:
    """Count contracts (`sales`) per candidate supplier and `product_group`."""
    product_groups = explode(
        distinct_non_empty(extract_prefixes("okpd2", PRODUCT_GROUP_LENGTH))
    )
    supplier_groups = explode_distinct(
        contracts.select("suppliers", product_groups.alias("product_group")),
        "suppliers",
        "inn",
    )
    group_sales = supplier_groups.groupBy("inn", "product_group").agg(
        count("*").alias("sales")
    )
    return join_dimension(
        group_sales, candidates.select("inn").distinct(), ["inn"], "left_semi"
    )


def _with_product_breadth(candidates: DataFrame, group_sales: DataFrame) -> DataFrame:
    product_breadth = group_sales.groupBy("inn").agg(
        count("*").cast("int").alias("okpd2_groups"),
        argmax("product_group", "sales").alias("main_group"),
        F.max("sales").alias("main_group_contracts"),
        F.sum("sales").alias("all_sales"),
    )
    enriched_candidates = join_dimension(
        candidates.drop("okpd2_groups"), product_breadth, ["inn"], "left"
    )
    return enriched_candidates.fillna(
        0, ["okpd2_groups", "main_group_contracts", "all_sales"]
    )


def compute_product_breadth(candidates: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute `okpd2_groups` from all of a supplier's contracts; add its `main_group` and that group's contract count."""
    enriched_candidates = _with_product_breadth(
        candidates, _count_group_sales(candidates, contracts)
    )
    return enriched_candidates.select(
        *candidates.columns, "main_group", "main_group_contracts"
    )


def _with_sales(candidates: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add each candidate's product breadth and its `sales` in the product group of its code."""
    group_sales = materialize(_count_group_sales(candidates, contracts))
    enriched_candidates = _with_product_breadth(candidates, group_sales).withColumn(
        "product_group", substring("ktru_code", 1, PRODUCT_GROUP_LENGTH)
    )
    return join_dimension(
        enriched_candidates, group_sales, ["inn", "product_group"], "left"
    ).fillna({"sales": 0})


def flag_producers(
    candidates: DataFrame, contracts: DataFrame, min_focus: Decimal, min_sales: int
) -> DataFrame:
    """Set `is_likely_producer` and `okpd2_groups`, and add the underlying sales share as `focus_pct`.

    Producers tend to specialize, while resellers sell across product groups. A supplier is therefore a
    likely producer of a code if at least `min_focus` percent of its sales fall in that code's product
    group (a KTRU code starts with its OKPD2 code). Below `min_sales` total sales, the flag is unchanged.
    """
    sales = col("sales")
    total_sales = nullif("all_sales", lit(0))
    is_specialized = when(
        total_sales >= min_sales, sales * 100 >= total_sales * min_focus
    )
    return (
        _with_sales(candidates, contracts)
        .withColumn(
            "is_likely_producer", coalesce(is_specialized, "is_likely_producer")
        )
        .select(*candidates.columns, share_pct(sales, total_sales).alias("focus_pct"))
    )


def evaluate_producer_rule(
    candidates: DataFrame,
    contracts: DataFrame,
    reviews: DataFrame,
    focus_thresholds: Sequence[int],
    min_sales: int,
) -> DataFrame:
    """Evaluate `flag_producers` against manual reviews at each `min_focus` threshold.

    A supplier's label is its latest conclusive review, and the prediction is whether the rule would
    flag it for any of its codes. Only candidates with at least `min_sales` sales are evaluated.
    `is_best` marks the lowest threshold with the fewest errors.
    """
    labeled_reviews = reviews.filter("inn IS NOT NULL AND is_producer IS NOT NULL")
    labels = labeled_reviews.groupBy("inn").agg(
        expr("max_by(is_producer, struct(reviewed_at, review_id)) AS makes")
    )
    max_group_sales = (
        _with_sales(candidates, contracts)
        .groupBy("inn", "all_sales")
        .agg(F.max("sales").alias("sales"))
    )
    metrics = (
        max_group_sales.filter(col("all_sales") >= max(1, min_sales))
        .join(labels, "inn")
        .withColumn("min_focus", explode(lit(sorted(set(focus_thresholds)))))
        .withColumn("is_flagged", expr("sales * 100 >= all_sales * min_focus"))
        .groupBy("min_focus")
        .agg(
            expr("count(*) AS reviewed"),
            expr("count_if(makes) AS producers"),
            expr("count_if(makes AND NOT is_flagged) AS missed_producers"),
            expr("count_if(is_flagged AND NOT makes) AS flagged_resellers"),
            share_pct(expr("count_if(is_flagged = makes)"), count("*")).alias(
                "accuracy_pct"
            ),
        )
    )
    ranked = top_n_rows(
        metrics,
        [expr("missed_producers + flagged_resellers"), "min_focus"],
        len(focus_thresholds),
    )
    return ranked.selectExpr(*metrics.columns, "place = 1 AS is_best")
