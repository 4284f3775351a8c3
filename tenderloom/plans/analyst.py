"""Analyst tools: ad-hoc SQL, lookups, exports and bid advice for tracked tenders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    monotonically_increasing_id,
)

from tenderloom.operators import analyst, bidding, contracts, similarity
from tenderloom.session import materialize
from tenderloom.settings import Run
from tenderloom.sources.inputs import repartition_small_scan
from tenderloom.sources.store import Store

ANALYTIC_TABLES = (
    "contracts",
    "contract_stats",
    "target_niches",
    "supplier_candidates",
    "active_purchases",
    "dumping_checks",
)

REGIONAL_OVERVIEW = """
WITH verified AS (SELECT region_code, ktru_code FROM target_niches WHERE status = 'verified'),
items AS (
    SELECT region_code, 'contract' AS kind, price FROM contracts
    UNION ALL SELECT region_code, 'stats', NULL FROM contract_stats
    UNION ALL SELECT region_code, 'niche', NULL FROM verified
    UNION ALL SELECT region_code, 'purchase', NULL FROM active_purchases
    UNION ALL SELECT region_code, 'check', NULL FROM dumping_checks WHERE max_price > 0
    UNION ALL SELECT region_code, 'supplier', NULL
    FROM (SELECT DISTINCT region_code, inn FROM supplier_candidates JOIN verified USING (ktru_code))
)
SELECT region_code,
       count_if(kind = 'contract') AS contracts_count,
       sum(price) AS total_price,
       count_if(kind = 'stats') AS stats_rows,
       count_if(kind = 'niche') AS verified_niches,
       count_if(kind = 'purchase') AS tracked_purchases,
       count_if(kind = 'check') AS good_checks,
       count_if(kind = 'supplier') AS candidate_suppliers
FROM items
WHERE region_code IS NOT NULL
GROUP BY region_code
HAVING contracts_count > 0
"""

_EXPORTED_COLUMNS = (
    "reg_num",
    "purchase_number",
    "subject",
    "price",
    "stage",
    "customer",
    "suppliers",
    "ktru",
    "okpd2",
    "region_code",
    "published_at",
)


def read_analytic_tables(store: Store) -> dict[str, DataFrame]:
    """Read the tables that analysts and the chat assistant are allowed to query."""
    return {name: store.read(name) for name in ANALYTIC_TABLES}


def run_analyst_sql(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    statement: str = REGIONAL_OVERVIEW,
) -> DataFrame:
    """Run a read-only Spark SQL statement against the analytic tables and store a JSON preview of the result."""
    store = Store(analyst.create_isolated_session(spark), data_dir, run.store_dir)
    for name, df in read_analytic_tables(store).items():
        df.createTempView(name)
    result = analyst.run_read_only_query(store.spark, statement)
    # Row order is lost on write, so preserve the query's ordering in a column.
    result = materialize(result.withColumn("_position", monotonically_increasing_id()))
    preview = analyst.result_preview(
        result, ["_position"], run.rules.report_rows, [expr("* EXCEPT (_position)")]
    )
    store.publish("analyst_preview", preview, format="json")
    return result.drop("_position")


def result_preview(
    spark: SparkSession, data_dir: str, run: Run = Run(), *, stage: str = "ET"
) -> DataFrame:
    """Preview the contracts in one stage as JSON, by descending price, with the total row count."""
    stage_contracts = (
        Store(spark, data_dir, run.store_dir)
        .read("contracts")
        .filter(col("stage") == stage)
    )
    preview_cols = [
        "reg_num",
        "purchase_number",
        "region_code",
        col("price").cast("string").alias("price"),
    ]
    return analyst.result_preview(
        stage_contracts,
        [desc_nulls_last("price"), "reg_num"],
        run.rules.report_rows,
        preview_cols,
    )


def contracts_containing(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    search: tuple[str, ...] = (
        "ktru=34.11.00.010-00000001",
        "okpd2=34.11.00.010",
        "suppliers=0000199001",
    ),
) -> DataFrame:
    """Search contracts by array column. Terms are `column=value`; an array must contain all values given for it."""
    values_by_column: dict[str, list[str]] = {}
    for term in search:
        column, _, value = term.partition("=")
        values_by_column.setdefault(column, []).append(value)
    matches = contracts.contracts_containing(
        Store(spark, data_dir, run.store_dir).read("contracts"), values_by_column
    )
    return matches.select(
        "searched_list", "reg_num", "region_code", "customer", "price", "published_at"
    )


def export_contract_slice(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    region: int = 77,
    first_day: date = date(2025, 12, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Export one region's contracts within the price band and date range, overwriting the previous export."""
    store = Store(spark, data_dir, run.store_dir)
    contract_slice = contracts.get_contract_slice(
        store.read("contracts"), region, first_day, last_day, run.rules
    )
    return store.report(
        "contract_export",
        contract_slice.selectExpr(*_EXPORTED_COLUMNS),
        format="parquet",
    )


def tender_bid_advice(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Recommend bid, skip or review for each open tracked tender, with the safe price range."""
    store = Store(spark, data_dir, run.store_dir)
    return bidding.build_bid_advice(
        store.read("active_purchases"),
        store.read("target_niches"),
        run.as_of,
        run.rules,
    )


def tender_precedents(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Summarize, for each tracked tender, the past contracts that covered all its product codes."""
    store = Store(spark, data_dir, run.store_dir)
    return bidding.tender_precedents(
        store.read("active_purchases"), store.read("contracts")
    )


def comparable_contracts(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    count: int = 5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Match tracked tenders to past contracts by subject similarity, giving price benchmarks even without codes."""
    store = Store(spark, data_dir, run.store_dir)
    tables = store.read("active_purchases"), repartition_small_scan(
        store.read("contracts")
    )
    return similarity.comparable_contracts(*tables, count, min_similarity)
