"""Streaming jobs for contract ingestion, monthly statistics and discounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tenderloom.functions.lists import explode_non_null, has_non_null
from tenderloom.functions.numbers import START_PRICE_TYPE, mean_price
from tenderloom.functions.times import truncate_to_month
from tenderloom.operators.discounts import compute_contract_discounts
from tenderloom.operators.dumping import get_unique_start_prices
from tenderloom.operators.joins import join_dimension, materialize_with_keys
from tenderloom.operators.merge import find_new_rows
from tenderloom.plans.collection import load_pages
from tenderloom.schemas import MARKET_KEY, MONEY
from tenderloom.session import materialize
from tenderloom.settings import Run
from tenderloom.sources.inputs import repartition_small_scan, stream_input
from tenderloom.sources.store import Step, Store
from tenderloom.streaming.runner import TriggerConfig, run_stream

_MONTH_KEY = [*MARKET_KEY, "period_month"]


def stream_contract_ingest(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest incoming pages into the contracts table, and return the contracts loaded from pages.

    Duplicates can arrive arbitrarily late, so watermark-based deduplication would miss them.
    Each batch is deduplicated against the contracts table instead.
    """

    def load_batch(pages: DataFrame, store: Store, step: Step) -> None:
        load_pages(pages, store, step, pace.batch_time(run), run.rules)

    store = Store(spark, data_dir, run.store_dir)
    pages = stream_input(spark, data_dir, "contract_pages", pace.files_per_batch)
    loaded = run_stream("stream_contract_ingest", pages, load_batch, store, pace).read(
        "contracts", with_input=False
    )
    return loaded.filter("page_id IS NOT NULL").selectExpr(
        "reg_num",
        "page_id",
        "price",
        "stage",
        "suppliers",
        "ktru",
        "region_code",
        "published_at",
    )


def aggregate_monthly_stats(contracts: DataFrame) -> DataFrame:
    """Compute exact statistics per market and month using streaming-compatible aggregations.

    Structured Streaming does not support distinct counts, so each contract is unpivoted into one row
    per entity (contract, customer and suppliers), and the deduplicated rows are counted.
    Each contract arrives only once, so only customers and suppliers need deduplication state.
    """
    valid_contracts = contracts.filter(
        "region_code IS NOT NULL AND published_at IS NOT NULL"
    ).filter(has_non_null("suppliers"))
    unpivoted = (
        explode_non_null(
            valid_contracts.withColumn(
                "period_month", truncate_to_month("published_at")
            ),
            "ktru",
            "ktru_code",
        )
        .filter("ktru_code_is_first")
        .selectExpr(
            *_MONTH_KEY,
            "price",
            "bigint(size(ktru) - size(array_remove(ktru, ktru_code))) * size(array_compact(suppliers)) AS pairings",
            "stack(3, 'contract', array(reg_num), 'customer', array(customer), 'supplier', suppliers) AS (role, names)",
        )
        .selectExpr("* EXCEPT (names)", "explode(names) AS member")
        .filter("member IS NOT NULL")
    )
    total = expr("sum(if(role = 'contract', price * pairings, NULL))")
    priced_pair_count = expr(
        "sum(if(role = 'contract' AND price IS NOT NULL, pairings, 0))"
    )
    return (
        unpivoted.filter("role <> 'contract'")
        .dropDuplicates([*_MONTH_KEY, "role", "member"])
        .union(unpivoted.filter("role = 'contract'"))
        .groupBy(*_MONTH_KEY)
        .agg(
            expr("count_if(role = 'contract') AS contracts_count"),
            total.try_cast(MONEY).alias("total_sum"),
            mean_price(total, priced_pair_count).alias("avg_price"),
            expr("count_if(role = 'supplier') AS unique_suppliers"),
            expr("count_if(role = 'customer') AS unique_customers"),
        )
    )


def stream_monthly_stats(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update statistics per market and month as contracts arrive, and return them.

    No watermark is used, because contracts can arrive months late and must still be counted.
    """

    def upsert_batch(updates: DataFrame, _: Store, step: Step) -> None:
        step.upsert("market_months", updates, _MONTH_KEY)

    store = Store(spark, data_dir, run.store_dir)
    stats = aggregate_monthly_stats(
        stream_input(spark, data_dir, "contracts", pace.files_per_batch)
    )
    store = run_stream(
        "stream_monthly_stats", stats, upsert_batch, store, pace, "update"
    )
    return store.read_or_empty("market_months", stats.schema)


def stream_contract_discounts(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Compute each discount once the contract and its tender details have arrived; return all discounts so far.

    Either side can arrive arbitrarily late, and the join key is skewed: a stream-stream join would
    keep all of a tender's contracts in one partition. Join state is therefore stored in two tables that
    each batch reads and updates: `tender_prices` holds the start prices received, and `early_contracts`
    buffers unmatched contracts. Buffered contracts are emitted once, when their tender's details first arrive.
    """

    def join_batch(events: DataFrame, store: Store, step: Step) -> None:
        join_key = ["purchase_number"]
        contracts, tender_keys = materialize_with_keys(
            events.filter("reg_num IS NOT NULL").drop("body"), join_key
        )
        existing_prices = store.read_or_empty(
            "tender_prices", f"purchase_number string, start_price {START_PRICE_TYPE}"
        )
        batch_prices = get_unique_start_prices(
            repartition_small_scan(events.filter("reg_num IS NULL"))
        )
        new_prices = step.append(
            "tender_prices",
            find_new_rows(existing_prices, batch_prices, join_key),
            sort_by=join_key,
        )

        prices = (
            join_dimension(existing_prices, tender_keys, join_key, "left_semi")
            .union(new_prices)
            .withColumn("is_answered", lit(True))
        )
        joined = materialize(join_dimension(contracts, prices, join_key, "left"))
        buffered = store.read_or_empty("early_contracts", contracts.schema)
        newly_matched = join_dimension(buffered, new_prices, join_key)
        discounts = compute_contract_discounts(
            newly_matched.unionByName(joined.drop("is_answered")), run.rules
        )
        step.append("contract_discounts", discounts, measures={"priced": count("*")})
        unmatched = joined.filter("is_answered IS NULL").select(*contracts.columns)
        step.replace(
            "early_contracts",
            unmatched.unionByName(
                join_dimension(buffered, new_prices, join_key, "left_anti")
            ),
        )

    store = Store(spark, data_dir, run.store_dir)
    contracts = stream_input(spark, data_dir, "contracts", pace.files_per_batch)
    details = stream_input(spark, data_dir, "purchase_details", pace.files_per_batch)
    events = (
        contracts.filter("price > 0 AND purchase_number IS NOT NULL")
        .select("reg_num", "purchase_number", "price")
        .unionByName(
            details.select("purchase_number", "body"), allowMissingColumns=True
        )
    )
    store = run_stream("stream_contract_discounts", events, join_batch, store, pace)
    schema_template = compute_contract_discounts(
        events.withColumn("start_price", lit(None).cast(START_PRICE_TYPE))
    )
    return store.read_or_empty("contract_discounts", schema_template.schema)
