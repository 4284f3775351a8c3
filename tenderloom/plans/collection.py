"""Contract feed ingestion, with completeness and data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tenderloom.functions.documents import Json
from tenderloom.operators import coverage, ingest
from tenderloom.operators.joins import filter_by_keys
from tenderloom.operators.merge import find_new_rows
from tenderloom.session import materialize, run_concurrently
from tenderloom.settings import Rules, Run
from tenderloom.sources.inputs import repartition_small_scan
from tenderloom.sources.store import Step, Store


def _read_pages(store: Store) -> DataFrame:
    return repartition_small_scan(store.read("contract_pages"))


def _compute_progress(store: Store, run: Run) -> DataFrame:
    return coverage.collection_progress(
        coverage.compute_slice_counts(ingest.parse_pages(_read_pages(store))), run.rules
    )


def load_pages(
    pages: DataFrame, store: Store, step: Step, as_of: datetime, rules: Rules
) -> None:
    """Stage new contracts and collection progress in `step`. Skip pages already loaded and parse the rest once."""
    if "loaded_pages" in store.tables:
        new_page_ids = find_new_rows(
            store.read("loaded_pages"), pages.select("page_id"), ["page_id"]
        )
        pages = filter_by_keys(pages, new_page_ids, ["page_id"])
    parsed_pages = materialize(ingest.parse_pages(repartition_small_scan(pages)))

    def append_contracts() -> None:
        new_contracts = ingest.extract_new_contracts(
            store.read("contracts"), parsed_pages, as_of
        )
        step.append(
            "contracts",
            new_contracts,
            measures={"inserted": count("*")},
            sort_by=["reg_num"],
        )

    def update_progress() -> None:
        step.append("loaded_pages", pages.select("page_id"), sort_by=["page_id"])
        slice_counts = coverage.compute_slice_counts(parsed_pages)
        previous_counts = store.read_or_empty("slice_tallies", slice_counts.schema)
        slice_counts = step.replace(
            "slice_tallies",
            coverage.merge_slice_counts(previous_counts.union(slice_counts)),
        )
        step.replace(
            "collection_progress", coverage.collection_progress(slice_counts, rules)
        )

    run_concurrently(store.spark, append_contracts, update_progress)


def collect_contracts(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Load the landed pages into the contracts table, record the progress, and return the table.

    Only the first record of each contract is kept and stored rows are never updated, so reruns are idempotent.
    """
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("collect_contracts", run.run_id)
    if not step.done:
        load_pages(store.read("contract_pages"), store, step, run.as_of, run.rules)
        step.commit()
    return store.read("contracts").drop("page_id")


def unpack_contract_pages(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Explode each parsable page into JSON records, with their page ID and position."""
    records = ingest.explode_page_records(
        _read_pages(Store(spark, data_dir, run.store_dir))
    )
    return records.withColumn("record", Json("record").json())


def typed_feed_records(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Cast every keyed feed record to the contract schema, including duplicates and already stored contracts."""
    records = ingest.explode_page_records(
        _read_pages(Store(spark, data_dir, run.store_dir))
    )
    return ingest.normalize_contracts(records, run.as_of).drop("source", "created_at")


def collection_progress(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Publish collection progress per region and month, flagging slices truncated by the feed."""
    store = Store(spark, data_dir, run.store_dir)
    return store.publish("collection_progress", _compute_progress(store, run))


def collection_backlog(
    spark: SparkSession, data_dir: str, run: Run = Run(), *, slices: int = 10
) -> DataFrame:
    """List the pending slices that the collector should fetch next."""
    return coverage.collection_backlog(
        _compute_progress(Store(spark, data_dir, run.store_dir), run), slices
    )


def collection_summary(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Count slices and their records by collection status."""
    return coverage.collection_summary(
        _compute_progress(Store(spark, data_dir, run.store_dir), run)
    )


def audit_contract_pages(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Report each landed page's parse status and count its records by expected load outcome."""
    store = Store(spark, data_dir, run.store_dir)
    return ingest.audit_pages(_read_pages(store), store.read("contracts"))


def contract_field_errors(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """List the feed values that loading would drop, null out or truncate, and quarantine their records."""
    store = Store(spark, data_dir, run.store_dir)
    field_errors = ingest.find_field_errors(
        ingest.explode_page_records(_read_pages(store))
    )
    return store.publish("quarantine", field_errors).drop("raw_record")


def ignored_contract_amendments(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Find the price or stage changes that loading ignores because the first write wins."""
    store = Store(spark, data_dir, run.store_dir)
    return ingest.find_ignored_amendments(
        ingest.explode_page_records(_read_pages(store)), store.read("contracts")
    )


def backfill_source_fields(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Backfill method and funding columns on the stored contracts from their raw records."""
    store = Store(spark, data_dir, run.store_dir)
    backfilled = store.publish(
        "contracts",
        ingest.promote_source_fields(repartition_small_scan(store.read("contracts"))),
    )
    return backfilled.select("reg_num", "method", "funding_level", "advance_pct")
