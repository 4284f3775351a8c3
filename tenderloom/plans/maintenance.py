"""Store maintenance: initialization and table compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tenderloom.schemas import FEEDS, STATE_TABLES
from tenderloom.settings import Run
from tenderloom.sources.store import Store

# Sort keys that let common filters on a table skip most of its row groups. Each ends in a
# high-cardinality column, so that a skewed month or region still spreads over many files.
_CLUSTERING_KEYS = {
    "contracts": ("trunc(published_at, 'month')", "region_code", "reg_num"),
    "contract_stats": (
        "classifier_type",
        "period_month",
        "region_code",
        "classifier_code",
    ),
}


def start_empty(store: Store) -> None:
    """Initialize a new store with empty tables, so that only the feeds need input files."""
    if store.history(1):
        raise ValueError(f"{store.root} is already in use")
    step = store.step("start_empty")
    for table in STATE_TABLES:
        step.clear(table)
    step.commit()


def compact_table(
    spark: SparkSession, data_dir: str, run: Run = Run(), *, table: str = "contracts"
) -> DataFrame:
    """Compact a table fragmented by many appends into one directory of well-sized files.

    Pause concurrent writers to the table, or either the write or the compaction will fail and need a retry.
    """
    if table in FEEDS:
        raise ValueError(
            f"{table} is a feed; a copy in the store would hide the files that land later"
        )
    store = Store(spark, data_dir, run.store_dir)
    df = store.read(table)
    compacted = (
        df.orderBy(*map(expr, _CLUSTERING_KEYS[table]))
        if table in _CLUSTERING_KEYS
        else df.hint("rebalance")
    )
    return store.publish(table, compacted, format=store.format(table))
