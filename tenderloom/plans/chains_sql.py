"""DuckDB reference queries for the job chains. Each job's query reads the output of the previous one."""

from tenderloom.plans.collection_sql import CONTRACTS_AFTER_LOAD
from tenderloom.plans.common_sql import with_table
from tenderloom.plans.dumping_sql import NICHES_AFTER_CHECK
from tenderloom.plans.monitoring_sql import MONITOR_TENDERS
from tenderloom.plans.niches_sql import REFRESH_TARGET_NICHES
from tenderloom.plans.suppliers_sql import (
    NICHES_AFTER_VERIFYING,
    REFRESH_SUPPLIER_CANDIDATES,
)

_QUALIFICATION_STEPS = [
    ("target_niches", REFRESH_TARGET_NICHES),
    ("target_niches", NICHES_AFTER_CHECK),
    ("supplier_candidates", REFRESH_SUPPLIER_CANDIDATES),
    ("target_niches", NICHES_AFTER_VERIFYING),
]

_EMPTY_TABLE_OVERRIDES = [
    (table, f"FROM {table} LIMIT 0")
    for table in ("target_niches", "dumping_checks", "supplier_candidates")
]


def _with_table_overrides(overrides: list[tuple[str, str]], query: str) -> str:
    for table, override_query in reversed(overrides):
        query = with_table(table, override_query, query)
    return query


QUALIFY_NICHES_FROM_SCRATCH = _with_table_overrides(
    [*_EMPTY_TABLE_OVERRIDES, *_QUALIFICATION_STEPS], "FROM target_niches"
)

PAGES_TO_ALERTS = _with_table_overrides(
    [("contracts", CONTRACTS_AFTER_LOAD), *_QUALIFICATION_STEPS], MONITOR_TENDERS
)
