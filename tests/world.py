"""Test helpers for building small input tables. All IDs, names and text are synthetic."""

import json
import os
from collections.abc import Iterable
from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tenderloom import Run, Store
from tenderloom.catalog import PLANS
from tenderloom.schemas import INPUT_TABLES

NOW = datetime(2026, 3, 1)

# Columns that are added by jobs and absent from the raw input files.
_ADDED_COLUMNS = {"contracts": "page_id", "contract_stats": "stddev_unrounded"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "decimal(20,2)": pa.decimal128(20, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(5,1)": pa.decimal128(5, 1),
}


def _make_default_rows(n: int) -> dict[str, dict[str, Any]]:
    """Return a default row per table that passes all filters, so tests only set the relevant columns."""
    market_key = {"region_code": 1, "ktru_code": "A"}
    return {
        "contract_pages": {
            "page_id": n,
            "region_code": 1,
            "month_start": "2025-01-01",
            "page_skip": 0,
            "fetched_at": NOW,
            "status_code": 200,
        },
        "purchase_details": {"status_code": 200},
        "notices": {
            "arrival_id": n,
            "polled_at": "2026-02-20",
            "purchase_number": f"N{n:05}",
            "stage": 1,
            "published_at": "2026-02-19",
            "region": "1",
            "max_price": 100_000,
            "collecting_finished_at": "2026-03-10",
            "ktru": ["A"],
        },
        "chat_traffic": {"item_id": n, "direction": "update", "logged_at": NOW},
        "chat_questions": {
            "question_id": n,
            "asked_at": NOW,
            "session_id": f"web_{n}",
            "source": "chat_ui",
        },
        "supplier_reviews": {"review_id": n, "inn": "s1", "reviewed_at": "2026-02-01"},
        "contracts": {
            "reg_num": f"C{n:05}",
            "price": 50_000,
            "stage": "EC",
            "customer": "buyer",
            "suppliers": ["s1"],
            "ktru": ["A"],
            "region_code": 1,
            "published_at": "2026-01-15",
            "created_at": "2026-01-16",
        },
        "contract_stats": {
            "region_code": 1,
            "classifier_type": "ktru",
            "classifier_code": "A",
            "period_month": "2026-01-01",
            "contracts_count": 2,
            "unique_suppliers": 1,
            "unique_customers": 1,
            "refreshed_at": "2026-02-22",
        },
        "target_niches": market_key
        | {"total_contracts": 5, "unique_suppliers": 2, "status": "pending"},
        "dumping_checks": market_key
        | {"purchase_number": f"K{n:05}", "max_price": 100_000},
        "supplier_candidates": {
            "inn": "s1",
            "ktru_code": "A",
            "contracts_count": 2,
            "regions_count": 1,
            "okpd2_groups": 0,
        },
        "active_purchases": {
            "purchase_number": f"T{n:05}",
            "region_code": 1,
            "ktru_codes": ["A"],
            "max_price": 100_000,
            "first_seen_at": NOW,
            "status": "new",
        },
        "alert_log": {"row_id": n},
        "chat_history": {"seq": n, "session_id": "tg_1", "message": "{}"},
    }


def _to_storage_value(value: Any, data_type: str) -> Any:
    """Convert a value to its column type.

    Lets tests pass dates and timestamps as strings, decimals as numbers, and JSON as lists and dicts.
    """
    if value is None:
        return None
    if data_type.startswith("decimal"):
        return Decimal(str(value))
    if data_type == "timestamp":
        return datetime.fromisoformat(str(value)).replace(tzinfo=timezone.utc)
    if data_type == "date":
        return date.fromisoformat(str(value))
    if data_type == "string" and not isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    return value


class DataEnvironment:
    """A test directory of append-only Parquet input tables and a store backed by them."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.data_dir = str(folder / "input")
        self.base_run = Run(store_dir=str(folder / "store"))
        self._numbers = count(1)
        for table in INPUT_TABLES:
            Path(self.data_dir, f"{table}.parquet").mkdir(parents=True)
            self.land(table, [])

    def land(self, table: str, rows: Iterable[dict[str, Any]]) -> None:
        """Append rows to an input table as one file. Omitted columns get a default value or null."""
        types = {
            name: dtype
            for name, dtype in INPUT_TABLES[table].types.items()
            if name != _ADDED_COLUMNS.get(table)
        }
        full_rows = [
            _make_default_rows(next(self._numbers))[table] | row for row in rows
        ]
        records = [
            {name: _to_storage_value(value, types[name]) for name, value in row.items()}
            for row in full_rows
        ]
        schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()})
        self.land_file(table, pa.Table.from_pylist(records, schema))

    def land_file(self, table: str, arrow_table: pa.Table) -> None:
        """Append a Parquet file to an input table with a later modification time than all previous files."""
        file_number = next(self._numbers)
        # Write to a hidden file first so a running stream never reads a partial file.
        temp_path = Path(self.data_dir, f"{table}.parquet", f".{file_number}")
        pq.write_table(arrow_table, temp_path)
        os.utime(temp_path, (file_number, file_number))
        temp_path.rename(temp_path.with_name(f"{file_number:08}.parquet"))

    def run(
        self, plan: str, overrides: dict[str, Any] | None = None, **options: Any
    ) -> DataFrame:
        """Run an entry point on these tables, applying `overrides` to the base run and forwarding `options`."""
        return PLANS[plan](
            self.spark,
            self.data_dir,
            replace(self.base_run, **(overrides or {})),
            **options,
        )

    @property
    def store(self) -> Store:
        return Store(self.spark, self.data_dir, self.base_run.store_dir)

    @property
    def metrics(self) -> dict[str, Any]:
        """Metrics reported by the latest step."""
        return self.store.history(1)[0]["metrics"]


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect the given columns (all by default) as sorted tuples, or as scalars if only one is given.

    Decimals are converted to strings.
    """
    rows = df.select(*columns or df.columns).sort(*columns or df.columns).collect()
    normalized_rows = [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]
    return [row[0] for row in normalized_rows] if len(columns) == 1 else normalized_rows
