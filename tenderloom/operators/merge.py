"""Merge source rows into a target table by key. Keys are never null, and are unique in the target."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tenderloom.operators.joins import materialize_with_keys

# Column in which `upsert` records the action applied to each row: 'inserted', 'updated' or null.
MERGE_ACTION_COLUMN = "merge_action"


def find_new_rows(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target. Expects one source row per key.

    An anti-join can only broadcast its right side, so the target keys are first filtered to those in
    the source. A small batch then scans the key columns of a large table without shuffling it, and
    skips files whose keys all fall outside the batch's key range.
    """
    key_range = Observation()
    source = source.observe(
        key_range,
        F.min(key_cols[0]).alias("least"),
        F.max(key_cols[0]).alias("greatest"),
    )
    source, source_keys = materialize_with_keys(source, key_cols)
    target_in_range = target.filter(
        col(key_cols[0]).between(key_range.get["least"], key_range.get["greatest"])
    )
    existing_keys = target_in_range.select(*key_cols).join(
        source_keys, list(key_cols), "left_semi"
    )
    return source.join(existing_keys, list(key_cols), "left_anti")


def insert_if_absent(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the target after an idempotent, first-write-wins insert. Expects one source row per key."""
    return target.unionByName(source.join(target, list(key_cols), "left_anti"))


def upsert(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Return the target after upserting one source row per key, with the action in `MERGE_ACTION_COLUMN`.

    Matched rows take `update_cols` from the source, including nulls, and keep their other columns.
    Inserted rows take all source columns and are null in the rest. Unmatched target rows are unchanged.
    """

    def build_merge_expr(name: str) -> str:
        if name in key_cols:
            return name
        if name in update_cols:
            return f"if(_is_incoming, new.{name}, old.{name}) AS {name}"
        if name in source.columns:
            return f"if(_is_stored, old.{name}, new.{name}) AS {name}"
        return f"old.{name}"

    old = target.selectExpr("*", "true AS _is_stored").alias("old")
    new = source.selectExpr("*", "true AS _is_incoming").alias("new")
    action_expr = f"CASE WHEN _is_incoming THEN if(_is_stored, 'updated', 'inserted') END AS {MERGE_ACTION_COLUMN}"
    return old.join(new, list(key_cols), "full_outer").selectExpr(
        *map(build_merge_expr, target.columns), action_expr
    )


def action_counts() -> dict[str, Column]:
    """Return aggregate expressions that count the `inserted` and `updated` rows in an `upsert` result."""
    return {
        action: count_if(col(MERGE_ACTION_COLUMN) == action)
        for action in ("inserted", "updated")
    }


def mark_inserts(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add `is_insert` to each source row, true if its key is absent from the target."""
    existing_keys = target.selectExpr(*key_cols, "false AS is_insert")
    return source.join(existing_keys, list(key_cols), "left").fillna(
        {"is_insert": True}
    )


def count_upsert_actions(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Count the rows an upsert would insert and update. A match counts as an update even if no value changes."""
    return mark_inserts(target, source, key_cols).selectExpr(
        "count_if(is_insert) AS inserted", "count_if(NOT is_insert) AS updated"
    )
