"""Helpers for building document keys and joining per-document results back to the input rows."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    upper,
)

# Composite key identifying a document. The hash distinguishes texts with duplicate or null ids.
DOCUMENT_KEY = ["doc", "text_hash"]

ResultColumnsFn = Callable[[Column], dict[str, Column]]


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def extract_casefolded_words(text: Column) -> Column:
    """Tokenize text into case-folded runs of letters and digits."""
    return regexp_extract_all(lower(upper(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _key_expressions() -> list[Column]:
    return [coalesce(col("doc_id").cast("long"), lit(2**63 - 1)), F.hash("text")]


def document_key_columns() -> list[Column]:
    """Return the aliased expressions for the `DOCUMENT_KEY` columns."""
    return [expr.alias(name) for name, expr in zip(DOCUMENT_KEY, _key_expressions())]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and the sanitized `text`."""
    return docs.select(*document_key_columns(), sanitized_text().alias("text"))


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_derived_columns(
    docs: DataFrame, expr: Column, columns_fn: ResultColumnsFn
) -> DataFrame:
    """Add the columns that `columns_fn` derives from an expensive expression, evaluating it only once."""
    temp_col = temp_column_name()
    return (
        docs.withColumn(temp_col, expr)
        .withColumns(columns_fn(col(temp_col)))
        .drop(temp_col)
    )


def with_joined_columns(
    docs: DataFrame, doc_results: DataFrame, columns_fn: ResultColumnsFn
) -> DataFrame:
    """Left join `doc_results` and add the columns that `columns_fn` derives from the joined row (null if unmatched)."""
    temp_col = temp_column_name()
    join_condition = [
        expr == col(temp_col)[key]
        for key, expr in zip(DOCUMENT_KEY, _key_expressions())
    ]
    joined = docs.join(
        doc_results.select(struct("*").alias(temp_col)), join_condition, "left"
    )
    return joined.withColumns(columns_fn(col(temp_col))).drop(temp_col)
