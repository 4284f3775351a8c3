"""Helpers for arrays of codes and taxpayer ids, which may be null or contain nulls and duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_min,
    coalesce,
    explode,
    expr,
    substring,
    transform,
)

from tenderloom.schemas import CLASSIFIERS


def empty_if_null(array_col: Column | str) -> Column:
    """Replace a null string array with an empty array."""
    return coalesce(array_col, expr("cast(array() as array<string>)"))


def distinct_non_null(array_col: Column | str) -> Column:
    """Return the distinct non-null elements of an array."""
    return array_except(array_col, expr("array(cast(null as string))"))


def distinct_non_empty(array_col: Column | str) -> Column:
    """Return the distinct elements of an array, excluding nulls and empty strings."""
    return array_except(array_col, expr("array(null, '')"))


def has_non_null(array_col: Column | str) -> Column:
    """Check whether an array contains a non-null element. Never returns null."""
    return array_min(array_col).isNotNull()


def explode_distinct(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode the distinct non-null elements of an array column into `output_col`."""
    return df.withColumn(output_col, explode(distinct_non_null(array_col)))


def explode_non_null(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode the non-null elements of an array column into `output_col`, keeping duplicates.

    Two flags let aggregations count the original rows without an expensive distinct count:
    `<output_col>_leads` is true once per array, and `<output_col>_is_first` once per distinct element.
    """
    # Sorting in descending order makes duplicates adjacent and puts nulls last.
    return (
        df.selectExpr(
            "*",
            f"if(size({array_col}) > 1, sort_array({array_col}, false), {array_col}) AS _sorted",
        )
        .selectExpr("*", f"posexplode(_sorted) AS (_index, {output_col})")
        .filter(f"{output_col} IS NOT NULL")
        .selectExpr(
            "* EXCEPT (_sorted, _index)",
            f"_index = 0 AS {output_col}_leads",
            f"get(_sorted, _index - 1) IS DISTINCT FROM {output_col} AS {output_col}_is_first",
        )
    )


def explode_classifiers(
    contracts_df: DataFrame, classifiers: Sequence[str] = CLASSIFIERS
) -> DataFrame:
    """Unpivot classifier arrays into `codes` in a single scan, with one row per contract and `classifier_type`."""
    stack_args = ", ".join(f"'{name}', {name}" for name in classifiers)
    return contracts_df.selectExpr(
        "*", f"stack({len(classifiers)}, {stack_args}) AS (classifier_type, codes)"
    )


def extract_prefixes(array_col: Column | str, length: int) -> Column:
    """Truncate each code to `length` characters, rolling it up to that level of the classifier hierarchy."""
    return transform(array_col, lambda code: substring(code, 1, length))
