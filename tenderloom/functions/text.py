"""String parsing and formatting helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def format_value(value: Column | str, if_null: str = "") -> Column:
    """Cast a value to string, preserving decimal scale and replacing null with `if_null`."""
    column = col(value) if isinstance(value, str) else value
    return coalesce(column.cast("string"), lit(if_null))


def format_thousands(amount: Column) -> Column:
    """Format an amount as an integer, rounded half away from zero, with spaces as thousands separators."""
    return regexp_replace(F.round(amount).cast("string"), r"(?<=\d)(?=(\d{3})+$)", " ")


def parse_leading_integer(text: Column | str) -> Column:
    """Parse the leading integer of a string, skipping whitespace. Return 0 if it is missing or overflows."""
    return coalesce(
        regexp_extract(text, r"(?U)^\s*([+-]?[0-9]+)", 1).try_cast("int"), lit(0)
    )


def extract_words(text: Column | str) -> Column:
    """Tokenize a string into lowercase alphanumeric words, preserving order."""
    # Lowercasing a dotted capital I produces a combining dot, which must not split the word.
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}][\p{L}\p{N}\u0307]*"), 0)


def extract_digit_sequences(text: Column, lengths: Sequence[int]) -> Column:
    """Extract the distinct maximal digit sequences whose length is in `lengths`."""
    digits_pattern = "|".join(f"[0-9]{{{length}}}" for length in lengths)
    return array_distinct(
        regexp_extract_all(text, lit(f"(?<![0-9])(?:{digits_pattern})(?![0-9])"), 0)
    )
