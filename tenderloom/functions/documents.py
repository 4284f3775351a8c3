"""Permissive, lossless JSON parsing.

Documents are parsed once into Spark's variant type. Unlike `from_json`, this preserves numeric
precision, distinguishes numbers from strings, and keeps other fields readable when one is invalid.
Numbers too long for a variant are stored as strings with a marker prefix, which is stripped on read.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_replace,
    replace,
    to_json,
    transform,
    try_parse_json,
    when,
)

from tenderloom.schemas import TEXT_LIST

_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_END_SENTINEL = "end of document"

# The delimiters are Unicode noncharacters, which are reserved for internal use.
_LONG_NUMBER_MARKER = "\ufdd0long number\ufdd1"

# A variant has 38 digits of precision and stores numbers in scientific notation as doubles.
_LONG_NUMBER_PATTERN = r"[0-9.]{39}|[0-9.]{16,}[eE]|[0-9.]+[eE][+-]?[0-9]{3}"
_LONG_NUMBER_PRECHECK_PATTERN = r"[0-9](?<![0-9]{2})(?:[0-9.]{38}|[0-9]*+[eE])"
_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_LONG_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_JSON_STRING_PATTERN}|(?!-?(?:{_LONG_NUMBER_PATTERN})){_JSON_NUMBER_PATTERN})*+)((?>{_JSON_NUMBER_PATTERN}))(?!\s*:)'


@dataclass(frozen=True)
class Json:
    """A JSON path into a variant column. Indexing selects a field by its case-sensitive key."""

    column: str
    path: str = "$"

    def __getitem__(self, key: str) -> "Json":
        return Json(self.column, f"{self.path}.{key}")

    def text(self) -> Column:
        """Return the value as a string regardless of its JSON type, or null if it is missing or null."""
        return _strip_number_marker(expr(self._as("string")))

    def texts(self) -> Column:
        """Return an array of strings, preserving order, duplicates and nulls. Non-arrays return null."""
        return transform(expr(self._as(TEXT_LIST)), _strip_number_marker)

    def elements(self) -> Column:
        """Return an array of variants, or null if the value is not an array."""
        return expr(self._as("array<variant>"))

    def is_string(self) -> Column:
        """Check whether the value is a JSON string, rather than just castable to a string."""
        return expr(f"{self._type()} = 'STRING'") & ~self._is_marked()

    def json(self) -> Column:
        """Serialize the value to JSON, preserving numeric precision."""
        serialized = to_json(expr(self._as("variant")))
        return regexp_replace(
            serialized, f'"{_LONG_NUMBER_MARKER}({_JSON_NUMBER_PATTERN})"', "$1"
        )

    def number(self) -> Column:
        """Return the text of a JSON number or plain decimal string, or null for any other value."""
        text = expr(self._as("string"))
        # Exponents are allowed only in JSON numbers. Short numbers with an exponent are parsed as doubles.
        is_number = (
            text.rlike(_PLAIN_DECIMAL)
            | expr(f"{self._type()} = 'DOUBLE'")
            | self._is_marked()
        )
        return when(is_number, _strip_number_marker(text))

    def decimal(self, decimal_type: str) -> Column:
        """Cast a JSON number or plain decimal string to `decimal_type`, rounding half away from zero.

        Returns null for any other value and on overflow.
        """
        return self.number().try_cast(decimal_type)

    def integer(self) -> Column:
        """Cast a JSON number or plain decimal string to int, or return null if it is not a 32-bit integer."""
        value = self.decimal("decimal(38,28)")
        rounded = value.try_cast("decimal(10,0)")
        return when(value == rounded, rounded).try_cast("int")

    def _as(self, data_type: str) -> str:
        return f"try_variant_get({self.column}, '{self.path}', '{data_type}')"

    def _is_marked(self) -> Column:
        return expr(self._as("string")).startswith(_LONG_NUMBER_MARKER)

    def _type(self) -> str:
        return f"schema_of_variant({self._as('variant')})"


def _strip_number_marker(text: Column) -> Column:
    return replace(text, lit(_LONG_NUMBER_MARKER))


# Root of the value parsed by `with_parsed_json`.
DOCUMENT = Json("document", "$[0]")


def with_parsed_json(df: DataFrame, text: str) -> DataFrame:
    """Parse a JSON string column into `document`, which is null unless the input is a single valid JSON value.

    Use `DOCUMENT` to access the parsed value.
    """
    raw_json = col(text)
    marked_json = regexp_replace(
        raw_json, _NEXT_LONG_NUMBER_PATTERN, f'$1"{_LONG_NUMBER_MARKER}$2"'
    )
    lossless_json = when(
        raw_json.rlike(_LONG_NUMBER_PRECHECK_PATTERN), marked_json
    ).otherwise(raw_json)
    # Spark stops parsing after the first value, so wrap the input in an array with an end sentinel
    # to detect trailing content. The single-element `explode` prevents the optimizer from
    # inlining the parse into every filter on a field.
    wrapped = explode(
        array(
            try_parse_json(concat(lit("["), lossless_json, lit(f',"{_END_SENTINEL}"]')))
        )
    )
    document_expr = f"if(try_variant_get(_framed, '$[1]', 'string') = '{_END_SENTINEL}', _framed, NULL) AS document"
    return df.withColumn("_framed", wrapped).selectExpr(
        "* EXCEPT (_framed)", document_expr
    )
