"""Shared SQL fragments for the DuckDB reference queries that the tests compare results against.

Each query defines a plan's expected output under the default `Run` as simply as possible. The queries
share no code with the Spark implementation and are not designed to scale.
"""

NOW = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
IN_PRICE_BAND = "BETWEEN 10000 AND 200000"

ELIGIBLE = f"(FROM contracts WHERE published_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND price {IN_PRICE_BAND})"
VERIFIED_NICHES = "(FROM target_niches WHERE status = 'verified')"


def with_table(table: str, override_query: str, query: str) -> str:
    """Wrap `query` in a CTE that shadows `table` with the result of `override_query`."""
    return f"""WITH changed AS MATERIALIZED ({override_query})
               FROM (WITH {table} AS MATERIALIZED (FROM changed) FROM ({query}))"""


def unnest_code_supplier_pairs(contracts: str, codes_column: str = "ktru") -> str:
    """Unnest contracts into one row per pair of non-null `code` and supplier (`inn`), keeping duplicates."""
    return f"""(FROM (SELECT *, unnest(suppliers) AS inn FROM (SELECT *, unnest({codes_column}) AS code FROM {contracts}))
                WHERE code IS NOT NULL AND inn IS NOT NULL)"""


def unnest_distinct(relation: str, list_column: str, alias: str) -> str:
    """Unnest a list column into one row per distinct non-null element."""
    return (
        f"(SELECT *, unnest(list_distinct({list_column})) AS {alias} FROM {relation})"
    )


def round_quotient(numerator: str, denominator: str, scale: int, precision: int) -> str:
    """Divide an amount with at most two decimals by a count using exact arithmetic, rounding half away from zero."""
    cents = f"CAST(({numerator}) * 100 AS HUGEINT)"
    divisor = f"100 * CAST(nullif({denominator}, 0) AS HUGEINT)"
    unscaled = f"sign({cents}) * ((2 * abs({cents}) * {10**scale} + {divisor}) // (2 * {divisor}))"
    return f"CAST(CAST({unscaled} AS DECIMAL(30,0)) * {10**-scale} AS DECIMAL({precision},{scale}))"


def parse_decimal(text: str, decimal_type: str) -> str:
    """Parse a plain decimal string as `decimal_type`, returning null if it is invalid."""
    return f"TRY_CAST(CASE WHEN regexp_full_match({text}, '-?[0-9]+([.][0-9]+)?') THEN {text} END AS {decimal_type})"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 date or date-time as a timestamp, returning null if it is invalid."""
    date_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    time_pattern = "T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
    return f"""CASE WHEN regexp_full_match({text}, '{date_pattern}({time_pattern})?')
                    THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMP))
                    WHEN regexp_full_match({text}, '{date_pattern}{time_pattern}(Z|[+-][0-9:]+)')
                    THEN TRY_CAST({text} AS TIMESTAMPTZ) END"""


def utc_date(timestamp: str, unit: str = "day") -> str:
    """Truncate a timestamp to the start date of its UTC day, month or quarter."""
    return f"CAST(date_trunc('{unit}', timezone('UTC', {timestamp})) AS DATE)"


def parse_json(text: str) -> str:
    """Parse a string as JSON, returning null if it is invalid."""
    return f"CAST(CASE WHEN json_valid({text}) THEN {text} END AS JSON)"


def stored_discount(price: str, start_price: str) -> str:
    """Compute the discount percentage to one decimal, rounding half toward positive infinity; null below -9999.9."""
    start_micros, price_micros = (
        f"CAST({amount} * 1000000 AS HUGEINT)" for amount in (start_price, price)
    )
    numerator = f"(2000 * ({start_micros} - {price_micros}) + {start_micros})"
    denominator = f"(2 * {start_micros})"
    tenths = (
        f"({numerator} // {denominator} - CAST({numerator} % {denominator} < 0 AS INT))"
    )
    return f"CASE WHEN {start_price} > 0 THEN TRY_CAST(CAST({tenths} AS DECIMAL(30,0)) * 0.1 AS DECIMAL(5,1)) END"


_CAMEL, _SNAKE = (
    parse_decimal(f"(answer ->> '{field}')", "DECIMAL(24,6)")
    for field in ("maxPrice", "max_price")
)

START_PRICES = f"""(
    SELECT DISTINCT purchase_number, coalesce(nullif({_CAMEL}, 0), nullif({_SNAKE}, 0)) AS start_price
    FROM (SELECT purchase_number, {parse_json("body")} AS answer FROM purchase_details)
)"""
