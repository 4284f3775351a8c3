"""DuckDB reference queries for the collection plans."""

from tenderloom.plans.common_sql import (
    NOW,
    parse_json,
    parse_timestamp,
    parse_decimal,
    utc_date,
)

# DuckDB parses fractional JSON numbers as doubles, so quote prices first to preserve their precision.
_BODY_WITH_QUOTED_PRICES = r"""regexp_replace(body, '"price": ?(-?[0-9]+[.][0-9]+)([,}])', '"price":"\1"\2', 'g')"""

_PAGES = f"""(
    SELECT *, CASE WHEN status_code = 200 AND json_type(parsed) = 'ARRAY' THEN json_extract(parsed, '$[*]') END AS items
    FROM (SELECT *, {parse_json(_BODY_WITH_QUOTED_PRICES)} AS parsed FROM contract_pages)
)"""

_RECORDS = f"""(
    SELECT *, left(record ->> '$.reg_num', 50) AS reg_num
    FROM (SELECT page_id, CAST(unnest(range(len(items))) AS INT) AS record_index, unnest(items) AS record FROM {_PAGES})
)"""


def _text_field(field: str) -> str:
    return f"(record ->> '$.{field}')"


def _list_field(field: str) -> str:
    return f"CASE WHEN json_type(record, '$.{field}') = 'ARRAY' THEN record ->> '$.{field}[*]' ELSE [] END"


_PRICE = parse_decimal(_text_field("price"), "DECIMAL(20,2)")
_REGION = f"TRY_CAST(regexp_extract({_text_field('region')}, '^(-?[0-9]+)([.]0+)?$', 1) AS INT)"

TYPED_FEED_RECORDS = f"""
SELECT reg_num,
       nullif(left({_text_field("purchase_number")}, 50), '') AS purchase_number,
       nullif(left({_text_field("plan_number")}, 50), '') AS plan_number,
       nullif(left({_text_field("position_number")}, 50), '') AS position_number,
       {_text_field("subject")} AS subject,
       {_PRICE} AS price,
       coalesce(left({_text_field("currency_code")}, 10), 'RUB') AS currency_code,
       coalesce(left({_text_field("stage")}, 10), '') AS stage,
       nullif(left({_text_field("customer")}, 12), '') AS customer,
       {_list_field("suppliers")} AS suppliers,
       {_list_field("ktru")} AS ktru,
       {_list_field("okpd2")} AS okpd2,
       {_REGION} AS region_code,
       {parse_timestamp(_text_field("published_at"))} AS published_at,
       {parse_timestamp(_text_field("updated_at"))} AS updated_at,
       {utc_date(parse_timestamp(_text_field("exe_start")))} AS exe_start,
       {utc_date(parse_timestamp(_text_field("exe_end")))} AS exe_end,
       page_id,
       record_index
FROM {_RECORDS} WHERE reg_num IS NOT NULL
"""

NEW_CONTRACTS = f"""
FROM ({TYPED_FEED_RECORDS}) WHERE reg_num NOT IN (SELECT reg_num FROM contracts)
QUALIFY row_number() OVER (PARTITION BY reg_num ORDER BY page_id, record_index) = 1
"""

# Raw records have no fixed formatting, so `source` is excluded.
CONTRACTS_AFTER_LOAD = f"""
SELECT * EXCLUDE (source) FROM contracts
UNION ALL SELECT * EXCLUDE (page_id, record_index), {NOW} FROM ({NEW_CONTRACTS})
"""

COLLECTION_PROGRESS = f"""
WITH grid AS (
    SELECT CAST(range AS INT) AS region_code,
           CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-02-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM range(1, 100)
),
furthest AS (
    SELECT region_code, month_start, page_skip, coalesce(len(items), 0) AS size,
           sum(coalesce(len(items), 0)) OVER (PARTITION BY region_code, month_start) AS collected
    FROM {_PAGES} WHERE status_code = 200
    QUALIFY row_number() OVER (PARTITION BY region_code, month_start ORDER BY page_skip DESC, page_id DESC) = 1
)
SELECT region_code, month_start, last_day(month_start) AS month_end,
       CASE WHEN size IS NULL THEN 0 WHEN size = 100 THEN page_skip + 100 ELSE page_skip END AS current_skip,
       CASE WHEN size <> 100 THEN 'done' ELSE 'pending' END AS status,
       CAST(coalesce(collected, 0) AS BIGINT) AS records_collected,
       status = 'pending' AND current_skip > 1000 AS truncated
FROM grid LEFT JOIN furthest USING (region_code, month_start)
"""

COLLECTION_BACKLOG = f"""
SELECT CAST(row_number() OVER (ORDER BY current_skip, region_code, month_start) AS INT) AS place,
       region_code, month_start, current_skip, records_collected
FROM ({COLLECTION_PROGRESS}) WHERE status = 'pending' QUALIFY place <= 10
"""

COLLECTION_SUMMARY = f"""
SELECT status, count(*) AS slices, CAST(sum(records_collected) AS BIGINT) AS records
FROM ({COLLECTION_PROGRESS}) GROUP BY status
"""

AUDIT_CONTRACT_PAGES = f"""
WITH fates AS (
    SELECT page_id,
           CASE WHEN reg_num IS NULL THEN 'keyless'
                WHEN reg_num IN (SELECT reg_num FROM contracts) THEN 'known'
                WHEN row_number() OVER (PARTITION BY reg_num ORDER BY page_id, record_index) = 1 THEN 'inserted'
                ELSE 'repeated' END AS fate
    FROM {_RECORDS}
)
SELECT page_id,
       CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'failed'
            WHEN parsed IS NULL THEN 'unparsable'
            WHEN json_type(parsed) <> 'ARRAY' THEN 'not_array'
            ELSE 'ok' END AS outcome,
       count(fate) AS records,
       count(*) FILTER (fate = 'keyless') AS keyless,
       count(*) FILTER (fate = 'known') AS known,
       count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'repeated') AS repeated
FROM {_PAGES} LEFT JOIN fates USING (page_id) GROUP BY ALL
"""

_FIELD_WIDTHS = {
    "reg_num": 50,
    "purchase_number": 50,
    "plan_number": 50,
    "position_number": 50,
    "currency_code": 10,
    "stage": 10,
    "customer": 12,
}
_TIME_FIELDS = ("published_at", "updated_at", "exe_start", "exe_end")
_FIELD_ERROR_RULES = [
    *[
        (field, "too_long", f"length({_text_field(field)}) > {width}")
        for field, width in _FIELD_WIDTHS.items()
    ],
    *[
        (field, "not_list", f"json_type(record, '$.{field}') <> 'ARRAY'")
        for field in ("suppliers", "ktru", "okpd2")
    ],
    *[
        (field, "unreadable", f"{parse_timestamp(_text_field(field))} IS NULL")
        for field in _TIME_FIELDS
    ],
    ("price", "unreadable", f"{_PRICE} IS NULL"),
    ("region", "unreadable", f"{_REGION} IS NULL"),
]

CONTRACT_FIELD_ERRORS = f"""
WITH records AS MATERIALIZED {_RECORDS}
SELECT page_id, record_index, 'reg_num' AS field, 'missing' AS problem FROM records WHERE reg_num IS NULL
""" + "".join(
    f"""UNION ALL SELECT page_id, record_index, '{field}', '{error_type}' FROM records
        WHERE reg_num IS NOT NULL AND {_text_field(field)} <> '' AND {condition} """
    for field, error_type, condition in _FIELD_ERROR_RULES
)

IGNORED_CONTRACT_AMENDMENTS = f"""
WITH latest AS (
    SELECT reg_num, price, stage, count(*) OVER (PARTITION BY reg_num) AS deliveries FROM ({TYPED_FEED_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY reg_num ORDER BY page_id DESC, record_index DESC) = 1
)
SELECT reg_num, contracts.price AS stored_price, latest.price AS feed_price,
       coalesce(contracts.stage, '') AS stored_stage, latest.stage AS feed_stage, deliveries
FROM contracts JOIN latest USING (reg_num)
WHERE stored_price IS DISTINCT FROM feed_price OR stored_stage <> feed_stage
"""

BACKFILL_SOURCE_FIELDS = f"""
SELECT reg_num,
       CASE WHEN json_type(record, '$.method') = 'VARCHAR' THEN nullif({_text_field("method")}, '') END AS method,
       CASE WHEN json_type(record, '$.funding.level') = 'VARCHAR'
            THEN nullif({_text_field("funding.level")}, '') END AS funding_level,
       {parse_decimal(_text_field("funding.advance_pct"), "DECIMAL(5,1)")} AS advance_pct
FROM (SELECT reg_num, {parse_json("source")} AS record FROM contracts)
"""
