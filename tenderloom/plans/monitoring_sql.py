"""DuckDB reference queries for the monitoring plans."""

from tenderloom.plans.common_sql import (
    IN_PRICE_BAND,
    NOW,
    VERIFIED_NICHES,
    unnest_distinct,
    parse_timestamp,
    round_quotient,
    utc_date,
    with_table,
)
from tenderloom.plans.dumping_sql import CODE_RISKS

TYPED_NOTICES = rf"""(
    SELECT DISTINCT *,
           coalesce(TRY_CAST(regexp_extract(region, '^\s*([+-]?[0-9]+)', 1) AS INT), 0) AS region_code,
           coalesce(ktru, []) AS ktru_codes, coalesce(object_info, '') AS subject,
           {parse_timestamp("collecting_finished_at")} AS collecting_end, nullif(customers[1], '') AS customer_inn
    FROM notices
)"""

BIDDABLE = f"stage = 1 AND purchase_number <> '' AND max_price {IN_PRICE_BAND}"

_LATEST_NOTICES = f"""(
    FROM {TYPED_NOTICES} WHERE purchase_number <> ''
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY purchase_number)
)"""

_CODE_GROUPS = f"""(
    SELECT ktru_code, (row_number() OVER (ORDER BY ktru_code) - 1) // 5 AS group_id
    FROM (SELECT DISTINCT ktru_code FROM {VERIFIED_NICHES})
)"""

MATCHING_NOTICES = f"""(
    SELECT * REPLACE (
        CASE WHEN len(ktru_codes) > 0 THEN ktru_codes
             ELSE (SELECT list(ktru_code ORDER BY ktru_code) FROM {_CODE_GROUPS} WHERE group_id = 0) END AS ktru_codes
    )
    FROM {TYPED_NOTICES} notice
    WHERE {BIDDABLE} AND collecting_end IS NOT NULL AND EXISTS (
        FROM {VERIFIED_NICHES} niche WHERE niche.region_code = notice.region_code
         AND (len(notice.ktru_codes) = 0 OR list_contains(notice.ktru_codes, niche.ktru_code))
    )
)"""

_IS_DUE = "status = 'new' AND first_seen_at > TIMESTAMPTZ '2026-02-28 23:25:00+00'"

VALIDATE_NOTICES = f"""
SELECT arrival_id, purchase_number, region_code, ktru_codes, max_price, subject, collecting_end, customer_inn,
       CASE WHEN purchase_number IS NULL OR purchase_number = '' THEN 'no_number'
            WHEN max_price IS NULL OR max_price NOT {IN_PRICE_BAND} THEN 'price'
            WHEN collecting_finished_at IS NULL OR collecting_finished_at = '' THEN 'no_deadline'
            WHEN collecting_end IS NULL THEN 'bad_deadline' END AS reject_reason
FROM {TYPED_NOTICES}
"""

WATCHED_MARKETS = f"SELECT region_code, ktru_code FROM {VERIFIED_NICHES}"

WATCHLIST_GROUPS = f"""
SELECT group_id, list(ktru_code ORDER BY ktru_code) AS codes,
       (SELECT list(DISTINCT region_code ORDER BY region_code) FROM {VERIFIED_NICHES}) AS regions
FROM {_CODE_GROUPS} GROUP BY group_id
"""

SEARCH_NOTICES = f"""
WITH found AS (
    SELECT DISTINCT group_id, purchase_number, region_code, max_price, published_at
    FROM {_LATEST_NOTICES} JOIN {_CODE_GROUPS} ON list_contains(ktru_codes, ktru_code) OR (len(ktru_codes) = 0 AND group_id = 0)
    WHERE {BIDDABLE} AND region_code IN (SELECT region_code FROM {VERIFIED_NICHES})
)
SELECT group_id,
       CAST(row_number() OVER (PARTITION BY group_id ORDER BY published_at DESC NULLS LAST, purchase_number) AS INT)
           AS place,
       * EXCLUDE (group_id)
FROM found QUALIFY place <= 100
"""

MATCH_NOTICES = f"""
SELECT purchase_number, region_code, ktru_codes, max_price, subject, collecting_end, customer_inn,
       {NOW} AS first_seen_at, 'new' AS status
FROM {MATCHING_NOTICES} QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY purchase_number)
"""

EXPIRE_PURCHASES = f"FROM active_purchases WHERE (collecting_end < {NOW}) IS NOT TRUE"

_PURCHASES_AFTER_INSERT = f"""
WITH kept AS ({EXPIRE_PURCHASES})
FROM kept UNION ALL FROM ({MATCH_NOTICES}) ANTI JOIN kept USING (purchase_number)
"""

UPDATE_ACTIVE_PURCHASES = f"""
SELECT * REPLACE (CASE WHEN {_IS_DUE} THEN 'alerted' ELSE status END AS status) FROM ({_PURCHASES_AFTER_INSERT})
"""

DUE_ALERTS = f"""
SELECT purchase_number, region_code, max_price, subject, collecting_end, customer_inn, inn AS supplier_inn,
       contracts_count, CAST({round_quotient("total_volume", "1000", 0, 20)} AS BIGINT) AS total_volume_k, regions_count
FROM active_purchases LEFT JOIN supplier_candidates ON list_contains(ktru_codes, ktru_code)
WHERE {_IS_DUE}
QUALIFY row_number() OVER (PARTITION BY purchase_number ORDER BY contracts_count DESC, inn, ktru_code) = 1
"""

MONITOR_TENDERS = with_table("active_purchases", _PURCHASES_AFTER_INSERT, DUE_ALERTS)

APPEND_ALERT_LOG = f"""
SELECT '2026-03-01T00:00:00.000Z' AS logged_at, purchase_number, coalesce(subject, '') AS subject,
       CAST(max_price AS TEXT) AS max_price, CAST(region_code AS TEXT) AS region_code,
       coalesce(strftime(timezone('UTC', collecting_end), '%Y-%m-%dT%H:%M:%S.%gZ'), '') AS collecting_end,
       coalesce(customer_inn, '') AS customer_inn, coalesce(supplier_inn, '') AS supplier_inn,
       CAST(contracts_count AS TEXT) AS contracts_count, CAST(total_volume_k AS TEXT) AS total_volume_k,
       'https://tenders.example/notice/' || purchase_number AS link
FROM ({DUE_ALERTS})
"""

ALERT_DIGEST = rf"""
WITH blocks AS (
    SELECT purchase_number, concat(
        CASE WHEN subject <> '' THEN left(subject, 70) ELSE 'No description' END, E'\n',
        replace(format('{{:,}}', CAST(round(coalesce(max_price, 0)) AS BIGINT)), ',', ' '),
        ' RUB | Region ', region_code, ' | Due ', {utc_date("collecting_end")}, E'\n',
        CASE WHEN supplier_inn IS NULL THEN 'No supplier found'
             ELSE concat('Supplier ', supplier_inn, ' (', contracts_count, ' contracts, ', total_volume_k, 'k RUB)') END
    ) AS block
    FROM ({DUE_ALERTS})
)
SELECT count(*) AS alert_count, concat_ws(
    E'\n\n',
    'New tenders: ' || count(*),
    array_to_string(list(block ORDER BY purchase_number)[:10], E'\n\n'),
    CASE WHEN count(*) > 10 THEN '...and ' || (count(*) - 10) || ' more' END,
    'Report: https://tenders.example/report'
) AS digest
FROM blocks HAVING count(*) > 0
"""

MARK_ALERTED = f"""
SELECT purchase_number, CASE WHEN {_IS_DUE} THEN 'alerted' ELSE status END AS status, ({_IS_DUE}) IS TRUE AS changed
FROM active_purchases
"""

EXPIRE_ALERT_LOG = (
    f"FROM alert_log WHERE ({parse_timestamp('collecting_end')} < {NOW}) IS NOT TRUE"
)

ALERT_DELIVERY_AUDIT = f"""
SELECT purchase_number, status, coalesce(entries, 0) AS log_rows,
       CASE WHEN entries >= 2 THEN 'repeated'
            WHEN tracked.purchase_number IS NULL THEN 'untracked'
            WHEN status = 'new' AND entries IS NOT NULL THEN 'unmarked'
            WHEN {_IS_DUE} THEN 'waiting'
            WHEN status = 'new' THEN 'missed'
            WHEN entries IS NULL THEN 'unlogged'
            ELSE 'ok' END AS finding
FROM active_purchases tracked
FULL JOIN (SELECT purchase_number, count(*) AS entries FROM alert_log GROUP BY ALL) USING (purchase_number)
WHERE purchase_number <> ''
"""

ALERT_AWARD_OUTCOMES = """
WITH alerted AS (
    SELECT purchase_number, nullif(first(supplier_inn ORDER BY row_id), '') AS suggested_inn
    FROM alert_log WHERE purchase_number <> '' GROUP BY purchase_number
)
SELECT purchase_number, suggested_inn, count(reg_num) AS contracts_count,
       CAST(sum(price) AS DECIMAL(30,2)) AS awarded_price, min(published_at) AS first_awarded_at,
       list_sort(list_distinct(flatten(list(suppliers)))) AS winners,
       CASE WHEN contracts_count > 0 THEN list_contains(winners, suggested_inn) END AS suggestion_won
FROM alerted LEFT JOIN contracts USING (purchase_number) GROUP BY purchase_number, suggested_inn
"""

NOTICE_PRICE_ANOMALIES = f"""
WITH compared AS (
    SELECT tender.*, period_month, avg_price, stddev_price
    FROM {unnest_distinct(_LATEST_NOTICES, "ktru", "ktru_code")} tender JOIN contract_stats stats
      ON stats.region_code = tender.region_code AND classifier_code = ktru_code AND classifier_type = 'ktru'
    WHERE max_price > 0 AND avg_price IS NOT NULL AND stddev_price > 0
      AND period_month < {utc_date("published_at", "month")}
    QUALIFY period_month = max(period_month) OVER (PARTITION BY purchase_number, ktru_code)
)
SELECT purchase_number, ktru_code, region_code, max_price, period_month, avg_price,
       (max_price - avg_price) / stddev_price AS z_score
FROM compared WHERE abs(max_price - avg_price) > 3 * stddev_price
"""

NOTICE_CHANGE_HISTORY = f"""
WITH steps AS (
    SELECT *, row_number() OVER polls = 1 OR stage IS DISTINCT FROM lag(stage) OVER polls
              OR max_price IS DISTINCT FROM lag(max_price) OVER polls
              OR collecting_end IS DISTINCT FROM lag(collecting_end) OVER polls AS is_new
    FROM {TYPED_NOTICES} WHERE purchase_number <> '' WINDOW polls AS (PARTITION BY purchase_number ORDER BY arrival_id)
),
numbered AS (
    SELECT *,
           CAST(count(*) FILTER (is_new) OVER (PARTITION BY purchase_number ORDER BY arrival_id) AS INT) AS version_no
    FROM steps
)
SELECT purchase_number, version_no, stage, max_price, collecting_end, min(arrival_id) AS first_arrival_id,
       count(*) AS sightings, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
       version_no = max(version_no) OVER (PARTITION BY purchase_number) AS is_current
FROM numbered GROUP BY purchase_number, version_no, stage, max_price, collecting_end
"""

ALERTS_BY_RISK = f"""
WITH worst AS (
    SELECT purchase_number, max(risk_score) AS risk_score,
           first(ktru_code ORDER BY risk_score DESC, ktru_code) AS riskiest_code, bool_or(flagged) AS flagged
    FROM (FROM active_purchases WHERE {_IS_DUE}) LEFT JOIN ({CODE_RISKS}) ON list_contains(ktru_codes, ktru_code)
    GROUP BY purchase_number
)
SELECT purchase_number, row_number() OVER (ORDER BY risk_score NULLS LAST, purchase_number) AS place,
       risk_score, riskiest_code, flagged
FROM worst
"""

TENDER_DECISIONS = r"""
WITH tagged AS (
    SELECT DISTINCT question_id, asked_at, session_id,
           [lower(tag) FOR tag IN regexp_extract_all(text, '#([\pL\pN]+)', 1)
            IF lower(tag) IN ('reviewed', 'bid', 'skip')][1] AS decision,
           unnest([run FOR run IN regexp_extract_all(text, '[0-9]+') IF len(run) = 19]) AS purchase_number
    FROM chat_questions
), standing AS (
    SELECT *, count(*) OVER (PARTITION BY purchase_number) AS messages FROM tagged WHERE decision IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY purchase_number ORDER BY asked_at DESC, question_id DESC) = 1
)
SELECT purchase_number, status AS previous_status, coalesce(decision, status) AS status,
       coalesce(messages, 0) AS decisions, asked_at AS decided_at, session_id AS decided_by
FROM active_purchases LEFT JOIN standing USING (purchase_number)
"""

MONITOR_RECALL = f"""
WITH awarded AS (
    SELECT purchase_number, CAST(sum(price) AS DECIMAL(30,2)) AS awarded_price FROM contracts contract
    WHERE published_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND price {IN_PRICE_BAND} AND purchase_number <> ''
      AND EXISTS (FROM {VERIFIED_NICHES} niche WHERE niche.region_code = contract.region_code AND ktru_code IN contract.ktru)
    GROUP BY purchase_number
), tested AS (
    SELECT *, CASE WHEN stage IS DISTINCT FROM 1 THEN 1 WHEN (max_price {IN_PRICE_BAND}) IS NOT TRUE THEN 2
                   WHEN collecting_end IS NULL THEN 3
                   WHEN arrival_id IN (SELECT arrival_id FROM {MATCHING_NOTICES}) THEN 5 ELSE 4 END AS reached
    FROM {TYPED_NOTICES}
)
SELECT purchase_number, awarded_price, count(DISTINCT arrival_id) AS sightings,
       coalesce(['stage', 'price', 'deadline', 'niche', 'matched'][max(reached)], 'never_polled') AS outcome,
       min(polled_at) FILTER (reached = 5) AS first_matched_at
FROM awarded LEFT JOIN tested USING (purchase_number) GROUP BY purchase_number, awarded_price
"""
