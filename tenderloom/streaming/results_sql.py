"""DuckDB reference queries for the expected output of each stream after all input is processed."""

from tenderloom.plans.chat_sql import MESSAGES_WITH_SESSION
from tenderloom.plans.collection_sql import NEW_CONTRACTS
from tenderloom.plans.common_sql import (
    START_PRICES,
    unnest_distinct,
    stored_discount,
    utc_date,
)
from tenderloom.plans.monitoring_sql import BIDDABLE, MATCHING_NOTICES, TYPED_NOTICES
from tenderloom.plans.statistics_sql import KTRU_MONTHLY_STATS

INGESTED_CONTRACTS = f"""
SELECT reg_num, page_id, price, stage, suppliers, ktru, region_code, published_at FROM ({NEW_CONTRACTS})
"""

MARKET_MONTHS = f"""
SELECT region_code, classifier_code AS ktru_code, period_month, contracts_count, total_sum, avg_price,
       unique_suppliers, unique_customers
FROM ({KTRU_MONTHLY_STATS})
"""

CONTRACT_DISCOUNTS = f"""
SELECT reg_num, purchase_number, CAST(start_price AS DECIMAL(20,2)) AS max_price, price AS contract_price,
       {stored_discount("price", "start_price")} AS dumping_pct, coalesce(dumping_pct > 25, false) AS is_dumping
FROM contracts JOIN {START_PRICES} USING (purchase_number) WHERE price > 0 AND start_price > 0
"""

NOTICE_ALERTS = f"""
WITH RECURSIVE matches AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY purchase_number ORDER BY arrival_id) AS turn
    FROM {MATCHING_NOTICES} WHERE collecting_end >= polled_at
),
walk(purchase_number, turn, alerts, quiet_until) AS (
    SELECT purchase_number, turn, true, collecting_end FROM matches WHERE turn = 1
    UNION ALL
    SELECT matches.purchase_number, matches.turn, polled_at > quiet_until,
           CASE WHEN polled_at > quiet_until THEN collecting_end ELSE quiet_until END
    FROM walk JOIN matches ON matches.purchase_number = walk.purchase_number AND matches.turn = walk.turn + 1
)
SELECT arrival_id, purchase_number, polled_at, region_code, max_price, collecting_end, inn AS supplier_inn,
       contracts_count
FROM matches JOIN walk USING (purchase_number, turn)
LEFT JOIN supplier_candidates ON list_contains(ktru_codes, ktru_code)
WHERE alerts QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY contracts_count DESC, inn) = 1
"""

NICHE_ACTIVITY = f"""
SELECT region_code, ktru_code, {utc_date("polled_at")} AS poll_date, count(DISTINCT arrival_id) AS sightings,
       count(DISTINCT purchase_number) AS tenders, max(max_price) AS top_price
FROM {unnest_distinct(TYPED_NOTICES, "ktru", "ktru_code")} SEMI JOIN target_niches USING (region_code, ktru_code)
WHERE {BIDDABLE} GROUP BY ALL
"""

CHAT_MEMORY = f"""
SELECT session_id, count(*) AS messages_seen, list_reverse(list(seq ORDER BY seq DESC)[:20]) AS memory_seqs,
       list_reverse(list(message ORDER BY seq DESC)[:20]) AS memory
FROM {MESSAGES_WITH_SESSION} GROUP BY session_id
"""
