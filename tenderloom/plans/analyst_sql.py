"""DuckDB reference queries for the analyst plans."""

from tenderloom.plans.common_sql import (
    IN_PRICE_BAND,
    NOW,
    VERIFIED_NICHES,
    round_quotient,
    utc_date,
)

REGIONAL_OVERVIEW = f"""
SELECT region_code, count(*) AS contracts_count, CAST(sum(price) AS DECIMAL(30,2)) AS total_price,
       (SELECT count(*) FROM contract_stats WHERE region_code = here.region_code) AS stats_rows,
       (SELECT count(*) FROM {VERIFIED_NICHES} WHERE region_code = here.region_code) AS verified_niches,
       (SELECT count(*) FROM active_purchases WHERE region_code = here.region_code) AS tracked_purchases,
       (SELECT count(*) FROM dumping_checks WHERE region_code = here.region_code AND max_price > 0) AS good_checks,
       (SELECT count(DISTINCT inn) FROM supplier_candidates JOIN {VERIFIED_NICHES} USING (ktru_code)
        WHERE region_code = here.region_code) AS candidate_suppliers
FROM contracts here WHERE region_code IS NOT NULL GROUP BY region_code
"""

TERMINATED_CONTRACTS_PREVIEW = """
SELECT '[' || coalesce(array_to_string(list(item ORDER BY price DESC NULLS LAST, reg_num)[:50], ','), '') || ']'
           AS result,
       count(*) AS row_count
FROM (
    SELECT *, CAST(json_object('reg_num', reg_num, 'purchase_number', purchase_number,
                               'region_code', region_code, 'price', CAST(price AS TEXT)) AS TEXT) AS item
    FROM contracts WHERE stage = 'ET'
)
"""

CONTRACTS_CONTAINING = " UNION ALL ".join(
    f"""SELECT '{column}' AS searched_list, reg_num, region_code, customer, price, published_at
        FROM contracts WHERE list_contains({column}, '{value}')"""
    for column, value in [
        ("ktru", "34.11.00.010-00000001"),
        ("okpd2", "34.11.00.010"),
        ("suppliers", "0000199001"),
    ]
)

EXPORT_CONTRACT_SLICE = f"""
SELECT reg_num, purchase_number, subject, price, stage, customer, suppliers, ktru, okpd2, region_code, published_at
FROM contracts
WHERE region_code = 77 AND {utc_date("published_at")} BETWEEN '2025-12-01' AND '2025-12-31' AND price {IN_PRICE_BAND}
"""

TENDER_BID_ADVICE = f"""
SELECT purchase_number, count(ktru_code) AS niches,
       CASE WHEN bool_or(niche.status IN ('toxic', 'risky')) THEN 'skip'
            WHEN bool_or(niche.status = 'verified') THEN 'bid' ELSE 'review' END AS advice,
       coalesce(max(avg_dumping) > 20, false) AS price_war,
       {round_quotient("95 * max_price", "100", 2, 20)} AS safe_high,
       {round_quotient("85 * max_price", "100", 2, 20)} AS safe_low,
       {round_quotient("75 * max_price", "100", 2, 20)} AS dumping_floor
FROM active_purchases tender LEFT JOIN target_niches niche
  ON niche.region_code = tender.region_code AND list_contains(ktru_codes, ktru_code)
WHERE collecting_end IS NULL OR collecting_end >= {NOW} GROUP BY purchase_number, max_price
"""

TENDER_PRECEDENTS = f"""
WITH precedents AS (
    SELECT tender.purchase_number, reg_num, price, published_at, past.region_code = tender.region_code AS is_local
    FROM active_purchases tender
    JOIN (SELECT *, unnest(list_distinct(ktru)) AS code FROM contracts) past ON code = list_min(ktru_codes)
    WHERE price > 0 AND list_has_all(ktru, ktru_codes)
)
SELECT purchase_number, count(reg_num) AS precedents, count(*) FILTER (is_local) AS local_precedents,
       {round_quotient("sum(price)", "count(price)", 2, 20)} AS avg_price,
       first(reg_num ORDER BY published_at DESC NULLS LAST, reg_num) AS latest_reg_num,
       first(price ORDER BY published_at DESC NULLS LAST, reg_num) AS latest_price
FROM active_purchases LEFT JOIN precedents USING (purchase_number) GROUP BY purchase_number
"""
