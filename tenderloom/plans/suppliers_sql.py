"""DuckDB reference queries for the supplier plans."""

from tenderloom.plans.common_sql import (
    ELIGIBLE,
    NOW,
    VERIFIED_NICHES,
    unnest_distinct,
    unnest_code_supplier_pairs,
    round_quotient,
    utc_date,
)

_SUPPLIER_CONTRACTS = unnest_distinct("contracts", "suppliers", "inn")

ACTIVE_NICHE_SUPPLIERS = f"""
SELECT inn, code AS ktru_code, count(DISTINCT reg_num) AS contracts_count,
       CAST(sum(price) AS DECIMAL(20,2)) AS total_volume, count(DISTINCT region_code) AS regions_count
FROM {unnest_code_supplier_pairs(ELIGIBLE)}
WHERE published_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
  AND code IN (SELECT ktru_code FROM target_niches WHERE status = 'pending' AND avg_dumping IS NOT NULL)
GROUP BY ALL HAVING contracts_count >= 2
"""

REFRESH_SUPPLIER_CANDIDATES = f"""
WITH active AS ({ACTIVE_NICHE_SUPPLIERS})
SELECT active.*, coalesce(okpd2_groups, 0) AS okpd2_groups,
       CASE WHEN known.inn IS NULL THEN true ELSE is_likely_producer END AS is_likely_producer, {NOW} AS refreshed_at
FROM active LEFT JOIN supplier_candidates known USING (inn, ktru_code)
UNION ALL FROM supplier_candidates ANTI JOIN active USING (inn, ktru_code)
"""

VERIFY_NICHES = """
SELECT region_code, ktru_code, avg_dumping, CASE WHEN changed THEN 'verified' ELSE status END AS status, changed
FROM (
    SELECT *, status = 'pending' AND avg_dumping IS NOT NULL
              AND ktru_code IN (SELECT ktru_code FROM supplier_candidates) AS changed
    FROM target_niches
)
"""

NICHES_AFTER_VERIFYING = f"""
SELECT niche.* REPLACE (judged.status AS status)
FROM target_niches niche JOIN ({VERIFY_NICHES}) judged USING (region_code, ktru_code)
"""

SUPPLIER_COVERAGE = f"""
SELECT count(*) AS total_suppliers, (SELECT count(*) FROM {VERIFIED_NICHES}) AS verified_niches,
       count(DISTINCT ktru_code) AS ktru_covered
FROM supplier_candidates
"""

_GROUP_SALES = f"""(
    SELECT inn, left(code, 4) AS product_group, count(DISTINCT reg_num) AS sales
    FROM {unnest_code_supplier_pairs("contracts", "okpd2")} WHERE code <> '' GROUP BY ALL
)"""

SUPPLIER_PRODUCT_BREADTH = f"""
SELECT inn, ktru_code, CAST(count(product_group) AS INT) AS okpd2_groups,
       first(product_group ORDER BY sales DESC, product_group) AS main_group,
       coalesce(max(sales), 0) AS main_group_contracts
FROM supplier_candidates LEFT JOIN {_GROUP_SALES} USING (inn) GROUP BY inn, ktru_code
"""

FLAG_LIKELY_PRODUCERS = f"""
SELECT inn, ktru_code, CAST(breadth AS INT) AS okpd2_groups, {round_quotient("100 * own", "total", 1, 5)} AS focus_pct,
       CASE WHEN total >= 3 THEN 10 * own >= 7 * total ELSE is_likely_producer END AS is_likely_producer
FROM (
    SELECT inn, ktru_code, is_likely_producer, count(product_group) AS breadth, sum(sales) AS total,
           coalesce(sum(sales) FILTER (product_group = left(ktru_code, 4)), 0) AS own
    FROM supplier_candidates LEFT JOIN {_GROUP_SALES} USING (inn) GROUP BY inn, ktru_code, is_likely_producer
)
"""

SUPPLIER_PROFILES = f"""
WITH favourites AS (
    SELECT inn, first(customer ORDER BY deals DESC, customer) AS main_customer
    FROM (SELECT inn, customer, count(*) AS deals FROM {_SUPPLIER_CONTRACTS} WHERE customer IS NOT NULL GROUP BY ALL) GROUP BY inn
)
SELECT inn, count(*) AS contracts_count, CAST(sum(price) AS DECIMAL(30,2)) AS total_volume,
       count(DISTINCT region_code) AS regions_count, count(DISTINCT customer) AS customers_count,
       len(list_distinct(flatten(list(ktru)))) AS codes_count, count(*) FILTER (stage = 'EC') AS completed_count,
       count(*) FILTER (stage = 'ET') AS terminated_count, min(published_at) AS first_published,
       max(published_at) AS last_published, main_customer
FROM {_SUPPLIER_CONTRACTS} LEFT JOIN favourites USING (inn) GROUP BY inn, main_customer
"""

CUSTOMER_PROFILES = f"""
WITH bought AS (FROM {ELIGIBLE} WHERE customer IS NOT NULL AND list_count(suppliers) > 0),
totals AS (
    SELECT customer, count(*) AS contracts_count, CAST(sum(price) AS DECIMAL(20,2)) AS total_price
    FROM bought GROUP BY customer
),
favourites AS (
    SELECT customer, count(*) AS unique_suppliers, first(inn ORDER BY deals DESC, inn) AS top_supplier,
           max(deals) AS most
    FROM (SELECT customer, inn, count(*) AS deals FROM {unnest_distinct("bought", "suppliers", "inn")} GROUP BY ALL)
    GROUP BY customer
)
SELECT * EXCLUDE (most), {round_quotient("100 * most", "contracts_count", 1, 5)} AS top_share,
       contracts_count >= 5 AND 10 * most > 7 * contracts_count AS captured
FROM totals JOIN favourites USING (customer)
"""

SPLIT_PURCHASE_SUSPECTS = f"""
WITH small AS (
    SELECT customer, inn, ktru_code, {utc_date("published_at")} AS period_start, price
    FROM {unnest_distinct(_SUPPLIER_CONTRACTS, "ktru", "ktru_code")}
    WHERE customer IS NOT NULL AND published_at IS NOT NULL AND price > 0 AND price <= 600000
),
periods AS (
    SELECT * EXCLUDE (price), count(*) OVER days AS contracts_count,
           CAST(sum(price) OVER days AS DECIMAL(20,2)) AS total_price
    FROM small
    WINDOW days AS (PARTITION BY customer, inn, ktru_code ORDER BY period_start
                    RANGE BETWEEN CURRENT ROW AND INTERVAL 29 DAYS FOLLOWING)
)
FROM periods WHERE total_price > 600000
QUALIFY row_number() OVER (PARTITION BY customer, inn, ktru_code ORDER BY total_price DESC, period_start) = 1
"""

# Exact counts for validating the estimates from `approx_leading_suppliers`.
REGIONAL_WINS = f"""
SELECT region_code, inn, count(*) AS wins, sum(count(*)) OVER (PARTITION BY region_code) AS region_wins
FROM {_SUPPLIER_CONTRACTS} WHERE region_code IS NOT NULL GROUP BY region_code, inn
"""

# `links` includes a self-loop for every supplier.
SUPPLIER_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT inn, partner FROM {unnest_distinct(_SUPPLIER_CONTRACTS, "suppliers", "partner")} WHERE inn <> '' AND partner <> ''
),
reached(inn, origin) AS (
    SELECT inn, inn FROM links GROUP BY inn HAVING min(partner) = inn
    UNION SELECT partner, origin FROM reached JOIN links USING (inn)
)
SELECT inn, group_inn, count(*) OVER (PARTITION BY group_inn) AS group_size, partners
FROM (SELECT inn, min(origin) AS group_inn FROM reached GROUP BY inn)
JOIN (SELECT inn, count(*) - 1 AS partners FROM links GROUP BY inn) USING (inn)
"""

GROUP_CAPTURED_NICHES = f"""
WITH wins AS (
    SELECT region_code, code AS ktru_code, inn, count(*) AS wins,
           sum(count(*)) OVER market AS all_wins, max(count(*)) OVER market AS most
    FROM {unnest_code_supplier_pairs(ELIGIBLE)} WHERE inn <> '' GROUP BY region_code, code, inn
    WINDOW market AS (PARTITION BY region_code, code)
)
SELECT region_code, ktru_code, status, group_inn, count(*) AS members,
       {round_quotient("100 * sum(wins)", "all_wins", 1, 5)} AS group_pct,
       {round_quotient("100 * most", "all_wins", 1, 5)} AS top_supplier_pct
FROM wins JOIN ({SUPPLIER_GROUPS}) USING (inn) JOIN target_niches USING (region_code, ktru_code)
WHERE 10 * most <= 7 * all_wins
GROUP BY region_code, ktru_code, status, group_inn, all_wins, most HAVING 10 * sum(wins) > 7 * all_wins
"""

PRODUCER_RULE_ACCURACY = f"""
WITH sales AS (
    SELECT inn, product_group, count(*) AS sales, sum(count(*)) OVER (PARTITION BY inn) AS all_sales
    FROM {unnest_distinct(unnest_distinct("contracts", "suppliers", "inn"), "[left(code, 4) FOR code IN okpd2]", "product_group")}
    WHERE product_group <> '' GROUP BY inn, product_group
), findings AS (
    SELECT inn, last(is_producer ORDER BY reviewed_at, review_id) AS makes
    FROM supplier_reviews WHERE is_producer IS NOT NULL GROUP BY inn
), verdicts AS (
    SELECT min_focus, makes,
           bool_or(product_group = left(ktru_code, 4) AND sales * 100 >= all_sales * min_focus) AS flag
    FROM supplier_candidates JOIN sales USING (inn) JOIN findings USING (inn), range(10, 101, 5) AS tried(min_focus)
    WHERE all_sales >= 3 GROUP BY min_focus, inn, makes
)
SELECT CAST(min_focus AS INT) AS min_focus, count(*) AS reviewed, count(*) FILTER (makes) AS producers,
       count(*) FILTER (makes AND NOT flag) AS missed_producers,
       count(*) FILTER (flag AND NOT makes) AS flagged_resellers,
       {round_quotient("100 * count(*) FILTER (flag = makes)", "count(*)", 1, 5)} AS accuracy_pct,
       row_number() OVER (ORDER BY count(*) FILTER (flag <> makes), min_focus) = 1 AS is_best
FROM verdicts GROUP BY min_focus
"""
