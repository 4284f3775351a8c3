"""DuckDB reference queries for the dumping plans."""

from tenderloom.plans.common_sql import (
    ELIGIBLE,
    NOW,
    START_PRICES,
    VERIFIED_NICHES,
    unnest_distinct,
    round_quotient,
    stored_discount,
    with_table,
)

_MEAN_DUMPING = round_quotient("sum(dumping_pct)", "count(dumping_pct)", 1, 5)

_PRICED = unnest_distinct(
    f"(FROM {ELIGIBLE} LEFT JOIN {START_PRICES} USING (purchase_number))",
    "ktru",
    "ktru_code",
)
_DISCOUNT = (
    "CASE WHEN start_price > 0 THEN 100 * (start_price - price) / start_price END"
)

DUMPING_SAMPLE = f"""
SELECT region_code, ktru_code,
       CAST(row_number() OVER (PARTITION BY region_code, ktru_code ORDER BY published_at DESC, reg_num) AS INT)
           AS place,
       reg_num, purchase_number, price AS contract_price
FROM (SELECT *, unnest(ktru) AS ktru_code FROM {ELIGIBLE}) JOIN target_niches USING (region_code, ktru_code)
WHERE status = 'pending' AND avg_dumping IS NULL AND purchase_number IS NOT NULL
  AND purchase_number NOT IN (SELECT purchase_number FROM dumping_checks)
QUALIFY place <= 3
"""

RECORD_DUMPING_CHECKS = f"""
FROM dumping_checks
UNION ALL
SELECT purchase_number, region_code, ktru_code, CAST(coalesce(start_price, 0) AS DECIMAL(20,2)), contract_price,
       CAST(CASE WHEN start_price > 0 THEN {stored_discount("contract_price", "start_price")} ELSE 0 END
            AS DECIMAL(5,1)),
       {NOW}
FROM ({DUMPING_SAMPLE}) LEFT JOIN {START_PRICES} USING (purchase_number)
QUALIFY row_number() OVER (PARTITION BY purchase_number ORDER BY region_code, ktru_code, place) = 1
"""

NICHE_DUMPING_MEANS = f"""
SELECT region_code, ktru_code, {_MEAN_DUMPING} AS avg_dumping, count(dumping_pct) AS samples
FROM dumping_checks WHERE max_price > 0 AND region_code IS NOT NULL AND ktru_code IS NOT NULL
GROUP BY ALL HAVING samples >= 2
"""

FLAG_RISKY_NICHES = f"""
SELECT niche.region_code, niche.ktru_code, coalesce(mean.avg_dumping, niche.avg_dumping) AS avg_dumping,
       CASE WHEN mean.avg_dumping > 25 THEN 'risky' ELSE status END AS status, samples IS NOT NULL AS changed
FROM target_niches niche LEFT JOIN ({NICHE_DUMPING_MEANS}) mean
  ON mean.region_code = niche.region_code AND mean.ktru_code = niche.ktru_code AND status = 'pending'
"""

CHECK_NICHE_DUMPING = with_table(
    "dumping_checks", RECORD_DUMPING_CHECKS, FLAG_RISKY_NICHES
)

NICHES_AFTER_CHECK = f"""
SELECT niche.* REPLACE (judged.avg_dumping AS avg_dumping, judged.status AS status)
FROM target_niches niche JOIN ({CHECK_NICHE_DUMPING}) judged USING (region_code, ktru_code)
"""

PRUNE_ORPHAN_CHECKS = """
FROM dumping_checks WHERE region_code IS NULL OR ktru_code IS NULL
UNION ALL FROM dumping_checks SEMI JOIN target_niches USING (region_code, ktru_code)
"""

DISCOUNT_BANDS = f"""
SELECT CASE WHEN dumping_pct > 25 THEN 'anti_dumping' WHEN dumping_pct > 15 THEN 'aggressive'
            WHEN dumping_pct >= 5 THEN 'safe' ELSE 'minimal' END AS band,
       count(*) AS checks, {_MEAN_DUMPING} AS avg_pct
FROM dumping_checks WHERE max_price > 0 AND dumping_pct IS NOT NULL GROUP BY band
"""

NICHE_DUMPING_CENSUS = f"""
WITH discounts AS (SELECT *, {stored_discount("price", "start_price")} AS dumping_pct FROM {_PRICED})
SELECT region_code, ktru_code, count(dumping_pct) AS measured,
       CASE WHEN measured >= 2 THEN {_MEAN_DUMPING} END AS census_dumping, avg_dumping AS stored_dumping,
       (census_dumping > 25) <> (stored_dumping > 25) AS disagrees
FROM target_niches LEFT JOIN discounts USING (region_code, ktru_code) GROUP BY region_code, ktru_code, avg_dumping
"""

REPEAT_DUMPERS = f"""
WITH measured AS (
    SELECT *, 4 * price < 3 * start_price AS dumped, count(*) OVER (PARTITION BY ktru_code) AS code_contracts
    FROM {_PRICED} WHERE start_price > 0
)
SELECT ktru_code, inn, count(*) AS measured_count, count(*) FILTER (dumped) AS dumped_count,
       max(published_at) FILTER (dumped) AS last_dumped_at, 100 * dumped_count / max(code_contracts) AS code_share_pct
FROM {unnest_distinct("measured", "suppliers", "inn")} GROUP BY ktru_code, inn HAVING dumped_count >= 2
"""

NICHE_SUPPLIER_MARGINS = f"""
SELECT region_code, ktru_code, inn, count(*) AS contracts_count, count({_DISCOUNT}) AS measured_count,
       avg({_DISCOUNT}) AS avg_discount, max({_DISCOUNT}) AS max_discount
FROM {unnest_distinct(_PRICED, "suppliers", "inn")} SEMI JOIN {VERIFIED_NICHES} USING (region_code, ktru_code) GROUP BY ALL
"""

# The values whose quantiles `approx_discount_quantiles` estimates.
DISCOUNTS_PER_CODE = f"SELECT ktru_code, list({_DISCOUNT}) FROM {_PRICED} WHERE start_price > 0 GROUP BY ktru_code"

CODE_RISKS = f"""
WITH dumps AS (
    FROM {unnest_distinct(f"(FROM {ELIGIBLE} JOIN {START_PRICES} USING (purchase_number))", "suppliers", "inn")}
    WHERE 4 * price < 3 * start_price QUALIFY count(*) OVER (PARTITION BY inn) >= 2
), wins AS (
    SELECT ktru_code, reg_num, inn, count(inn) OVER (PARTITION BY ktru_code, inn) AS own_wins
    FROM (FROM {_PRICED} WHERE start_price > 0) LEFT JOIN dumps USING (reg_num)
)
SELECT ktru_code, count(DISTINCT reg_num) AS measured_count,
       count(DISTINCT reg_num) FILTER (inn IS NOT NULL) AS dumper_wins, count(DISTINCT inn) AS dumpers,
       {round_quotient("100 * dumper_wins", "measured_count", 1, 5)} AS risk_score, max(own_wins) >= 2 AS flagged
FROM wins GROUP BY ktru_code
"""

BID_STRATEGY_OUTCOMES = f"""
WITH bids AS (
    SELECT region_code, ktru_code, discount_pct, price,
           round(CAST(start_price AS DECIMAL(30,6)) * CAST((100 - discount_pct) * 0.01 AS DECIMAL(3,2)), 2) AS bid
    FROM (SELECT *, unnest([5, 15, 25]) AS discount_pct FROM {VERIFIED_NICHES})
    LEFT JOIN (FROM {_PRICED} WHERE start_price > 0) USING (region_code, ktru_code)
), outcomes AS (
    SELECT region_code, ktru_code, discount_pct, count(bid) AS contests, count(*) FILTER (bid < price) AS wins,
           CAST(coalesce(sum(bid) FILTER (bid < price), 0) AS DECIMAL(30,2)) AS revenue,
           CAST(coalesce(sum(price - bid) FILTER (bid < price), 0) AS DECIMAL(30,2)) AS left_on_table
    FROM bids GROUP BY ALL
)
SELECT *, revenue > 0
          AND row_number() OVER (PARTITION BY region_code, ktru_code ORDER BY revenue DESC, discount_pct) = 1 AS is_best
FROM outcomes
"""
