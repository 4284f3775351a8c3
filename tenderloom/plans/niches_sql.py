"""DuckDB reference queries for the niche plans."""

from tenderloom.plans.common_sql import (
    ELIGIBLE,
    IN_PRICE_BAND,
    NOW,
    VERIFIED_NICHES,
    unnest_distinct,
    unnest_code_supplier_pairs,
    round_quotient,
    utc_date,
    with_table,
)

_MARKETS = f"""(
    SELECT region_code, code AS ktru_code, count(DISTINCT reg_num) AS total_contracts,
           count(DISTINCT inn) AS unique_suppliers
    FROM {unnest_code_supplier_pairs(ELIGIBLE)} WHERE region_code IS NOT NULL GROUP BY ALL
)"""


def _with_median(markets_sql: str, group_keys: str = "ktru_code") -> str:
    """Build a subquery that joins each market to its group's median ratio, as the fraction `above / below`.

    Groups with fewer than three markets are excluded.
    """
    return f"""(
        WITH kept AS ({markets_sql}),
        ladders AS (
            SELECT {group_keys}, count(*) AS regions,
                   list([total_contracts, unique_suppliers] ORDER BY total_contracts / unique_suppliers) AS ladder
            FROM kept GROUP BY ALL HAVING regions >= 3
        ),
        middles AS (SELECT *, ladder[(regions + 1) // 2] AS low, ladder[regions // 2 + 1] AS high FROM ladders)
        SELECT kept.*, regions, low[1] * high[2] + high[1] * low[2] AS above, 2 * low[2] * high[2] AS below
        FROM kept JOIN middles USING ({group_keys})
    )"""


_RATIO = round_quotient("total_contracts", "unique_suppliers", 2, 10)
_MEDIAN = round_quotient("above", "below", 2, 10)
_MARKETS_WITH_MEDIAN = _with_median(f"FROM {_MARKETS} WHERE total_contracts >= 5")
_QUALIFIES = "unique_suppliers <= 5 AND 2 * total_contracts * below > 3 * above * unique_suppliers"

ELIGIBLE_CONTRACTS = f"""
SELECT reg_num, purchase_number, region_code, ktru, suppliers, price, published_at FROM {ELIGIBLE}
"""

MARKET_COMPETITION = f"SELECT *, {_RATIO} AS competition_ratio FROM {_MARKETS} WHERE total_contracts >= 5"

CODE_MEDIAN_RATIOS = f"SELECT DISTINCT ktru_code, regions, {_MEDIAN} AS median_ratio FROM {_MARKETS_WITH_MEDIAN}"

LOW_COMPETITION_NICHES = f"""
SELECT region_code, ktru_code, total_contracts, unique_suppliers, {_RATIO} AS competition_ratio,
       {_MEDIAN} AS median_ratio
FROM {_MARKETS_WITH_MEDIAN} WHERE {_QUALIFIES}
"""

NICHE_REFRESH_COUNTS = f"""
SELECT count(*) - count(status) AS inserted, count(status) AS updated
FROM ({LOW_COMPETITION_NICHES}) LEFT JOIN target_niches USING (region_code, ktru_code)
"""

_SHARES = f"""(
    SELECT *, sum(wins) OVER (PARTITION BY region_code, ktru_code) AS all_wins,
           row_number() OVER (PARTITION BY region_code, ktru_code ORDER BY wins DESC, inn) = 1 AS is_top
    FROM (SELECT region_code, code AS ktru_code, inn, count(*) AS wins FROM {unnest_code_supplier_pairs(ELIGIBLE)} GROUP BY ALL)
    SEMI JOIN target_niches USING (region_code, ktru_code)
)"""

NICHE_SUPPLIER_SHARES = f"""
SELECT region_code, ktru_code, inn, wins, 100 * wins / all_wins AS win_pct, is_top FROM {_SHARES}
"""

NICHE_TOP_WINNERS = f"""
SELECT region_code, ktru_code, inn AS winner_inn, wins, win_pct FROM ({NICHE_SUPPLIER_SHARES}) WHERE is_top
"""

FLAG_TOXIC_NICHES = f"""
SELECT target_niches.* REPLACE (
    coalesce(inn, winner_inn) AS winner_inn,
    coalesce({round_quotient("100 * wins", "all_wins", 1, 5)}, winner_concentration) AS winner_concentration,
    CASE WHEN 10 * wins > 7 * all_wins THEN 'toxic' ELSE status END AS status
)
FROM target_niches LEFT JOIN (FROM {_SHARES} WHERE is_top) USING (region_code, ktru_code)
"""

_UPSERTED_NICHES = f"""
WITH found AS ({LOW_COMPETITION_NICHES})
SELECT found.*, winner_inn, winner_concentration, avg_dumping, coalesce(status, 'pending') AS status,
       {NOW} AS refreshed_at
FROM found LEFT JOIN target_niches USING (region_code, ktru_code)
UNION ALL FROM target_niches ANTI JOIN found USING (region_code, ktru_code)
"""

REFRESH_TARGET_NICHES = with_table("target_niches", _UPSERTED_NICHES, FLAG_TOXIC_NICHES)

CONTRACT_ELIGIBILITY_FUNNEL = """
SELECT region_code,
       CASE WHEN region_code IS NULL THEN 'no_region'
            WHEN published_at IS NULL THEN 'no_date'
            WHEN published_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 'too_old'
            WHEN price IS NULL THEN 'no_price'
            WHEN price < 10000 THEN 'below_band'
            WHEN price > 200000 THEN 'above_band'
            WHEN coalesce(list_count(ktru), 0) = 0 THEN 'no_code'
            WHEN coalesce(list_count(suppliers), 0) = 0 THEN 'no_supplier'
            ELSE 'eligible' END AS verdict,
       count(*) AS contracts_count, CAST(sum(price) AS DECIMAL(30,2)) AS total_price
FROM contracts GROUP BY ALL
"""

TOP_NICHES_REPORT = """
SELECT CAST(place AS INT) AS place, CAST(region_code AS TEXT) AS region_code, ktru_code,
       CAST(total_contracts AS TEXT) AS total_contracts, CAST(unique_suppliers AS TEXT) AS unique_suppliers,
       CAST(competition_ratio AS TEXT) AS competition_ratio, coalesce(CAST(median_ratio AS TEXT), '0') AS median_ratio,
       coalesce(winner_inn, '') AS winner_inn, coalesce(CAST(winner_concentration AS TEXT), '0') AS winner_pct, status
FROM (
    SELECT *, row_number() OVER (ORDER BY competition_ratio DESC NULLS LAST, region_code, ktru_code) AS place
    FROM target_niches WHERE status <> 'toxic'
) WHERE place <= 50
"""

NICHE_SCORECARD = """
SELECT region_code, ktru_code, status, unique_suppliers < 3 AS low_competition, competition_ratio > 3 AS good_odds,
       avg_dumping > 20 AS price_war, avg_dumping > 25 AS aggressive_dumping, winner_concentration > 70 AS captured
FROM target_niches
"""

STALE_NICHES = f"""
WITH judged AS (SELECT region_code, ktru_code, {_QUALIFIES} AS qualifies FROM {_MARKETS_WITH_MEDIAN})
SELECT region_code, ktru_code, status, coalesce(market.total_contracts, 0) AS contracts_now,
       coalesce(market.unique_suppliers, 0) AS suppliers_now,
       CASE WHEN contracts_now = 0 THEN 'no_contracts'
            WHEN contracts_now < 5 THEN 'few_contracts'
            WHEN qualifies IS NULL THEN 'few_regions'
            WHEN suppliers_now > 5 THEN 'many_suppliers'
            ELSE 'low_ratio' END AS reason
FROM target_niches
LEFT JOIN {_MARKETS} market USING (region_code, ktru_code)
LEFT JOIN judged USING (region_code, ktru_code)
WHERE qualifies IS NOT TRUE
"""

_MARKETS_PER_THRESHOLD = f"FROM (SELECT *, unnest([3, 5, 10]) AS floor FROM {_MARKETS}) WHERE total_contracts >= floor"

NICHE_THRESHOLD_SWEEP = f"""
WITH settings AS (
    SELECT *, CAST(unnest([1.25, 1.5, 2]) AS DECIMAL(10,2)) AS factor
    FROM (SELECT *, unnest([3, 5, 8]) AS max_suppliers FROM (SELECT unnest([3, 5, 10]) AS min_contracts))
)
SELECT min_contracts, max_suppliers, factor, count(ktru_code) AS niches, count(DISTINCT ktru_code) AS codes,
       CAST(coalesce(sum(market.total_contracts), 0) AS BIGINT) AS total_contracts
FROM settings LEFT JOIN {_with_median(_MARKETS_PER_THRESHOLD, "ktru_code, floor")} market
  ON floor = min_contracts AND unique_suppliers <= max_suppliers
 AND market.total_contracts * below > factor * (above * unique_suppliers)
GROUP BY ALL
"""

_MARKETS_PER_RUN = f"""
SELECT run_date, region_code, code AS ktru_code, count(DISTINCT reg_num) AS total_contracts,
       count(DISTINCT inn) AS unique_suppliers
FROM (
    SELECT *, CAST(unnest(generate_series(DATE '2025-07-01', DATE '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS run_date
    FROM {unnest_code_supplier_pairs("contracts")} WHERE region_code IS NOT NULL AND price {IN_PRICE_BAND}
)
WHERE {utc_date("published_at")} >= run_date - INTERVAL 12 MONTH AND {utc_date("published_at")} < run_date
GROUP BY ALL HAVING total_contracts >= 5
"""

NICHE_HISTORY = f"""
SELECT run_date, region_code, ktru_code, total_contracts, unique_suppliers,
       CAST(row_number() OVER (PARTITION BY region_code, ktru_code, island ORDER BY run_date) AS INT) AS streak
FROM (
    SELECT *, year(run_date) * 12 + month(run_date)
              - row_number() OVER (PARTITION BY region_code, ktru_code ORDER BY run_date) AS island
    FROM {_with_median(_MARKETS_PER_RUN, "ktru_code, run_date")} WHERE {_QUALIFIES}
)
"""

NICHE_DEMAND_TRENDS = f"""
WITH calendar AS (
    SELECT region_code, ktru_code,
           CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-02-01', INTERVAL 1 MONTH)) AS DATE) AS period_month
    FROM {VERIFIED_NICHES}
),
sales AS (
    SELECT *, {utc_date("published_at", "month")} AS period_month
    FROM {unnest_distinct("contracts", "ktru", "ktru_code")} WHERE price {IN_PRICE_BAND}
),
monthly AS (
    SELECT region_code, ktru_code, period_month, count(reg_num) AS contracts_count,
           CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS total_price
    FROM calendar LEFT JOIN sales USING (region_code, ktru_code, period_month) GROUP BY ALL
)
SELECT *, CAST(sum(total_price) OVER (months ROWS 2 PRECEDING) AS DECIMAL(20,2)) AS trailing_price,
       100 * (total_price - lag(total_price) OVER months) / nullif(lag(total_price) OVER months, 0) AS change_pct
FROM monthly WINDOW months AS (PARTITION BY region_code, ktru_code ORDER BY period_month)
"""

EXPIRING_NICHE_CONTRACTS = f"""
SELECT reg_num, ktru_code, region_code, customer, suppliers, price, exe_end,
       CAST(exe_end - DATE '2026-03-01' AS INT) AS days_left
FROM {unnest_distinct("contracts", "ktru", "ktru_code")} SEMI JOIN {VERIFIED_NICHES} USING (region_code, ktru_code)
WHERE stage = 'E' AND exe_end BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
"""

NICHE_PRICE_SCREEN = """
WITH months AS (
    SELECT region_code, classifier_code AS ktru_code, contracts_count AS n, CAST(avg_price AS DOUBLE) AS price,
           CAST(coalesce(stddev_price, 0) AS DOUBLE) AS deviation,
           sum(n * price) OVER market / sum(n) OVER market AS mean
    FROM contract_stats
    WHERE classifier_type = 'ktru' AND period_month >= DATE '2025-03-01' AND contracts_count > 0 AND avg_price > 0
    WINDOW market AS (PARTITION BY region_code, classifier_code)
)
SELECT region_code, ktru_code, count(n) AS months, CAST(coalesce(sum(n), 0) AS BIGINT) AS contracts_count,
       max(mean) AS mean_price,
       sqrt(sum((n - 1) * deviation ^ 2 + n * (price - mean) ^ 2) / nullif(sum(n) - 1, 0)) / max(mean)
           AS price_variation,
       CASE WHEN contracts_count < 5 THEN 'unknown' WHEN price_variation > 0.5 THEN 'volatile' ELSE 'stable' END
           AS verdict,
       verdict = 'stable' AND unique_suppliers <= 5 AND status <> 'toxic' AS shortlisted
FROM target_niches LEFT JOIN months USING (region_code, ktru_code)
GROUP BY region_code, ktru_code, unique_suppliers, status
"""
