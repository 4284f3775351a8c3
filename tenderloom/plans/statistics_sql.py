"""DuckDB reference queries for the statistics plans."""

from tenderloom.plans.common_sql import (
    NOW,
    unnest_distinct,
    unnest_code_supplier_pairs,
    round_quotient,
    utc_date,
)

_STATS_KEY = "region_code, classifier_type, classifier_code, period_month"


def _pairs_with_stats_key(classifier: str, contracts: str = "contracts") -> str:
    return f"""(
        SELECT *, '{classifier}' AS classifier_type, code AS classifier_code,
               {utc_date("published_at", "month")} AS period_month
        FROM {unnest_code_supplier_pairs(contracts, classifier)} WHERE region_code IS NOT NULL AND published_at IS NOT NULL
    )"""


def _monthly_stats(classifier: str) -> str:
    return f"""
    SELECT {_STATS_KEY}, count(DISTINCT reg_num) AS contracts_count, TRY_CAST(sum(price) AS DECIMAL(20,2)) AS total_sum,
           {round_quotient("sum(price)", "count(price)", 2, 20)} AS avg_price, stddev_samp(price) AS stddev_price,
           count(DISTINCT inn) AS unique_suppliers, count(DISTINCT customer) AS unique_customers
    FROM {_pairs_with_stats_key(classifier)} GROUP BY {_STATS_KEY}
    """


KTRU_MONTHLY_STATS = _monthly_stats("ktru")
OKPD2_MONTHLY_STATS = _monthly_stats("okpd2")

REFRESH_CONTRACT_STATS = f"""
WITH fresh AS ({KTRU_MONTHLY_STATS} UNION ALL {OKPD2_MONTHLY_STATS})
SELECT *, {NOW} AS refreshed_at FROM fresh
UNION ALL BY NAME FROM contract_stats ANTI JOIN fresh USING ({_STATS_KEY})
"""

INCREMENTAL_STATS_REFRESH = f"""
WITH arrivals AS (FROM contracts WHERE (created_at <= (SELECT max(refreshed_at) FROM contract_stats)) IS NOT TRUE),
touched AS (FROM {_pairs_with_stats_key("ktru", "arrivals")} UNION ALL FROM {_pairs_with_stats_key("okpd2", "arrivals")}),
fresh AS (FROM ({KTRU_MONTHLY_STATS} UNION ALL {OKPD2_MONTHLY_STATS}) SEMI JOIN touched USING ({_STATS_KEY}))
SELECT fresh.*, contract_stats.contracts_count IS NULL AS is_insert FROM fresh LEFT JOIN contract_stats USING ({_STATS_KEY})
"""

TOP_STATS_REPORT = f"""
SELECT CAST(place AS INT) AS place, '2026-03-01' AS refreshed_at, CAST(region_code AS TEXT) AS region_code,
       classifier_type AS type, classifier_code AS code, CAST(period_month AS TEXT) AS period_month,
       CAST(contracts_count AS TEXT) AS contracts_count, CAST(coalesce(total_sum, 0) AS TEXT) AS total_sum,
       CAST(coalesce(avg_price, 0) AS TEXT) AS avg_price, CAST(unique_suppliers AS TEXT) AS unique_suppliers
FROM (
    SELECT *, row_number() OVER (ORDER BY total_sum DESC NULLS LAST, {_STATS_KEY}) AS place
    FROM contract_stats WHERE contracts_count >= 2
) WHERE place <= 50
"""

CLASSIFIER_PRICE_PROFILE = f"""
WITH listed AS (
    SELECT *, 'ktru' AS classifier_type FROM {unnest_distinct("contracts", "ktru", "classifier_code")}
    UNION ALL SELECT *, 'okpd2' FROM {unnest_distinct("contracts", "okpd2", "classifier_code")}
),
codes AS (
    SELECT classifier_type, classifier_code, count(*) AS n, count(DISTINCT customer) AS unique_customers,
           sum(price) AS total, list(price ORDER BY price) AS prices, stddev_samp(price) / avg(price) AS price_variation
    FROM listed WHERE price > 0 GROUP BY ALL
)
SELECT classifier_type, classifier_code, n AS contracts_count, unique_customers,
       prices[1] AS min_price, prices[n] AS max_price, {round_quotient("total", "n", 2, 20)} AS avg_price,
       {round_quotient("prices[(n + 1) // 2] + prices[n // 2 + 1]", "2", 2, 20)} AS median_price, price_variation
FROM codes
"""

SPEND_ROLLUP = f"""
WITH coded AS {unnest_distinct("contracts", "okpd2", "code")},
nodes AS (
    SELECT reg_num, 'all' AS tier, '' AS node FROM contracts
    UNION SELECT reg_num, 'class', left(code, 2) FROM coded
    UNION SELECT reg_num, 'group', left(code, 5) FROM coded
    UNION SELECT reg_num, 'code', code FROM coded
)
SELECT {utc_date("published_at", "quarter")} AS quarter_start, tier, node, count(*) AS contracts_count,
       count(*) FILTER (stage = 'ET') AS terminated_count, CAST(sum(price) AS DECIMAL(30,2)) AS total_price,
       count(DISTINCT customer) AS unique_customers
FROM contracts JOIN nodes USING (reg_num) WHERE published_at IS NOT NULL GROUP BY ALL
"""

# Exact counts for validating the estimates from `approx_market_participants`.
EXACT_MARKET_PARTICIPANTS = f"""
SELECT left(code, 5) AS product_group, region_code, count(DISTINCT reg_num) AS contracts_count,
       len(list_distinct(flatten(list(suppliers)))) AS suppliers, count(DISTINCT customer) AS customers
FROM {unnest_distinct("contracts", "okpd2", "code")} WHERE region_code IS NOT NULL
GROUP BY GROUPING SETS ((product_group, region_code), (product_group))
"""

MARKET_WIN_RATES = f"""
WITH placed AS (
    SELECT *, {utc_date("published_at", "month")} AS period_month FROM contracts
    WHERE region_code IS NOT NULL AND published_at IS NOT NULL AND len(list_distinct(suppliers)) > 0
), coded AS (
    SELECT *, 'ktru' AS classifier_type FROM {unnest_distinct("placed", "ktru", "classifier_code")}
    UNION ALL SELECT *, 'okpd2' FROM {unnest_distinct("placed", "okpd2", "classifier_code")}
), members AS (
    SELECT *, count(*) OVER market AS market_contracts,
           min(price) FILTER (price > 0) OVER market AS min_price,
           max(price) FILTER (price > 0) OVER market AS max_price
    FROM (FROM coded UNION ALL SELECT * REPLACE (NULL AS region_code, NULL AS period_month) FROM coded)
    WINDOW market AS (PARTITION BY classifier_type, classifier_code, region_code, period_month)
)
SELECT classifier_type, classifier_code, region_code, period_month, inn, market_contracts, min_price, max_price,
       count(*) AS wins, 100 * count(*) / max(market_contracts) AS win_pct
FROM {unnest_distinct("members", "suppliers", "inn")} GROUP BY ALL
"""
