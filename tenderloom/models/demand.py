"""Forecast next month's contract count per product code.

Monthly counts for a single code are too noisy to estimate seasonality, but all codes follow the same
fiscal year. The national total is therefore forecast first, then allocated by each code's recent share.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tenderloom.functions.lists import explode_distinct
from tenderloom.functions.times import shift_month
from tenderloom.operators.contracts import filter_published_between
from tenderloom.session import materialize

# Exponential decay factor: the weight of a month relative to the following month.
DECAY = 0.9


def forecast_demand(
    contracts: DataFrame, first_month: date, target_month: date
) -> DataFrame:
    """Return the previous count, `forecast` and actual count per code sold in [`first_month`, `target_month`).

    Contracts in `target_month` contribute only to the actual count, never to the forecast.
    """
    in_period = filter_published_between(
        contracts, shift_month(first_month, 0), shift_month(target_month, 1)
    )
    age = expr(
        f"{target_month.year * 12 + target_month.month} - year(published_at) * 12 - month(published_at) AS age"
    )
    counts = materialize(
        explode_distinct(in_period, "ktru", "ktru_code")
        .groupBy("ktru_code", age)
        .count()
    )

    # Collects only one row per month of history.
    totals = dict(counts.filter("age > 0").groupBy("age").agg(F.sum("count")).collect())
    weighted_total = sum(total * DECAY**age for age, total in sorted(totals.items()))
    scale = _forecast_national_total(totals) / weighted_total if totals else 0.0
    return (
        counts.groupBy("ktru_code")
        .agg(
            expr("sum(if(age = 1, count, 0)) AS previous_count"),
            expr("sum(if(age = 0, count, 0)) AS actual_count"),
            F.round(
                expr(f"sum(count * pow({DECAY}, age)) FILTER (WHERE age > 0)") * scale,
                6,
            ).alias("forecast"),
        )
        .filter("forecast IS NOT NULL")
    )


def _forecast_national_total(totals: dict[int, int]) -> float:
    """Forecast the national total from historical totals keyed by age in months.

    Uses the trailing 12-month mean. If prior-year data is available, the mean is averaged with last
    month's total scaled by the corresponding month-over-month change a year earlier.
    """
    past_year = range(1, min(max(totals), 12) + 1)
    trailing_mean = sum(totals.get(age, 0) for age in past_year) / len(past_year)
    if not totals.get(13):
        return trailing_mean
    return (trailing_mean + totals.get(1, 0) * totals.get(12, 0) / totals[13]) / 2
