"""Parse, validate and analyze open tender notices. Every poll returns a tender again, possibly with changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnull, lead, when

from tenderloom.functions.lists import explode_distinct, empty_if_null
from tenderloom.functions.numbers import in_price_band
from tenderloom.functions.text import parse_leading_integer
from tenderloom.functions.times import truncate_to_month, parse_iso_timestamp
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.ranking import first_per_group
from tenderloom.operators.sequences import number_consecutive_runs
from tenderloom.schemas import MARKET_KEY
from tenderloom.settings import Rules

# Stage code of a notice that is accepting bids.
OPEN_STAGE = 1


def parse_notices(notices: DataFrame) -> DataFrame:
    """Parse each notice's text fields and rename columns to match the tracked tenders schema."""
    return notices.select(
        "arrival_id",
        "polled_at",
        "stage",
        "published_at",
        "collecting_finished_at",
        "purchase_number",
        parse_leading_integer("region").alias("region_code"),
        empty_if_null("ktru").alias("ktru_codes"),
        "max_price",
        expr("coalesce(object_info, '') AS subject"),
        parse_iso_timestamp(col("collecting_finished_at")).alias("collecting_end"),
        expr("nullif(get(customers, 0), '') AS customer_inn"),
    )


def is_biddable(rules: Rules) -> Column:
    """Check whether a notice is open for bids, has a purchase number and has a start price within the price band."""
    return expr(f"stage = {OPEN_STAGE} AND purchase_number <> ''") & in_price_band(
        "max_price", rules
    )


def validate_notices(notices: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return one parsed row per arrival, with a `reject_reason` if it is invalid for monitoring."""
    reject_reason = (
        when(expr("coalesce(purchase_number, '') = ''"), "no_number")
        .when(isnull("max_price") | ~in_price_band("max_price", rules), "price")
        .when(expr("coalesce(collecting_finished_at, '') = ''"), "no_deadline")
        .when(isnull("collecting_end"), "bad_deadline")
    )
    validated = parse_notices(notices).withColumn("reject_reason", reject_reason)
    return validated.drop(
        "polled_at", "stage", "published_at", "collecting_finished_at"
    ).distinct()


def get_latest_notices(notices: DataFrame) -> DataFrame:
    """Return the latest parsed notice for each tender."""
    keyed_notices = notices.filter("purchase_number <> ''")
    return parse_notices(
        first_per_group(keyed_notices, ["purchase_number"], [desc("arrival_id")])
    )


def build_change_history(notices: DataFrame) -> DataFrame:
    """Collapse each tender's consecutive notices with the same stage, price and deadline into versions."""
    tracked_cols = ["stage", "max_price", "collecting_end"]
    snapshots = (
        parse_notices(notices.filter("purchase_number <> ''"))
        .select("purchase_number", "arrival_id", "polled_at", *tracked_cols)
        .distinct()
    )
    return (
        number_consecutive_runs(
            snapshots, "purchase_number", "arrival_id", tracked_cols
        )
        .groupBy(
            "purchase_number",
            col("stretch").cast("int").alias("version_no"),
            *tracked_cols,
        )
        .agg(
            F.min("arrival_id").alias("first_arrival_id"),
            count("*").alias("sightings"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
            expr("max(stretch = stretches) AS is_current"),
        )
    )


def detect_price_anomalies(
    notices: DataFrame, stats: DataFrame, z_threshold: int = 3
) -> DataFrame:
    """Find tenders priced over `z_threshold` standard deviations from their market's latest prior monthly mean."""
    # Each monthly baseline applies until the next month with statistics. A market has one row per month.
    baselines = (
        stats.filter(
            "classifier_type = 'ktru' AND avg_price IS NOT NULL AND stddev_price > 0"
        )
        .selectExpr(
            "region_code",
            "classifier_code AS ktru_code",
            "period_month",
            "avg_price",
            "stddev_price",
        )
        .withColumn(
            "next_month",
            lead("period_month").over(
                Window.partitionBy(*MARKET_KEY).orderBy("period_month")
            ),
        )
    )
    tenders = (
        get_latest_notices(notices)
        .filter("max_price > 0")
        .withColumn("month", truncate_to_month("published_at"))
    )
    return (
        join_dimension(
            explode_distinct(tenders, "ktru_codes", "ktru_code"), baselines, MARKET_KEY
        )
        .filter("period_month < month AND (next_month IS NULL OR next_month >= month)")
        .filter(expr("abs(max_price - avg_price)") > col("stddev_price") * z_threshold)
        .selectExpr(
            "purchase_number",
            "ktru_code",
            "region_code",
            "max_price",
            "period_month",
            "avg_price",
            "double(max_price - avg_price) / double(stddev_price) AS z_score",
        )
    )
