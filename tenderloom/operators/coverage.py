"""Collection progress tracking for the contract feed. A slice is one region in one month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, last_day

from tenderloom.functions.times import month_series
from tenderloom.operators.ranking import top_n_rows
from tenderloom.schemas import SLICE_KEY
from tenderloom.settings import Rules


def build_collection_grid(spark: SparkSession, rules: Rules = Rules()) -> DataFrame:
    """Build one row for each region and month to collect."""
    regions = spark.range(1, rules.last_region + 1, numPartitions=1).selectExpr(
        "cast(id AS int) AS region_code"
    )
    months = explode(month_series(rules.first_month, rules.last_month))
    return regions.withColumn("month_start", months).withColumn(
        "month_end", last_day("month_start")
    )


def compute_slice_counts(parsed_pages: DataFrame) -> DataFrame:
    """Compute `records_collected` (including refetches) and `last_page` per slice from parsed HTTP 200 pages."""
    successful_pages = parsed_pages.filter("status_code = 200").selectExpr(
        "*", "coalesce(array_size(records), 0) AS size"
    )
    return merge_slice_counts(
        successful_pages.selectExpr(
            *SLICE_KEY,
            "size AS records_collected",
            "struct(page_skip, page_id, size) AS last_page",
        )
    )


def merge_slice_counts(slice_counts: DataFrame) -> DataFrame:
    """Merge partial counts from separate sets of pages into one row per slice."""
    return slice_counts.groupBy(*SLICE_KEY).agg(
        F.sum("records_collected").alias("records_collected"),
        F.max("last_page").alias("last_page"),
    )


def collection_progress(slice_counts: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Compute the collection status of every slice in the grid.

    A slice is done once its highest-offset page is not full; until then `current_skip` is the next
    offset to fetch. It is `truncated` when that offset exceeds the feed's pagination limit.
    """
    return (
        build_collection_grid(slice_counts.sparkSession, rules)
        .join(slice_counts, SLICE_KEY, "left")
        .withColumn("is_full", col("last_page.size") == rules.page_size)
        .selectExpr(
            *SLICE_KEY,
            "month_end",
            "coalesce(last_page.page_skip + if(is_full, last_page.size, 0), 0) AS current_skip",
            "if(NOT is_full, 'done', 'pending') AS status",
            "coalesce(records_collected, 0) AS records_collected",
        )
        .selectExpr(
            "*",
            f"status = 'pending' AND current_skip > {rules.offset_ceiling:d} AS truncated",
        )
    )


def collection_backlog(progress: DataFrame, max_slices: int = 10) -> DataFrame:
    """Return the pending slices to fetch next, lowest offset first so that all slices advance evenly."""
    pending = progress.filter("status = 'pending'").select(
        *SLICE_KEY, "current_skip", "records_collected"
    )
    return top_n_rows(pending, ["current_skip", *SLICE_KEY], max_slices)


def collection_summary(progress: DataFrame) -> DataFrame:
    """Count the slices and collected records per status."""
    return progress.groupBy("status").agg(
        count("*").alias("slices"), F.sum("records_collected").alias("records")
    )
