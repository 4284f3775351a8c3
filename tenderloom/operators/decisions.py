"""User decisions on tracked tenders, submitted as hashtags in chat messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    regexp_extract,
    struct,
)

from tenderloom.functions.text import extract_digit_sequences
from tenderloom.schemas import PURCHASE_NUMBER_DIGITS

DECISIONS = ("reviewed", "bid", "skip")

_DECISION_TAG_PATTERN = rf"(?i)#({'|'.join(DECISIONS)})(?![\p{{L}}\p{{N}}])"


def extract_tagged_decisions(questions: DataFrame) -> DataFrame:
    """Return one row per tagged message and `purchase_number` it mentions, with the first decision tag as `decision`."""
    tagged = questions.filter(col("text").contains("#")).select(
        "question_id",
        "asked_at",
        "session_id",
        lower(regexp_extract("text", _DECISION_TAG_PATTERN, 1)).alias("decision"),
        explode(extract_digit_sequences(col("text"), PURCHASE_NUMBER_DIGITS)).alias(
            "purchase_number"
        ),
    )
    return tagged.filter("decision <> ''").distinct()


def apply_decisions(active: DataFrame, decisions: DataFrame) -> DataFrame:
    """Update each tracked tender's status to its latest decision, if it has one.

    Adds `previous_status`, the `decisions` count, `decided_at` and `decided_by` (the session ID).
    """
    latest = F.max(struct("asked_at", "question_id", "decision", "session_id")).alias(
        "latest"
    )
    latest_decisions = decisions.groupBy("purchase_number").agg(
        count("*").alias("decisions"), latest
    )
    column_updates = {
        "previous_status": col("status"),
        "status": coalesce("latest.decision", "status"),
        "decisions": coalesce("decisions", lit(0)),
        "decided_at": col("latest.asked_at"),
        "decided_by": col("latest.session_id"),
    }
    return (
        active.join(latest_decisions, "purchase_number", "left")
        .withColumns(column_updates)
        .drop("latest")
    )
