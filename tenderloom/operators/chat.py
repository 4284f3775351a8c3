"""Message parsing, reply routing and session memory for the chat assistant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    substring,
    when,
)

from tenderloom.functions.documents import DOCUMENT, Json, with_parsed_json
from tenderloom.functions.text import null_if_empty
from tenderloom.operators.ranking import top_n_per_group
from tenderloom.settings import Rules

# Channel identifiers, and defaults for a missing session, chat ID or answer.
MESSENGER = "telegram"
WEB_CHAT = "chat_ui"
MESSENGER_SESSION_PREFIX = "tg_"
DEFAULT_SESSION = "chat_ui_default"
UNKNOWN_CHAT = "unknown"
NO_ANSWER = "No answer"
ELLIPSIS = "..."


def _parse_payloads(traffic: DataFrame, direction: str) -> DataFrame:
    payloads = (
        traffic.filter(col("direction") == direction)
        .select("item_id", "payload")
        .distinct()
    )
    return with_parsed_json(payloads, "payload")


def _parse_chat_id(field: Json) -> Column:
    """Parse a chat ID as a string without losing precision. An empty string or numeric 0 becomes null."""
    text = null_if_empty(field.text())
    is_zero = text.try_cast("double").eqNullSafe(0) & ~field.is_string()
    return when(~is_zero, text)


def normalize_messages(traffic: DataFrame) -> DataFrame:
    """Extract the session ID, chat ID and text of each incoming update. Malformed payloads still produce a row."""
    messages = _parse_payloads(traffic, "update").select(
        "item_id",
        coalesce(
            _parse_chat_id(DOCUMENT["message"]["chat"]["id"]), lit(UNKNOWN_CHAT)
        ).alias("chat_id"),
        coalesce(DOCUMENT["message"]["text"].text(), lit("")).alias("text"),
    )
    session_id = concat(lit(MESSENGER_SESSION_PREFIX), "chat_id")
    return messages.select(
        "item_id",
        session_id.alias("session_id"),
        lit(MESSENGER).alias("source"),
        "chat_id",
        "text",
    )


def merge_incoming_questions(traffic: DataFrame, questions: DataFrame) -> DataFrame:
    """Union the deduplicated user messages from both feeds, each with its `feed`, `item_id` and `asked_at`."""
    timestamps = (
        traffic.filter("direction = 'update'")
        .selectExpr("item_id", "logged_at AS asked_at")
        .distinct()
    )
    updates = (
        normalize_messages(traffic)
        .join(timestamps, "item_id")
        .withColumn("feed", lit("chat_traffic"))
    )
    chat_questions = questions.withColumnRenamed("question_id", "item_id").withColumn(
        "feed", lit("chat_questions")
    )
    return _with_default_session(updates.unionByName(chat_questions.distinct())).fillna(
        {"text": ""}
    )


def format_for_channel(replies: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Normalize each reply's `source`, `chat_id` and `text`. Only messenger replies have a chat ID and a length limit."""
    is_messenger = col("source").eqNullSafe(MESSENGER)
    truncated = concat(
        substring("text", 1, rules.messenger_limit - len(ELLIPSIS)), lit(ELLIPSIS)
    )
    exceeds_limit = is_messenger & (length("text") > rules.messenger_limit)
    return replies.withColumns(
        {
            "source": when(is_messenger, MESSENGER).otherwise(WEB_CHAT),
            "chat_id": when(is_messenger, col("chat_id")),
            "text": when(exceeds_limit, truncated).otherwise(col("text")),
        }
    )


def route_replies(traffic: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Parse the assistant's replies and format each for its channel."""
    text_fields = [
        null_if_empty(DOCUMENT[field].text()) for field in ("output", "text")
    ]
    replies = _parse_payloads(traffic, "reply").select(
        "item_id",
        DOCUMENT["source"].text().alias("source"),
        _parse_chat_id(DOCUMENT["chatId"]).alias("chat_id"),
        coalesce(*text_fields, lit(NO_ANSWER)).alias("text"),
    )
    return format_for_channel(replies, rules)


def _with_default_session(history: DataFrame) -> DataFrame:
    return history.withColumn(
        "session_id", coalesce(null_if_empty("session_id"), lit(DEFAULT_SESSION))
    )


def _get_latest_messages(messages: DataFrame, rules: Rules) -> DataFrame:
    return top_n_per_group(
        messages, ["session_id"], [desc("seq")], rules.memory_messages
    )


def session_context(history: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the latest messages of each session, numbered from oldest to newest in `place`."""
    position = row_number().over(Window.partitionBy("session_id").orderBy("seq"))
    latest = _get_latest_messages(_with_default_session(history), rules)
    return latest.select(
        "seq", "session_id", position.alias("place"), "message", "created_at"
    )


def update_session_memory(
    new_messages: DataFrame, previous_state: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return a state row per session with new messages: its total message count and its latest messages as two arrays.

    `previous_state` holds the state rows from before this batch. Messages may arrive out of order.
    """
    messages = _with_default_session(new_messages).select(
        "session_id", "seq", "message"
    )
    matched_state = previous_state.join(
        messages.select("session_id").distinct(), "session_id", "left_semi"
    )
    stored_messages = matched_state.selectExpr(
        "session_id", "inline(arrays_zip(memory_seqs, memory))"
    )
    message_counts = matched_state.select("session_id", "messages_seen").union(
        messages.selectExpr("session_id", "1")
    )
    updated_memory = (
        _get_latest_messages(messages.union(stored_messages), rules)
        .groupBy("session_id")
        .agg(sort_array(collect_list(struct("seq", "message"))).alias("kept"))
        .selectExpr("session_id", "kept.seq AS memory_seqs", "kept.message AS memory")
    )
    return (
        message_counts.groupBy("session_id")
        .agg(F.sum("messages_seen").alias("messages_seen"))
        .join(updated_memory, "session_id")
    )
