"""Chat assistant jobs: message normalization, session context, question answering and reply routing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tenderloom.operators import assistant, chat
from tenderloom.operators.ranking import add_row_index
from tenderloom.plans.analyst import read_analytic_tables
from tenderloom.settings import Run
from tenderloom.sources.store import Store


def normalize_messages(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Parse raw incoming chat updates into session ID, chat ID and text."""
    return chat.normalize_messages(
        Store(spark, data_dir, run.store_dir).read("chat_traffic")
    )


def session_context(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return the latest messages of each session, which form the assistant's context."""
    return chat.session_context(
        Store(spark, data_dir, run.store_dir).read("chat_history"), run.rules
    )


def route_replies(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Publish the assistant's replies for delivery, partitioned by channel."""
    store = Store(spark, data_dir, run.store_dir)
    return store.publish(
        "replies",
        chat.route_replies(store.read("chat_traffic"), run.rules),
        partition_by=["source"],
    )


def answer_analyst_chat(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Answer all unanswered chat questions from the analytic tables, and return the answers.

    Questions come from the messenger's raw updates and from `chat_questions`, and are keyed by
    `feed` and `item_id`. Replies are partitioned by channel, and each question and answer is
    appended to its session's history.
    """
    store = Store(spark, data_dir, run.store_dir)
    step = store.step("answer_analyst_chat", run.run_id)
    if not step.done:
        history = store.read("chat_history")
        messages = chat.merge_incoming_questions(
            store.read("chat_traffic"), store.read("chat_questions")
        )
        answered = store.read_or_empty("chat_answers", "feed string, item_id bigint")
        unanswered = messages.join(answered, ["feed", "item_id"], "left_anti")
        questions = add_row_index(unanswered, ["asked_at", "feed", "item_id"], "turn")
        answers = assistant.answer_questions(
            questions, history, read_analytic_tables(store), run.as_of, run.rules
        )
        metrics = {
            "questions": count("*"),
            "understood": count_if(col("text") != assistant.HELP),
        }
        answers = step.append("chat_answers", answers, notes=["turn"], measures=metrics)
        replies = answers.select("feed", "item_id", "source", "chat_id", "text")
        step.replace("latest_replies", replies, partition_by=["source"])
        step.append(
            "chat_history", assistant.build_history_entries(history, answers, run.as_of)
        )
        step.commit()
    return step.written("chat_answers").drop("turn")
