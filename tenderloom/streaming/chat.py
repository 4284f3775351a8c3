"""Streaming job that maintains the assistant's chat memory."""

from pyspark.sql import DataFrame, SparkSession

from tenderloom.operators.chat import update_session_memory
from tenderloom.settings import Run
from tenderloom.sources.inputs import stream_input
from tenderloom.sources.store import Step, Store
from tenderloom.streaming.runner import TriggerConfig, run_stream

_MEMORY_SCHEMA = "session_id string, messages_seen bigint, memory_seqs array<bigint>, memory array<string>"


def stream_chat_memory(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert each session's latest messages into `chat_memory` as they arrive, and return the table.

    State is stored in the table. A keyed stateful operator would shuffle all of a busy session's
    messages to one task, whereas here each input partition emits only its latest few.
    """

    def upsert_batch(messages: DataFrame, store: Store, step: Step) -> None:
        existing_memory = store.read_or_empty("chat_memory", _MEMORY_SCHEMA)
        step.upsert(
            "chat_memory",
            update_session_memory(messages, existing_memory, run.rules),
            ["session_id"],
        )

    store = Store(spark, data_dir, run.store_dir)
    messages = stream_input(spark, data_dir, "chat_history", pace.files_per_batch)
    return run_stream(
        "stream_chat_memory", messages, upsert_batch, store, pace
    ).read_or_empty("chat_memory", _MEMORY_SCHEMA)
