import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import arrow_udf, lit, lpad

from tenderloom.llm.arrays import split_words, rebatch_by_key
from tenderloom.llm.tables import bounded_sample, save
from tenderloom.llm.workers import BATCH_BYTES, prepare_workers


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aZ é\n\t\x00\x1c", max_size=60)
        | st.text("ab", min_size=30, max_size=40),
        max_size=6,
    )
)
def test_split_words_matches_ascii_split_and_hashes_consistently(texts):
    expected = [text.encode().lower().split() for text in texts]
    words = split_words(pa.array(["cut off", *texts])[1:])
    values = words.values().to_pylist()
    assert values == sum(expected, [])
    assert np.diff(words.bounds).tolist() == [
        len(text_words) for text_words in expected
    ]
    assert (
        len(set(zip(values, words.hashes())))
        == len(set(values))
        == len(set(words.hashes()))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5)).map(sorted), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_by_key_keeps_groups_intact_and_adds_none_past_target_size(
    keys, batch_rows, target_rows
):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    keys_per_batch = [
        table["key"].to_pylist()
        for table in rebatch_by_key(batches, "key", target_rows)
    ]
    assert sum(keys_per_batch, []) == keys
    assert all(
        left[-1] != right[0] for left, right in zip(keys_per_batch, keys_per_batch[1:])
    )
    assert all(
        batch_keys.index(batch_keys[-1]) < target_rows for batch_keys in keys_per_batch
    )


def test_worker_batch_size_is_bounded(spark):
    texts_df = (
        prepare_workers(spark)
        .range(300, numPartitions=1)
        .select(lpad("id", 100_000, "x").alias("text"))
    )
    mapped_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long"
    )
    batch_bytes_udf = arrow_udf(
        lambda values: pa.array([values.nbytes] * len(values)), "long"
    )
    for sizes_df in (mapped_df, texts_df.select(batch_bytes_udf("text"))):
        assert max(size for size, in sizes_df.collect()) < 1.1 * BATCH_BYTES


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5000, numPartitions=count), "id", 40).collect()
        for count in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_broadcasts_only_tables_with_small_measured_size(spark):
    small = save(spark.range(10))
    large = save(spark.range(10), extra_bytes=lit(2**24))
    assert small.sized is not small.rows and large.sized is large.rows
