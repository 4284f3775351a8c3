"""Score documents with a gated recurrent language model and a unigram baseline.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each document.
The network predicts the most frequent words directly. Other words are grouped into classes by byte
prefix, and each class's probability is split among its words in proportion to their smoothed counts.
The model is therefore a normalized distribution over all training words, with some probability mass
reserved for unseen words.

Counting and training use every training document. Each task trains its own replica of the network,
and the replicas are averaged periodically. Only frequent word counts are broadcast; the rest are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from tenderloom.llm.adam import Adam
from tenderloom.llm.arrays import (
    VECTOR_SLICE_SCHEMA,
    to_list_array,
    split_words,
    to_vector_slices,
)
from tenderloom.llm.documents import sanitized_text
from tenderloom.llm.recurrent import RecurrentNetwork
from tenderloom.llm.tables import MaterializedTable, save, sum_vectors
from tenderloom.llm.workers import prepare_workers
from tenderloom.operators.joins import join_dimension

# Words are never empty, so the empty string can represent the end token in the counts table.
_END_TOKEN = b""

_PREFIX_BYTES = 3

# Larger chunks produce fewer partial counts and let the network process more texts per step.
_BATCHES_PER_CHUNK = 4

# Fractions of the documents after which replicas are averaged: more often early on, while weights change quickly.
_AVERAGING_SCHEDULE = (0, 1 / 16, 1 / 4, 1)

# Weight updates are summed as integer multiples of this unit, so the sum is independent of task order.
_WEIGHT_UNIT = 2.0**-12


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model size, training hyperparameters and the broadcast size limit for word counts."""

    predicted_words: int = 1791
    beginnings: int = 511
    dimensions: int = 12
    hidden: int = 16
    window: int = 12
    epochs: int = 1
    learning_rate: float = 0.01
    broadcast_bytes: int = 8 * 2**20
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary and word counts broadcast to each task.

    Token IDs cover the `predicted` words, then the prefix classes in `beginnings`, then a fallback class
    for all other prefixes. `masses` holds each token's smoothed count. `frequent` lists the words whose
    `counts` are included in the broadcast.
    """

    predicted: pa.BinaryArray
    beginnings: pa.BinaryArray
    masses: np.ndarray
    frequent: pa.BinaryArray
    counts: np.ndarray

    def tokens(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the token ID of each word."""
        prefix_indices = pc.index_in(
            pc.binary_slice(words, 0, _PREFIX_BYTES), self.beginnings
        )
        prefix_token_ids = pc.add(
            prefix_indices.fill_null(len(self.beginnings)), len(self.predicted)
        )
        return (
            pc.coalesce(pc.index_in(words, self.predicted), prefix_token_ids)
            .to_numpy()
            .astype(np.int32)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its broadcast `Lexicon` and the counts of rare words excluded from the broadcast."""

    network: RecurrentNetwork
    lexicon: Broadcast
    rare_counts: DataFrame
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Train on the full text of every row, including duplicates. Empty input produces a uniform model."""
    spark = prepare_workers(docs.sparkSession)
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word binary, n long")
    counts = save(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), tokens=F.sum("n")
    )
    is_frequent = (col("n") >= _find_count_cutoff(counts, settings.broadcast_bytes)) | (
        col("word") == _END_TOKEN
    )
    lexicon = _build_lexicon(counts.rows, is_frequent, settings)
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    network = RecurrentNetwork.from_frequencies(
        lexicon.masses, settings.dimensions, settings.hidden, settings.seed
    )
    for epoch in range(settings.epochs):
        split_key = pmod(xxhash64("doc_id", lit(epoch)), lit(2**20)) / 2**20
        for low, high in pairwise(_AVERAGING_SCHEDULE):
            network = _train_and_average(
                network,
                texts.filter((split_key >= low) & (split_key < high)),
                broadcast_lexicon,
                settings,
            )
    return LanguageModel(
        network,
        broadcast_lexicon,
        counts.rows.filter(~is_frequent),
        counts.measures["tokens"] or 0,
        counts.count,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each row.

    Both scores are log10 probabilities of the full text, including its end token: `score` uses the
    language model, and `base_score` uses a unigram model with add-one smoothing. `n_known` counts the
    tokens seen in training. Null or empty text is scored as a single end token.
    """
    prepare_workers(docs.sparkSession)
    scored = docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    ).mapInArrow(
        partial(_score_texts, network=model.network, lexicon=model.lexicon),
        "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<binary>",
    )
    scored = save(scored.withColumn("row", monotonically_increasing_id())).rows
    # Rare words were scored as unseen. A training count of n scales a word's probability by n + 1 in both models.
    rare_words = join_dimension(
        scored.select("row", explode("rare").alias("word")), model.rare_counts, ["word"]
    )
    corrections = rare_words.groupBy("row").agg(
        count("*").alias("rare_known"), F.sum(log10(col("n") + 1)).alias("gain")
    )
    correction = coalesce("gain", lit(0.0))
    unseen_log_prob = -math.log10(model.tokens + model.distinct_tokens + 1)
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(model.tokens).cast("long").alias("train_tokens"),
        (col("log_counts") + correction + col("n_tokens") * unseen_log_prob).alias(
            "base_score"
        ),
        (col("score") + correction).alias("score"),
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(pa.concat_batches, batched(batches, _BATCHES_PER_CHUNK))


def _read(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Tokenize texts and return the distinct words, each token's index into them, and the text offsets."""
    words = split_words(texts)
    encoded = words.values().dictionary_encode()
    word_indices = np.insert(
        encoded.indices.to_numpy(), words.bounds[1:], len(encoded.dictionary)
    )
    distinct_words = pa.concat_arrays([encoded.dictionary, pa.array([_END_TOKEN])])
    return distinct_words, word_indices, words.bounds + np.arange(len(words.bounds))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        words, word_indices, _ = _read(batch["text"])
        yield pa.record_batch(
            {"word": words, "n": np.bincount(word_indices, minlength=len(words))}
        )


def _find_count_cutoff(counts: MaterializedTable, byte_budget: int) -> int:
    """Return the lowest count, within a few percent, such that all words at or above it fit in `byte_budget`."""
    count_buckets = counts.rows.groupBy(floor(16 * log2("n")))
    bucket_sizes = count_buckets.agg(
        F.max("n").alias("most"), F.sum(octet_length("word") + 12).alias("bytes")
    )
    for bucket in sorted(bucket_sizes.collect(), key=lambda row: -row["most"]):
        byte_budget -= bucket["bytes"]
        if byte_budget < 0:
            return bucket["most"] + 1
    return 1


def _build_lexicon(
    counts: DataFrame, is_frequent: Column, settings: LanguageModelSettings
) -> Lexicon:
    frequent = (
        counts.filter(is_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    is_end = pc.equal(frequent["word"], _END_TOKEN)
    top_words = frequent.filter(pc.invert(is_end))[: settings.predicted_words]
    predicted = pa.array([_END_TOKEN, *top_words["word"].to_pylist()], pa.binary())

    tail_words = counts.filter(col("word") != _END_TOKEN)
    if len(top_words):
        last_word = top_words["word"][-1].as_py()
        last_count = top_words["n"][-1].as_py()
        tail_words = tail_words.filter(
            (col("n") < last_count)
            | (col("n") == last_count) & (col("word") > last_word)
        )
    prefixes = tail_words.groupBy(
        substring("word", 1, _PREFIX_BYTES).alias("beginning")
    )
    prefixes = save(prefixes.agg(F.sum(col("n") + 1).alias("mass")), mass=F.sum("mass"))
    top_prefixes = (
        prefixes.rows.orderBy(desc("mass"), "beginning")
        .limit(settings.beginnings)
        .toArrow()
    )
    prefix_masses = top_prefixes["mass"].to_numpy()
    fallback_mass = (prefixes.measures["mass"] or 0) - prefix_masses.sum()
    end_count = frequent.filter(is_end)["n"].to_numpy().sum()
    # Adding 1 smooths each word's count and reserves mass for unseen words in each prefix class.
    masses = 1 + np.concatenate(
        [[end_count], top_words["n"].to_numpy(), prefix_masses, [fallback_mass]]
    )
    words = frequent["word"].combine_chunks()
    return Lexicon(
        predicted,
        top_prefixes["beginning"].combine_chunks(),
        masses,
        words,
        frequent["n"].to_numpy(),
    )


def _train_and_average(
    network: RecurrentNetwork,
    texts: DataFrame,
    lexicon: Broadcast,
    settings: LanguageModelSettings,
) -> RecurrentNetwork:
    """Train one replica per partition and average the updates, weighted by each replica's token count."""
    updates = texts.mapInArrow(
        partial(_train_replica, network=network, lexicon=lexicon, settings=settings),
        VECTOR_SLICE_SCHEMA,
    )
    initial_weights = network.flattened()
    sums = sum_vectors(updates, len(initial_weights) + 1)
    return network.with_flattened(
        initial_weights + sums[:-1] * _WEIGHT_UNIT / max(1, sums[-1])
    )


def _train_replica(
    batches: Iterator[pa.RecordBatch],
    network: RecurrentNetwork,
    lexicon: Broadcast,
    settings: LanguageModelSettings,
) -> Iterator[pa.RecordBatch]:
    initial_weights = network.flattened()
    replica = network.with_flattened(initial_weights)
    tokens_seen = 0
    optimizer = Adam(replica.weights, damping=1e-5)
    for batch in _coalesce_batches(batches):
        words, word_indices, _ = _read(batch["text"])
        learning_rate = settings.learning_rate / math.sqrt(1 + tokens_seen / 2**18)
        replica.train(
            lexicon.value.tokens(words)[word_indices],
            optimizer,
            settings.window,
            learning_rate,
        )
        tokens_seen += len(word_indices)
    quantized_update = np.rint(
        (replica.flattened() - initial_weights) / _WEIGHT_UNIT
    ).astype(np.int64)
    yield to_vector_slices(np.append(quantized_update * tokens_seen, tokens_seen))


def _score_texts(
    batches: Iterator[pa.RecordBatch], network: RecurrentNetwork, lexicon: Broadcast
) -> Iterator[pa.RecordBatch]:
    vocab = lexicon.value
    for batch in _coalesce_batches(batches):
        words, word_indices, offsets = _read(batch["text"])
        token_ids = vocab.tokens(words)
        counts = np.append(vocab.counts, 0)[
            pc.index_in(words, vocab.frequent).fill_null(-1).to_numpy()
        ]
        in_class_log_probs = np.where(
            token_ids < len(vocab.predicted),
            0,
            np.log10((counts + 1) / vocab.masses[token_ids]),
        )
        rare_positions = np.flatnonzero((counts == 0)[word_indices])
        rare_offsets = rare_positions.searchsorted(offsets)
        network_log_probs = network.log_likelihoods(
            token_ids[word_indices], offsets
        ) / math.log(10)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(offsets) - np.diff(rare_offsets),
                "log_counts": np.add.reduceat(
                    np.log10(counts + 1)[word_indices], offsets[:-1]
                ),
                "score": network_log_probs
                + np.add.reduceat(in_class_log_probs[word_indices], offsets[:-1]),
                "rare": to_list_array(
                    words.take(word_indices[rare_positions]), rare_offsets
                ),
            }
        )
