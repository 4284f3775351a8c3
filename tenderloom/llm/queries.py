"""Each operator applied, with its production parameters, to the whole tables in a folder.

The tables are `documents`, `labels`, `benchmark` and `embeddings`, each as `<name>.parquet`.
Tokenizer files are taken from `tokenizer_dir`, or else from the folder that TOKENIZER_DIR names.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    sha2,
    size,
)

from tenderloom.llm.byte_bpe import BytePairCodec, encode_and_decode
from tenderloom.llm.decontamination import find_contamination
from tenderloom.llm.language_model import score_documents, train_language_model
from tenderloom.llm.licenses import scan_licenses, train_license_model
from tenderloom.llm.line_dedup import deduplicate_lines_with_stats
from tenderloom.llm.pivot_search import quantize, top_inner_products
from tenderloom.llm.repeated_passages import remove_repeated_passages
from tenderloom.llm.simhash import find_near_duplicate_groups
from tenderloom.llm.tables import read_table
from tenderloom.llm.token_counts import UnigramVocabulary, count_tokens
from tenderloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
UNIGRAM_PIECES = "piece_bpe_32k.model"

_TOXICITY_FOLDS = 4
_LANGUAGE_MODEL_FOLDS = 7
_HELD_OUT_FOLD = 2


def held_out(folds: int) -> Column:
    """Whether a document is in the one fold of so many from which nothing is learned. One without an id is not."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(_HELD_OUT_FOLD)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """The path of a tokenizer's file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """The model that the labels of three quarters of the documents teach."""
    return train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(_TOXICITY_FOLDS))
    )


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Per document its number of BPE tokens, SHA-256 digests of the ids and of their decoding, and the ids."""
    codec = BytePairCodec.from_file(get_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir))
    return encode_and_decode(docs.select("doc_id", "text"), codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with the decisions of the default threshold and of its language's."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(spark, docs, data_dir)
    predicted = (col("score") >= model.default_threshold).cast("int").alias("predicted")
    fold = held_out(_TOXICITY_FOLDS).alias("held_out")
    return score_toxicity(docs, model).select(
        "doc_id", fold, "score", predicted, "threshold", "rejected"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document its probability under a language model learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    fold = held_out(_LANGUAGE_MODEL_FOLDS)
    scores = score_documents(docs, train_language_model(docs.filter(~fold)))
    return scores.select("doc_id", fold.alias("held_out"), *scores.columns[1:])


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the licences that each document declares, with the paragraphs that do."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id", "license", "licenses", "notices"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document its SimHash fingerprint in hexadecimal, and its group of near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's tokens under the best unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path(UNIGRAM_PIECES, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "n_tokens"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document's text without the lines that resemble earlier ones."""
    cleaned = deduplicate_lines_with_stats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for every document which items of the benchmark it contains."""
    found = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return found.select("doc_id", "contaminated", "item_ids", "similarity")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(col("embedding"), 256)
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again, and give digests of both."""
    return tokenize_with_digests(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell how much of every document lies in passages that occur twice, and give a digest of the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
