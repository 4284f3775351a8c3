"""Corpus preprocessing pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. All stages except the last preserve their input columns, regardless
of name. Null text is treated as empty, a null language uses the default threshold, and null ids sort
last. Duplicate rows are removed by the third stage. Empty tables produce an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tenderloom import start_session
from tenderloom.llm.decontamination import drop_contaminated
from tenderloom.llm.line_dedup import deduplicate_lines
from tenderloom.llm.queries import tokenize_with_digests, toxicity_model
from tenderloom.llm.simhash import drop_near_duplicates
from tenderloom.llm.tables import read_table, save
from tenderloom.llm.toxicity import drop_toxic


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines. Documents with no remaining lines are kept with empty text."""
    return deduplicate_lines(docs, similarity=0.8)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return digests of its token ids and decoded bytes. Null text has no tokens."""
    return tokenize_with_digests(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("byte_level_bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = save(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    folders = parser.parse_args()
    run(start_session(), folders.tables).write.parquet(folders.output)
