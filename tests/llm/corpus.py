"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "ji",
    "ko",
    "lé",
    "mu",
    "ño",
    "pa",
    "ri",
    "su",
    "tü",
    "ve",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "text_hash",
    "row",
    "rows",
    "line",
    "lines",
    "words",
    "at",
    "tiles",
    "root",
    "count",
    "a.b",
]


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words, with little overlap between different seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed: int, word_count: int) -> str:
    return " ".join(random_words(seed, word_count))


def make_edge_case_rows() -> Rows:
    """Return rows covering null, empty, blank, very long and duplicate texts, a duplicate row, and reused and null ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c \n"),
        (904, "One"),
        (905, "İstanbul ÉCOLE Straße 😀 a b c\x1cd \x00 it's  12,5\r\n\n  x"),
        (906, random_text(906, 20_000)),
        (907, "z" * 30_000),
        (908, random_text(908, 60)),
        (909, random_text(908, 60)),
        (910, random_text(910, 60)),
        (910, random_text(910, 60)),
        (911, random_text(911, 60)),
        (911, random_text(912, 60)),
        (None, random_text(913, 60)),
        (-5, random_text(914, 60)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame with a null `lang` and columns that collide with the operators' internal ones."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(3)
    return df.select(
        "*",
        lit(None).cast("string").alias("lang"),
        *[lit("own").alias(name) for name in CONFLICTING_COLUMNS],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns in a deterministic order, asserting that the conflicting columns are unchanged."""
    rows = df.collect()
    assert all(
        row[name] == "own"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name in df.columns
    )
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
