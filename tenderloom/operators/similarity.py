"""Match tenders to contracts by the Jaccard similarity of their subjects' word sets.

Subjects are short and repetitive, so a typical tender matches a fixed fraction of all contracts
and enumerating all similar pairs would be quadratic. The search therefore has two passes:

1. A linear, approximate pass compares each tender with a few subjects per signature. It has no
   recall guarantee and only gives a lower bound on the tender's best similarity.
2. An exact pass finds every subject that exceeds that bound by more than the tolerance, or every
   comparable subject if the tender still has too few matches. A higher bound makes this pass cheaper.

Each tender therefore gets the requested number of matches, or all of them if fewer exist.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tenderloom.functions.text import extract_words
from tenderloom.operators.joins import fits_broadcast, join_dimension, filter_by_keys
from tenderloom.operators.ranking import SortOrder, top_n_per_group
from tenderloom.session import materialize, materialize_with_metrics

# Subjects of up to this many words get one signature for each way of deleting at most two words.
_SHORT_SUBJECT_WORDS = 16

# Longer subjects, and those that can be within two words of them, get MinHash signatures.
# Narrow sketches favor recall of weak matches; wide sketches select close matches.
_LONG_SUBJECT_WORDS = _SHORT_SUBJECT_WORDS - 1
_SKETCH_WIDTHS = (2, 4, 8, 16) * 8

# Sets are joined on logarithmic size buckets, with this many buckets per doubling in size.
_SIZE_CLASSES = 5

# Salt frequent words into buckets of about this many subjects, since skew handling cannot detect join output skew.
_SUBJECTS_PER_PART = 4096

# Prevents floating-point error from excluding a pair that meets a bound exactly.
_EPSILON = 1e-9


def comparable_contracts(
    active_purchases: DataFrame,
    contracts: DataFrame,
    top_n: int = 5,
    min_similarity: float = 0.6,
    tolerance: float = 0.1,
) -> DataFrame:
    """Return up to `top_n` priced contracts from other tenders for each tracked tender, with their `similarity`.

    The best match returned is always within `tolerance` of the true best similarity.
    """
    tenders = materialize(
        _with_word_set(active_purchases).select("purchase_number", "words")
    )
    subjects = materialize(_deduplicate_subjects(contracts, top_n))
    approx_matches = materialize(
        _select_top_matches(
            _filter_by_similarity(
                _match_by_signature(tenders, subjects, top_n), min_similarity
            ),
            top_n,
        )
    )

    threshold = when(count("*") == top_n, F.max("similarity") + tolerance)
    queries = materialize(
        tenders.join(
            approx_matches.groupBy("purchase_number").agg(threshold.alias("floor")),
            "purchase_number",
            "left",
        )
        .fillna({"floor": min_similarity})
        .filter(col("floor") <= 1)
        .selectExpr(
            "purchase_number",
            "words AS wanted",
            "floor",
            "xxhash64(words, floor) AS search_id",
        )
    )
    candidates = _match_by_prefix(
        queries.drop("purchase_number").distinct(), subjects, min_similarity
    )
    top_candidates = _prune_candidates(
        _filter_by_similarity(candidates, min_similarity),
        ["search_id"],
        _similarity_order(),
        top_n,
    )
    exact_pass_matches = join_dimension(
        queries, top_candidates.drop("wanted"), ["search_id"]
    ).select(*approx_matches.columns)
    return _select_top_matches(
        approx_matches.union(exact_pass_matches).distinct(), top_n
    ).select("purchase_number", "reg_num", "price", "similarity")


def _with_word_set(df: DataFrame) -> DataFrame:
    """Tokenize each subject into `words`, a sorted set of 64-bit hashes, dropping rows with no words."""
    non_empty_df = df.filter(col("subject").rlike(r"[\p{L}\p{N}]"))
    hashes = transform(extract_words("subject"), lambda word: xxhash64(word))
    return non_empty_df.withColumn("words", sort_array(array_distinct(hashes)))


def _prune_candidates(
    candidates: DataFrame, key_cols: list[str], order_by: SortOrder, top_n: int
) -> DataFrame:
    """Keep enough contracts per key to still find the first `top_n` after excluding any single tender."""
    top_per_tender = top_n_per_group(
        candidates, [*key_cols, "awarded_under"], order_by, top_n
    )
    return top_n_per_group(top_per_tender, key_cols, order_by, 2 * top_n).drop("place")


def _deduplicate_subjects(contracts: DataFrame, top_n: int) -> DataFrame:
    """Return one row per distinct set of `words`, with its latest contracts collected in `offers`."""
    candidates = _with_word_set(contracts.filter("price > 0")).selectExpr(
        "xxhash64(words) AS subject_id",
        "words",
        "reg_num",
        "price",
        "published_at",
        "purchase_number AS awarded_under",
    )
    return (
        _prune_candidates(
            candidates,
            ["subject_id", "words"],
            [desc("published_at"), "reg_num"],
            top_n,
        )
        .groupBy("subject_id", "words")
        .agg(
            expr(
                "collect_list(struct(reg_num, price, published_at, awarded_under)) AS offers"
            )
        )
    )


def _explode_signatures(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `signature` of its `words`."""
    # A set's signature is the XOR of its word hashes, so XOR with a word removes it and XOR with 0 is a no-op.
    deletion_signatures = (
        df.filter(f"size(words) <= {_SHORT_SUBJECT_WORDS}")
        .selectExpr("*", "aggregate(words, 0L, (all, word) -> all ^ word) AS whole")
        .selectExpr("*", "posexplode(array_prepend(words, 0L)) AS (position, first)")
        .selectExpr(
            "*",
            "explode(array_prepend(slice(words, 1, greatest(position - 1, 0)), 0L)) AS second",
        )
        .selectExpr(*df.columns, "whole ^ first ^ second AS signature")
    )
    minhash_signatures = (
        df.filter(f"size(words) >= {_LONG_SUBJECT_WORDS}")
        .selectExpr("*", f"posexplode(array{_SKETCH_WIDTHS}) AS (seed, width)")
        .selectExpr(
            *df.columns,
            "xxhash64(slice(sort_array(transform(words, word -> xxhash64(word, seed))), 1, width)) AS signature",
        )
    )
    return deletion_signatures.union(minhash_signatures)


def _match_by_signature(
    tenders: DataFrame, subjects: DataFrame, top_n: int
) -> DataFrame:
    """Pair tenders with the shortest subjects sharing each signature, which tend to be the most similar."""
    tender_signatures = _explode_signatures(tenders).select(
        "purchase_number", "signature"
    )
    subject_signatures = _explode_signatures(subjects).selectExpr(
        "signature", "subject_id", "size(words) AS size"
    )
    shortest_subjects = top_n_per_group(
        filter_by_keys(subject_signatures, tender_signatures, ["signature"]),
        ["signature"],
        ["size", "subject_id"],
        top_n + 1,
    )
    pairs = (
        join_dimension(
            tender_signatures.hint("merge"), shortest_subjects, ["signature"]
        )
        .select("purchase_number", "subject_id")
        .distinct()
    )
    return join_dimension(
        pairs.join(tenders.withColumnRenamed("words", "wanted"), "purchase_number"),
        subjects,
        ["subject_id"],
    )


def _match_by_prefix(
    queries: DataFrame, subjects: DataFrame, min_similarity: float
) -> DataFrame:
    """Pair each query's `wanted` set with every subject that could meet its similarity threshold (`floor`).

    With words globally ordered by ascending frequency, two similar sets must share a word in their
    prefixes, and every word before the first shared one is a mismatch. These are the prefix and
    positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
    (2008). Only sets of compatible size are joined, and a bitmask filter prunes most pairs before
    the full word sets are joined back.
    """
    subject_words = _explode_words(subjects, ["subject_id"], "words")
    frequencies = materialize(subject_words.groupBy("word").count())

    def select_prefix_words(
        words: DataFrame, key_col: str, threshold: Column
    ) -> DataFrame:
        """Keep words whose suffix length (`left`, including the word itself) can still meet the threshold."""
        suffix_length = (
            col("size")
            + 1
            - row_number().over(Window.partitionBy(key_col).orderBy("count", "word"))
        )
        num_salt_buckets = ceil(col("count") / _SUBJECTS_PER_PART)
        ranked = join_dimension(words, frequencies, ["word"], "left").withColumns(
            {"left": suffix_length, "parts": num_salt_buckets}
        )
        return ranked.filter(col("left") >= col("size") * (threshold - _EPSILON))

    def get_size_bucket(size: Column) -> Column:
        return floor(log2(size) * _SIZE_CLASSES)

    size = col("size")
    threshold = col("floor") - _EPSILON
    index = select_prefix_words(subject_words, "subject_id", lit(min_similarity))
    index = index.withColumns(
        {"size_class": get_size_bucket(size), "part": pmod("subject_id", "parts")}
    )
    probes, metrics = materialize_with_metrics(
        select_prefix_words(
            _explode_words(queries, ["search_id", "floor"], "wanted"),
            "search_id",
            col("floor"),
        )
        .withColumn(
            "size_class",
            explode(
                sequence(
                    get_size_bucket(size * threshold), get_size_bucket(size / threshold)
                )
            ),
        )
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .withColumnsRenamed(
            {name: f"wanted_{name}" for name in ("size", "mask", "left")}
        ),
        rows=count("*"),
    )
    # The planner cannot estimate explode fan-out, so choose the join strategy from the actual row count.
    probes = probes.hint(
        "broadcast"
        if fits_broadcast(metrics["rows"], 64 * metrics["rows"])
        else "merge"
    )
    max_overlap = "least(left, wanted_left, (size + wanted_size - bit_count(mask ^ wanted_mask)) div 2)"
    max_similarity = expr(f"{max_overlap} / (size + wanted_size - {max_overlap})")
    candidates = index.join(probes, ["word", "size_class", "part"]).filter(
        max_similarity >= threshold
    )
    pairs = candidates.select("search_id", "subject_id").distinct()
    return join_dimension(
        join_dimension(pairs, queries.drop("floor"), ["search_id"]),
        subjects,
        ["subject_id"],
    )


def _explode_words(df: DataFrame, key_cols: list[str], words_col: str) -> DataFrame:
    """Explode each set into one narrow row per `word`, with the set's `size` and `mask`.

    Each word sets one bit of a 64-bit mask, so the Hamming distance between two masks is a lower
    bound on the number of words in which the sets differ.
    """
    mask_expr = f"aggregate({words_col}, 0L, (mask, word) -> mask | shiftleft(1L, int(word & 63))) AS mask"
    sets_with_masks = df.selectExpr(
        *key_cols, words_col, f"size({words_col}) AS size", mask_expr
    )
    return sets_with_masks.selectExpr(
        *key_cols, "size", "mask", f"explode({words_col}) AS word"
    )


def _filter_by_similarity(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Keep pairs whose exact Jaccard `similarity` meets the threshold, and explode them into contracts."""
    return (
        pairs.withColumn("shared", expr("size(array_intersect(wanted, words))"))
        .withColumn(
            "similarity", expr("shared / (size(wanted) + size(words) - shared)")
        )
        .filter(col("similarity") >= min_similarity)
        .selectExpr("* EXCEPT (words, offers, shared)", "inline(offers)")
    )


def _similarity_order() -> list[Column | str]:
    return [desc("similarity"), desc("published_at"), "reg_num"]


def _select_top_matches(matches: DataFrame, top_n: int) -> DataFrame:
    non_self_matches = matches.filter("awarded_under IS DISTINCT FROM purchase_number")
    top_matches = top_n_per_group(
        non_self_matches, ["purchase_number"], _similarity_order(), top_n
    )
    return top_matches.select(
        "purchase_number",
        "reg_num",
        "price",
        "similarity",
        "published_at",
        "awarded_under",
    )
