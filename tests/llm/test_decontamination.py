import math
import re
from collections import Counter

import pytest
import xxhash

from tenderloom.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    random_text,
    collect_sorted_rows,
    random_words,
)

SCHEMA = "item_id long, text string"
QUESTION_PREFIX = "which of the following statements is true about "
ITEMS = list(
    enumerate(
        [
            random_text(1, 14),
            random_text(2, 60),
            QUESTION_PREFIX + random_text(3, 30),
            QUESTION_PREFIX + random_text(4, 30),
            random_text(5, 150),
        ],
        1,
    )
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").upper().lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def fingerprint(shingle_counts):
    hashes = []
    for shingle in shingle_counts.elements():
        digest = 42
        for word in shingle:
            digest = xxhash.xxh64_intdigest(word.encode(), digest)
        hashes.append(digest)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def brute_force(rows, radius):
    """Yield each row's id, matching item ids and highest similarity by comparing every item at every offset."""
    items = {item_id: Counter(shingles(text)) for item_id, text in ITEMS}
    item_frequency = Counter(shingle for item in items.values() for shingle in item)

    def total_weight(bag):
        return sum(
            count
            * round(1024 * math.log1p(len(items) / max(1, item_frequency[shingle])))
            for shingle, count in bag.items()
        )

    for doc_id, text in rows:
        doc_shingles, matches = shingles(text), {}
        for item_id, item in items.items():
            for start in range(
                len(doc_shingles) - item.total() + 1
                if item.keys() & set(doc_shingles)
                else 0
            ):
                window = Counter(doc_shingles[start : start + item.total()])
                similarity = total_weight(window & item) / total_weight(window | item)
                if (
                    similarity >= 0.8
                    and (fingerprint(window) ^ fingerprint(item)).bit_count() <= radius
                ):
                    matches[item_id] = max(similarity, matches.get(item_id, 0))
        yield doc_id, sorted(matches), max(matches.values(), default=0.0)


@pytest.mark.parametrize("rules", [MatchRules(), MatchRules(radius=7, blocks=4)])
def test_find_contamination_matches_brute_force(spark, many_partitions, rules):
    rows = [
        (
            n,
            f"{random_text(100 + n, 7 * n)} {ITEMS[n % 5][1]} {random_text(200 + n, n % 3)}",
        )
        for n in range(25)
    ]
    for n in range(30, 90):
        item_words = ITEMS[1 + n % 4][1].split()
        item_words[n % len(item_words)] = "changed"
        rows.append(
            (n, " ".join(random_words(n, n) + item_words + random_words(300 + n, 9)))
        )
    rows += [
        (95, ITEMS[0][1].upper().replace(" ", "!!\n")),
        (96, QUESTION_PREFIX + random_text(96, 30)),
    ]
    rows += [(97, f"{ITEMS[0][1]} {ITEMS[1][1]}")]
    rows += [
        (None, ITEMS[0][1]),
        (98, ITEMS[2][1]),
        (98, ITEMS[2][1]),
        (99, " ".join([ITEMS[0][1]] * 20)),
        *make_edge_case_rows(),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), spark.createDataFrame(ITEMS, SCHEMA), rules
    )
    expected = sort_rows(brute_force(rows, rules.radius))
    assert (
        collect_sorted_rows(result_df, "doc_id", "item_ids", "similarity") == expected
    )
    assert {doc_id for doc_id, _, similarity in expected if similarity == 1} == {
        *range(25),
        95,
        97,
        98,
        99,
        None,
    }
    assert sum(0.8 <= similarity < 1 for _, _, similarity in expected) > 10


def test_handles_duplicate_null_and_short_benchmark_items(spark):
    items = [
        (7, random_text(1, 20)),
        (6, random_text(1, 20).upper()),
        (8, None),
        (9, ""),
        (10, "too short"),
        (None, random_text(2, 20)),
    ]
    docs_df = make_documents_df(
        spark,
        [
            (1, random_text(1, 20)),
            (2, random_text(2, 20)),
            (3, "this is too short to be an item"),
            (4, None),
        ],
    )
    result_df = find_contamination(docs_df, spark.createDataFrame(items, SCHEMA))
    expected = [(1, True, [6]), (2, True, []), (3, False, []), (4, False, [])]
    assert (
        collect_sorted_rows(result_df, "doc_id", "contaminated", "item_ids") == expected
    )


def test_long_item_matches_full_text_but_not_first_half(spark):
    item_words = random_words(1, 17_000)
    docs_df = make_documents_df(
        spark,
        enumerate(
            map(
                " ".join,
                [
                    random_words(2, 9) + item_words + random_words(3, 9),
                    item_words[:8500] + random_words(4, 8500),
                ],
            )
        ),
    )
    result_df = find_contamination(
        docs_df, spark.createDataFrame([(1, " ".join(item_words))], SCHEMA)
    )
    assert collect_sorted_rows(result_df, "doc_id", "similarity") == [
        (0, 1.0),
        (1, 0.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), spark.createDataFrame(ITEMS, SCHEMA)
        ).collect()
        == []
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    clean_df = drop_contaminated(docs_df, spark.createDataFrame([], SCHEMA))
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == sort_rows(make_edge_case_rows())
