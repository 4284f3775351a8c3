import random
import re
from itertools import combinations

import pytest
import xxhash

from tenderloom.llm import simhash
from tenderloom.llm.tables import save
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    random_words,
)


def reference_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - 2**64 if value >= 2**63 else value


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        components |= dict.fromkeys(
            components[left] | components[right], components[left] | components[right]
        )
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def rows():
    original = random_words(1, 400)
    variants = [
        original[: 10 * n] + random_words(n, 1 + n % 3) + original[10 * n + 1 :]
        for n in range(2, 38)
    ]
    return [*make_edge_case_rows(), *enumerate(map(" ".join, variants))]


@pytest.mark.parametrize(
    "distance, capacity", [(3, 2**20), (3, 300), (0, 2**20), (2, 2**20), (4, 2**20)]
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, capacity
):
    monkeypatch.setattr(simhash, "STEM_CAPACITY", capacity)
    rng, fingerprints = random.Random(distance), [0, 2**63, 2**64 - 1]
    for _ in range(300):
        bits = rng.sample(rng.choice([range(64), range(52, 64)]), rng.randint(1, 5))
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    fingerprints = sorted(set(map(signed, fingerprints)))
    fingerprints_df = save(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    )
    edges = simhash.build_fingerprint_edges(fingerprints_df, distance).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_near_duplicate_groups_match_brute_force(spark, many_partitions, rows):
    doc_fingerprints = [
        (doc_id, signed(reference_fingerprint(text))) for doc_id, text in rows
    ]
    fingerprints = {value for _, value in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 3)
    )
    assert 1 < max(map(len, components.values())) < 36
    expected = [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in doc_fingerprints
                    if other_value in components[value] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]
    docs = make_documents_df(spark, rows)
    assert collect_sorted_rows(
        simhash.find_near_duplicate_groups(docs),
        "doc_id",
        "fingerprint",
        "component_id",
    ) == sort_rows(expected)

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        {
            components[value]: (component_id,) for _, value, component_id in expected
        }.values()
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )
