"""Test the general-purpose operators against plain Python reference implementations."""

import random
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tenderloom.operators import merge
from tenderloom.operators.graph import connected_components
from tenderloom.operators.hot_keys import split_hot_keys
from tenderloom.operators.medians import compute_median_price
from tenderloom.operators.ranking import argmax, add_row_index
from tenderloom.operators.sequences import forward_fill, number_consecutive_runs
from tests.world import values

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_insert_if_absent_preserves_existing_rows(spark):
    existing_df = spark.createDataFrame([("a", 10)], "key string, price int")
    incoming_df = spark.createDataFrame([("a", 20), ("b", 30)], existing_df.schema)
    merged_df = merge.insert_if_absent(existing_df, incoming_df, ["key"])
    assert (
        values(merged_df)
        == values(merge.insert_if_absent(merged_df, incoming_df, ["key"]))
        == [("a", 10), ("b", 30)]
    )


def test_upsert_overwrites_only_specified_columns_even_with_null(spark):
    schema = "key string, figure int, status string"
    existing_df = spark.createDataFrame([("kept", 1, "old"), ("met", 2, None)], schema)
    incoming_df = spark.createDataFrame(
        [("met", None, "new"), ("added", 3, "new")], schema
    )
    assert values(merge.upsert(existing_df, incoming_df, ["key"], ["figure"])) == [
        ("added", 3, "new", "inserted"),
        ("kept", 1, "old", None),
        ("met", None, None, "updated"),
    ]
    assert values(merge.count_upsert_actions(existing_df, incoming_df, ["key"])) == [
        (1, 1)
    ]


def test_argmax_skips_null_names_and_breaks_ties_by_name(spark):
    scores_df = spark.createDataFrame(
        [(None, 9), ("b", 5), ("a", 5), ("", 4)], "name string, score int"
    )
    assert scores_df.agg(argmax("name", "score")).first()[0] == "a"


def test_row_index_is_contiguous_across_partitions(spark):
    indexed_df = add_row_index(
        spark.range(1000).repartition(5), [desc("id")], "position"
    )
    assert values(indexed_df) == [(n, 999 - n) for n in range(1000)]


def test_split_hot_keys_repartitions_only_non_hot_keys(spark):
    df = spark.range(3000, numPartitions=4).selectExpr(
        "id", "if(id % 5 = 0, -1, nullif(id % 400, 1)) AS key"
    )
    repartitioned_df, hot_df = (
        split_df.withColumn("task", spark_partition_id())
        for split_df in split_hot_keys(df, ["key"])
    )
    assert values(repartitioned_df.union(hot_df), "id", "key") == values(df)
    assert set(values(hot_df, "key", "task")) == {
        (-1, partition_id) for partition_id in range(4)
    }
    key_partitions = set(values(repartitioned_df, "key", "task"))
    assert len(key_partitions) == len(dict(key_partitions)) == 320


def test_median_price(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(1, 10 ** rng.randrange(1, 20)) for _ in range(size)]
        for size in range(1, 30)
    }
    groups |= {
        100: [7] * 50,
        101: [rng.randrange(100_000, 100_500) for _ in range(3000)],
        102: [1, 2],
    }
    prices = {
        group: [Decimal(amount) / 100 for amount in cents]
        for group, cents in groups.items()
    }
    rows = [(group, price) for group in prices for price in prices[group]]
    assert dict(
        compute_median_price(
            spark.createDataFrame(rows, "g int, price decimal(20,2)"), ["g"]
        ).collect()
    ) == {
        group: statistics.median(prices[group]).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for group in prices
    }


def test_median_price_when_every_group_is_hot(spark):
    prices = {size: [Decimal(3**n) for n in range(size)] for size in range(1, 7)}
    prices[0] = [Decimal(7)] * 4
    rows = [(group, price) for group in prices for price in prices[group]]
    medians_df = compute_median_price(
        spark.createDataFrame(rows, "g int, price decimal(20,2)"), ["g"]
    )
    assert dict(medians_df.collect()) == {
        group: statistics.median(prices[group]) for group in prices
    }


def test_median_price_excludes_null_keys(spark):
    df = spark.createDataFrame(
        [(None, Decimal(1)), (1, Decimal(2))], "g int, price decimal(20,2)"
    )
    assert values(compute_median_price(df, ["g"])) == [(1, "2.00")]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(1).sample([f"n{n}" for n in range(900)], 900)
    path = nodes[:500]
    star = nodes[500:850]
    cycle = nodes[850:]
    edges = [
        *zip(path, path[1:]),
        *[(star[0], node) for node in star],
        *zip(cycle, cycle[1:] + cycle),
        ("solo", "solo"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges + edges[::7], "left string, right string")
    )
    assert values(components_df) == sorted(
        (node, min(component))
        for component in (path, star, cycle)
        for node in sorted(component)[1:]
    )


@pytest.fixture
def sequences(spark):
    """Return keyed rows spanning many blocks, as a DataFrame and a dict of (position, value) lists by key."""
    rng = random.Random(2)
    rows = [
        (rng.choice("aaab"), position, rng.choice([None, None, None, 1, 2]))
        for position in range(-99, 300)
    ]
    rows_by_key = defaultdict(list)
    for key, position, value in rows:
        rows_by_key[key].append((position, value))
    return (
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, position long, value int"
        ),
        rows_by_key,
    )


def test_consecutive_runs_continue_across_blocks(sequences):
    df, rows_by_key = sequences
    expected = []
    for rows in rows_by_key.values():
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[1])]
        expected += [
            (position, n, len(runs))
            for n, run in enumerate(runs, 1)
            for position, _ in run
        ]
    numbered_df = number_consecutive_runs(
        df, "key", "position", ["value"], block_bits=2
    )
    assert values(numbered_df, "position", "stretch", "stretches") == sorted(expected)


def test_forward_fill_propagates_values_across_blocks(sequences):
    df, rows_by_key = sequences
    expected = {}
    for rows in rows_by_key.values():
        last_non_null = None
        for position, value in rows:
            last_non_null = expected[position] = value or last_non_null
    filled_df = forward_fill(df, "key", "position", ["value"], block_bits=2)
    assert dict(values(filled_df, "position", "value")) == expected
