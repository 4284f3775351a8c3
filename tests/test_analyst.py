"""Tests for ad-hoc SQL, contract lookups and the comparable-contract search."""

import json
import random
import re
from collections import defaultdict
from datetime import date

import pytest

from tenderloom.operators.analyst import InvalidQueryError
from tenderloom.plans.analyst import comparable_contracts
from tests.compare import connect_duckdb, require_shared_tables
from tests.world import values


def test_query_reads_current_tables_and_preview_preserves_order(world):
    world.land(
        "contract_pages", [{"body": [{"reg_num": f"{n:02}"} for n in range(51)]}]
    )
    world.run("collect_contracts")
    statement = "WITH c AS (FROM contracts) SELECT reg_num, price, '{x}' AS braces FROM c ORDER BY reg_num DESC; \n"
    assert world.run("run_analyst_sql", statement=statement).count() == 51
    preview = world.store.read("analyst_preview").first()
    assert preview.row_count == 51
    expected_rows = [
        {"reg_num": f"{n:02}", "price": None, "braces": "{x}"} for n in range(50, 0, -1)
    ]
    assert json.loads(preview.result) == expected_rows


@pytest.mark.parametrize(
    "statement",
    [
        "DELETE FROM contracts",
        "DROP VIEW contracts",
        "SET spark.sql.ansi.enabled = false",
        "CREATE TABLE copy AS SELECT 1",
        "WITH one AS (SELECT 1) INSERT INTO contracts SELECT * FROM one",
        "FROM contracts INSERT OVERWRITE DIRECTORY 'out' SELECT *",
        "SELECT 1; DROP VIEW contracts",
        "SELECT 1); DROP VIEW contracts; (SELECT 1",
        "EXECUTE IMMEDIATE 'DROP VIEW contracts'",
        "EXPLAIN EXECUTE IMMEDIATE 'DROP VIEW contracts'",
        "BEGIN DROP VIEW contracts; END",
        "CACHE TABLE contracts",
        "SELECT TRANSFORM(reg_num) USING 'cat' AS (x) FROM contracts",
        "WITH t AS (SELECT TRANSFORM(id) USING 'cat' AS (x) FROM range(1)) SELECT (SELECT max(x) FROM t)",
        "SELECT reflect('java.util.UUID', 'randomUUID')",
        "SELECT 1 WHERE EXISTS (SELECT java_method('java.util.UUID', 'randomUUID'))",
        "SELECT CASE WHEN true THEN IDENTIFIER('try_' || 'reflect')('java.util.UUID', 'randomUUID') END",
    ],
)
def test_rejects_unsafe_statements(world, statement):
    with pytest.raises(InvalidQueryError):
        world.run("run_analyst_sql", statement=statement)


@pytest.mark.parametrize(
    "statement",
    [
        "EXPLAIN SELECT * FROM contracts",
        "DESCRIBE contracts",
        "DESCRIBE QUERY SELECT 1",
        "SHOW TABLES",
        "SELECT 1; -- note",
        "/* insert */ SELECT 'reflect' AS transform",
    ],
)
def test_runs_read_only_statements_and_drops_temp_views(world, spark, statement):
    assert world.run("run_analyst_sql", statement=statement).count() > 0
    assert not spark.catalog.tableExists("contracts")


def test_search_requires_all_values_to_match(world):
    codes_by_reg_num = {
        "both": ["B", None, "A", "A"],
        "one": ["A", None],
        "padded": ["A", "B "],
        "none": None,
    }
    world.land(
        "contracts",
        [
            {"reg_num": reg_num, "ktru": codes}
            for reg_num, codes in codes_by_reg_num.items()
        ],
    )
    assert values(
        world.run("contracts_containing", search=("ktru=A", "ktru=B")), "reg_num"
    ) == ["both"]
    with pytest.raises(ValueError):
        world.run("contracts_containing", search=("subject=A",))


def test_export_uses_inclusive_date_range_and_overwrites_previous_export(world):
    timestamps = [
        "2026-01-09T23:59:59",
        "2026-01-10",
        "2026-01-11T23:59:59.999999",
        "2026-01-12",
    ]
    world.land(
        "contracts",
        [{"reg_num": timestamp, "published_at": timestamp} for timestamp in timestamps],
    )
    world.run(
        "export_contract_slice",
        region=1,
        first_day=date(2026, 1, 1),
        last_day=date(2026, 1, 31),
    )
    world.run(
        "export_contract_slice",
        region=1,
        first_day=date(2026, 1, 10),
        last_day=date(2026, 1, 11),
    )
    assert values(world.store.read("contract_export"), "reg_num") == timestamps[1:3]


def check_against_all_pairs(spark, data_dir):
    def tokenize_subjects(cursor):
        return [
            (*row, set(re.findall(r"[^\W_]+", (subject or "").lower())))
            for *row, subject in cursor.fetchall()
        ]

    connection = connect_duckdb(data_dir)
    contracts_query = (
        "SELECT reg_num, purchase_number, price, subject FROM contracts WHERE price > 0"
    )
    contracts = tokenize_subjects(connection.execute(contracts_query))
    matches = defaultdict(list)
    for purchase_number, *match in comparable_contracts(spark, data_dir).collect():
        matches[purchase_number].append(tuple(match))
    assert matches

    for purchase_number, query_tokens in tokenize_subjects(
        connection.execute("SELECT purchase_number, subject FROM active_purchases")
    ):
        valid_matches = {
            (reg_num, price, similarity)
            for reg_num, contract_purchase_number, price, tokens in contracts
            if query_tokens
            and contract_purchase_number != purchase_number
            and (similarity := len(query_tokens & tokens) / len(query_tokens | tokens))
            >= 0.6
        }
        assert set(matches[purchase_number]) <= valid_matches
        assert (
            len(matches[purchase_number])
            == len(set(matches[purchase_number]))
            == min(5, len(valid_matches))
        )
        if valid_matches:
            assert (
                max(match[2] for match in matches[purchase_number])
                >= max(match[2] for match in valid_matches) - 0.1 - 1e-9
            )


def test_comparables_on_realistic_subjects(spark):
    check_against_all_pairs(spark, require_shared_tables("sf0.01"))


def test_comparables_with_long_subjects_duplicates_and_same_tender_lots(
    world, spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("tenderloom.operators.similarity._SUBJECTS_PER_PART", 10)
    rng = random.Random(4)

    def make_variant(template):
        sampled_words = [word for word in template if rng.random() < 0.9]
        return ", ".join(
            sampled_words
            + [f"Extra{rng.randrange(30)}" for _ in range(rng.randrange(3))]
        )

    templates = [
        [f"w{rng.randrange(2 * size + 20)}" for _ in range(size)]
        for size in (1, 3, 5, 9, 14, 17, 40, 900)
    ]
    world.land(
        "contracts",
        [
            {"subject": make_variant(t)}
            for t in templates
            for _ in range(rng.choice([4, 40]))
        ],
    )
    world.land(
        "active_purchases",
        [{"subject": make_variant(t)} for t in templates for _ in range(8)],
    )
    world.land("contracts", [{"subject": "Own LOT", "purchase_number": "lots"}] * 200)
    world.land(
        "contracts",
        [
            {"subject": "lot, own!", "published_at": None, "price": price}
            for price in (0, None, 1, 2)
        ],
    )
    world.land(
        "active_purchases",
        [
            {"subject": "own lot", "purchase_number": number}
            for number in ("lots", "other")
        ],
    )
    for table in ("contracts", "active_purchases"):
        world.land(table, [{"subject": None}, {"subject": "?!"}])
    check_against_all_pairs(spark, world.data_dir)


@pytest.mark.parametrize("other_tenders", [0, 7_200])
def test_finds_best_comparable_among_many_near_duplicates_and_same_tender_lots(
    world, other_tenders
):
    rng, contracts = random.Random(5), []
    subjects = {f"long {n}": [f"t{n}w{k}" for k in range(40)] for n in range(20)}
    for words in subjects.values():
        contracts += [
            {"subject": " ".join(tokens)}
            for tokens in [words, *(rng.sample(words, 35) for _ in range(500))]
        ]
    subjects["lots"] = words = [f"lot{k}" for k in range(15)]
    contracts += [
        {"subject": " ".join([*words, f"own{k}"]), "purchase_number": "lots"}
        for k in range(50)
    ]
    contracts += [
        {"subject": " ".join([*words[2:], f"a{k}", f"b{k}"])} for k in range(5)
    ]
    world.land(
        "contracts", [*contracts, {"subject": " ".join([*words, "two", "more"])}]
    )
    world.land(
        "active_purchases",
        [
            {"purchase_number": n, "subject": " ".join(tokens)}
            for n, tokens in subjects.items()
        ],
    )
    world.land(
        "active_purchases",
        [{"subject": f"unrelated {n}"} for n in range(other_tenders)],
    )
    max_similarity_df = (
        world.run("comparable_contracts").groupBy("purchase_number").max("similarity")
    )
    assert dict(max_similarity_df.collect()) == dict.fromkeys(subjects, 1.0) | {
        "lots": 15 / 17
    }
