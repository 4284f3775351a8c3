import hashlib
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tenderloom.llm import queries, queries_sql
from tests.compare import assert_same_rows, require_shared_tables
from tests.llm.corpus import make_edge_case_rows, random_text
from tests.llm.test_repeated_passages import brute_force
from tests.llm.test_simhash import reference_fingerprint


def read_shared_table(name, scale="sf0.001"):
    return pq.read_table(f"{require_shared_tables(scale)}/{name}.parquet")


def texts(scale="sf0.001"):
    return {
        row["doc_id"]: row["text"]
        for row in read_shared_table("documents", scale).to_pylist()
    }


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS_SQL),
        (queries.language_model_scores, queries_sql.UNIGRAM_BASE_SCORES_SQL),
    ],
    ids=["nearest_embeddings", "language_model_scores"],
)
def test_results_match_reference_sql(spark, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{require_shared_tables('sf0.01')}/{name}.parquet'"
        )
    expected = connection.execute(statement)
    result_df = query(spark, require_shared_tables("sf0.01")).select(
        *[column[0] for column in expected.description]
    )
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_detects_toxicity_in_held_out_documents(spark):
    rows = queries.toxicity_scores(spark, require_shared_tables("sf0.1")).collect()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_shared_table("labels", "sf0.1").to_pylist()
    }
    outcomes = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 4 * outcomes.count(
        (1, 0)
    ) and true_positives > 4 * outcomes.count((0, 1))


def test_fingerprints_are_16_hex_digits(spark):
    actual = dict(
        queries.simhash_groups(spark, require_shared_tables("sf0.001"))
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert actual == {
        id: f"{reference_fingerprint(text):016x}" for id, text in texts().items()
    }


def test_passage_digests_match_brute_force(spark):
    expected = [
        (
            id,
            len(retained) + (removed_count := sum(end - start for start, end in spans)),
            removed_count,
            len(spans),
            sha256(retained),
        )
        for id, spans, retained in brute_force(texts().items(), 200)
    ]
    assert_same_rows(
        queries.repeated_passage_digests(
            spark, require_shared_tables("sf0.001")
        ).collect(),
        expected,
    )


def test_license_scan_flags_exactly_the_documents_with_a_notice(spark):
    licensed_rows = (
        queries.license_scan(spark, require_shared_tables("sf0.01"))
        .filter("license <> 'unknown'")
        .collect()
    )
    notice_pattern = re.compile("(?i)licensed under|MIT License|rights reserved")
    expected = {
        id for id, text in texts("sf0.01").items() if notice_pattern.search(text)
    }
    assert {row["doc_id"] for row in licensed_rows} == expected != set()


def write_tables(folder, documents, labels, benchmark_items):
    id_fields = [("doc_id", pa.int64())]
    for name, fields, rows in [
        (
            "documents",
            [*id_fields, ("text", pa.string()), ("lang", pa.string())],
            [(*row, None) for row in documents],
        ),
        ("labels", [*id_fields, ("toxic", pa.int32())], labels),
        (
            "benchmark",
            [("item_id", pa.int64()), ("text", pa.string())],
            benchmark_items,
        ),
    ]:
        records = [dict(zip(dict(fields), row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)), folder / f"{name}.parquet"
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    # "grobnik" is a nonsense word that stands in for an insult.
    rows = [(id, random_text(id, 50) + " grobnik" * (id % 4 == 0)) for id in range(200)]
    rows += [
        (300, f"{random_text(300, 30)}\n{random_text(1, 50)} more"),
        (301, random_text(2, 50).replace(" ", "\n", 25)),
    ]
    rows += [
        (302, f"{random_text(302, 80)} {random_text(999, 20)}"),
        *make_edge_case_rows(),
    ]
    write_tables(
        tmp_path,
        rows,
        [(id, int(id % 4 == 0)) for id in range(160)],
        [(1, random_text(999, 20))],
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    expected = [(id, text) for id, text in rows[:200] if id % 4] + [
        (300, random_text(300, 30))
    ]
    expected += [
        row
        for row in dict.fromkeys(make_edge_case_rows())
        if row[0] not in (902, 903, 909)
    ]
    digests = [(id, sha256((text or "").encode())) for id, text in expected]
    assert_same_rows(
        [(row["doc_id"], row["decoded_sha256"]) for row in result], digests
    )
    for row in result:
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["ids_sha256"] == sha256(
            ",".join(map(str, row["token_ids"])).encode()
        )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_tables(tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
