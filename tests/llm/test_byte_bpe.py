import base64
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from tenderloom.llm.perfect_hash import PerfectHash
from tenderloom.llm.queries import BYTE_PAIR_RANKS, get_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    random_text,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def ranks():
    lines = map(
        bytes.split, Path(get_tokenizer_path(BYTE_PAIR_RANKS)).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(get_tokenizer_path(BYTE_PAIR_RANKS))


def test_hash_is_minimal_and_perfect_and_rejects_unknown_keys(ranks):
    keys = pa.array(list(ranks), pa.binary())
    table = PerfectHash(keys)
    assert (
        sorted(table.slots(keys))
        == table.find(keys).tolist()
        == list(range(len(ranks)))
    )
    assert set(table.find(pa.array([b"\xff\xfe" + key for key in ranks]))) == {-1}


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text("aab  \n\r\t'sé1\x1c\x85 "), max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_character_classes_match_tiktoken(codec, library):
    code_points = [cp for cp in range(0x33500) if not 0xD800 <= cp < 0xE000]
    texts = [f"{chr(cp)}'s" for cp in code_points]
    encoded = codec.encode(pa.array(texts)).to_pylist()
    assert [
        hex(cp)
        for cp, text, ids in zip(code_points, texts, encoded)
        if ids != library.encode_ordinary(text)
    ] == []


def test_pre_token_cache_eviction_does_not_change_token_ids(
    ranks, library, monkeypatch
):
    monkeypatch.setattr("tenderloom.llm.byte_bpe._MEMO_SLOTS", 50)
    small_cache_codec = BytePairCodec(ranks)
    for seed in (1, 1, 2, 1, 2):
        assert small_cache_codec.encode(
            pa.array([random_text(seed, 90)])
        ).to_pylist() == [library.encode_ordinary(random_text(seed, 90))]


def test_edge_case_documents_round_trip(spark, codec, library):
    rows = [*make_edge_case_rows(), (1, "<|endoftext|>")]
    expected = sort_rows(
        (id, library.encode_ordinary(text or ""), (text or "").encode())
        for id, text in rows
    )
    docs_df = make_documents_df(spark, rows)
    for result_df in (
        encode_and_decode(docs_df, codec),
        decode_documents(encode_documents(docs_df, codec), codec),
    ):
        assert (
            collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded") == expected
        )
    assert encode_and_decode(make_documents_df(spark, []), codec).collect() == []


def test_null_and_unknown_ids_decode_to_replacement_characters(codec, ranks):
    token_ids = pa.array(
        [None, [], [ranks[b"a"], None, -3, 10**6]], pa.list_(pa.int32())
    )
    assert codec.decode(token_ids).to_pylist() == [b"", b"", "a���".encode()]
