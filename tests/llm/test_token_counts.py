import struct
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tenderloom.llm.queries import UNIGRAM_PIECES, get_tokenizer_path
from tenderloom.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    random_text,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(get_tokenizer_path(UNIGRAM_PIECES))


def build_reference_tokenizer(vocabulary):
    """Load the vocabulary into a `tokenizers` Unigram model, which builds the full lattice and backtracks the best path."""
    byte_pieces = (
        [(f"<0x{value:02X}>", 0.0) for value in range(256)]
        if vocabulary.byte_fallback
        else []
    )
    return Unigram(
        [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()],
        0,
        vocabulary.byte_fallback,
    )


def test_score_ties_prefer_longer_last_piece():
    assert UnigramVocabulary({"a": -1.0, "b": -1.0, "ab": -2.0}).count("ab") == 1
    assert (
        UnigramVocabulary(
            {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -3.0, "cd": -2.0}
        ).count("abcd")
        == 3
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.text("ab▁é😀", max_size=20),
    st.booleans(),
)
def test_counts_match_reference_tokenizer_with_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert vocabulary.count(text) == len(
        build_reference_tokenizer(vocabulary).tokenize(text)
    )


def test_counts_match_sentencepiece_in_unigram_mode(tmp_path):
    # An appended protobuf field overrides the earlier one: this sets trainer_spec.model_type to UNIGRAM.
    model_bytes = (
        Path(get_tokenizer_path(UNIGRAM_PIECES)).read_bytes() + b"\x12\x02\x18\x01"
    )
    # SentencePiece sums scores in float32, so the model's -1e9 score for spaces would round away the other scores.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000))
    )
    vocabulary = UnigramVocabulary.from_sentencepiece(str(path))
    reference = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = [
        *random_text(0, 1000).split(),
        *(text or "" for _, text in make_edge_case_rows()),
    ]
    assert [vocabulary.count(text) for text in texts] == [
        len(ids) for ids in reference.encode(texts)
    ]


def test_edge_case_documents_are_counted_without_truncation(spark, vocabulary):
    reference = build_reference_tokenizer(vocabulary)
    expected = [
        (doc_id, len(reference.tokenize(vocabulary.normalizer.normalize(text or ""))))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted_rows(
        count_tokens(make_documents_df(spark, make_edge_case_rows()), vocabulary),
        "doc_id",
        "n_tokens",
    ) == sort_rows(expected)
    assert dict(expected)[901] == dict(expected)[902] == 0
    assert count_tokens(make_documents_df(spark, []), vocabulary).collect() == []
