"""Token counting for a unigram tokenizer, without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text. The Viterbi algorithm then tracks
the best score and its token count at each position, so no backtracking is needed.
No shuffle is required.
"""

import heapq
import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from operator import itemgetter

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tenderloom.llm.documents import sanitized_text
from tenderloom.llm.workers import prepare_workers

# SentencePiece's space marker, and its penalty for unknown characters relative to the lowest piece score.
SPACE, UNKNOWN_PENALTY = "▁", 10.0

_WORD_PATTERN = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")

# Limits of the per-worker token count cache: number of entries and word length in characters.
_REMEMBERED, _REMEMBERED_LENGTH = 2**19, 48


@dataclass(frozen=True)
class UnigramVocabulary:
    """A vocabulary of scored pieces. A text's tokens are the segmentation with the highest total score.

    Scores are summed as doubles, and ties go to the longer final piece, as in the `tokenizers`
    library. With `byte_fallback`, an out-of-vocabulary character counts as one token per byte;
    otherwise consecutive unknown characters count as a single token. The optional `normalizer`
    is applied to the text first.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    normalizer: sentencepiece.SentencePieceProcessor | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the non-special pieces, their scores and the normalization rules from a SentencePiece model."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)), model)

    def __reduce__(self) -> tuple:
        return UnigramVocabulary, (self.scores, self.byte_fallback, self.normalizer)

    def count(self, text: str) -> int:
        """Return the number of tokens in a text."""
        if self.normalizer is not None:
            text = self.normalizer.normalize(text)
        if not self._breaks_between_words:
            return self._best_count(text)
        count_cached = self._remembered_count
        count_uncached = self._best_count
        words = _WORD_PATTERN.findall(text)
        return sum(
            (
                count_cached(word)
                if len(word) <= _REMEMBERED_LENGTH
                else count_uncached(word)
            )
            for word in words
        )

    @cached_property
    def _breaks_between_words(self) -> bool:
        """Whether every segmentation splits at word boundaries, so words can be tokenized independently."""
        return SPACE in self.scores and all(
            _WORD_PATTERN.fullmatch(piece) for piece in self.scores
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, False))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    @cached_property
    def _unknown_match(self) -> tuple[int, float, bool]:
        return 1, min(self.scores.values()) - UNKNOWN_PENALTY, True

    @cached_property
    def _remembered_count(self) -> Callable[[str], int]:
        return lru_cache(_REMEMBERED)(self._best_count)

    def _best_count(self, text: str) -> int:
        # Matches are ordered by end position, then longest first, so only a strictly higher score may replace one.
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            unknown_matches = [
                (index, self._unknown_match)
                for index, char in enumerate(text)
                if char not in self._characters
            ]
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * len(best_scores)
        ends_with_unknown = [False] * len(best_scores)
        for last_index, (length, score, is_unknown) in matches:
            end = last_index + 1
            start = end - length
            total_score = best_scores[start] + score
            if total_score > best_scores[end]:
                if not is_unknown:
                    increment = 1
                elif self.byte_fallback:
                    increment = len(text[last_index].encode())
                else:
                    increment = 0 if ends_with_unknown[start] else 1
                best_scores[end], counts[end], ends_with_unknown[end] = (
                    total_score,
                    counts[start] + increment,
                    is_unknown,
                )
        return counts[-1]


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add an `n_tokens` column, excluding BOS and EOS tokens. Null and empty texts have a count of 0."""
    broadcast_vocabulary = prepare_workers(docs.sparkSession).sparkContext.broadcast(
        vocabulary
    )

    @arrow_udf("long")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_vocabulary.value.count(text.as_py()) for text in texts],
            pa.int64(),
        )

    return docs.withColumn("n_tokens", token_count_udf(sanitized_text()))
