"""Token counting for unigram tokenizers, without materializing the tokens."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from asterism.llm.arrays import row_sums
from asterism.llm.texts import Fields, cache_per_worker, with_text_fields
from asterism.llm.word_cache import WordCache, split_before_spaces

# The character that represents a space in vocabulary pieces.
SPACE_MARK = "▁"
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece scores and options for a unigram tokenizer.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte; otherwise,
    consecutive unknown characters count as one token. ``add_prefix`` prepends a space to each
    non-empty text.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    add_prefix: bool = True

    def __post_init__(self) -> None:
        if not self.scores or "" in self.scores:
            raise ValueError("a vocabulary needs pieces, none of them empty")

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the normal pieces and their scores from a SentencePiece model of any type."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            idx for idx in ids if not any(check(idx) for check in reserved_checks)
        ]
        return cls(
            {model.id_to_piece(idx): model.get_score(idx) for idx in normal_ids},
            byte_fallback=any(map(model.is_byte, ids)),
            add_prefix=model.normalize("a").startswith(SPACE_MARK),
        )


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best-scoring segmentation of each text.

    An Aho-Corasick automaton finds the pieces ending at each character, and a Viterbi pass tracks
    the best score and its piece count without backpointers. Scores are summed as doubles, and
    ties go to the longest final piece, as in the ``tokenizers`` unigram model. Apply any Unicode
    normalization that the tokenizer needs beforehand. No shuffle is required.

    Null or empty texts have 0 tokens. Other columns are preserved; an existing ``n_tokens`` column
    is overwritten.
    """
    counter_args = (
        dict(vocabulary.scores),
        vocabulary.byte_fallback,
        vocabulary.add_prefix,
    )
    counter = cache_per_worker(docs.sparkSession, PieceCounter, *counter_args)
    return with_text_fields(
        docs, text_col, lambda texts: counter().count(texts), "n_tokens long"
    )


class PieceCounter:
    """Counts tokens using a Viterbi search over a vocabulary."""

    def __init__(
        self, scores: Mapping[str, float], byte_fallback: bool, add_prefix: bool
    ) -> None:
        self.byte_fallback = byte_fallback
        self.add_prefix = add_prefix
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.characters = frozenset(piece for piece in scores if len(piece) == 1)
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()

        # If no piece spans a word and the following space, every segmentation splits at that
        # boundary, so words can be searched independently.
        spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores)
        self.blanks = None if spans_words or SPACE_MARK not in self.characters else " "
        self.cache = WordCache(self._count_words)

    def count(self, texts: pa.Array) -> Fields:
        """Return the token count of each text as ``n_tokens``."""
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.add_prefix:
            prefixed = pc.binary_replace_slice(normalized, 0, 0, " ")
            normalized = pc.if_else(pc.equal(normalized, ""), normalized, prefixed)
        words = split_before_spaces(normalized, self.blanks)
        counts = self.cache(words.distinct).to_numpy()
        return {"n_tokens": row_sums(counts[words.codes], words.offsets)}

    def _count_words(self, words: pa.Array) -> pa.Array:
        escaped = pc.replace_substring(words, " ", SPACE_MARK).to_numpy(
            zero_copy_only=False
        )
        return pa.array([self._best_count(word) for word in escaped], pa.int32())

    def _best_count(self, word: str) -> int:
        # Matches are ordered by end position, longest first, so the strict comparison below
        # breaks ties in favour of the longest piece.
        matches = self.automaton.iter(word)
        if not self.characters.issuperset(word):
            matches = sorted(
                [*matches, *self._unknown_matches(word)], key=lambda match: match[0]
            )
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * len(best_scores)
        ends_unknown = [False] * len(best_scores)
        for last_idx, (length, score, n_tokens) in matches:
            end = last_idx + 1
            start = end - length
            score += best_scores[start]
            if score > best_scores[end]:
                best_scores[end] = score
                counts[end] = counts[start] + (n_tokens or not ends_unknown[start])
                ends_unknown[end] = not n_tokens
        return counts[-1]

    def _unknown_matches(self, word: str) -> list[tuple[int, tuple[int, float, int]]]:
        """Return a match for each out-of-vocabulary character.

        Consecutive matches with a token count of 0 are later merged into one unknown token.
        """
        return [
            (
                pos,
                (
                    1,
                    self.unknown_score,
                    len(character.encode()) if self.byte_fallback else 0,
                ),
            )
            for pos, character in enumerate(word)
            if character not in self.characters
        ]
