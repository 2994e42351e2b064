"""Quality rules that filter out repetitive documents."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.llm import arrays
from asterism.llm.columns import unique_column_name
from asterism.llm.suffix_array import longest_repeat_lengths
from asterism.llm.texts import (
    WHITESPACE,
    Fields,
    is_any_of,
    split_words,
    text_bytes,
    with_text_fields,
)

# Markup and decorative characters that are rare in prose.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>, "
    "kept boolean"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. All limits are inclusive.

    A *repeat* is a sequence of at least ``min_repeat`` words that occurs more than once in the
    document; occurrences may overlap. Repeats may cover at most ``max_covered_percent`` of both the
    words and their characters, and none may be longer than ``max_repeat`` words.
    """

    min_words: int = 10
    min_repeat: int = 5
    max_covered_percent: int = 20
    max_repeat: int = 500

    def __post_init__(self) -> None:
        require_at_least(1, min_repeat=self.min_repeat)
        require_at_least(0, min_words=self.min_words, max_repeat=self.max_repeat)
        require_at_least(0, max_covered_percent=self.max_covered_percent)


DEFAULT_RULES = RepetitionRules()


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = DEFAULT_RULES, text_col: str = "text"
) -> DataFrame:
    """Find each document's maximal repeats with a word-level suffix array and evaluate ``rules``.

    Words are split on ASCII whitespace and compared exactly. No shuffle is required. Adds:

    * ``n_words``, ``word_chars``, ``n_symbols``, and ``n_dup_lines``, the number of non-blank lines
      that duplicate an earlier line;
    * ``repeat_spans``, the union of all occurrences of repeats as half-open ranges of word
      indices, with its size in ``n_repeat_words`` and ``repeat_chars``;
    * ``longest_repeat`` in words (0 if there is none), and the pass/fail flag ``kept``.

    All metrics are 0 for a null or empty text, so it is kept only if ``min_words`` is 0. Rows are
    evaluated independently. Existing columns with these names are replaced; others pass through.
    """
    return with_text_fields(
        docs, text_col, partial(_compute_metrics, rules), _METRICS_SCHEMA
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = DEFAULT_RULES, text_col: str = "text"
) -> DataFrame:
    """Return the rows that :func:`measure_repetition` flags as kept, with columns unchanged."""
    kept_col = unique_column_name(docs, "kept")
    flagged_df = with_text_fields(
        docs,
        text_col,
        lambda texts: {kept_col: _compute_metrics(rules, texts)["kept"]},
        f"{kept_col} boolean",
    )
    return flagged_df.filter(F.col(kept_col)).drop(kept_col)


def _compute_metrics(rules: RepetitionRules, texts: pa.Array) -> Fields:
    words = split_words(texts)
    lengths = longest_repeat_lengths(words.codes, words.offsets)
    # A repeat shorter than the one starting at the previous word is only a suffix of it.
    is_maximal = np.diff(lengths, prepend=0) >= 0
    repeats = np.flatnonzero(is_maximal & (lengths >= rules.min_repeat))
    starts, ends = arrays.merge_spans(repeats, repeats + lengths[repeats])
    span_offsets = np.searchsorted(starts, words.offsets)

    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest, np.searchsorted(words.offsets, repeats, "right") - 1, lengths[repeats]
    )
    char_offsets = arrays.lengths_to_offsets(
        pc.utf8_length(words.distinct).to_numpy()[words.codes]
    )
    n_words = np.diff(words.offsets)
    word_chars = np.diff(char_offsets[words.offsets])
    n_repeat_words = arrays.row_sums(ends - starts, span_offsets)
    repeat_chars = arrays.row_sums(
        char_offsets[ends] - char_offsets[starts], span_offsets
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _count_symbols(texts),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "repeat_chars": repeat_chars,
        "longest_repeat": longest,
        "repeat_spans": arrays.group_spans_by_row(starts, ends, words.offsets),
        "kept": (n_words >= rules.min_words)
        & (100 * n_repeat_words <= rules.max_covered_percent * n_words)
        & (100 * repeat_chars <= rules.max_covered_percent * word_chars)
        & (longest <= rules.max_repeat),
    }


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    return np.diff(np.searchsorted(np.flatnonzero(is_any_of(data, SYMBOLS)), offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = split_words(texts, separators=b"\n")
    trimmed = pc.ascii_trim(lines.distinct, WHITESPACE.decode())
    is_nonblank = pc.binary_length(trimmed).to_numpy()[lines.codes] > 0
    keys = (
        arrays.offsets_to_row_indices(lines.offsets) * len(lines.distinct) + lines.codes
    )
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return arrays.row_sums(is_nonblank & is_duplicate, lines.offsets)
