"""Per-text counts and derived ratios used by the quality operators."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskmill.llm.batches import (
    TokenizedTexts,
    factorize_rows,
    segment_sums,
    slice_texts,
)

REPEAT_WINDOW = 3
SHORT_WORD_CHARS = 3
LONG_WORD_CHARS = 20

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_digits",
    "n_non_letters",
    "n_upper_words",
    "n_title_words",
    "n_letterless_words",
    "n_short_words",
    "n_long_words",
    "n_sentence_ends",
    "n_commas",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_ended_lines",
)

# Each measure is a (numerator, denominator) pair of counts. A denominator of None means log1p of the numerator.
MEASURES = {
    "log_words": ("n_words", None),
    "log_lines": ("n_lines", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "upper_share": ("n_upper_words", "n_words"),
    "title_share": ("n_title_words", "n_words"),
    "letterless_share": ("n_letterless_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "long_word_share": ("n_long_words", "n_words"),
    "sentence_end_share": ("n_sentence_ends", "n_words"),
    "comma_share": ("n_commas", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "ended_line_share": ("n_ended_lines", "n_lines"),
}


def text_counts(text: Column) -> Column:
    """Return a struct of all ``COUNTS`` for a non-null text. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by trigrams that occur
    more than once in the text. All counts are zero for an empty text.
    """

    @F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
    def count_text(texts: pa.Array) -> pa.Array:
        return compute_batch_counts(texts)

    return count_text(text)


def compute_batch_counts(texts: pa.Array) -> pa.StructArray:
    """Compute ``text_counts`` for one Arrow batch."""
    chunk_counts = []
    for chunk in slice_texts(texts):
        tokens = TokenizedTexts(chunk)
        counts = (
            {"n_words": tokens.counts}
            | _word_counts(tokens)
            | _repeat_counts(tokens)
            | _line_counts(chunk)
        )
        chunk_counts.append(
            pa.StructArray.from_arrays(
                [pa.array(counts[name], pa.int64()) for name in COUNTS], COUNTS
            )
        )
    return pa.concat_arrays(chunk_counts)


def build_measure_matrix(counts: pa.StructArray, measures: Sequence[str]) -> np.ndarray:
    """Build a matrix with one row per text and one column per measure. A ratio with a zero denominator is 0."""
    columns = []
    for numerator, denom in (MEASURES[name] for name in measures):
        values = counts.field(numerator).to_numpy()
        columns.append(
            values / np.maximum(counts.field(denom).to_numpy(), 1)
            if denom
            else np.log1p(values)
        )
    return np.column_stack(columns)


def _word_counts(tokens: TokenizedTexts) -> Mapping[str, np.ndarray]:
    """Compute statistics once per distinct word, then sum them over the words of each text."""
    vocabulary = tokens.spellings
    lengths = pc.utf8_length(vocabulary)
    non_letters = pc.count_substring_regex(vocabulary, r"[^\pL\pM]")
    word_stats = {
        "word_chars": lengths,
        "n_symbols": pc.count_substring_regex(vocabulary, r"[#*$%&|<>]"),
        "n_digits": pc.count_substring_regex(vocabulary, r"[0-9]"),
        "n_non_letters": non_letters,
        "n_upper_words": pc.utf8_is_upper(vocabulary),
        "n_title_words": pc.utf8_is_title(vocabulary),
        "n_letterless_words": pc.equal(non_letters, lengths),
        "n_short_words": pc.less_equal(lengths, SHORT_WORD_CHARS),
        "n_long_words": pc.greater_equal(lengths, LONG_WORD_CHARS),
        "n_sentence_ends": _ends_sentence(vocabulary),
        "n_commas": pc.ends_with(vocabulary, ","),
    }
    return {
        name: segment_sums(
            values.to_numpy(zero_copy_only=False).take(tokens.codes), tokens.offsets
        )
        for name, values in word_stats.items()
    }


def _repeat_counts(tokens: TokenizedTexts) -> Mapping[str, np.ndarray]:
    text_ids, frequencies = _value_counts_per_text(tokens.owner, tokens.codes)
    top_word_counts = np.zeros_like(tokens.counts)
    np.maximum.at(top_word_counts, text_ids, frequencies)

    starts = tokens.window_starts(REPEAT_WINDOW)
    ngram_ids = factorize_rows(
        [tokens.owner[starts], *tokens.window_columns(starts, REPEAT_WINDOW)]
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(tokens.codes), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[repeated_starts + offset] = True
    return {
        "n_distinct_words": np.bincount(text_ids, minlength=len(tokens.counts)),
        "n_top_word": top_word_counts,
        "n_repeat_words": segment_sums(in_repeated_ngram, tokens.offsets),
    }


def _line_counts(texts: pa.Array) -> Mapping[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    text_ids = pc.list_parent_indices(lines_per_text).to_numpy()
    trimmed = pc.ascii_rtrim_whitespace(lines)
    nonblank = pc.binary_length(trimmed).to_numpy() > 0
    ends_sentence = _ends_sentence(trimmed).to_numpy(zero_copy_only=False)
    deduped_ids, _ = _value_counts_per_text(
        text_ids[nonblank], lines.dictionary_encode().indices.to_numpy()[nonblank]
    )
    n_lines = np.bincount(text_ids[nonblank], minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(deduped_ids, minlength=len(texts)),
        "n_ended_lines": np.bincount(text_ids[ends_sentence], minlength=len(texts)),
    }


def _value_counts_per_text(
    text_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text ID and frequency of each distinct (text, code) pair."""
    group_ids = factorize_rows([text_ids, codes])
    frequencies = np.bincount(group_ids)
    group_text_ids = np.zeros(len(frequencies), np.int64)
    group_text_ids[group_ids] = text_ids
    return group_text_ids, frequencies


def _ends_sentence(texts: pa.Array) -> pa.Array:
    return pc.or_(
        pc.or_(pc.ends_with(texts, "."), pc.ends_with(texts, "?")),
        pc.ends_with(texts, "!"),
    )
