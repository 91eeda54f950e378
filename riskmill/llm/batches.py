"""Vectorised helpers for the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slices[Values: (pa.Array, pa.RecordBatch)](
    values: Values, sizes: pa.Array, limit: int
) -> Iterator[Values]:
    """Consecutive runs of whole values whose sizes add up to about ``limit``, which bounds working memory.

    Arrow's allocator would keep what a run has freed for as long as the worker lives, so it is told to hand that back.
    """
    filled = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // limit
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(filled)) + 1), len(values)]
    ):
        yield values.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``slices`` of texts by their bytes."""
    return slices(texts, pc.binary_length(texts), limit)


def build_list_array(
    lengths: Sequence[int] | np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Flat values cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers between each two offsets; 0 for an empty run."""
    return np.diff(lengths_to_offsets(values)[offsets])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection on 64-bit words in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def factorize_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Dense numbers from 0 that are equal exactly where all the non-negative ``columns`` are equal."""
    numbers, span = np.int64(0), 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if span * radix >= 1 << 63:
            numbers, span = _factorize(numbers), len(column)
        numbers = numbers * radix + column
        span = span * radix
    return _factorize(numbers)


def _factorize(numbers: np.ndarray) -> np.ndarray:
    spread = splitmix64(numbers.astype(np.uint64))
    return pa.array(spread).dictionary_encode().indices.to_numpy().astype(np.int64)


class TokenizedTexts:
    """The words of some texts, split at ASCII white space, as one run of numbers into their distinct spellings."""

    def __init__(self, texts: pa.Array):
        pieces = pc.ascii_split_whitespace(texts)
        encoded = pieces.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        self.spellings: pa.Array = encoded.dictionary
        self.codes: np.ndarray = codes[is_word]
        self.owner: np.ndarray = pc.list_parent_indices(pieces).to_numpy()[is_word]
        self.counts: np.ndarray = np.bincount(self.owner, minlength=len(texts))
        self.offsets: np.ndarray = lengths_to_offsets(self.counts)
        self._words_left = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(self.codes)
        )

    def window_starts(self, width: int, short_texts: bool = False) -> np.ndarray:
        """Where ``width`` words of one text follow each other; with ``short_texts``, also where shorter texts start."""
        fits = self._words_left >= width
        if short_texts:
            fits[self.offsets[:-1][self.counts > 0]] = True
        return np.flatnonzero(fits)

    def window_columns(self, starts: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """The first, second, ... word of each window. Past the end of a text stands ``len(spellings)``."""
        left = self._words_left[starts]
        for step in range(width):
            yield np.where(
                step < left,
                self.codes.take(starts + step, mode="clip"),
                len(self.spellings),
            )
