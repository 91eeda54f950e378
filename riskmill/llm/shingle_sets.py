"""Executor-side steps of the Jaccard join: shingle a batch of texts, compute segment keys, and verify a tile."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskmill.llm.batches import TokenizedTexts, factorize_rows, splitmix64, slice_texts

BAND_GROWTH_FACTOR = 1.5
EXTRA_SEGMENT_RATIO = 0.25
MAX_MATRIX_CELLS = 1 << 22

# Parallel arrays of set IDs and their items (COO format).
SparseEntries = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class JaccardSimilarity:
    """A minimum Jaccard similarity (``threshold``) for sets of ``width``-word shingles, and the bounds it implies.

    A size band is identified by its upper bound. Each pair is searched for in the band of its larger set.
    """

    width: int
    threshold: Fraction

    def holds(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether the given intersection and union sizes meet the threshold, using integer arithmetic."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def max_difference(self, size: int, other_size: int) -> int:
        """Return the maximum symmetric difference size for two similar sets of the given sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (denominator - numerator) * (size + other_size) // (denominator + numerator)
        )

    def largest_partner(self, size: int) -> int:
        """Return the size of the largest set that can be similar to a set of the given size."""
        return size * self.threshold.denominator // self.threshold.numerator

    def bands(self, size: int) -> list[int]:
        """Return the band for this set size, then the bands of larger possible matches. An empty set has no bands."""
        bands = []
        band = 0
        max_size = self.largest_partner(size)
        while band < max_size:
            band = int(band * BAND_GROWTH_FACTOR) + 1
            if band >= size:
                bands.append(band)
        return bands

    def segments(self, band: int) -> int:
        """Return the band's segment count, which exceeds the symmetric difference size of any similar pair in it."""
        return math.ceil(
            (self.max_difference(band, band) + 1) * (1 + EXTRA_SEGMENT_RATIO)
        )


def hash_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles."""
    for chunk in slice_texts(texts):
        tokens = TokenizedTexts(pc.ascii_lower(chunk))
        vocabulary = [
            *tokens.spellings.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            b"",
        ]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        starts = tokens.window_starts(width, short_texts=True)
        hashes = np.zeros(len(starts), np.uint64)
        for column in tokens.window_columns(starts, width):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes.take(column)
        hashes = splitmix64(hashes)
        for start, end in pairwise(np.searchsorted(starts, tokens.offsets).tolist()):
            text_hashes = np.sort(hashes[start:end])
            yield np.concatenate(
                [text_hashes[:1], text_hashes[1:][text_hashes[1:] != text_hashes[:-1]]]
            )


def compute_segment_keys(
    shingles: np.ndarray, band: int, similarity: JaccardSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set's key for each segment of a band, and the segment ID of each shingle.

    A key is a salt plus the sum of the segment's shingle hashes, so removing a shingle subtracts its hash from the key.
    """
    num_segments = similarity.segments(band)
    segment_ids = (shingles % np.uint64(num_segments)).astype(np.int64)
    keys = splitmix64(
        np.arange(band << 32, (band << 32) + num_segments, dtype=np.uint64)
    )
    np.add.at(keys, segment_ids, shingles)
    return keys, segment_ids


def find_tile_edges(
    tile: pa.RecordBatch, similarity: JaccardSimilarity
) -> list[tuple[int, int]]:
    """Return spanning edges over the components connected by a tile's similar pairs (fewer edges than sets).

    Each row is a set with a ``component``, ``text``, and ``probed`` and ``held`` keys. A pair is a candidate only if
    one set probes a key the other holds and their components differ. Candidates are verified on words, not hashes.
    """
    probe_keys, index_keys = (
        _to_sparse_entries(tile[side]) for side in ("probed", "held")
    )
    rows, columns, key_overlaps = _count_overlaps(probe_keys, index_keys)
    components = tile["component"].to_numpy()
    is_candidate = (key_overlaps > 0) & (components[rows, None] != components[columns])
    if not is_candidate.any():
        return []

    tokens = TokenizedTexts(pc.ascii_lower(tile["text"]))
    starts = tokens.window_starts(similarity.width, short_texts=True)
    packed = np.sort(
        factorize_rows(tokens.window_columns(starts, similarity.width)) * len(tile)
        + tokens.owner[starts]
    )
    shingle_ids, set_ids = np.divmod(packed[np.diff(packed, prepend=-1) > 0], len(tile))
    sides = [
        (set_ids[mask], shingle_ids[mask])
        for mask in (np.isin(set_ids, rows), np.isin(set_ids, columns))
    ]
    intersection = _count_overlaps(*sides)[2]
    sizes = np.bincount(set_ids)
    is_similar = similarity.holds(
        intersection, sizes[rows, None] + sizes[columns] - intersection
    )
    return _spanning_edges(
        components[rows], components[columns], *np.nonzero(is_candidate & is_similar)
    )


def _to_sparse_entries(lists: pa.ListArray) -> SparseEntries:
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()


def _count_overlaps(
    left: SparseEntries, right: SparseEntries
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct set IDs on each side and the matrix of their pairwise intersection sizes.

    Multiplies binary incidence matrices over the items common to both sides, in chunks to limit memory use.
    """
    common = np.intersect1d(left[1], right[1])
    sides = []
    for set_ids, items in (left, right):
        unique_ids, rows = np.unique(set_ids, return_inverse=True)
        indices = np.flatnonzero(np.isin(items, common))
        indices = indices[np.argsort(items[indices], kind="stable")]
        sides.append(
            (unique_ids, rows[indices], np.searchsorted(common, items[indices]))
        )
    shape = [len(unique_ids) for unique_ids, _, _ in sides]
    overlaps = np.zeros(shape, np.int64)
    chunk_size = max(MAX_MATRIX_CELLS // sum(shape), 1)
    for start in range(0, len(common), chunk_size):
        matrices = [
            np.zeros((num_rows, min(chunk_size, len(common) - start)), np.float32)
            for num_rows in shape
        ]
        for matrix, (_, rows, columns) in zip(matrices, sides):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            matrix[rows[chunk], columns[chunk] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sides[0][0], sides[1][0], overlaps


def _spanning_edges(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, cols: np.ndarray
) -> list[tuple[int, int]]:
    """Pair each non-root node with its component's root (smallest node), given edges ``(left[rows], right[cols])``."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = node_indices[rows]
    dst = node_indices[len(left) + cols]
    labels = np.arange(len(nodes))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
        labels = labels[labels]
    is_relabeled = labels != np.arange(len(nodes))
    return list(zip(nodes[is_relabeled].tolist(), nodes[labels[is_relabeled]].tolist()))
