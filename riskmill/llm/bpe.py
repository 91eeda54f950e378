"""Byte-level BPE encoding and decoding with a given vocabulary, in a single pass without a shuffle.

Each distinct pre-token in a batch is encoded once. Pre-tokens already in the vocabulary are looked up with a minimal
perfect hash. The rest fall back to byte-pair merging, lowest rank first, using a heap over a linked list.
"""

import base64
import os
import struct
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from riskmill.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    segment_sums,
    slices,
)
from riskmill.llm.perfect_hash import PerfectHash

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for this vocabulary: contractions, runs of letters, digits or symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SLICE_BYTES = 1 << 19
REMEMBERED_MERGES = 1 << 18
REMEMBERED_BYTES = 64
ID_TYPE = np.dtype("<i4")


class Vocabulary:
    """A BPE vocabulary: token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        self.pattern = pattern
        self.ids = np.array(list(ranks.values()), ID_TYPE)
        self.whole_tokens = PerfectHash(list(ranks))

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``.

        The file is only needed on the driver.
        """
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        pairs = (line.split() for line in lines if line.strip())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Return null for lists that are null or contain invalid ids."""
        tokens = self.whole_tokens.keys.take(
            pc.index_in(id_lists.flatten(), pa.array(self.ids))
        ).cast(pa.binary())
        decoded = pc.binary_join(
            build_list_array(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(), tokens
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
    packed: bool = False,
    decoded_col: str | None = None,
) -> DataFrame:
    """Add the token ids of each row's full text. Null or empty text yields no ids; there are no special tokens.

    The ids are an array or, if ``packed`` is set, little-endian int32 bytes as used in training files. ``decoded_col``
    adds the decoded bytes in the same pass, which needs half as many Python workers as chaining ``decode_ids``.
    """
    new_fields = [
        StructField(ids_col, BinaryType() if packed else ArrayType(IntegerType()))
    ]
    new_fields += [StructField(decoded_col, BinaryType())] if decoded_col else []
    docs = docs.withColumn(text_col, F.make_valid_utf8(F.col(text_col).cast("string")))
    passthrough_schema = docs.drop(*[field.name for field in new_fields]).schema
    output_schema = StructType([*passthrough_schema, *new_fields])
    input_cols = docs.columns

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in (batch.rename_columns(input_cols) for batch in batches):
            for chunk in slices(batch, pc.binary_length(batch[text_col]), SLICE_BYTES):
                ids = encoder.encode(chunk[text_col].fill_null(""))
                results = [
                    _pack_ids(ids) if packed else ids,
                    *([vocabulary.decode(ids)] if decoded_col else []),
                ]
                yield pa.record_batch(
                    [*chunk.select(passthrough_schema.names).columns, *results],
                    output_schema.names,
                )

    # mapInArrow cannot resolve column names that contain dots, so temporarily rename the columns by position.
    return docs.toDF(*map(str, range(len(input_cols)))).mapInArrow(
        encode_batches, output_schema
    )


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Add a column of decoded bytes, which is null if the id array is null or contains a null or unknown id."""

    @F.arrow_udf("binary")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        chunks = slices(id_lists, pc.list_value_length(id_lists), SLICE_BYTES)
        return pa.concat_arrays([vocabulary.decode(chunk) for chunk in chunks])

    return df.withColumn(bytes_col, bpe_decode(F.col(ids_col).cast("array<int>")))


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [row_ids.values.to_numpy().astype(ID_TYPE).tobytes() for row_ids in ids],
        pa.binary(),
    )


class Encoder:
    """A per-task BPE encoder with a bounded cache of recent merges."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._split = regex.compile(vocabulary.pattern).findall
        self._merges = MergeCache(vocabulary.ranks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must be non-null."""
        split_texts = [
            self._split(text, concurrent=False) for text in texts.to_pylist()
        ]
        pre_tokens = pa.array(
            list(chain.from_iterable(split_texts)), pa.string()
        ).dictionary_encode()
        ids = self._resolve(pre_tokens.dictionary).take(pre_tokens.indices)
        lengths = segment_sums(
            pc.list_value_length(ids).to_numpy(),
            lengths_to_offsets([len(pieces) for pieces in split_texts]),
        )
        return build_list_array(lengths, ids.flatten())

    def _resolve(self, unique_pre_tokens: pa.Array) -> pa.ListArray:
        pieces = unique_pre_tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_indices = self._vocabulary.whole_tokens.find(pieces)
        needs_merge = vocab_indices < 0
        merged = list(map(self._merges.__getitem__, pieces[needs_merge]))
        lengths = np.ones(len(pieces), np.int64)
        lengths[needs_merge] = (
            np.fromiter(map(len, merged), np.int64, len(merged)) // ID_TYPE.itemsize
        )
        ids = np.repeat(self._vocabulary.ids[vocab_indices], lengths)
        ids[np.repeat(needs_merge, lengths)] = np.frombuffer(b"".join(merged), ID_TYPE)
        return build_list_array(lengths, ids)


class MergeCache(dict[bytes, bytes]):
    """A cache of packed ids by pre-token, filled on demand and cleared when it reaches ``REMEMBERED_MERGES`` entries.

    Frequent pre-tokens are quickly cached again, and a hit is a plain dict lookup with no LRU overhead.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        ids = merge_bytes(piece, self._ranks)
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(piece) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_MERGES:
                self.clear()
            self[piece] = packed
        return packed


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-token in O(n log n) by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Segments are indexed by start offset and linked by ``next_pos`` and ``prev_pos``. A ``next_pos`` of 0 marks a
    segment that has been merged into its predecessor.
    """
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if not middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids
