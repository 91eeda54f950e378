"""Join an operator's findings back to the documents with minimal shuffling. Uses only DataFrame functions.

Findings whose measured size is small enough are broadcast. For larger ones, a size-bounded Bloom filter of the keys is
broadcast instead, and only the documents that pass it are shuffled for an exact join. If the findings would saturate
the filter, all documents are shuffled. The join strategy affects only the cost, never the result.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.llm.frames import BROADCAST_BYTES, unique_column_name

# A key sets one bit in each 64-bit word of its block. The false positive rate is 0.3% at 40 keys per block, 50% at 160.
BLOCK_WORDS = 8
USUAL_KEYS_PER_BLOCK = 40
MAX_KEYS_PER_BLOCK = 160
# A block takes about 128 bytes in a broadcast hash table.
MAX_BLOCKS = BROADCAST_BYTES // 128


def join_findings(
    docs_df: DataFrame,
    key: Column,
    findings_df: DataFrame,
    row_bytes: Column | int,
    how: str = "left",
) -> tuple[DataFrame, str]:
    """Join materialized findings on their ``doc`` column. Return the result and the name of the findings struct column.

    ``key`` must have the same type as ``doc``, ``row_bytes`` is the broadcast size of one finding, and ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    finding_col = unique_column_name(docs_df, "finding")
    key_col = unique_column_name(docs_df, "key")
    # Compute the key once as a column. As an expression, it would rehash the text in every sort comparison.
    keyed_df = docs_df.withColumn(key_col, key)
    structs_df = findings_df.select(F.struct(*findings_df.columns).alias(finding_col))
    doc_key = F.col(key_col)
    finding_key = F.col(finding_col)["doc"]
    num_keys, total_bytes = findings_df.agg(
        F.count("*"), F.sum(F.lit(row_bytes).cast("long"))
    ).first()
    if (total_bytes or 0) <= BROADCAST_BYTES:
        return (
            keyed_df.join(F.broadcast(structs_df), doc_key == finding_key, how).drop(
                key_col
            ),
            finding_col,
        )

    candidates_df = keyed_df
    unmatched_df = keyed_df.filter("false")
    if num_keys <= MAX_BLOCKS * MAX_KEYS_PER_BLOCK:
        candidates_df, unmatched_df = split_by_bloom_filter(
            keyed_df,
            doc_key,
            findings_df,
            min(num_keys // USUAL_KEYS_PER_BLOCK + 1, MAX_BLOCKS),
        )
    # Force a sort-merge join: Spark estimates from compressed size and might broadcast data just measured as too large.
    joined_df = candidates_df.join(
        structs_df.hint("merge"),
        (F.xxhash64(doc_key) == F.xxhash64(finding_key)) & (doc_key == finding_key),
        how,
    )
    if how in ("left", "left_anti"):
        joined_df = joined_df.union(
            unmatched_df.withColumn(finding_col, F.lit(None))
            if how == "left"
            else unmatched_df
        )
    return joined_df.drop(key_col), finding_col


def split_by_bloom_filter(
    docs_df: DataFrame, key: Column, findings_df: DataFrame, num_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may match a ``doc`` in ``findings_df`` and those that definitely do not.

    Uses a split-block Bloom filter (Putze, Sanders and Singler, 2007), stored as a table of up to ``num_blocks`` rows.
    """
    temp_cols = hash_col, block_col, words_col = [
        unique_column_name(docs_df, name) for name in ("hash", "block", "words")
    ]
    block, bits = _bloom_positions(F.xxhash64("doc"), num_blocks)
    words = F.array(
        *(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
            for bit in bits
        )
    )
    bloom_df = findings_df.groupBy(block.alias(block_col)).agg(words.alias(words_col))

    block, bits = _bloom_positions(F.col(hash_col), num_blocks)
    joined_df = docs_df.withColumn(hash_col, F.xxhash64(key)).join(
        F.broadcast(bloom_df), block == F.col(block_col), "left"
    )
    bit_checks = (
        F.bit_get(F.col(words_col)[word], bit).eqNullSafe(1)
        for word, bit in enumerate(bits)
    )
    might_contain = reduce(operator.and_, bit_checks)
    return joined_df.filter(might_contain).drop(*temp_cols), joined_df.filter(
        ~might_contain
    ).drop(*temp_cols)


def _bloom_positions(key_hash: Column, num_blocks: int) -> tuple[Column, list[Column]]:
    """Return the block index for a key hash and its bit position in each word of that block."""
    bits = [
        F.pmod(F.hash(key_hash, F.lit(word)), F.lit(64)) for word in range(BLOCK_WORDS)
    ]
    return F.pmod(key_hash, F.lit(num_blocks)), bits
