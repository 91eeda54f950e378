"""A Bloom filter of keys, for tables whose keys are too many to broadcast. It takes a few bytes a key."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.operators import joins
from riskmill.runtime import working_table

WORDS_PER_BLOCK = 16
BITS_PER_KEY = 4
# Each key sets bits in one 64-bit word. The bit mask, word index and block index use separate parts of the key's hash.
BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(key_hash, {6 * i}) & 63))"
    for i in range(BITS_PER_KEY)
)
WORD_INDEX_EXPR = (
    f"int(pmod(shiftright(key_hash, {6 * BITS_PER_KEY}), {WORDS_PER_BLOCK}))"
)
MAX_FALSE_POSITIVES_PER_ROW = 0.5


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over the ``keys`` columns, materialized as a table of ``block, words``."""

    blocks: DataFrame
    block_count: int
    keys: Sequence[str]

    def sift(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives, without a shuffle."""
        hashed_df = df.withColumn("key_hash", F.xxhash64(*self.keys)).withColumn(
            "block", _block_index(self.block_count)
        )
        matched_df = hashed_df.join(F.broadcast(self.blocks), "block").filter(
            f"(~words[{WORD_INDEX_EXPR}] & ({BIT_MASK_EXPR})) = 0"
        )
        return matched_df.drop("block", "key_hash", "words")


def key_filter(keys: DataFrame, probes_per_row: int = 1) -> KeyFilter | None:
    """Build a Bloom filter from a materialized table of keys.

    Return None if there are no keys, or if the largest broadcastable filter would give too many false positives.
    ``probes_per_row`` is the number of keys looked up for each row of the table being filtered.
    """
    key_count = keys.count()
    bits_per_key = 12 + 3 * math.log2(probes_per_row)
    max_blocks = joins.MAX_BROADCAST_BYTES // (
        joins.KEY_ROW_BYTES + 8 * WORDS_PER_BLOCK
    )
    block_count = min(
        math.ceil(key_count * bits_per_key / (64 * WORDS_PER_BLOCK)), max_blocks
    )
    if (
        not block_count
        or probes_per_row
        * _false_positive_rate(key_count / (block_count * WORDS_PER_BLOCK))
        > MAX_FALSE_POSITIVES_PER_ROW
    ):
        return None
    hashed_df = keys.select(F.xxhash64(*keys.columns).alias("key_hash")).withColumn(
        "block", _block_index(block_count)
    )
    # Each task holds few keys per block, so shuffling hashes is cheaper than shuffling partially aggregated blocks.
    masks_df = hashed_df.repartition("block").selectExpr(
        "block", f"{WORD_INDEX_EXPR} as word", f"{BIT_MASK_EXPR} as mask"
    )
    word_exprs = [
        F.expr(f"bit_or(if(word = {i}, mask, 0L))") for i in range(WORDS_PER_BLOCK)
    ]
    blocks = masks_df.groupBy("block").agg(F.array(*word_exprs).alias("words"))
    return KeyFilter(working_table(blocks, "key-filter"), block_count, keys.columns)


def _block_index(block_count: int) -> Column:
    return F.pmod(F.shiftright("key_hash", 32), F.lit(block_count))


def _false_positive_rate(keys_per_word: float) -> float:
    """Estimate the false positive rate. One extra key per word accounts for the uneven load across words."""
    return (1 - math.exp(-BITS_PER_KEY * (keys_per_word + 1) / 64)) ** BITS_PER_KEY
