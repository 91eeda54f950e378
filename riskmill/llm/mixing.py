"""Mix sources according to target weights in fixed-length word blocks, using only DataFrame functions.

1. Concatenate each source's documents in hash order and split them into blocks.
2. For each output shard, sample the number of slots per source from a multinomial distribution over the targets.
3. Number each source's draws consecutively across shards. Each pass over its blocks is an epoch, and a pseudorandom
   permutation seeded by source and epoch maps the draw number to a block index.
4. Join slots to blocks on that index.

Only ids and sizes are shuffled, and no step loads an entire source into a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.llm.findings import join_findings
from riskmill.llm.frames import (
    BLANK,
    WORD,
    document_key,
    explode_salts,
    bind_once,
    spread,
)
from riskmill.runtime import collect_bounded, create_local_df, materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

DOCUMENTS_PER_BAND = 2048
SHARDS_PER_BAND = 4096
SHUFFLE_STEPS = 48


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    ``budget`` is the ratio of mixture size to corpus size, and each word is sampled at most ``max_epochs`` times.
    One row per source is collected to the driver; exceeding ``max_sources`` raises an error.
    """

    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 256
    max_sources: int = 100_000
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture of sources.

    ``layout`` has one row per document span in a slot: ``shard``, ``slot``, ``source``, ``epoch``, ``block``,
    ``block_offset``, ``doc`` (a struct whose ``id`` field is the document id), ``first_word`` and ``n_words``.
    ``documents`` has ``doc``, ``source``, ``size``, ``source_size`` and ``target``.
    """

    documents: DataFrame
    layout: DataFrame
    key: Column
    text_col: str

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        word_counts = self.layout.groupBy("doc").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(word_counts, "doc", "left").fillna(0, "taken")

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the training blocks: one row per ``shard`` and ``slot``, with its ``source`` and ``words``."""
        span = F.struct(
            "shard", "slot", "source", "block_offset", "first_word", "n_words"
        )
        spans = self.layout.groupBy("doc").agg(F.collect_list(span).alias("spans"))
        texts = docs.select(
            self.key.alias("doc"), F.col(self.text_col).alias("text")
        ).dropDuplicates(["doc"])
        tokenized = texts.join(spans, "doc").select(
            "spans", F.regexp_extract_all("text", F.lit(WORD), 0).alias("words")
        )
        segment = F.struct(
            "block_offset",
            F.slice("words", F.col("first_word") + 1, F.col("n_words")).alias("words"),
        )
        segments = tokenized.select("words", F.inline("spans")).select(
            "shard", "slot", "source", segment.alias("stretch")
        )
        ordered_words = F.sort_array(F.collect_list("stretch"))["words"]
        return segments.groupBy("shard", "slot", "source").agg(
            F.flatten(ordered_words).alias("words")
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per ``epoch`` that samples it, with only the sampled words as its text.

        The text of a fully sampled document is preserved byte for byte.
        """
        samples = self.layout.groupBy("doc", "epoch").agg(
            F.sum("n_words").alias("taken"),
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "spans"
            ),
        )
        sample = F.struct(
            "epoch",
            F.when(F.col("taken") < F.col("size"), F.col("spans")).alias("spans"),
        )
        samples = (
            samples.join(self.documents, "doc")
            .groupBy("doc")
            .agg(F.collect_list(sample).alias("takes"))
        )
        samples = materialize(samples, "mix-takes")
        joined, temp_col = join_findings(
            docs, self.key, samples, 96 + F.length(F.to_json("takes")), "inner"
        )

        spans = F.col(temp_col)["spans"]
        all_words = F.regexp_extract_all(self.text_col, F.lit(f"{WORD}{BLANK}*"), 0)

        def extract_spans(words: Column) -> Column:
            return F.flatten(
                F.transform(
                    spans,
                    lambda span: F.slice(
                        words, span["first_word"] + 1, span["n_words"]
                    ),
                )
            )

        text = F.when(spans.isNull(), F.col(self.text_col)).otherwise(
            F.array_join(bind_once(all_words, extract_spans), "")
        )
        exploded = joined.withColumn(temp_col, F.explode(F.col(temp_col)["takes"]))
        return exploded.withColumns(
            {self.text_col: text, "epoch": F.col(temp_col)["epoch"]}
        ).drop(temp_col)


def cyclic_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles ``pattern`` over the sources in code point order, nulls last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Sample a mixture that meets each source's target (see ``compute_source_targets``) to the nearest word.

    ``weights`` maps sources to weights, or is a function that builds this mapping from the sorted sources. Null is
    treated as a regular source, and sources without a weight are not sampled. Texts that are null or contain no words
    have size 0 and are never sampled. Rows are deduplicated by id, text and source. Empty input produces an empty
    mixture. The result is deterministic.
    """
    source = F.col(source_col).cast("string")
    key = document_key(id_col, text_col).withField("source", source)
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    doc_sizes = materialize(
        docs.select(key.alias("doc"), size.alias("size")).distinct(), "document-sizes"
    )

    totals = doc_sizes.groupBy("doc.source").agg(
        F.sum("size").alias("words"), F.count("*").alias("documents")
    )
    totals = sorted(
        collect_bounded(totals, settings.max_sources, "sources"),
        key=lambda row: (row[0] is None, row[0]),
    )
    sizes = {row.source: row.words for row in totals}
    targets = compute_source_targets(
        sizes, weights(list(sizes)) if callable(weights) else weights, settings
    )
    block_counts = [
        _count_required_blocks(round(targets[name]), n_words, settings.block_words)
        for name, n_words in sizes.items()
    ]
    sources = create_local_df(
        docs.sparkSession,
        [
            (
                source_no,
                name,
                n_words,
                n_docs // DOCUMENTS_PER_BAND + 1,
                float(targets[name]),
                round(targets[name]),
                n_blocks,
            )
            for source_no, ((name, n_words, n_docs), n_blocks) in enumerate(
                zip(totals, block_counts)
            )
        ],
        "source_no int, source string, source_size long, bands long, target double, quota long, draws long",
    )

    documents = doc_sizes.join(
        F.broadcast(sources), F.col("doc.source").eqNullSafe(F.col("source"))
    )
    slots = _slots(_allocate_shard_slots(sources, block_counts, settings), settings)
    spans = slots.join(_pack_into_blocks(documents, settings), ["source_no", "block"])
    capped_length = F.least(
        "n_words", F.col("words_left") - F.col("block_offset")
    ).cast("int")
    layout = spans.select(
        "shard",
        "slot",
        "source",
        "epoch",
        "block",
        "block_offset",
        "doc",
        "first_word",
        capped_length.alias("n_words"),
    )
    documents = documents.select("doc", "source", "size", "source_size", "target")
    return Mixture(documents, layout.filter("n_words > 0"), key, text_col)


def compute_source_targets(
    sizes: Mapping[Source, int], weights: Mapping[Source, float], settings: MixSettings
) -> dict[Source, Fraction]:
    """Split the budget by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A source cannot have a negative weight.")
    active_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    budget = Fraction(settings.budget) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for name in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        targets[name] = min(
            Fraction(settings.max_epochs * sizes[name]),
            budget * active_weights[name] / remaining_weight,
        )
        budget = budget - targets[name]
        remaining_weight = remaining_weight - active_weights[name]
    return targets


def _count_required_blocks(quota: int, size: int, block_words: int) -> int:
    """Count the blocks needed for ``quota`` words of a source, allowing for a partial last block in each epoch."""
    epochs, remainder = divmod(quota, size) if size else (0, 0)
    return epochs * -(-size // block_words) + -(-remainder // block_words)


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_start_offset(
    df: DataFrame, size_col: str, *order_by: Column | str
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size_col`` per source, ordered by ``band`` and then ``order_by``.

    One window runs within each band and another over the band totals, so no window partition needs a whole source.
    """
    source_window = Window.partitionBy("source_no").orderBy("band")
    totals = df.groupBy("source_no", "band").agg(F.sum(size_col).alias("total"))
    offsets = totals.select(
        "source_no",
        "band",
        (F.sum("total").over(source_window) - F.col("total")).alias("band_start"),
    )
    band_window = (
        Window.partitionBy("source_no", "band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.col("band_start") + F.sum(size_col).over(band_window) - F.col(size_col)
    return df.join(offsets, ["source_no", "band"]).withColumn("start", start)


def _pack_into_blocks(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Pack each source's documents into blocks, returning one row per document span in a block."""
    doc_hash = F.xxhash64(F.lit(settings.seed), "doc")
    block_words = settings.block_words
    banded = documents.filter("size > 0").select(
        "doc", "source_no", "size", F.pmod(doc_hash, "bands").alias("band")
    )
    start = F.col("start")
    end = F.col("start") + F.col("size")
    blocks = _with_start_offset(banded, "size", doc_hash, "doc").withColumn(
        "block",
        F.explode(
            F.sequence(_int_div(start, block_words), _int_div(end - 1, block_words))
        ),
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    span_end = F.least(end, block_start + block_words)
    return blocks.select(
        "source_no",
        "block",
        "doc",
        (span_start - block_start).cast("int").alias("block_offset"),
        (span_start - start).cast("int").alias("first_word"),
        (span_end - span_start).alias("n_words"),
    )


def _allocate_shard_slots(
    sources: DataFrame, block_counts: Sequence[int], settings: MixSettings
) -> DataFrame:
    """Return the number of ``slots`` and the index of the first draw (``start``) for each shard and source.

    Each slot samples a source in proportion to ``block_counts``. To make the totals exact rather than correct only in
    expectation, a source's surplus slots are dropped and one final shard makes up any shortfall.
    """
    total_blocks = sum(block_counts)
    tickets = sources.sparkSession.range(total_blocks).select(
        _int_div(F.col("id"), settings.shard_blocks).alias("shard"),
        F.pmod(
            F.xxhash64(F.lit(settings.seed), "id"), F.lit(max(total_blocks, 1))
        ).alias("ticket"),
    )
    assignments = assign_sources_by_ticket(tickets, block_counts)
    final_shard = sources.select(
        F.lit(-(-total_blocks // settings.shard_blocks)).cast("long"),
        "source_no",
        "draws",
    )
    counts = (
        assignments.groupBy("shard", "source_no")
        .agg(F.count("*").alias("slots"))
        .union(final_shard)
    )
    with_offsets = _with_start_offset(
        counts.withColumn("band", _int_div(F.col("shard"), SHARDS_PER_BAND)),
        "slots",
        "shard",
    )
    capped_slots = F.least("slots", F.col("draws") - F.col("start"))
    return (
        with_offsets.join(F.broadcast(sources), "source_no")
        .withColumn("slots", capped_slots)
        .filter("slots > 0")
    )


def assign_sources_by_ticket(
    tickets: DataFrame, ticket_counts: Sequence[int]
) -> DataFrame:
    """Add the ``source_no`` whose range contains each ``ticket``, given consecutive ranges sized by ``ticket_counts``.

    This is a binned range join with about one equal-width bin per source. The lookup table lists each source under
    every bin it overlaps and has at most twice as many rows as sources, so the cost per ticket is independent of the
    number of sources.
    """
    bin_width = sum(ticket_counts) // max(len(ticket_counts), 1) + 1
    ticket = F.col("ticket")
    lookup_rows = [
        (bin_id, source_no, start, end)
        for source_no, (start, end) in enumerate(
            pairwise(accumulate(ticket_counts, initial=0))
        )
        for bin_id in range(start // bin_width, (end - 1) // bin_width + 1)
    ]
    lookup = create_local_df(
        tickets.sparkSession,
        lookup_rows,
        "cell long, source_no int, first long, end long",
    )
    join_condition = (
        (F.col("cell") == _int_div(ticket, bin_width))
        & (F.col("first") <= ticket)
        & (ticket < F.col("end"))
    )
    return tickets.join(F.broadcast(lookup), join_condition).drop(
        "cell", "first", "end"
    )


def _slots(slot_counts: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per slot with its block index and its source's remaining word quota.

    Only full blocks are permuted. The partial block stays last in each epoch so every draw's word offset is known.
    """
    size = F.col("source_size")
    block_words = settings.block_words
    n_blocks = _int_div(size + block_words - 1, block_words)
    n_full_blocks = _int_div(size, block_words)
    position = F.col("turn")
    exploded = spread(slot_counts, "shard").withColumn("step", explode_salts("slots"))
    draws = exploded.withColumn("draw", F.col("start") + F.col("step"))
    draws = draws.withColumns(
        {
            "epoch": _int_div(F.col("draw"), n_blocks).cast("int"),
            "turn": F.col("draw") % n_blocks,
        }
    )
    seed = F.xxhash64(F.lit(settings.seed), "source_no", "epoch")
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(seed, "draw"), "source_no", "draw"
    )
    return draws.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "source_no",
        "source",
        "epoch",
        F.when(position < n_full_blocks, permute_index(position, n_full_blocks, seed))
        .otherwise(position)
        .alias("block"),
        (F.col("quota") - F.col("epoch") * size - position * block_words).alias(
            "words_left"
        ),
    )


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size without a lookup table.
    """

    def swap_or_not(value: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, step), size) - value, size)
        return F.when(
            F.xxhash64(seed, step, F.greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_STEPS)), index.cast("long"), swap_or_not
    )
