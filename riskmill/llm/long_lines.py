"""Find lines within one word edit per ``words_per_edit`` words of an earlier line. DataFrame functions only.

Deletion variants grow combinatorially with the number of edits, so long lines are matched on word n-grams instead.
k edits leave at least one of any k + 1 disjoint n-grams intact. Each line therefore probes only its k + 1 rarest
n-grams, which seldom include boilerplate, and the lines containing them are verified by word-level edit distance.

The first line containing each n-gram is checked first. It is already known from the frequency aggregation, so a cluster
of near duplicates is resolved without building posting lists. The remaining postings are fetched only for lines that
are still unmatched. These are compared with the earliest candidate of each length, then with the rest. There are no
false negatives, so the work is quadratic when many lines fall just outside each other's edit threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.llm.frames import broadcast_if_small, bind_once
from riskmill.runtime import working_table

SKETCH_WORDS = 4
# Code points from here on are contiguous, with no surrogate gap.
FIRST_LETTER = 0x10000


@dataclass(frozen=True)
class EndSegments:
    """N-gram signature scheme: near duplicates share at least one n-gram if both are long enough to allow two edits.

    Half of the k + 1 segments are taken from each end of the line. Counting from one of the ends, some segment i is
    intact and preceded by at most i edits, so the other line contains it within i words of the same position. The
    segment's first i + 1 n-grams in each line then include a match. If the segment has fewer, one of its ``n`` n-grams
    is matched by sampling every ``n``-th n-gram of the other line.

    N-gram (``run``) offsets count up from 0 at the start of the line, or down from -1 at its end.
    """

    words_per_edit: int

    @property
    def width(self) -> int:
        return (self.words_per_edit - 1) // 2

    @property
    def segment(self) -> int:
        return 2 * (self.words_per_edit - 1) // 3

    @property
    def runs_per_segment(self) -> int:
        return self.segment - self.width + 1

    def span(self, length: Column) -> tuple[Column, Column]:
        """Return the minimum and maximum n-gram offsets for a line of the given length."""
        max_edits = _max_possible_edits(length, self.words_per_edit)
        slack = self.runs_per_segment - 1
        suffix_span, prefix_span = (
            F.shiftright(count, 1) * (self.segment + 1) + slack
            for count in (max_edits - 1, max_edits)
        )
        return -suffix_span - 1, prefix_span

    def has_run(self, offset: Column) -> Column:
        """Return whether the n-gram at this offset within the span is needed as a signature."""
        pos = F.greatest(offset, -offset - 1)
        segment_len = self.segment
        num_ngrams = self.runs_per_segment
        is_leading = (pos % segment_len < num_ngrams) & (
            pos % segment_len * segment_len <= pos
        )
        return is_leading | (
            (pos >= num_ngrams * (segment_len - 1)) & (pos % num_ngrams == 0)
        )

    def run_hash(self, words: Column, offset: Column) -> Column:
        """Hash the n-gram at the given offset."""
        start = F.when(offset < 0, F.size(words) - self.width + offset + 1).otherwise(
            offset
        )
        return _ngram_hash(words, start, self.width)


def find_near_duplicate_long_lines(lines: DataFrame, words_per_edit: int) -> DataFrame:
    """Return the ``place`` of each line that is a near duplicate of an earlier line.

    ``lines`` must have a numeric line id (``place``), single-spaced ``text`` and a word count (``length``).
    """
    width = words_per_edit // 3
    ngrams = working_table(_explode_ngrams(lines, width), "line-runs")
    probes = working_table(
        _select_rarest_ngrams(ngrams, width, words_per_edit), "rarest-runs"
    )
    sketches = broadcast_if_small(
        working_table(_build_sketches(lines), "line-sketches"), 160
    )
    probe_sketches = sketches.toDF("place", "own")
    earlier_sketches = sketches.toDF("earlier", "theirs")

    first_pairs = probes.select("place", F.col("first").alias("earlier")).distinct()
    checked_pairs = working_table(
        _filter_pairs_by_sketch(
            first_pairs.join(probe_sketches, "place").join(earlier_sketches, "earlier"),
            words_per_edit,
        ),
        "first-pairs",
    )
    duplicates = working_table(
        _verify_pairs(checked_pairs, lines, words_per_edit), "near-first-holders"
    )

    # An n-gram in only two lines (its first line and the probing line) yields no further candidates.
    probes = probes.filter("holders > 2").join(
        broadcast_if_small(duplicates, 32), "place", "left_anti"
    )
    probes = working_table(probes.join(probe_sketches, "place"), "unsettled-runs")
    postings = working_table(
        _find_remaining_postings(ngrams, probes, words_per_edit).join(
            earlier_sketches, "earlier"
        ),
        "run-holders",
    )
    earliest = postings.groupBy("run", "theirs.length").agg(
        F.min(F.struct("earlier", "theirs")).alias("holder")
    )
    for candidates in (earliest.select("run", "holder.*"), postings):
        unmatched_probes = probes.join(
            broadcast_if_small(duplicates, 32), "place", "left_anti"
        )
        pairs = _filter_pairs_by_sketch(
            unmatched_probes.join(candidates, "run"), words_per_edit
        )
        pairs = working_table(
            pairs.join(
                broadcast_if_small(checked_pairs, 64), pairs.columns, "left_anti"
            ),
            "other-pairs",
        )
        if not pairs.isEmpty():
            duplicates = duplicates.unionByName(
                working_table(
                    _verify_pairs(pairs, lines, words_per_edit), "near-other-holders"
                )
            )
            checked_pairs = checked_pairs.unionByName(pairs)
    return duplicates


def _allowed_edits(length: Column, other_length: Column, words_per_edit: int) -> Column:
    return (F.greatest(length, other_length) / words_per_edit).cast("int")


def _max_possible_edits(length: Column, words_per_edit: int) -> Column:
    """Return the maximum edit distance to any near duplicate, including one made longer by insertions."""
    return (length / (words_per_edit - 1)).cast("int")


def _ngram_hash(words: Column, start: Column, width: int) -> Column:
    return F.xxhash64(F.slice(words, start + 1, width))


def _explode_ngrams(lines: DataFrame, width: int) -> DataFrame:
    """Return one row per distinct n-gram hash (``run``) in each line, with the line's ``place`` and ``length``.

    ``disjoint`` counts the occurrences that start at a multiple of ``width``. Lines are repartitioned by ``place``
    first, so that the exploded n-grams are grouped without a shuffle.
    """
    tokenized = lines.repartition("place").withColumn("words", F.split("text", " "))
    starts = tokenized.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.col("length") - width))
    )
    grouped = starts.groupBy(
        "place", "length", _ngram_hash(F.col("words"), F.col("at"), width).alias("run")
    )
    return grouped.agg(F.count_if(F.col("at") % width == 0).alias("disjoint"))


def _build_sketches(lines: DataFrame) -> DataFrame:
    """Build a (``length``, ``bits``) sketch per line. Each word flips one bit, so an edit changes at most two."""
    bit_index = F.pmod(F.hash("word"), F.lit(64 * SKETCH_WORDS))
    word_bits = lines.select(
        "place", "length", F.explode(F.split("text", " ")).alias("word")
    ).withColumn("bit", bit_index)
    bit_blocks = (
        F.expr(f"bit_xor(if(bit div 64 = {i}, shiftleft(1L, bit % 64), 0L))")
        for i in range(SKETCH_WORDS)
    )
    sketches = word_bits.groupBy("place", "length").agg(
        F.array(*bit_blocks).alias("bits")
    )
    return sketches.select("place", F.struct("length", "bits").alias("sketch"))


def _select_rarest_ngrams(
    ngrams: DataFrame, width: int, words_per_edit: int
) -> DataFrame:
    """Select each line's k + 1 rarest disjoint n-grams, keeping those that also occur in an earlier line.

    Each row includes the number of lines containing the n-gram (``holders``) and the id of the earliest (``first``).
    """
    ngram_stats = ngrams.groupBy("run").agg(
        F.count("*").alias("holders"), F.min("place").alias("first")
    )
    ngram_stats = working_table(ngram_stats.filter("holders > 1"), "shared-runs")
    with_stats = (
        ngrams.filter("disjoint > 0")
        .join(ngram_stats.hint("merge"), "run")
        .filter(F.col("first") < F.col("place"))
    )
    frequency_window = Window.partitionBy("place").orderBy(F.desc("holders"), "run")
    rank = F.sum("disjoint").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    num_to_skip = (
        F.floor(F.col("length") / width)
        - _max_possible_edits(F.col("length"), words_per_edit)
        - 1
    )
    return (
        with_stats.withColumn("rank", rank)
        .filter(F.col("rank") > num_to_skip)
        .drop("rank", "disjoint")
    )


def _find_remaining_postings(
    ngrams: DataFrame, probes: DataFrame, words_per_edit: int
) -> DataFrame:
    """Return each probed n-gram's postings after the first that precede a probing line and pass the length filter."""
    line_id, length = F.col("place"), F.col("length")
    max_edits = _max_possible_edits(length, words_per_edit)
    probe_bounds = probes.groupBy("run", "first").agg(
        F.max(line_id).alias("last"),
        F.min(length - max_edits).alias("shortest"),
        F.max(length + max_edits).alias("longest"),
    )
    probe_bounds = broadcast_if_small(working_table(probe_bounds, "wanted-runs"), 64)
    in_bounds = (
        (F.col("first") < line_id)
        & (line_id < F.col("last"))
        & length.between(F.col("shortest"), F.col("longest"))
    )
    return (
        ngrams.join(probe_bounds, "run")
        .filter(in_bounds)
        .select("run", line_id.alias("earlier"))
    )


def _filter_pairs_by_sketch(pairs: DataFrame, words_per_edit: int) -> DataFrame:
    """Return the distinct (``place``, ``earlier``) pairs not ruled out by their sketches (``own``, ``theirs``)."""
    sketch = F.col("own")
    other_sketch = F.col("theirs")
    max_edits = _allowed_edits(sketch["length"], other_sketch["length"], words_per_edit)
    hamming_distance = sum(
        F.bit_count(sketch["bits"][i].bitwiseXOR(other_sketch["bits"][i]))
        for i in range(SKETCH_WORDS)
    )
    is_candidate = (F.abs(sketch["length"] - other_sketch["length"]) <= max_edits) & (
        hamming_distance <= 2 * max_edits
    )
    return (
        pairs.filter(is_candidate & (F.col("earlier") < F.col("place")))
        .select("place", "earlier")
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, words_per_edit: int) -> DataFrame:
    """Return the ``place`` of each candidate pair whose word edit distance is within the threshold.

    Pairs that differ in few positions, or in one short span, are accepted in linear time. For the others, the common
    prefix and suffix are trimmed. Each distinct word remaining in the later line is encoded as its own character, and
    all other words as one extra character, so that character-level Levenshtein distance equals word-level distance.
    """
    words = F.col("words")
    other_words = F.col("other")
    max_edits = _allowed_edits(F.size(words), F.size(other_words), words_per_edit)
    min_len = F.least(F.size(words), F.size(other_words))
    max_len = F.greatest(F.size(words), F.size(other_words))

    def compare_words(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))

    def count_leading_matches(match_flags: Column) -> Column:
        return (
            F.array_position(F.array_append(match_flags, False), False).cast("int") - 1
        )

    def encode_words(line: Column, vocabulary: Column) -> Column:
        code_points = F.transform(
            line,
            lambda word: F.lpad(
                F.hex(F.array_position(vocabulary, word) + FIRST_LETTER), 8, "0"
            ),
        )
        return F.decode(F.unhex(F.concat_ws("", code_points)), "UTF-32")

    def verify_trimmed_pair(affix_lengths: Column) -> Column:
        total_affix_len = F.least(affix_lengths[0] + affix_lengths[1], min_len)
        trimmed = [
            F.slice(line, affix_lengths[0] + 1, F.size(line) - total_affix_len)
            for line in (words, other_words)
        ]

        def is_within_threshold(vocabulary: Column) -> Column:
            return (
                F.call_function(
                    "levenshtein",
                    *(encode_words(line, vocabulary) for line in trimmed),
                    max_edits,
                )
                >= 0
            )

        return (max_len - total_affix_len <= max_edits) | bind_once(
            F.array_distinct(trimmed[0]), is_within_threshold
        )

    def is_near_duplicate(match_flags: Column) -> Column:
        affix_lengths = F.array(
            count_leading_matches(match_flags),
            count_leading_matches(
                compare_words(F.reverse(words), F.reverse(other_words))
            ),
        )
        return (F.size(F.array_remove(match_flags, True)) <= max_edits) | bind_once(
            affix_lengths, verify_trimmed_pair
        )

    is_match = bind_once(compare_words(words, other_words), is_near_duplicate)
    candidate_ids = pairs.select(
        F.explode(F.array("place", "earlier")).alias("place")
    ).distinct()
    lines = lines.join(broadcast_if_small(candidate_ids, 32), "place", "left_semi")
    earlier_lines = lines.select(
        F.col("place").alias("earlier"), F.col("text").alias("other_text")
    )
    text_pairs = pairs.join(earlier_lines.hint("merge"), "earlier").join(
        lines.hint("merge"), "place"
    )
    # Emit the word arrays from a generator; otherwise the optimizer repeats the split for each reference in the filter.
    word_arrays = F.struct(
        F.split("text", " ").alias("words"), F.split("other_text", " ").alias("other")
    )
    return (
        text_pairs.select("place", F.inline(F.array(word_arrays)))
        .filter(is_match)
        .select("place")
    )
