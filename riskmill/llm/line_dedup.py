"""Remove exact and near-duplicate lines, keeping the first occurrence. DataFrame functions only.

Two lines within k word edits can be made equal by deleting at most k words from each. Candidate pairs are therefore
generated by joining on the hashes of these deletion variants, then verified by edit distance. Three optimizations keep
the work linear without false negatives:

- Exact duplicates are first reduced to their earliest occurrence.
- k edits leave at least one of a line's k + 1 segments intact. A line that shares no segment with another has no near
  duplicate, so its variants are not generated.
- Lines that produce a variant by deleting the same positions are interchangeable as match candidates, so the join uses
  only the earliest. A million lines that differ only in a timestamp produce a million pairs.

Long lines allow more edits than deletion variants can cover, and are matched with each other in ``long_lines``.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.llm.findings import join_findings
from riskmill.llm.frames import BLANK, broadcast_if_small, document_key, bind_once
from riskmill.llm.long_lines import EndSegments, find_near_duplicate_long_lines
from riskmill.runtime import materialize, working_table, working_tables

# The working tables contain mostly hashes, so Parquet dictionary encoding would be wasted work.
HASH_TABLE_OPTIONS = {"parquet.enable.dictionary": "false"}


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_near_words: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_edit: int = 20,
) -> DataFrame:
    """Remove duplicate lines from each row, adding the original ``n_lines`` and zero-based ``removed_lines``.

    Lines are split on ``\\n`` and compared as case-sensitive word sequences, ignoring spacing. A line is removed if an
    earlier line (ordered by id, then line number) is identical, or if both have at least ``min_near_words`` words and
    are within ``max_edits`` word insertions, deletions or substitutions. That threshold grows to one edit per
    ``words_per_edit`` words of the longer line, so by default lines with 95% similarity are near duplicates. With
    ``max_edits=0`` only exact duplicates are removed. The earlier line counts as a match even if it is also removed.

    Blank lines are kept. Null text stays null and has zero lines; text with every line removed becomes empty.
    Rows with the same id and text are treated as one document and get the same result.
    """
    doc_key = document_key(id_col, text_col)
    texts = docs.select(doc_key.alias("doc"), F.col(text_col).alias("text"))
    with working_tables(HASH_TABLE_OPTIONS):
        duplicates = find_duplicate_lines(
            texts, max_edits, min_near_words, words_per_edit
        )
        removals = materialize(_group_by_document(duplicates), "removed-lines")
    joined, finding_col = join_findings(docs, doc_key, removals, _estimate_row_bytes())

    removed = F.col(finding_col)["line_numbers"]
    all_lines = F.split(text_col, "\n")

    def drop_removed_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed),
            lambda i: lines[i],
        )

    output_cols = {
        text_col: F.when(removed.isNull(), F.col(text_col)).otherwise(
            F.array_join(bind_once(all_lines, drop_removed_lines), "\n")
        ),
        "n_lines": F.coalesce(F.array_size(all_lines), F.lit(0)),
        "removed_lines": F.coalesce(removed, F.array().cast("array<int>")),
    }
    return joined.withColumns(output_cols).drop(finding_col)


def find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_near_words: int, words_per_edit: int
) -> DataFrame:
    """Return the ``place`` (``doc``, ``line_no``) of each line in ``doc, text`` rows that duplicates an earlier one."""
    if not 0 <= max_edits < min_near_words:
        raise ValueError("max_edits must be at least 0 and less than min_near_words.")
    if words_per_edit < 3:
        raise ValueError("words_per_edit must be at least 3.")
    # Lines at least this long can have near duplicates more than max_edits away.
    min_long_words = (max_edits + 1) * (words_per_edit - 1)
    # The length ranges overlap so that any two near duplicates are both short or both long.
    is_short = F.col("length") < min_long_words + max_edits
    is_long = F.col("length") >= min_long_words
    is_eligible = (F.col("length") >= min_near_words) & F.lit(max_edits > 0)
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("text", _normalize_whitespace(F.col("line"))).withColumn(
        "words", F.split("text", " ")
    )
    lines = lines.withColumn("length", F.size("words"))
    signatures = _explode_signatures(
        lines,
        is_short & is_eligible,
        is_long & is_eligible,
        max_edits,
        EndSegments(words_per_edit),
    )
    candidates = working_table(
        _find_candidate_lines(working_table(signatures, "line-marks")), "suspect-marks"
    )

    first_occurrences = candidates.groupBy("digest", "sharing").agg(
        F.min("place").alias("first"), F.count("*").alias("count")
    )
    first_occurrences = working_table(first_occurrences, "first-places")
    duplicate_digests = broadcast_if_small(
        first_occurrences.filter("count > 1").select("digest", "first"), 128
    )
    exact_duplicates = (
        candidates.join(duplicate_digests, "digest")
        .filter(F.col("place") != F.col("first"))
        .select("place")
    )
    if max_edits == 0:
        return exact_duplicates
    line_ids = _assign_line_ids(
        first_occurrences.filter("sharing").select(F.col("first").alias("place"))
    )
    lines = _fetch_lines(texts, line_ids)
    short_lines = lines.filter(is_short).select(
        "place", F.split("text", " ").alias("words")
    )
    near_duplicates = _verify_pairs(
        _find_candidate_pairs(short_lines, max_edits), short_lines, max_edits
    )
    near_duplicates = near_duplicates.unionByName(
        find_near_duplicate_long_lines(lines.filter(is_long), words_per_edit)
    ).toDF("number")
    return exact_duplicates.unionByName(
        line_ids.join(near_duplicates.hint("merge"), "number", "left_semi").select(
            "place"
        )
    )


def _normalize_whitespace(line: Column) -> Column:
    # Most lines have no whitespace other than single spaces and can skip the regex.
    needs_regex = reduce(
        operator.or_, (line.contains(whitespace) for whitespace in ("  ", *"\t\v\f\r"))
    )
    return F.trim(
        F.when(needs_regex, F.regexp_replace(line, f"{BLANK}+", " ")).otherwise(line)
    )


def _explode_signatures(
    lines: DataFrame,
    short: Column,
    long: Column,
    max_edits: int,
    end_segments: EndSegments,
) -> DataFrame:
    """Return one row per signature hash (``piece``) of each hashed ``line``.

    Only one row per line has ``place`` and ``digest`` set. Long lines use n-grams from both ends as signatures; the
    segment hashes of short lines take the subsequent offsets. Signatures are rows rather than an array because Spark
    generates code for row processing but interprets higher-order array functions.
    """
    words = F.col("words")
    offset = F.col("offset")
    last_offset = F.col("last")
    min_offset, max_offset = end_segments.span(F.col("length"))
    line_features = lines.select(
        F.struct("doc", "line_no").alias("place"),
        words,
        F.when(F.col("text") != "", F.unhex(F.md5("text"))).alias("digest"),
        F.when(short, _segment_hashes(words, max_edits))
        .otherwise(F.array().cast("array<long>"))
        .alias("even"),
        F.when(long, min_offset).otherwise(0).alias("first"),
        F.when(long, max_offset).otherwise(-1).alias("last"),
    ).withColumn("line", F.xxhash64("digest"))
    offsets = F.sequence("first", F.greatest(last_offset + F.size("even"), F.lit(0)))
    exploded = line_features.withColumn("offset", F.explode(offsets)).filter(
        (offset > last_offset) | end_segments.has_run(offset)
    )
    signature = F.when(
        offset > last_offset, F.get("even", offset - last_offset - 1)
    ).otherwise(end_segments.run_hash(words, offset))
    metadata_cols = [
        F.when(offset == 0, F.col(name)).alias(name) for name in ("place", "digest")
    ]
    return exploded.select("line", signature.alias("piece"), *metadata_cols)


def _segment_hashes(words: Column, max_edits: int) -> Column:
    """Return segment hashes such that any two lines within ``max_edits`` share at least one.

    The shorter line of a pair is split evenly into ``max_edits + 1`` segments. For each possible length of that line,
    hash this line's words at every position where a segment could align, given the edit budget before and after it.
    """
    num_segments, hashes = max_edits + 1, []
    for length_diff in range(num_segments):
        length = F.size(words) - length_diff
        for segment in range(num_segments):
            start, end = (
                F.floor(length * i / num_segments).cast("int")
                for i in (segment, segment + 1)
            )
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - edits_after),
                min(segment, length_diff + edits_after) + 1,
            ):
                segment_words = F.slice(
                    words, F.greatest(start + shift, F.lit(0)) + 1, end - start
                )
                hashes.append(F.xxhash64(length, F.lit(segment), segment_words))
    return F.array(*hashes)


def _find_candidate_lines(signatures: DataFrame) -> DataFrame:
    """Return ``place`` and ``digest`` for lines that repeat or share a signature with a different line (``sharing``).

    This prefilter lets all other lines skip the sort needed to find the earliest occurrence.
    """
    occurrences, signatures = (
        signatures.filter(F.col(name).isNotNull()) for name in ("digest", "piece")
    )
    exact_candidates = (
        occurrences.groupBy("line")
        .count()
        .filter("count > 1")
        .select("line", F.lit(False).alias("sharing"))
    )
    shared_signatures = (
        signatures.groupBy("piece")
        .agg((F.min("line") < F.max("line")).alias("shared"))
        .filter("shared")
    )
    shared_signatures = broadcast_if_small(
        working_table(shared_signatures.select("piece"), "shared-pieces"), 32
    )
    near_candidates = signatures.join(shared_signatures, "piece", "left_semi").select(
        "line", F.lit(True).alias("sharing")
    )
    candidates = (
        exact_candidates.unionByName(near_candidates)
        .groupBy("line")
        .agg(F.max("sharing").alias("sharing"))
    )
    candidates = broadcast_if_small(working_table(candidates, "suspect-lines"), 48)
    return occurrences.join(candidates, "line").select("place", "digest", "sharing")


def _group_by_document(locations: DataFrame) -> DataFrame:
    line_numbers = F.sort_array(F.collect_set("place.line_no")).alias("line_numbers")
    return locations.groupBy(F.col("place.doc").alias("doc")).agg(line_numbers)


def _estimate_row_bytes() -> Column:
    return 96 + 4 * F.size("line_numbers")


def _assign_line_ids(locations: DataFrame) -> DataFrame:
    """Assign distinct locations an order-preserving id (``number``) that is much cheaper to join, group and compare."""
    return working_table(
        locations.orderBy("place").withColumn(
            "number", F.monotonically_increasing_id()
        ),
        "line-numbers",
    )


def _fetch_lines(texts: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Return the id (as ``place``), normalized ``text`` and word count (``length``) of each line in ``line_ids``."""
    entries = F.collect_list(F.struct("place.line_no", "number")).alias("entries")
    ids_by_doc = working_table(
        line_ids.groupBy(F.col("place.doc").alias("doc")).agg(entries),
        "contending-places",
    )
    matched_docs, finding_col = join_findings(
        texts, F.col("doc"), ids_by_doc, 96 + 32 * F.size("entries"), "inner"
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            F.col(finding_col)["entries"],
            lambda entry: F.struct(
                entry["number"].alias("place"), lines[entry["line_no"]].alias("line")
            ),
        )

    lines = matched_docs.select(
        F.inline(bind_once(F.split("text", "\n"), select_lines))
    )
    normalized = lines.select(
        "place", _normalize_whitespace(F.col("line")).alias("text")
    ).distinct()
    return working_table(
        normalized.withColumn("length", F.size(F.split("text", " "))),
        "contending-lines",
    )


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Hash the remaining words and the deleted positions for every deletion of up to ``max_edits`` words.

    A sequence's hash is the XOR of its (word, position) hashes. The last deletion therefore needs only two running
    XORs instead of a copy of the line, and the single-edit case is linear in line length.
    """
    words = F.col("words")
    pos = F.col("at")
    deleted = F.col("deleted")
    in_order = pos >= F.coalesce(F.try_element_at(deleted, F.lit(-1)), F.lit(0))
    levels = [
        lines.select("place", "words", F.array().cast("array<int>").alias("deleted"))
    ]
    for _ in range(max_edits - 1):
        deletions = (
            levels[-1]
            .withColumn("at", F.explode(F.sequence(F.lit(0), F.size(words) - 1)))
            .filter(in_order)
        )
        remaining = F.concat(
            F.slice(words, 1, pos), F.slice(words, pos + 2, F.size(words))
        )
        levels.append(
            deletions.select(
                "place",
                remaining.alias("words"),
                F.array_append(deleted, pos).alias("deleted"),
            )
        )
    base_variants = reduce(DataFrame.unionByName, levels).repartition("place")

    variant_window = Window.partitionBy("place", "deleted").orderBy("at")
    running_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_hashes = base_variants.select(
        "place", "deleted", F.posexplode(words).alias("at", "word")
    ).select(
        "place",
        "deleted",
        "at",
        F.xxhash64("word", pos).alias("stays"),
        F.xxhash64("word", pos - 1).alias("moves"),
    )
    prefix_hash = F.bit_xor("stays").over(running_window).bitwiseXOR(F.col("stays"))
    suffix_hash = (
        F.bit_xor("moves")
        .over(full_window)
        .bitwiseXOR(F.bit_xor("moves").over(running_window))
    )
    variants = word_hashes.withColumn(
        "variant", prefix_hash.bitwiseXOR(suffix_hash)
    ).filter(in_order)

    positional_hashes = F.transform(
        words, lambda word, position: F.xxhash64(word, position)
    )
    line_hash = F.aggregate(
        positional_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    return variants.select(
        "place", "variant", F.xxhash64(deleted, pos).alias("positions")
    ).unionByName(
        lines.select(
            "place",
            line_hash.alias("variant"),
            F.lit(0).cast("long").alias("positions"),
        )
    )


def _find_candidate_pairs(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return (``place``, ``earlier``) pairs of lines that share a deletion variant."""
    variants = working_table(
        _generate_deletion_variants(lines, max_edits), "line-variants"
    )
    shared = variants.groupBy("variant").count().filter("count > 1").select("variant")
    variants = variants.join(
        broadcast_if_small(working_table(shared, "shared-variants"), 32),
        "variant",
        "left_semi",
    )
    earliest = variants.groupBy("variant", "positions").agg(
        F.min("place").alias("earlier")
    )
    pairs = (
        variants.select("variant", "place")
        .join(earliest, "variant")
        .filter(F.col("earlier") < F.col("place"))
    )
    return pairs.select("place", "earlier").distinct()


def _verify_pairs(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each candidate pair whose word edit distance is at most ``max_edits``.

    Each iteration skips the common prefix, then branches on a substitution, a deletion and an insertion.
    """
    earlier_lines = lines.select(
        F.col("place").alias("earlier"), F.col("words").alias("other")
    )
    suffixes = pairs.join(earlier_lines, "earlier").join(lines, "place")
    words = F.col("words")
    other_words = F.col("other")
    prefix_len = F.col("agreed")
    for _ in range(max_edits):
        match_flags = F.array_append(
            F.zip_with(words, other_words, lambda x, y: x.eqNullSafe(y)), False
        )
        edits = [
            F.struct(
                F.slice(words, prefix_len + 1 + skip, F.size(words)).alias("words"),
                F.slice(
                    other_words, prefix_len + 1 + other_skip, F.size(other_words)
                ).alias("other"),
            )
            for skip, other_skip in ((1, 1), (1, 0), (0, 1))
        ]
        suffixes = suffixes.withColumn(
            "agreed", F.array_position(match_flags, False).cast("int") - 1
        )
        suffixes = suffixes.select("place", F.inline(F.array(*edits)))
    return suffixes.filter(words == other_words).select("place")
