import random
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskmill.llm import findings, frames, line_dedup, long_lines, queries
from riskmill.llm.line_dedup import dedup_lines
from riskmill.runtime import working_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    uses_python_udf,
    split_words,
)
from tests.support import assert_same_rows, create_df, physical_plan, records


def edit_distance(left: list[str], right: list[str]) -> int:
    costs = list(range(len(right) + 1))
    for row, left_word in enumerate(left, 1):
        diagonal, costs[0] = costs[0], row
        for column, right_word in enumerate(right, 1):
            min_cost = min(
                diagonal + (left_word != right_word),
                costs[column] + 1,
                costs[column - 1] + 1,
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


def deduplicate_lines_brute_force(
    texts: list[str | None],
    max_edits: int,
    min_near_words: int,
    words_per_edit: int = 20,
) -> list[str | None]:
    def is_duplicate(words: list[str], previous: list[str]) -> bool:
        allowed_edits = max_edits and max(
            max_edits, max(len(words), len(previous)) // words_per_edit
        )
        is_candidate = (
            min(len(words), len(previous)) >= min_near_words
            and abs(len(words) - len(previous)) <= allowed_edits
        )
        return words == previous or (
            is_candidate and edit_distance(words, previous) <= allowed_edits
        )

    seen, results = [], []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            words = split_words(line)
            if not (words and any(is_duplicate(words, previous) for previous in seen)):
                retained_lines.append(line)
            seen.append(words)
        results.append(None if text is None else "\n".join(retained_lines))
    return results


@pytest.mark.parametrize("max_edits, min_near_words", [(0, 1), (1, 2), (1, 6), (2, 5)])
def test_line_dedup_matches_brute_force(spark, monkeypatch, max_edits, min_near_words):
    monkeypatch.setattr(
        frames, "BROADCAST_BYTES", 0 if min_near_words == 6 else frames.BROADCAST_BYTES
    )
    monkeypatch.setattr(
        findings,
        "BROADCAST_BYTES",
        0 if min_near_words == 6 else frames.BROADCAST_BYTES,
    )
    rng = random.Random(max_edits)

    def generate_line() -> str:
        return rng.choice([" ", " ", "\t "]).join(
            rng.choices(["a", "b", "é"], k=rng.randint(0, 9 + max_edits))
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "\n".join(generate_line() for _ in range(rng.randint(1, 6)))
            for _ in range(150)
        ],
        *EDGE_CASE_TEXTS,
    ]
    deduplicated_df = dedup_lines(documents(spark, texts), max_edits, min_near_words)
    rows = collect_sorted_by_id(deduplicated_df)
    assert [row.text for row in rows] == deduplicate_lines_brute_force(
        texts, max_edits, min_near_words
    )
    assert all(
        row.lines == "lines" and row.finding == "finding" for row in rows
    ) and not uses_python_udf(deduplicated_df)


@pytest.mark.parametrize(
    "max_edits, words_per_edit, spellings", [(1, 20, 500), (1, 20, 2), (2, 5, 30)]
)
def test_long_line_dedup_matches_brute_force(
    spark, max_edits, words_per_edit, spellings
):
    # The words and edits are synthetic test data.
    rng = random.Random(spellings)
    vocabulary = [f"é{i}" for i in range(spellings)]
    texts = []
    for length in [
        multiple * words_per_edit + delta
        for multiple in (2, 3, 4, 6)
        for delta in (-3, -2, -1, 0, 1)
    ]:
        original = rng.choices(vocabulary, k=length)
        for n_edits in (
            0,
            1,
            2,
            *(length // words_per_edit + delta for delta in (0, 0, 1, 2)),
        ):
            words = list(original)
            for _ in range(n_edits):
                pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
                    [(1, 1), (1, 0), (0, 1)]
                )
                words[pos : pos + n_deleted] = rng.choices(vocabulary, k=n_inserted)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = collect_sorted_by_id(
        dedup_lines(documents(spark, texts), max_edits, words_per_edit=words_per_edit)
    )
    assert [row.text for row in rows] == deduplicate_lines_brute_force(
        texts, max_edits, 8, words_per_edit
    )


def test_allows_one_edit_per_twenty_words_of_longer_line_at_any_position(spark):
    texts, expected = [], []
    for length, extra_edits, step, order in product(
        (39, 40, 59, 60, 174, 400), (0, 1), (1, 4, 9, 10, 13), (1, -1)
    ):
        n_edits = length // 20 + extra_edits
        for prefix_edits in {0, n_edits // 2, (n_edits + 1) // 2, n_edits}:
            words = [f"{len(texts)}w{pos}" for pos in range(length)]
            deleted_positions = {
                *range(length)[::step][:prefix_edits],
                *range(length)[::-step][: n_edits - prefix_edits],
            }
            texts += [
                " ".join(words),
                " ".join(
                    word
                    for pos, word in enumerate(words)
                    if pos not in deleted_positions
                ),
            ][::order]
            expected += [[], [] if extra_edits else [0]]
    assert [
        row.removed_lines
        for row in collect_sorted_by_id(dedup_lines(documents(spark, texts)))
    ] == expected


def test_deduplicates_boilerplate_and_very_long_lines(spark):
    words = [f"w{i}" for i in range(30_000)]
    texts = [
        f"Own line {i}\nThis page was last changed at {i} by the editor"
        for i in range(2_000)
    ]
    texts += [
        " ".join(words),
        " ".join([*words[:20_000], *words[20_001:]]),
        " ".join([*words[:-2], "x", "y"]),
    ]
    texts.append(" ".join(words[:28_000]))
    removed = [
        row.removed_lines
        for row in collect_sorted_by_id(dedup_lines(documents(spark, texts)))
    ]
    assert removed == [[], *[[1]] * 1_999, [], [0], [0], []]


def test_scales_linearly_with_line_count_under_downstream_filter(spark):
    lines = [
        f"entry {i}\nthe job number {i} has ended without any error"
        for i in range(30_000)
    ]
    (row,) = (
        dedup_lines(documents(spark, ["\n".join(lines)])).filter("text != ''").collect()
    )
    assert row.n_lines == 60_000 and row.removed_lines == list(range(3, 60_000, 2))


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [(None, "a\nz"), (1, "a\na"), (1, "a\na"), (2, "a"), (3, None)]
    expected = [
        (None, "z", 2, [0]),
        (1, "a", 2, [1]),
        (1, "a", 2, [1]),
        (2, "", 1, [0]),
        (3, None, 0, []),
    ]
    assert_same_rows(dedup_lines(create_df(spark, rows, DOCUMENTS_SCHEMA)), expected)
    assert dedup_lines(create_df(spark, [], DOCUMENTS_SCHEMA)).isEmpty()


def test_no_duplicate_lines_remain_in_sample_data(spark, sample_dir):
    rows = queries.deduplicated_lines(spark, sample_dir).collect()
    lines = [
        tuple(split_words(line))
        for row in rows
        for line in row.text.split("\n")
        if split_words(line)
    ]
    distinct_input_lines = records(
        "SELECT DISTINCT unnest(split(text, chr(10))) FROM documents", sample_dir
    )
    assert len(lines) == len(set(lines)) > 0.95 * len(distinct_input_lines)


def test_ngrams_are_hashed_without_interpreted_lambdas(spark, monkeypatch):
    plans = {}

    def spy_working_table(df, purpose):
        plans[purpose] = physical_plan(df)
        return working_table(df, purpose)

    for module in (line_dedup, long_lines):
        monkeypatch.setattr(module, "working_table", spy_working_table)
    words = [f"w{i}" for i in range(60)]
    texts = [
        *(separator.join(words) for separator in " \t\v\f\r"),
        " ".join(words[3:]),
        " ".join(words[:-4]),
    ]
    assert [
        row.removed_lines
        for row in collect_sorted_by_id(dedup_lines(documents(spark, texts)))
    ] == [[], *[[0]] * 5, []]
    hashing_steps = (
        "line-marks",
        "line-sketches",
        "shared-runs",
        "rarest-runs",
        "run-holders",
    )
    assert not any("lambdafunction" in plans[purpose] for purpose in hashing_steps)


def get_removed_lines_and_posting_count(
    spark, monkeypatch, texts: list[str]
) -> tuple[list[list[int]], int]:
    """Return the removed line indices for each text and the number of n-gram postings built to find them."""
    row_counts = {}

    def spy_working_table(df, purpose):
        table = working_table(df, purpose)
        row_counts[purpose] = table.count()
        return table

    monkeypatch.setattr(long_lines, "working_table", spy_working_table)
    return [
        row.removed_lines
        for row in collect_sorted_by_id(dedup_lines(documents(spark, texts)))
    ], row_counts["run-holders"]


def test_resolves_near_duplicate_group_without_ngram_postings(spark, monkeypatch):
    # The words and edits are synthetic test data.
    words = [*(f"w{i}" for i in range(100)), *["again", "and"] * 50]
    texts = [
        " ".join(words),
        *(" ".join([*words[:pos], f"own{pos}", *words[pos:]]) for pos in range(200)),
    ]
    assert get_removed_lines_and_posting_count(spark, monkeypatch, texts) == (
        [[], *[[0]] * 200],
        0,
    )


def test_finds_match_when_earlier_non_matching_lines_share_all_ngrams(spark):
    # Synthetic data: rotations of one word sequence share the same n-grams and sketch but have a large edit distance.
    words = [f"w{i}" for i in range(60)]
    rotations = [
        " ".join(words[offset:] + words[:offset])
        for offset in (0, 10, 20, 30, 21, 1, 45)
    ]
    texts = [" ".join(words * 2), *rotations]
    deduplicated_texts = [
        row.text for row in collect_sorted_by_id(dedup_lines(documents(spark, texts)))
    ]
    assert (
        deduplicated_texts
        == deduplicate_lines_brute_force(texts, 1, 8)
        == [*texts[:5], "", "", texts[7]]
    )


def test_line_fingerprints_skip_dictionary_encoding_and_positions_are_read_once(
    spark, monkeypatch
):
    plans, encodings = [], set()

    def spy_working_table(df, purpose):
        if any("line-marks" in path for path in df.inputFiles()):
            plans.append(physical_plan(df))
        table = working_table(df, purpose)
        for path in table.inputFiles() if purpose == "line-marks" else []:
            for row_group in pq.read_metadata(path).to_dict()["row_groups"]:
                encodings.update(
                    *(column["encodings"] for column in row_group["columns"])
                )
        return table

    monkeypatch.setattr(line_dedup, "working_table", spy_working_table)
    texts = ["a b c d e f g h", " a  b c\td e f g h ", "a b c d e f g i\n  ", "a b\n  "]
    assert [
        row.removed_lines
        for row in collect_sorted_by_id(dedup_lines(documents(spark, texts)))
    ] == [[], [0], [0], []]
    assert "PLAIN" in encodings and not any(
        "DICTIONARY" in encoding for encoding in encodings
    )
    assert sum("place#" in plan for plan in plans) == 1


@pytest.mark.parametrize("words_per_edit", [3, 4, 5, 11, 20, 33])
def test_sparse_end_ngrams_cover_all_segment_shifts(spark, words_per_edit):
    end_segments = long_lines.EndSegments(words_per_edit)
    offsets_col = F.filter(
        F.sequence(*end_segments.span(F.col("id") * (words_per_edit - 1))),
        end_segments.has_run,
    )
    for n_edits, offsets in spark.range(2, 60).select("id", offsets_col).collect():
        length = n_edits * (words_per_edit - 1)
        assert (words_per_edit != 20 or len(offsets) < length / 2.8) and (
            n_edits + 1
        ) * end_segments.segment <= length
        for side_offsets, n_segments in (
            (set(offsets), n_edits // 2 + 1),
            ({-pos - 1 for pos in offsets}, (n_edits + 1) // 2),
        ):
            assert max(side_offsets) + end_segments.width <= length
            for i in range(n_segments):
                segment_offsets = side_offsets.intersection(
                    range(
                        i * end_segments.segment,
                        (i + 1) * end_segments.segment - end_segments.width + 1,
                    )
                )
                assert all(
                    any(pos + shift in side_offsets for pos in segment_offsets)
                    for shift in range(-i, i + 1)
                )
