import random
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pytest

from riskmill.llm import findings, frames, queries, queries_sql
from riskmill.llm.components import connected_components
from riskmill.llm.jaccard_join import drop_near_duplicates, jaccard_components
from riskmill.llm.shingle_sets import JaccardSimilarity
from riskmill.runtime import get_shared_dir
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    documents,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows, create_df


def cluster_brute_force(
    texts: list[str | None], width: int, threshold: str
) -> list[tuple[int, int, int]]:
    shingle_sets = []
    for words in (split_words(ascii_lower(text)) for text in texts):
        shingle_sets.append(
            {
                tuple(words[pos : pos + width])
                for pos in range(max(len(words) - width + 1, 1))
            }
            - {()}
        )
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in range(len(texts))
    ]


def generate_near_duplicates(
    rng: random.Random, length: int, n_copies: int, vocab_size: int
) -> list[str]:
    """Generate texts by applying a few edits to earlier ones, so that many pairs fall near any similarity threshold."""
    variants = [[f"w{rng.randrange(vocab_size)}" for _ in range(length)]]
    for _ in range(n_copies):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, 1 + length // 25)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 2)] = [
                f"W{rng.randrange(vocab_size)}" for _ in range(rng.randint(0, 2))
            ]
        variants.append(words)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize(
    "width, threshold, block_sets", [(4, "0.85", 512), (5, "0.8", 4), (1, "0.6", 7)]
)
def test_components_match_brute_force(spark, monkeypatch, width, threshold, block_sets):
    monkeypatch.setattr(
        frames, "BROADCAST_BYTES", 0 if width == 5 else frames.BROADCAST_BYTES
    )
    monkeypatch.setattr(
        findings, "BROADCAST_BYTES", 0 if width == 5 else frames.BROADCAST_BYTES
    )
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(rng, 90, 150, 10_000),
        *generate_near_duplicates(rng, 8_000, 2, 10_000),
    ]
    for length in (1, 2, 4, 6, 9, 13, 20, 30, 45, 70, 110, 170, 400):
        texts += generate_near_duplicates(
            rng, length, 15, 6
        ) + generate_near_duplicates(rng, length, 15, 10_000)
    rng.shuffle(texts)
    components_df = jaccard_components(
        documents(spark, texts), width, float(threshold), block_sets=block_sets
    )
    assert collect_sorted_by_id(components_df) == cluster_brute_force(
        texts, width, threshold
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = [
        " ".join(f"{prefix}{pos}" for pos in range(size))
        for prefix, size in zip("aabb", (17, 20, 16, 19))
    ]
    assert [
        row.component_id
        for row in collect_sorted_by_id(
            jaccard_components(documents(spark, texts), 1, 0.85)
        )
    ] == [0, 0, 2, 3]


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.85", "1"])
def test_candidate_pairs_share_a_band_with_enough_segments(threshold):
    similarity = JaccardSimilarity(5, Fraction(threshold))
    for size in range(1, 200):
        for larger_size in range(size, similarity.largest_partner(size) + 1):
            band = similarity.bands(larger_size)[0]
            assert band in similarity.bands(size)
            assert similarity.segments(band) > similarity.max_difference(
                size, larger_size
            )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (5, "A  b"),
        (7, "a b"),
        (2, "c"),
        (2, "c"),
        (2, "d"),
        (None, "e"),
        (3, None),
        (4, " "),
    ]
    docs = add_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, "A  b"), (2, "c"), (2, "d"), (None, "e"), (3, None), (4, " ")],
    )


def test_removes_intermediate_tables_from_shared_dir(spark):
    existing_paths = set(Path(get_shared_dir(spark)).iterdir())
    components_df = jaccard_components(
        documents(spark, ["a b c d e", "a b c d"]), width=1
    )
    assert len(
        set(Path(get_shared_dir(spark)).iterdir()) - existing_paths
    ) == 1 and collect_sorted_by_id(components_df) == [(0, 5, 0), (1, 4, 0)]


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard_components(create_df(spark, [], DOCUMENTS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(create_df(spark, [], DOCUMENTS_SCHEMA), threshold=0)


def test_long_chain_forms_single_component(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges_df = create_df(
        spark,
        [*zip(chain, chain[1:]), (501, 500), (500, 501), (600, 600)],
        "one long, other long",
    )
    assert_same_rows(
        connected_components(edges_df),
        [*[(node, 0) for node in range(1, 200)], (501, 500)],
    )


def test_near_duplicate_groups_match_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        sample_dir,
    )
