import logging
from itertools import product

import numpy as np
import pytest

from riskmill.llm import queries
from riskmill.llm.hilbert import hilbert_keys
from riskmill.llm.neighbours import CurveSearchSettings, find_nearest_neighbours
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, create_df, records

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(neighbours_df, vectors: np.ndarray, k: int) -> float:
    """Validate ranks and scores, then return mean recall@k against brute force. Vector IDs must be zero-based indices."""
    vectors = vectors.astype(np.float64)
    rows_by_query = {}
    for row in neighbours_df.orderBy("query_id", "rank").collect():
        rows_by_query.setdefault(row.query_id, []).append(row)
    recalls = []
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            scores[[row.vec_id for row in rows]], rel=1e-12
        )
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        recalls.append(len(set(exact_top_k) & {row.vec_id for row in rows}) / k)
    assert sorted(rows_by_query) == list(range(0, len(vectors), 20))
    return float(np.mean(recalls))


@pytest.mark.parametrize("axes, bits", [(2, 1), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("kind", ["clusters of varied length", "a third are copies"])
def test_recall_against_brute_force(spark, kind):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 24))
    if kind == "a third are copies":
        vectors[::3] = vectors[0]
    else:
        centroids = rng.standard_normal((30, 24))[rng.integers(30, size=3000)]
        vectors = (0.3 * vectors + centroids) * rng.uniform(1, 2, (3000, 1))
    vectors = vectors.astype(np.float32)
    vectors_df = add_conflicting_columns(
        create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        10,
        CurveSearchSettings(tile_values=24 * 30),
    )
    assert recall(neighbours_df, vectors, 10) >= 0.9


@pytest.mark.parametrize(
    "target, least", [(0.95, 0.9), (0.0, 0.0)], ids=["calibrated", "too narrow"]
)
def test_returns_k_neighbours_when_ranges_are_finer_than_sample(
    spark, caplog, target, least
):
    caplog.set_level(logging.INFO, "riskmill")
    angles = np.random.default_rng(4).uniform(0, 6, 4000)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    settings = CurveSearchSettings(
        curves=2, target_recall=target, sample_values=2 * 200, min_range_rows=1
    )
    assert (
        recall(
            find_nearest_neighbours(
                vectors_df.filter("vec_id % 20 = 0"), vectors_df, 30, settings
            ),
            vectors,
            30,
        )
        >= least
    )
    (n_ranges,) = [
        record.args[0] for record in caplog.records if "ranges per curve" in record.msg
    ]
    assert n_ranges > 200 // 31


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_df(
        spark, [*enumerate(invalid_vectors, 10), *valid_vector_rows], VECTORS_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id = 1 or vec_id >= 10"), vectors_df
    )
    assert_same_rows(neighbours_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["no rows", "only itself"])
def test_returns_empty_result_without_candidates(spark, rows):
    neighbours_df = find_nearest_neighbours(
        create_df(spark, rows, VECTORS_SCHEMA), create_df(spark, rows, VECTORS_SCHEMA)
    )
    assert (
        neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
        and neighbours_df.isEmpty()
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = np.array(
        [
            row["embedding"]
            for row in records("FROM embeddings ORDER BY vec_id", sample_dir)
        ]
    )
    assert recall(queries.similar_embeddings(spark, sample_dir), vectors, 20) >= 0.9
