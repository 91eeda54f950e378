"""Approximate maximum inner product search (MIPS) using shifted space-filling curves.

Vectors are mapped onto a unit sphere, where a larger inner product means a smaller distance, and sorted along several
Hilbert curves. Each ordering is split into key ranges, which Spark uses to range-partition the rows. A query is
compared with the candidates in its search window: its own range and the two adjacent ones. The top hits from all
windows are merged and ranked by exact score.

The appropriate range width depends on the data, so it is calibrated: a sample of queries is answered by brute force,
and the search uses the narrowest ranges whose windows contain ``target_recall`` of the true neighbours.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.llm.batches import build_list_array, lengths_to_offsets
from riskmill.llm.frames import (
    broadcast_if_small,
    explode_salts,
    hash_sample,
    salt_bucket_count,
)
from riskmill.llm.hilbert import Curves
from riskmill.runtime import create_empty_df, materialize, working_table, working_tables

logger = logging.getLogger(__name__)

HITS_SCHEMA = "query_id long, vec_id long, score double"
SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class CurveSearchSettings:
    """Settings for the Hilbert curve search.

    Curves are fitted on a sample of at most ``sample_values`` vector components, and ranges are calibrated on
    ``probe_queries`` queries. For large tables, ``min_range_rows`` is the minimum average number of rows per range.
    Each side of a tile (queries or candidates) is limited to roughly ``tile_values`` components.
    """

    curves: int = 16
    target_recall: float = 0.95
    sample_values: int = 1 << 21
    probe_queries: int = 200
    min_range_rows: int = 256
    tile_values: int = 1 << 20
    seed: int = 0


@dataclass(frozen=True)
class VectorStats:
    """The dimensionality and maximum norm of the vectors."""

    width: int
    max_norm: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return a zero-padded float64 matrix with one row per vector."""
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(vectors), self.width))
        matrix[np.arange(self.width) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return matrix

    def lifted(
        self, vectors: pa.Array | pa.ChunkedArray, as_queries: bool
    ) -> np.ndarray:
        """Map vectors onto a unit sphere where distance to a query decreases as the inner product increases."""
        matrix = self.matrix(vectors)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        scale = np.maximum(norms if as_queries else self.max_norm, np.finfo(float).tiny)
        return np.hstack(
            [matrix / scale, np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))]
        )


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    settings: CurveSearchSettings = CurveSearchSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``.

    Scores are double-precision inner products, ties are broken by the smaller id, and a query never matches its own
    id. If there are ``k`` candidates or fewer, all are returned. Rows with a null id are ignored, as are vectors that
    are null, all zeros, or contain a null or non-finite component. Shorter vectors are zero-padded. Duplicate ids are
    resolved by keeping the lexicographically smallest vector.
    """
    with working_tables():
        hits = _search(
            _prepare_vectors(queries, id_col, vector_col),
            _prepare_vectors(candidates, id_col, vector_col),
            k,
            settings,
        )
        return materialize(_merge_top_k(hits, k), "neighbours")


def _search(
    queries: DataFrame, candidates: DataFrame, k: int, settings: CurveSearchSettings
) -> DataFrame:
    queries = working_table(queries, "query-vectors")
    # Duplicate vectors have equal scores, so only their k + 1 smallest ids can appear in any query's top k.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = candidates.withColumn("copy", duplicate_rank).filter(
        F.col("copy") <= k + 1
    )
    candidates = working_table(candidates.drop("copy"), "candidate-vectors")

    max_dim = F.max(F.size("vector"))
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    query_dim, (candidate_dim, max_norm) = (
        queries.agg(max_dim).first()[0],
        candidates.agg(max_dim, F.max(norm)).first(),
    )
    if not query_dim or not candidate_dim:
        return create_empty_df(queries.sparkSession, HITS_SCHEMA)
    stats = VectorStats(max(query_dim, candidate_dim), max_norm)

    sample = hash_sample(
        candidates,
        max(settings.sample_values // stats.width, 1),
        "id",
        seed=settings.seed,
    ).toArrow()
    curves = Curves.fit(
        stats.lifted(sample["vector"], as_queries=False), settings.curves, settings.seed
    )
    # Each fallback range holds over k sampled rows. Queries with under k hits in narrower ranges are retried with these.
    fallback_ranges = max(min(map(len, curves.marks)) // (k + 1), 1)
    max_ranges = max(fallback_ranges, candidates.count() // settings.min_range_rows)
    n_ranges = _calibrate_range_count(
        queries, candidates, k, stats, curves, max_ranges, settings
    )
    hits = _search_windows(queries, candidates, k, stats, curves, n_ranges, settings)
    if n_ranges <= fallback_ranges:
        return hits
    top_hits = working_table(_merge_top_k(hits, k), "first-neighbours")
    retry_queries = queries.join(
        top_hits.filter(F.col("rank") == k),
        F.col("id") == F.col("query_id"),
        "left_anti",
    )
    return top_hits.drop("rank").unionByName(
        _search_windows(
            retry_queries, candidates, k, stats, curves, fallback_ranges, settings
        )
    )


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    vectors = vectors.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge all windows' hits into a top ``k`` per query. Spark applies the rank limit per task before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _calibrate_range_count(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    stats: VectorStats,
    curves: Curves,
    max_ranges: int,
    settings: CurveSearchSettings,
) -> int:
    """The most ranges per curve at which the probe queries still find ``target_recall`` of their true neighbours."""
    probes = (
        hash_sample(queries, settings.probe_queries, "id", seed=settings.seed)
        .toArrow()
        .sort_by("id")
    )
    exact_hits = candidates.mapInArrow(
        lambda batches: (
            hits for b in batches for hits in _exact_top_k(probes, b, k, stats)
        ),
        HITS_SCHEMA,
    )
    ground_truth = F.broadcast(_merge_top_k(exact_hits, k)).join(
        candidates, F.col("vec_id") == F.col("id")
    )
    ground_truth = ground_truth.select("query_id", "vector").toArrow()
    query_pos = curves.positions(stats.lifted(probes["vector"], as_queries=True))
    query_pos = query_pos[
        np.searchsorted(probes["id"].to_numpy(), ground_truth["query_id"].to_numpy())
    ]
    neighbour_pos = curves.positions(
        stats.lifted(ground_truth["vector"], as_queries=False)
    )

    def recall(n_ranges: int) -> float:
        return (
            np.abs(
                np.floor(query_pos * n_ranges) - np.floor(neighbour_pos * n_ranges)
            ).min(axis=1)
            <= 1
        ).mean()

    n_ranges = 1
    while (next_count := n_ranges + 1 + n_ranges // 16) <= max_ranges and recall(
        next_count
    ) >= settings.target_recall:
        n_ranges = next_count
    if ground_truth.num_rows:
        logger.info(
            "With %d ranges per curve, %d probes have a recall of %.3f.",
            n_ranges,
            len(probes),
            recall(n_ranges),
        )
    return n_ranges


def _assign_range_ids(
    stats: VectorStats, curves: Curves, n_ranges: int, as_queries: bool
) -> Column:
    @F.arrow_udf("array<int>")
    def compute_range_ids(vectors: pa.Array) -> pa.Array:
        range_ids = np.floor(
            curves.positions(stats.lifted(vectors, as_queries)) * n_ranges
        ).astype(np.int32)
        return build_list_array(
            [range_ids.shape[1]] * len(range_ids), range_ids.ravel()
        )

    return compute_range_ids("vector")


def _search_windows(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    stats: VectorStats,
    curves: Curves,
    n_ranges: int,
    settings: CurveSearchSettings,
) -> DataFrame:
    """Return each query's top ``k`` per tile. Skewed ranges are salted into tiles (query slice by candidate slice)."""
    index = working_table(
        candidates.withColumn(
            "ranges", _assign_range_ids(stats, curves, n_ranges, False)
        ),
        "curve-index",
    )
    query_ranges = working_table(
        queries.withColumn("ranges", _assign_range_ids(stats, curves, n_ranges, True)),
        "curve-queries",
    )
    per_curve_cols = "id", "vector", F.posexplode("ranges").alias("curve", "range")
    index = index.select(*per_curve_cols)
    query_ranges = query_ranges.select(*per_curve_cols)
    window = F.sequence(
        F.greatest(F.col("range") - 1, F.lit(0)),
        F.least(F.col("range") + 1, F.lit(n_ranges - 1)),
    )
    combined = index.withColumn("asks", F.lit(False)).unionByName(
        query_ranges.withColumn("range", F.explode(window)).withColumn(
            "asks", F.lit(True)
        )
    )

    is_query = F.col("asks")
    tile_rows = max(settings.tile_values // stats.width, 1)
    sizes = combined.groupBy("curve", "range").agg(
        salt_bucket_count(F.count_if(is_query), tile_rows).alias("query_slices"),
        salt_bucket_count(F.count_if(~is_query), tile_rows).alias("row_slices"),
        F.bool_or(is_query).alias("wanted"),
    )
    combined = combined.join(
        broadcast_if_small(working_table(sizes.filter("wanted"), "range-sizes"), 64),
        ["curve", "range"],
    )
    salt = F.pmod(
        F.hash("id"),
        F.when(is_query, F.col("query_slices")).otherwise(F.col("row_slices")),
    )
    combined = combined.withColumn(
        "met",
        explode_salts(
            F.when(is_query, F.col("row_slices")).otherwise(F.col("query_slices"))
        ),
    )
    query_slice = F.when(is_query, salt).otherwise(F.col("met"))
    candidate_slice = F.when(is_query, F.col("met")).otherwise(salt)
    tiles = combined.select(
        (F.col("curve").cast("long") * n_ranges + F.col("range")).alias("key_range"),
        (query_slice.cast("long") * F.col("row_slices") + candidate_slice).alias(
            "tile"
        ),
        "asks",
        "id",
        "vector",
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(_split_batches_by_tile(batches), itemgetter(0)):
            tile = pa.Table.from_batches([part for _, part in parts])
            yield from _exact_top_k(
                tile.filter(tile["asks"]),
                tile.filter(pc.invert(tile["asks"])),
                k,
                stats,
            )

    sorted_tiles = tiles.repartitionByRange("key_range", "tile").sortWithinPartitions(
        "key_range", "tile"
    )
    return sorted_tiles.mapInArrow(search_tiles, HITS_SCHEMA)


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at tile boundaries, yielding each slice with its tile key."""
    for batch in batches:
        tile_keys = np.column_stack(
            [batch["key_range"].to_numpy(), batch["tile"].to_numpy()]
        )
        _, lengths = np.unique(tile_keys, axis=0, return_counts=True)
        for start, end in pairwise(lengths_to_offsets(lengths)):
            yield tuple(tile_keys[start]), batch.slice(start, end - start)


def _exact_top_k(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int, stats: VectorStats
) -> Iterator[pa.RecordBatch]:
    """Yield the exact top ``k`` candidates for each query.

    A matrix product shortlists all candidates within rounding error of the k-th best score. These are rescored one
    component at a time so that a pair gets an identical score in every window.
    """
    if not candidates.num_rows:
        return
    candidate_matrix = stats.matrix(candidates["vector"])
    candidate_ids = candidates["id"].to_numpy()
    batch_size = max(SCORES_PER_BATCH // len(candidate_ids), 1)
    kth = max(len(candidate_ids) - k - 1, 0)
    for offset in range(0, queries.num_rows, batch_size):
        batch = queries.slice(offset, batch_size)
        query_matrix = stats.matrix(batch["vector"])
        query_ids = batch["id"].to_numpy()
        approx_scores = query_matrix @ candidate_matrix.T
        tolerance = (
            4
            * stats.width
            * np.finfo(float).eps
            * stats.max_norm
            * np.linalg.norm(query_matrix, axis=1)
        )
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
        query_idx, candidate_idx = np.nonzero(
            (approx_scores >= threshold[:, None])
            & (query_ids[:, None] != candidate_ids)
        )
        scores = np.zeros(len(query_idx))
        for component in range(stats.width):
            scores += (
                query_matrix[query_idx, component]
                * candidate_matrix[candidate_idx, component]
            )
        order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": candidate_ids[candidate_idx[top_k]],
                "score": scores[top_k],
            }
        )
