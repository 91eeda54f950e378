"""Exact partition-based Jaccard self-join on word shingles (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most H shingles, where H depends on their sizes. Each size band hashes the shingles into
segments. A set allocates H + 1 probes across its segments: the first probe of a segment finds sets with an identical
subset, and a second adds those whose subset differs by one shingle. Any unmatched set differs in more than H shingles.

1. Deduplicate identical sets. Prune sets with more than H unique subsets, since they cannot be similar to any other.
2. Build an inverted index of the remaining sets' subsets and their one-deletion neighbourhoods.
3. Allocate each set's probes to the segments with the shortest posting lists, counted over the whole corpus.
4. Verify candidates in tiles (pairs of size-bounded blocks), emitting spanning edges rather than all pairs. The first
   pass compares each block with one block of each matching family, which connects a near-duplicate cluster of any size
   in linear work. The second pass verifies all candidates that are still in different components.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskmill.llm.batches import build_list_array, slice_texts
from riskmill.llm.components import connected_components
from riskmill.llm.findings import join_findings
from riskmill.llm.frames import (
    broadcast_if_small,
    document_key,
    salt_bucket_count,
    sanitize_text,
)
from riskmill.llm.shingle_sets import (
    JaccardSimilarity,
    hash_shingle_sets,
    compute_segment_keys,
    find_tile_edges,
)
from riskmill.operators.joins import skew_safe_join
from riskmill.runtime import materialize, working_table, working_tables

SETS_PER_BLOCK = 512
BLOCK_BYTES = 2 << 20
PROFILE_SCHEMA = "fingerprint binary, n_shingles long, bands array<struct<band: long, entry: long, max_difference: long>>"


def jaccard_components(
    docs_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each input row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. Its set is its distinct ``width``-word shingles, or the full
    word sequence if that is shorter. Documents are connected if their Jaccard similarity is at least ``threshold``.
    Text that is null or has no words has no shingles and matches nothing. Duplicate rows get the same result, and
    ``component_id`` is null only if all its ids are. ``block_sets`` controls tile size and does not affect the result.
    """
    columns = (
        F.col("doc.id").alias(id_col),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
    )
    with working_tables():
        return materialize(
            _assign_components(
                docs_df, width, threshold, id_col, text_col, block_sets
            ).select(*columns),
            "groups",
        )


def drop_near_duplicates(
    docs_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of ``jaccard_components``.

    All documents without words are kept. Among rows with the same id and text, the smallest row is kept.
    """
    with working_tables():
        components_df = _assign_components(
            docs_df, width, threshold, id_col, text_col, SETS_PER_BLOCK
        )
        doc_counts_df = components_df.groupBy(
            "doc", F.expr("doc = leader").alias("leads")
        ).count()
        duplicates_df = materialize(
            doc_counts_df.where("not leads or count > 1").select("doc", "leads"),
            "surplus-documents",
        )
    key = document_key(id_col, text_col)
    unique_df, _ = join_findings(
        docs_df, key, duplicates_df.select("doc"), 96, "left_anti"
    )
    tied_keys_df = duplicates_df.where("leads").select("doc")
    if tied_keys_df.isEmpty():
        return unique_df
    tied_docs_df, _ = join_findings(docs_df, key, tied_keys_df, 96, "left_semi")
    keyed_df = tied_docs_df.select(key.alias("doc"), F.struct("*").alias("row"))
    return unique_df.union(
        keyed_df.groupBy("doc")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _assign_components(
    docs_df: DataFrame,
    width: int,
    threshold: float,
    id_col: str,
    text_col: str,
    block_sets: int,
) -> DataFrame:
    """Return each input row's ``doc``, ``n_shingles`` and ``leader``, the smallest document key in its component."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    similarity = JaccardSimilarity(
        width, Fraction(threshold).limit_denominator(1_000_000)
    )
    texts_df = docs_df.select(
        document_key(id_col, text_col).alias("doc"),
        sanitize_text(text_col).alias("text"),
    )
    profiled_df = texts_df.select(
        "doc", _compute_set_profile(similarity, F.col("text")).alias("profile")
    ).select("doc", "profile.*")
    profiles_df = working_table(profiled_df, "shingle-profiles")

    sets_df = _find_candidate_sets(texts_df, profiles_df, similarity)
    hits_df = _allocate_probes(sets_df, _find_shared_postings(sets_df, similarity))
    roots_df = _find_components(sets_df, hits_df, similarity, block_sets)

    fingerprints_df = sets_df.select("node", "fingerprint")
    root_lookup_df = fingerprints_df.join(roots_df, "node").join(
        fingerprints_df.toDF("root", "root_fingerprint"), "root"
    )
    members_df = profiles_df.where("n_shingles > 0").join(
        root_lookup_df, "fingerprint", "left"
    )
    members_df = members_df.select(
        "doc",
        "n_shingles",
        F.coalesce("root_fingerprint", "fingerprint").alias("component"),
    )
    members_df = working_table(members_df, "memberships")
    leaders_df = working_table(
        members_df.groupBy("component").agg(F.min("doc").alias("leader")),
        "component-leaders",
    )
    assigned_df = members_df.join(leaders_df, "component").drop("component")
    return assigned_df.unionByName(
        profiles_df.where("n_shingles = 0").select(
            "doc", "n_shingles", F.col("doc").alias("leader")
        )
    )


def _entry(shingles: np.ndarray, band: int) -> int:
    """Hash a (shingle set, band) pair to a signed 64-bit id."""
    return xxhash.xxh3_64_intdigest(shingles, seed=band) - (1 << 63)


def _compute_set_profile(similarity: JaccardSimilarity, text: Column) -> Column:
    """Compute the shingle set's fingerprint, its size, and the maximum difference H for each of its bands."""

    def build_profile(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        bands = similarity.bands(size)
        max_match_size = similarity.largest_partner(size)
        band_entries = [
            (
                band,
                _entry(shingles, band),
                similarity.max_difference(size, min(band, max_match_size)),
            )
            for band in bands
        ]
        return xxhash.xxh3_128_digest(shingles), size, band_entries

    profile_type = to_arrow_type(StructType.fromDDL(PROFILE_SCHEMA))

    @F.arrow_udf(PROFILE_SCHEMA)
    def shingle_profile(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(build_profile, hash_shingle_sets(texts, similarity.width)), profile_type
        )

    return shingle_profile(text)


def _find_candidate_sets(
    texts_df: DataFrame, profiles_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the distinct sets that may have a match, each with a ``node`` id, a text and the ``bands`` to search."""

    def hash_nonempty_subsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in slice_texts(batch["text"])
        ):
            entries, subset_keys = [], []
            for shingles in hash_shingle_sets(chunk, similarity.width):
                for band in similarity.bands(len(shingles)):
                    keys, segments = compute_segment_keys(shingles, band, similarity)
                    entries.append(_entry(shingles, band))
                    subset_keys.append(
                        keys[np.bincount(segments, minlength=len(keys)) > 0].view(
                            np.int64
                        )
                    )
            if entries:
                key_lists = build_list_array(
                    [len(keys) for keys in subset_keys], np.concatenate(subset_keys)
                )
                yield pa.record_batch(
                    {"entry": pa.array(entries, pa.int64()), "keys": key_lists}
                )

    subsets_df = texts_df.select("text").mapInArrow(
        hash_nonempty_subsets, "entry long, keys array<long>"
    )
    entries_by_key = subsets_df.select("entry", F.explode("keys").alias("key")).groupBy(
        "key"
    )
    unique_subsets_df = entries_by_key.agg(
        F.min("entry").alias("entry"), F.max("entry").alias("last")
    ).where("entry = last")
    unique_counts_df = unique_subsets_df.groupBy("entry").agg(
        F.count("*").alias("own_subsets")
    )

    bands_df = profiles_df.select("doc", "fingerprint", F.inline("bands"))
    bands_df = bands_df.groupBy(bands_df.drop("doc").columns).agg(
        F.min("doc").alias("doc")
    )
    candidate_bands_df = bands_df.join(unique_counts_df, "entry", "left").where(
        "coalesce(own_subsets, 0) <= max_difference"
    )
    candidates_df = candidate_bands_df.groupBy("doc", "fingerprint").agg(
        F.collect_list("band").alias("bands")
    )
    candidates_df = working_table(
        candidates_df.withColumn("node", F.monotonically_increasing_id()),
        "contending-sets",
    )
    with_text_df, finding_col = join_findings(
        texts_df, F.col("doc"), candidates_df, 192, "inner"
    )
    return working_table(
        with_text_df.select("text", f"{finding_col}.*").drop("doc").distinct(),
        "contending-texts",
    )


def _build_index_entries(
    sets_df: DataFrame, similarity: JaccardSimilarity, whole: bool
) -> DataFrame:
    """Build index entries for each set's full subsets if ``whole`` is true, otherwise for their one-deletion variants.

    ``segment`` is non-null only in the set's primary band, where ``spare_units`` is the number of probes it may skip.
    """

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["node"].to_pylist(), batch["bands"].to_pylist())
            for (node, bands), shingles in zip(
                rows, hash_shingle_sets(batch["text"], similarity.width)
            ):
                size = len(shingles)
                for band in bands:
                    keys, segments = compute_segment_keys(shingles, band, similarity)
                    skippable_probes = 2 * len(keys) - (
                        similarity.max_difference(size, size) + 1
                    )
                    keys, segments = (
                        (keys, np.arange(len(keys)))
                        if whole
                        else (keys[segments] - shingles, segments)
                    )
                    is_primary_band = band == similarity.bands(size)[0]
                    yield pa.record_batch(
                        {
                            "node": np.full(len(keys), node),
                            "spare_units": np.full(len(keys), skippable_probes),
                            "segment": (
                                segments
                                if is_primary_band
                                else pa.nulls(len(keys), pa.int64())
                            ),
                            "key": keys.view(np.int64),
                        }
                    )

    schema = "node long, spare_units long, segment long, key long"
    return (
        sets_df.select("node", "bands", "text")
        .mapInArrow(generate_entries, schema)
        .withColumn("whole", F.lit(whole))
    )


def _find_shared_postings(
    sets_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return index entries that share a key with another set, with per-key ``wholes`` and ``deletions`` counts.

    Deletion variants are numerous and matter only if they match a full subset. The rest are shuffled once and dropped.
    """
    subsets_df = working_table(
        _build_index_entries(sets_df, similarity, whole=True), "subset-entries"
    )
    subset_keys_df = working_table(subsets_df.select("key").distinct(), "subset-keys")
    deletions_df = _build_index_entries(sets_df, similarity, whole=False).join(
        subset_keys_df, "key"
    )
    index_df = subsets_df.unionByName(working_table(deletions_df, "deletion-entries"))
    is_whole = F.col("whole")
    key_counts_df = index_df.groupBy("key").agg(
        F.count_if(is_whole).alias("wholes"), F.count_if(~is_whole).alias("deletions")
    )
    key_counts_df = working_table(
        key_counts_df.where("wholes + deletions > 1"), "index-lists"
    )
    return working_table(index_df.join(key_counts_df, "key"), "shared-postings")


def _allocate_probes(sets_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Return ``node``, ``key``, ``probes`` rows. In every similar pair, one set probes a key that indexes the other.

    A probe's cost is the number of postings it retrieves, cumulative for a segment's second probe. Each set skips its
    ``spare_units`` most expensive probes. Probes with no entry in ``postings_df`` have zero cost and no matches.
    """
    is_whole = F.col("whole")
    primary_postings_df = postings_df.where(F.col("segment").isNotNull())
    costs_df = primary_postings_df.groupBy("node", "spare_units", "segment").agg(
        F.sum(F.when(is_whole, F.col("wholes") - 1).otherwise(0)).alias("first"),
        F.sum(
            F.when(is_whole, F.col("wholes") - 1 + F.col("deletions")).otherwise(
                F.col("wholes")
            )
        ).alias("both"),
    )
    probe_costs_df = costs_df.select(
        "*", F.posexplode(F.array("first", "both")).alias("edits", "cost")
    )
    cost_window = Window.partitionBy("node").orderBy(
        F.desc("cost"), F.desc("edits"), F.desc("segment")
    )
    probe_costs_df = probe_costs_df.where("cost > 0").withColumn(
        "place", F.row_number().over(cost_window)
    )
    allocated_df = probe_costs_df.where("place > spare_units").select(
        "node", "segment", "edits"
    )

    # Index full subsets by key and deletion variants by its bitwise complement, since two deletions must not match.
    probes_df = primary_postings_df.join(allocated_df, ["node", "segment"]).where(
        is_whole | (F.col("edits") == 1)
    )
    probe_key = F.when(
        is_whole & (F.col("edits") == 1), F.bitwise_not("key")
    ).otherwise(F.col("key"))
    index_key = F.when(is_whole, F.col("key")).otherwise(F.bitwise_not("key"))
    hits_df = probes_df.select(
        "node", probe_key.alias("key"), F.lit(True).alias("probes")
    ).unionByName(
        postings_df.select("node", index_key.alias("key"), F.lit(False).alias("probes"))
    )
    return working_table(hits_df, "probe-hits")


def _find_components(
    sets_df: DataFrame,
    hits_df: DataFrame,
    similarity: JaccardSimilarity,
    block_sets: int,
) -> DataFrame:
    """Return each ``node`` that is connected to a smaller node, along with its component's ``root``."""
    weight = F.greatest(F.octet_length("text"), F.lit(BLOCK_BYTES // block_sets))
    weights_df = sets_df.select("node", weight.alias("weight"))
    texts_df = sets_df.select("node", "text")

    hits_df = _assign_blocks(
        _filter_cross_component_hits(hits_df.withColumn("component", F.col("node"))),
        weights_df,
    )
    is_deferred = ~F.col("probes") & (F.col("slice") > 0)
    roots_df = connected_components(
        _verify_candidate_edges(hits_df.where(~is_deferred), texts_df, similarity)
    )
    if hits_df.where(is_deferred).isEmpty():
        return roots_df

    deferred_keys_df = broadcast_if_small(
        working_table(hits_df.where(is_deferred).select("key").distinct(), "open-keys"),
        32,
    )
    hits_df = hits_df.join(deferred_keys_df, "key", "left_semi").join(
        broadcast_if_small(roots_df, 48), "node", "left"
    )
    hits_df = _filter_cross_component_hits(
        hits_df.select(
            "node", "key", "probes", F.coalesce("root", "node").alias("component")
        )
    )
    if hits_df.isEmpty():
        return roots_df
    return connected_components(
        _verify_candidate_edges(
            _assign_blocks(hits_df, weights_df), texts_df, similarity
        ).union(roots_df)
    )


def _filter_cross_component_hits(hits_df: DataFrame) -> DataFrame:
    """Keep hits that match a different component on their key, adding the key's smallest component as ``anchor``."""
    component = F.col("component")
    is_probe = F.col("probes")
    probe_range, index_range = (
        F.array(F.min(F.when(side, component)), F.max(F.when(side, component)))
        for side in (is_probe, ~is_probe)
    )
    keys_df = hits_df.groupBy("key").agg(
        probe_range.alias("probers"), index_range.alias("holders")
    )
    keys_df = working_table(
        keys_df.where("probers[0] < holders[1] or holders[0] < probers[1]"),
        "unsettled-keys",
    )
    opposite_range = F.when(is_probe, F.col("holders")).otherwise(F.col("probers"))
    cross_component_df = hits_df.join(keys_df, "key").where(
        opposite_range != F.array(component, component)
    )
    return working_table(
        cross_component_df.selectExpr(
            *hits_df.columns, "least(probers[0], holders[0]) as anchor"
        ),
        "unsettled-hits",
    )


def _assign_blocks(hits_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Add each set's block to its hits: a salt bucket (``slice``) within a ``family`` of sets sharing posting lists.

    A component larger than one block forms its own family, which needs no internal comparisons. Its family id is the
    bitwise complement of the component id, and is therefore negative.
    """
    members_df = (
        hits_df.groupBy("node", "component")
        .agg(F.min("anchor").alias("anchor"))
        .join(weights_df, "node")
    )
    sizes_df = members_df.groupBy("component").agg(
        (F.sum("weight") > BLOCK_BYTES).alias("is_large")
    )
    family = F.when(F.col("is_large"), F.bitwise_not("component")).otherwise(
        F.col("anchor")
    )
    node_families_df = skew_safe_join(members_df, sizes_df, ["component"]).select(
        "node", "weight", family.alias("family")
    )
    bucket_counts_df = node_families_df.groupBy("family").agg(
        salt_bucket_count(F.sum("weight"), BLOCK_BYTES).alias("slices")
    )
    salt = F.pmod(F.hash("node"), "slices").alias("slice")
    blocks_df = skew_safe_join(node_families_df, bucket_counts_df, ["family"]).select(
        "node", "family", salt
    )
    blocks_df = broadcast_if_small(working_table(blocks_df, "blocks"), 48)
    return working_table(
        hits_df.drop("anchor").join(blocks_df, "node"), "hits-in-blocks"
    )


def _verify_candidate_edges(
    hits_df: DataFrame, texts_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return verified edges between components. A set is sent to a tile only if it shares a key with the other block."""
    is_probe = F.col("probes")
    block = F.struct("family", "slice")
    other_block = F.col("other")
    opposite_blocks_df = hits_df.select(
        "key", (~is_probe).alias("probes"), block.alias("other")
    ).distinct()
    matched_df = hits_df.join(opposite_blocks_df, ["key", "probes"]).where(
        (F.col("family") >= 0) | (F.col("family") != other_block["family"])
    )
    tile = F.when(is_probe, F.xxhash64(block, other_block)).otherwise(
        F.xxhash64(other_block, block)
    )
    tile_members_df = matched_df.groupBy(tile.alias("tile"), "node", "component").agg(
        F.collect_list(F.when(is_probe, F.col("key"))).alias("probed"),
        F.collect_list(F.when(~is_probe, F.col("key"))).alias("held"),
    )

    def verify_tile(table: pa.Table) -> pa.Table:
        edges = np.array(
            find_tile_edges(table.combine_chunks().to_batches()[0], similarity),
            np.int64,
        ).reshape(-1, 2)
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    return (
        tile_members_df.join(texts_df, "node")
        .groupBy("tile")
        .applyInArrow(verify_tile, "one long, other long")
    )
