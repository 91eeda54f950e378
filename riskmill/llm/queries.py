"""Queries that run the corpus operators with production settings on a directory of ``<name>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.llm.bpe import Vocabulary, encode_texts
from riskmill.llm.jaccard_join import jaccard_components
from riskmill.llm.licence_scan import scan_licences
from riskmill.llm.line_dedup import dedup_lines
from riskmill.llm.mixing import mix_sources, cyclic_weights
from riskmill.llm.neighbours import find_nearest_neighbours
from riskmill.llm.quality_classifier import fit_quality_model, score_quality
from riskmill.llm.quality_rules import apply_quality_rules
from riskmill.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rules_table

NUM_FOLDS = 5
SOURCE_WEIGHTS = cyclic_weights(3, 1, 2)
QUERY_STRIDE = 20
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, using a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(
        docs, Vocabulary.load(), packed=True, decoded_col="decoded"
    ).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mixture 150% of the corpus size, with cyclic source weights 3, 1, 2."""
    usage = mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()
    return usage.select(
        F.col("doc.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        "taken",
        "source",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), embeddings, k=20
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    return scan_licences(read_table(spark, data_dir, "documents")).drop("matches")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page."""
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages"), create_rules_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the isolation forest."""
    verdicts = apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line exactly or nearly (differing by one word, or one word in 20)."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )
