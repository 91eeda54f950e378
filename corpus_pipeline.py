"""Turn raw documents into token ids for training: filter, deduplicate lines and documents, mix, and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is written to
Parquet and read back as the next stage's ``docs``. Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.llm.bpe import Vocabulary, encode_texts
from riskmill.llm.frames import unique_column_name, sanitize_text
from riskmill.llm.jaccard_join import drop_near_duplicates
from riskmill.llm.line_dedup import dedup_lines
from riskmill.llm.mixing import mix_sources
from riskmill.llm.quality_classifier import SCORE_THRESHOLD, fit_quality_model
from riskmill.llm.queries import SOURCE_WEIGHTS, read_table, read_training_labels
from riskmill.runtime import materialize

# With full documents, Spark's default Arrow batches reach 64 MB, and each task would hold several copies in memory.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "4m"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null text is scored as empty; if there are no labels, all rows are kept."""
    _limit_arrow_batch_size(spark)
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return docs.filter(model.score("text") >= SCORE_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank as a result."""
    deduped_df = dedup_lines(_nest_rows(docs))
    return _unnest_with_updated_text(
        deduped_df.filter((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")),
        docs,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, returning one row per sampled copy with its selected words."""
    nested_df = _nest_rows(docs)
    return _unnest_with_updated_text(
        mix_sources(nested_df, SOURCE_WEIGHTS, source_col="row.source").texts(
            nested_df
        ),
        docs,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, and add ``n_tokens`` and a flag for whether the ids decode to the text."""
    _limit_arrow_batch_size(spark)
    decoded_col = unique_column_name(docs, "decoded")
    encoded_df = encode_texts(docs, Vocabulary.load(), decoded_col=decoded_col)
    checks = {
        "n_tokens": F.size("token_ids"),
        "round_trips": F.col(decoded_col) == sanitize_text("text").cast("binary"),
    }
    return encoded_df.withColumns(checks).drop(decoded_col, "text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the session's shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets it. This affects memory usage only, not results."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all non-text columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))


def _unnest_with_updated_text(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs``, using the updated text and recomputing ``n_chars``."""
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return nested_df.select(
        *(
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )
