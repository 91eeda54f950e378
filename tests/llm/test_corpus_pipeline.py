import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskmill.runtime import materialize
from tests.llm.support import LABELS_SCHEMA, EDGE_CASE_TEXTS, junk, prose, split_words
from tests.support import create_arrow_table

CORPUS_SCHEMA = "doc_id long, text string, source string, n_chars long, score string, epoch string, removed_lines string"


def tables(output_dir, texts, labels) -> str:
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, sources[doc_id % 3], len(text or ""), *"ser")
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        create_arrow_table([*rows, *rows[1:2]], CORPUS_SCHEMA),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table(enumerate(labels), LABELS_SCHEMA),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(7)
    labels = [int(doc_id % 6 > 0) for doc_id in range(240)]
    texts = [(prose if label else junk)(rng, 200) for label in labels]
    original_words = split_words(prose(rng, 300))
    near_duplicate = [
        *original_words[:100],
        "changed",
        *original_words[101:200],
        "again",
        *original_words[201:],
    ]
    texts += [
        " ".join(original_words),
        " ".join(near_duplicate),
        texts[1],
        f"{prose(rng, 200)}\n{texts[2].splitlines()[0]}",
    ]
    texts.append(f"{' '.join(near_duplicate[:150])}\n{' '.join(near_duplicate[150:])}")
    data_dir = tables(tmp_path, texts, labels)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir), name)
        results.append(docs.collect())
    filtered, cleaned, deduplicated, mixed, encoded = results
    id_counts = [Counter(row.doc_id for row in rows) for rows in results]

    assert set(id_counts[0]) == {
        doc_id for doc_id, label in enumerate([*labels, 1, 1, 1, 1, 1]) if label
    }
    assert id_counts[0] - id_counts[1] == {241: 1, 242: 1} and id_counts[1] - id_counts[
        2
    ] == {244: 1, 1: 1}
    assert [row.doc_id for row in cleaned if row.text != texts[row.doc_id]] == [243]
    word_counts = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    ]
    assert (
        word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=2)
        and max(id_counts[3].values()) == 2
        and id_counts[4] == id_counts[3]
    )
    assert all(
        row.n_chars == len(row.text) and row[-3:] == ("s", "e", "r")
        for row in [*filtered, *cleaned, *mixed]
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


def test_deduplication_stages_remove_all_near_duplicate_paragraphs(spark, tmp_path):
    # The paragraphs and their edits are synthetic.
    rng = random.Random(3)
    first, second, third, unique = (split_words(prose(rng, 174)) for _ in range(4))
    edited = [*second[:40], "changed", *second[41:130], "again", *second[131:]]
    shifted = ["added", *third[:80], *third[82:], "too"]
    texts = [
        "\n".join(map(" ".join, doc))
        for doc in ([first, second, third], [first, edited, third], [unique, shifted])
    ]
    data_dir = tables(tmp_path, texts, [])

    docs = corpus_pipeline.remove_repeated_lines(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    deduplicated_df = corpus_pipeline.keep_one_per_group(
        spark, materialize(docs, "lines"), data_dir
    )
    assert {row.doc_id: row.text for row in deduplicated_df.collect()} == {
        0: texts[0],
        2: " ".join(unique),
    }


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, texts):
    rows = corpus_pipeline.run(spark, tables(tmp_path, texts, [])).collect()
    assert bool(rows) == bool(texts) and all(row.round_trips for row in rows)
