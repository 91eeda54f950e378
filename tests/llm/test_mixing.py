import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmill.llm import mixing, queries
from riskmill.llm.mixing import (
    MixSettings,
    mix_sources,
    permute_index,
    cyclic_weights,
    compute_source_targets,
    assign_sources_by_ticket,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    uses_python_udf,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df, values

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SMALL_MIX_SETTINGS = MixSettings(block_words=16, shard_blocks=50)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = [
        " ".join(f"{doc_id}.{pos}" for pos in range(rng.choice([1, 5, 16, 40, 300])))
        for doc_id in range(400)
    ]
    sources = ["a", "a", "a", "B", "é", None]
    doc_rows = [
        (doc_id, text, rng.choice(sources))
        for doc_id, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    return [*doc_rows, (None, "no id", "a"), (900, "", "wordless")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return add_conflicting_columns(create_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA))


@pytest.fixture(scope="module")
def mixture(docs):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(mixing, "DOCUMENTS_PER_BAND", 20)
        monkeypatch.setattr(mixing, "SHARDS_PER_BAND", 4)
        return mix_sources(
            docs.union(docs.filter("doc_id < 9")),
            cyclic_weights(3, 1, 2),
            SMALL_MIX_SETTINGS,
        )


def test_excess_over_cap_is_fully_redistributed():
    targets = compute_source_targets(
        {"a": 10, "b": 40, "c": 150}, {"a": 3, "b": 1, "c": 2}, MixSettings()
    )
    assert targets == {"a": 20, "b": 80, "c": 200}
    assert compute_source_targets({"a": 10, None: 90}, {"a": 1}, MixSettings()) == {
        "a": 20,
        None: 0,
    }


@pytest.mark.parametrize("size", [1, 2, 97, 1024])
def test_permutation_yields_each_index_once(spark, size):
    permutations = [
        values(
            spark.range(size).select(
                permute_index(F.col("id"), F.lit(size), F.lit(seed)).alias("to")
            ),
            "to",
        )
        for seed in (1, 2)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size)) and (
        size < 3 or permutations[0] != permutations[1]
    )


@pytest.mark.parametrize(
    "shares",
    [[1], [0, 7, 0, 0, 2, 0], [9_000, *[0, 1, 5] * 9_000]],
    ids=["one", "gaps", "many"],
)
def test_assigns_each_ticket_to_one_source_according_to_shares(spark, shares):
    assigned_df = assign_sources_by_ticket(
        spark.range(sum(shares)).toDF("ticket"), shares
    ).orderBy("ticket")
    assert (
        values(assigned_df, "source_no")
        == np.repeat(np.arange(len(shares)), shares).tolist()
    )


def test_sources_meet_targets_using_each_document_at_most_twice(mixture, rows):
    usage = mixture.usage().collect()
    sampled_words = Counter()
    assert sorted(row.size for row in usage) == sorted(
        len(split_words(text)) for _, text, _ in rows
    )
    for row in usage:
        sampled_words[row.source, row.target] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    assert len(sampled_words) == 5 and all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row.size for row in usage)
    )
    assert not uses_python_udf(mixture.usage())


def test_slots_hold_whole_blocks_and_shards_have_multinomial_variance(mixture):
    slots = (
        mixture.layout.groupBy("shard", "slot", "source", "epoch", "block")
        .agg(F.sum("n_words"))
        .collect()
    )
    assert (
        len({slot[:2] for slot in slots})
        == len({slot[2:5] for slot in slots})
        == len(slots)
    )
    assert (
        max(slot[-1] for slot in slots) == 16
        and sum(slot[-1] < 16 for slot in slots) <= 2 * 4
    )
    share = np.mean([slot.source == "a" for slot in slots])
    counts = [
        sum(slot.source == "a" for slot in slots if slot.shard == shard)
        for shard in range(40)
    ]
    assert 0.4 < np.var(counts) / (50 * share * (1 - share)) < 2


def test_sampled_texts_match_layout_spans(mixture, docs, rows):
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    expected = defaultdict(list)
    for span in mixture.layout.orderBy("first_word").collect():
        expected[span.doc.id, span.epoch] += split_words(text_by_id[span.doc.id])[
            span.first_word :
        ][: span.n_words]
    sampled_rows = mixture.texts(docs).collect()
    assert {
        (row.doc_id, row.epoch): split_words(row.text) for row in sampled_rows
    } == expected and len(sampled_rows) == len(expected)
    full_doc_rows = [
        row
        for row in sampled_rows
        if split_words(row.text) == split_words(text_by_id[row.doc_id])
    ]
    assert all(row.text == text_by_id[row.doc_id] for row in full_doc_rows)


def test_blocks_contain_sampled_words_in_document_order(mixture, docs):
    blocks = values(mixture.blocks(docs.union(docs)), "words")
    expected_counts = Counter(
        word
        for text in values(mixture.texts(docs), "text")
        for word in split_words(text)
    )
    assert (
        Counter(word for block in blocks for word in block) == expected_counts
        and max(map(len, blocks)) == 16
    )
    adjacent_pairs = [
        (left.split("."), right.split("."))
        for block in blocks
        for left, right in zip(block, block[1:])
    ]
    assert all(
        int(right[1]) == int(left[1]) + 1
        for left, right in adjacent_pairs
        if left[0] == right[0] and left[1:]
    )


def test_mixture_depends_on_seed_but_not_partitioning(docs):
    def collect_layout(df, seed):
        settings = MixSettings(block_words=16, seed=seed)
        mix = mix_sources(df, {"a": 1, None: 1}, settings)
        return mix.layout.select("shard", "slot", "doc.id", "n_words").collect()

    baseline = collect_layout(docs, 0)
    assert_same_rows(collect_layout(docs.repartition(7), 0), baseline)
    assert set(collect_layout(docs, 1)) != set(baseline)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_samples_no_words_from_empty_input(spark, rows):
    assert values(
        mix_sources(
            create_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA), cyclic_weights(1)
        ).usage(),
        "taken",
    ) == [0] * len(rows)


def test_sources_meet_targets_on_sample_data(spark, sample_dir):
    source_totals_df = (
        queries.source_mix(spark, sample_dir)
        .groupBy("source", "source_size", "target")
        .sum("taken", "size")
    )
    for _, size, target, sampled_words, summed_size in source_totals_df.collect():
        assert (
            size == summed_size
            and target <= 2 * size
            and abs(sampled_words - target) <= 0.5
        )
