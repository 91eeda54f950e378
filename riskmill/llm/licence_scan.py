"""Detect licence notices using a positional index keyed on each template's rarest word. DataFrame functions only.

1. Compute the document frequency and IDF of every template word in one pass.
2. Pick the highest-IDF word in each template's key phrases as its anchor. Every match must contain the anchor.
3. Look up each document's anchor words in the postings (word, template, offset). Each hit gives a candidate start
   position for the template, and only a small context window around it is passed downstream.
4. Match the template's other postings against that window by relative position. The score is the matched fraction of
   the template's total IDF weight, and every key phrase must match exactly.

The text column is scanned twice and never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.llm.frames import ascii_lower, document_key, sanitize_text
from riskmill.llm.licence_templates import BASE_TEMPLATES, NOTICE_TEMPLATES, Template
from riskmill.runtime import create_local_df

# A token is a sequence of digits, lowercase letters and non-ASCII characters.
LICENCE_WORD = r"[0-9a-z\P{ASCII}]+"
INDEX_SCHEMA = (
    "anchor string, template int, label string, base boolean, anchor_offset int, length int,"
    " postings array<struct<word: string, offset: int, weight: double>>,"
    " phrases array<struct<words: array<string>, offset: int, slack: int>>"
)


@dataclass(frozen=True)
class LicenceCatalogue:
    """Templates and match thresholds. ``base`` matches are counted separately; ``slack`` is the offset tolerance."""

    base: tuple[Template, ...] = BASE_TEMPLATES
    notices: tuple[Template, ...] = NOTICE_TEMPLATES
    slack: int = 2
    min_score: float = 0.6


def scan_licences(
    docs: DataFrame,
    catalogue: LicenceCatalogue = LicenceCatalogue(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_words``, licence ``matches`` (start, end, label, base, score) and summary columns.

    Positions are zero-based word offsets. ``n_base`` counts base template matches, including overlapping ones,
    ``first_word`` and ``last_word`` are their minimum and maximum start positions, and ``base_labels`` lists their
    labels. ``labels`` covers all matches; both are sorted and comma-separated. ``score`` is the highest match score.
    If nothing matches, as with null or empty text, the positions are null, the labels are empty and the score is 0.
    Rows with the same id and text are deduplicated.
    """
    words = F.regexp_extract_all(
        ascii_lower(sanitize_text(text_col)), F.lit(LICENCE_WORD), 0
    )
    tokenized_docs = docs.select(
        document_key(id_col, text_col).alias("doc"), words.alias("words")
    )
    templates = [*catalogue.base, *catalogue.notices]
    idf = compute_idf(
        tokenized_docs,
        sorted({word for template in templates for word in _tokenize(template.notice)}),
    )
    entries = [
        _build_index_entry(
            template_id,
            template,
            template_id < len(catalogue.base),
            idf,
            catalogue.slack,
        )
        for template_id, template in enumerate(templates)
    ]
    context_radius = (
        max(len(_tokenize(template.notice)) for template in templates) + catalogue.slack
    )
    hits = _find_anchor_hits(
        tokenized_docs, sorted({entry[0] for entry in entries}), context_radius
    )
    candidates = hits.join(
        F.broadcast(create_local_df(docs.sparkSession, entries, INDEX_SCHEMA)),
        "anchor",
        "left",
    )
    doc_matches = candidates.groupBy("doc", "n_words").agg(
        F.sort_array(F.collect_set(_match_template(catalogue))).alias("matches")
    )

    matches = F.col("matches")
    base_matches = F.filter(matches, lambda match: match["base"])
    return doc_matches.select(
        F.col("doc.id").alias(id_col),
        F.col("n_words").cast("long"),
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        _format_labels(base_matches).alias("base_labels"),
        _format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
        "matches",
    )


def compute_idf(
    tokenized_docs: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute each vocabulary word's smoothed IDF over ``words``. An empty-string sentinel counts all documents."""
    terms = F.array_append(F.array_intersect("words", F.lit(list(vocabulary))), "")
    doc_freqs = dict(
        tokenized_docs.select(F.explode_outer(terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log(1 + (doc_freqs.get("", 0) + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _tokenize(text: str) -> list[str]:
    return regex.findall(
        LICENCE_WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _build_index_entry(
    template_id: int,
    template: Template,
    is_base: bool,
    idf: Mapping[str, float],
    slack: int,
) -> tuple:
    """Build an ``INDEX_SCHEMA`` row. A phrase containing the anchor has no slack, as the anchor fixes its position."""
    words = _tokenize(template.notice)
    spans = []
    for phrase in map(_tokenize, template.key_phrases or [template.notice]):
        offsets = [
            pos
            for pos in range(len(words))
            if phrase and words[pos : pos + len(phrase)] == phrase
        ]
        if not offsets:
            raise ValueError(
                f"A key phrase of {template.label} has no words or is not part of its notice."
            )
        spans.append(range(offsets[0], offsets[0] + len(phrase)))
    anchor_offset = max(
        (pos for span in spans for pos in span), key=lambda pos: idf[words[pos]]
    )
    postings = [(word, offset, idf[word]) for offset, word in enumerate(words)]
    phrases = [
        (
            words[span.start : span.stop],
            span.start,
            0 if anchor_offset in span else slack,
        )
        for span in spans
    ]
    return (
        words[anchor_offset],
        template_id,
        template.label,
        is_base,
        anchor_offset,
        len(words),
        postings,
        phrases,
    )


def _find_anchor_hits(
    tokenized_docs: DataFrame, anchors: Sequence[str], context_radius: int
) -> DataFrame:
    """Return one row per anchor occurrence with its ``nearby`` context, or one null hit for a document with none."""
    words, anchor_pos = F.col("words"), F.col("place")
    positions = F.array_compact(
        F.transform(words, lambda word, position: F.when(word.isin(*anchors), position))
    )
    with_positions = tokenized_docs.select(
        "doc", "words", F.size(words).alias("n_words"), positions.alias("places")
    )
    nearby_start = F.greatest(anchor_pos - context_radius, F.lit(0))
    return with_positions.withColumn("place", F.explode_outer("places")).select(
        "doc",
        "n_words",
        "place",
        words[anchor_pos].alias("anchor"),
        nearby_start.alias("nearby_start"),
        F.when(
            anchor_pos.isNotNull(),
            F.slice(words, nearby_start + 1, 2 * context_radius + 1),
        ).alias("nearby"),
    )


def _match_template(catalogue: LicenceCatalogue) -> Column:
    """Score an anchor hit against its index entry and return a match struct, or null if it does not match."""
    start = F.col("place") - F.col("anchor_offset")

    def phrase_matches(phrase: Column, offset: Column, slack: Column) -> Column:
        expected_pos = start + offset - F.col("nearby_start")
        return F.exists(
            F.sequence(expected_pos - slack, expected_pos + slack),
            lambda pos: F.when(
                pos >= 0, F.slice("nearby", pos + 1, F.size(phrase)) == phrase
            ).otherwise(False),
        )

    def sum_weights(postings: Column) -> Column:
        return F.aggregate(
            postings, F.lit(0.0), lambda acc, posting: acc + posting["weight"]
        )

    matched_postings = F.filter(
        "postings",
        lambda p: phrase_matches(
            F.array(p["word"]), p["offset"], F.lit(catalogue.slack)
        ),
    )
    score = sum_weights(matched_postings) / sum_weights(F.col("postings"))
    has_key_phrases = F.forall(
        "phrases",
        lambda phrase: phrase_matches(
            phrase["words"], phrase["offset"], phrase["slack"]
        ),
    )
    match_start = F.greatest(start, F.lit(0))
    match_end = F.least(start + F.col("length"), F.col("n_words"))
    match = F.struct(
        match_start.alias("start"),
        match_end.alias("end"),
        "label",
        "base",
        score.alias("score"),
    )
    return F.when(has_key_phrases & (score >= catalogue.min_score), match)


def _format_labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
