"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï\u00a0cödé \u2003 😀 İ \u212a\x00",
    "a\r\nb\n\nb\n",
    "x" * 50_000,
]
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = "doc id key place words lines line finding counts label size node root row take spans range a.b".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def prose(rng: random.Random, words: int) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    sentences = []
    while words > 0:
        length = min(words, rng.randint(6, 16))
        sentence = " ".join(
            "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
            for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        words -= length
    return "".join(sentences).strip()


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text with repeated symbols, all caps or pipe separators."""
    clean_text = prose(rng, words)
    return rng.choice(
        [
            clean_text.replace(" ", "### "),
            clean_text.replace(" ", "!! ").upper(),
            clean_text.replace(" ", " | "),
        ]
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a multi-partition DataFrame of texts with IDs starting at 0 and extra columns with conflicting names."""
    return add_conflicting_columns(
        create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).repartition(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    return df.orderBy(F.asc_nulls_last(id_col)).collect()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", physical_plan(df)))
