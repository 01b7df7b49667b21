"""Sample data and helpers for the corpus operator tests. All texts and URLs are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.frames import create_literal_df

_SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tun", "ve", "sha"],
    "bb": ["zür", "ghé", "pry", "ox", "dwe", "ñu"],
}
# Column names that the operators use internally.
COLLIDING_COLUMNS = [
    "row",
    "_key",
    "_facts",
    "_result",
    "_group",
    "_position",
    "_features",
    "count",
    "line",
    "a.b",
]


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    """Generate synthetic text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def make_documents_df(
    spark: SparkSession, texts: dict[int, str | None] | list[tuple]
) -> DataFrame:
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def preserves_colliding_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


REPEATED = generate_text(60, seed=1)
LONG = generate_text(60_000, seed=2)
# Covers null and empty texts, a duplicate row, an ID with two different texts, a null ID and a very long text.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, REPEATED),
    (3, REPEATED),
    (4, generate_text(40, 3)),
    (4, generate_text(40, 4)),
]
EDGE_CASE_DOCUMENTS += [(None, REPEATED), (5, LONG)]


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    return with_colliding_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
