"""Training corpus preparation pipeline, from raw documents to token ids.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema. See ``farehouse.llm`` and each operator for how null, empty and very long texts,
duplicate rows, extra columns and empty tables are handled.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.bpe import encode_documents, read_vocabulary
from farehouse.llm.decontamination import drop_contaminated
from farehouse.llm.jaccard_join import drop_near_duplicates
from farehouse.llm.language_id import drop_unidentified, fit_language_model
from farehouse.llm.line_dedup import drop_shared_lines
from farehouse.llm.queries import VOCABULARY_FILE, read_documents, table
from farehouse.storage import materialize, release_materialized


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Fit a language ID model on ``lang``, and drop texts that match no known language or contain no letters.

    If ``languages`` is given, also drop texts whose predicted language is not in it.
    """
    return drop_unidentified(docs, fit_language_model(docs), wanted=languages)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in its earliest document, and update ``n_chars``. Emptied documents are kept."""
    deduped = drop_shared_lines(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each cluster of exact and near duplicates, based on the current text.

    Blank texts are dropped: any lines they originally had are all in earlier documents.
    """
    return drop_near_duplicates(docs).filter(F.col("text").rlike(r"\S"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a text window with any item of the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed ``token_ids`` per ``doc_id`` and whether they round-trip. Null text yields no tokens."""
    encoded = encode_documents(
        docs, read_vocabulary(spark, VOCABULARY_FILE), round_trip=True
    )
    lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "n_tokens", "token_ids", lossless.alias("lossless"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        stage_fn = (
            partial(stage, languages=languages)
            if stage is keep_known_languages
            else stage
        )
        previous_docs = docs
        docs = materialize(stage_fn(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
