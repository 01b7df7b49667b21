"""Line-level deduplication across documents, for boilerplate such as menus, footers and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.corpus import (
    Corpus,
    lower_ascii,
    eager_shuffle_cleanup,
    salted_join,
    bind_once,
    text_or_empty,
)
from farehouse.storage import materialize, release_materialized

_ASCII_WHITESPACE = " \t\n\x0b\f\r"
_HASH_COLUMNS = ["high", "low"]


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return one row per document and distinct line key, with the key's 128-bit hash and its ``positions``."""
    lines = texts.select(
        "row", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    keys = lines.select(
        "row", "position", F.btrim("line", F.lit(_ASCII_WHITESPACE)).alias("line")
    )
    keys = keys.filter(F.length("line") >= min_length).withColumn(
        "key", lower_ascii(F.col("line"))
    )
    hashed = keys.select(
        "row",
        "position",
        F.xxhash64("key").alias("high"),
        F.xxhash64(F.lit(1), "key").alias("low"),
    )
    return hashed.groupBy("row", *_HASH_COLUMNS).agg(
        F.collect_list("position").alias("positions")
    )


def _find_positions_to_drop(
    corpus: Corpus, min_documents: int, min_length: int
) -> DataFrame:
    with eager_shuffle_cleanup(corpus.rows.sparkSession):
        line_hashes = materialize(_hash_lines(corpus.texts, min_length))
        doc_counts = line_hashes.groupBy(*_HASH_COLUMNS).agg(
            F.count("*").alias("holders"), F.min("row").alias("earliest")
        )
        shared_hashes = materialize(
            doc_counts.filter(F.col("holders") >= min_documents)
        )
        duplicates = salted_join(
            line_hashes, shared_hashes, _HASH_COLUMNS, "holders", F.col("row")
        ).filter("row <> earliest")
        positions_to_drop = materialize(
            duplicates.groupBy("row").agg(
                F.flatten(F.collect_list("positions")).alias("dropped")
            )
        )
    release_materialized(line_hashes, shared_hashes)
    return positions_to_drop


def _rebuild_text(facts: Column) -> Column:
    dropped_positions = F.coalesce(facts["dropped"], F.array().cast("array<int>"))

    def join_kept_lines(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.struct(
            F.array_join(
                F.transform(kept_positions, lambda position: lines[position]), "\n"
            ).alias("kept_text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(dropped_positions).cast("long").alias("n_dropped"),
        )

    return bind_once(F.split(text_or_empty(), "\n"), join_kept_lines)


def dedup_lines(
    documents: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Deduplicate lines across documents, adding ``kept_text``, ``n_lines`` and ``n_dropped``.

    A line's key is the line with ASCII whitespace trimmed and A to Z lower-cased. If a key has at least
    ``min_length`` code points and occurs in at least ``min_documents`` documents, its lines are removed
    from all but the earliest of them. Repeats within one document don't count towards the threshold.

    A null or empty text counts as one empty line, and a text with every line removed becomes empty. Long
    texts are not truncated. Duplicate rows, null ids, column name collisions and empty tables follow the
    package conventions: of two identical rows, the second has its lines removed.

    Only hashes are shuffled to find duplicates. Their counts are partially aggregated before the shuffle,
    and the join back is salted to handle skew from the most frequent lines. No UDFs are used.
    """
    corpus = Corpus.of(documents)
    return corpus.annotate(
        _find_positions_to_drop(corpus, min_documents, min_length), _rebuild_text
    )


def drop_shared_lines(
    documents: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` of ``dedup_lines``, adding no columns. Null texts stay null."""

    def replace_text(facts: Column) -> Column:
        return F.struct(
            F.when(facts.isNull(), F.col("text"))
            .otherwise(_rebuild_text(facts)["kept_text"])
            .alias("text")
        )

    corpus = Corpus.of(documents)
    return corpus.annotate(
        _find_positions_to_drop(corpus, min_documents, min_length), replace_text
    )
