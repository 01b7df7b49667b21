"""Queries that run each operator on the tables in a data directory and summarise the results as counts and digests."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.bpe import encode_documents, read_vocabulary
from farehouse.llm.corpus import text_or_empty
from farehouse.llm.decontamination import find_contamination
from farehouse.llm.jaccard_join import assign_jaccard_classes
from farehouse.llm.language_id import fit_language_model, identify_languages
from farehouse.llm.line_dedup import dedup_lines
from farehouse.llm.quality import fit_quality_model, score_quality
from farehouse.llm.sharding import assign_shards
from farehouse.llm.simhash import assign_simhash_components
from farehouse.llm.substring_dedup import dedup_substrings
from farehouse.llm.token_alignment import align_tokens, score_links
from farehouse.llm.tokenizer_files import read_tokenizer
from farehouse.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from farehouse.llm.vectors import QuantizationGrid
from farehouse.llm.whitening import whiten

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
WHITENED_COMPONENTS = 32
EMBEDDING_GRID = QuantizationGrid(scale=64, offset=1_000_000)
SHARDS = 40
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents. Text processing is CPU-heavy, so repartition if there are fewer partitions than cores."""
    documents = table(spark, sf_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        documents
        if documents.rdd.getNumPartitions() >= num_cores
        else documents.repartition(num_cores)
    )


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that computes the named query's expected result from the input tables."""
    return (resources.files("farehouse.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _sha256(value: Column | str, name: str) -> Column:
    return F.sha2(value, 256).alias(name)


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and summarise the matched items."""
    contamination = find_contamination(
        read_documents(spark, sf_dir), table(spark, sf_dir, "benchmark")
    )
    item_cols = F.size("item_ids").cast("long").alias("n_items"), _sha256(
        F.array_join("item_ids", ","), "items_sha256"
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to trees trained on rule-matched URLs."""
    verdicts = filter_urls(table(spark, sf_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "block_score")


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes removed as duplicates of earlier 100-byte substrings, and hash the rest."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return dedup_substrings(read_documents(spark, sf_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        _sha256("kept", "kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one fifth of the labels held out."""
    documents = read_documents(spark, sf_dir)
    held_out = _is_in_fold(0, 5)
    scored = score_quality(
        documents,
        fit_quality_model(documents, table(spark, sf_dir, "labels").filter(~held_out)),
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one quarter of the documents held out."""
    documents = read_documents(spark, sf_dir)
    held_out = _is_in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = read_vocabulary(spark, VOCABULARY_FILE)
    encoded = encode_documents(
        read_documents(spark, sf_dir), vocabulary, round_trip=True
    )
    digests = _sha256("token_ids", "ids_sha256"), _sha256("decoded", "decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size, keeping identical texts adjacent."""
    documents = read_documents(spark, sf_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty().cast("binary"))
    )
    sharded = assign_shards(documents, SHARDS, keep=["doc_id", "text_crc32"])
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's lines removed as duplicates of lines in earlier documents, and hash the rest."""
    deduped = dedup_lines(read_documents(spark, sf_dir))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", _sha256("kept_text", "kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return assign_jaccard_classes(read_documents(spark, sf_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    return assign_simhash_components(read_documents(spark, sf_dir)).select(
        "doc_id", "fingerprint", "component_id"
    )


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by frequency."""
    tokenizers = [read_tokenizer(spark, name) for name in ALIGNED_TOKENIZERS]
    count_sources = {"n_a": "a_ids", "n_b": "b_ids", "n_links": "link_a"}
    count_cols = [
        F.size(column).cast("long").alias(name)
        for name, column in count_sources.items()
    ]
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    aligned = align_tokens(read_documents(spark, sf_dir), *tokenizers).select(
        "doc_id", *count_cols, "n_groups", digest, "pairs"
    )
    metric_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return score_links(aligned).select("doc_id", *metric_cols, "groups_sha256")


def whitened_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 32 whitened components of each valid embedding, after quantizing it to an integer grid.

    ``deviation`` is the exact squared distance from the mean, times n squared; null if that overflows 64 bits.
    A vector is invalid if any entry is non-finite or overflows 64 bits when quantized.
    """
    result = whiten(
        table(spark, sf_dir, "embeddings"),
        components=WHITENED_COMPONENTS,
        grid=EMBEDDING_GRID,
    )
    return result.rows.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(result.fit.weight).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(result.fit.explained).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(result.identity_error).alias("identity_error"),
    )
