"""Nearest-centroid language identification with several centroids per language.

Each text is an L2-normalised TF-IDF vector of its hashed character n-grams. Spherical k-means fits
several centroids per language, so that its registers and topics need not be averaged into one. A text
is rejected if it is much further from its nearest centroid than training texts of similar length are.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.arrays import iter_chunks, offsets, map_texts, run_starts
from farehouse.llm.corpus import text_or_empty, with_struct_fields

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 3
_BUCKET_BITS = 18
_NUM_BUCKETS = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10
# Texts are binned by the bit length of their distinct n-gram count and compared within a bin.
_NUM_LENGTH_BINS = _BUCKET_BITS + 2


class _Counts(NamedTuple):
    """A sparse CSR matrix with one row per text and one column per n-gram bucket."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.bounds) - 1)
        non_empty_rows = np.flatnonzero(np.diff(self.bounds))
        sums[non_empty_rows] = np.add.reduceat(values, self.bounds[non_empty_rows])
        return sums

    def unit_tf_idf(self, idf: np.ndarray) -> "_Counts":
        weights = (1 + np.log(self.values, dtype=np.float32)) * idf[self.buckets]
        norms = np.sqrt(self.row_sums(weights * weights)).astype(np.float32)
        return self._replace(values=weights / np.repeat(norms, np.diff(self.bounds)))

    def cosines(self, centroids: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return np.stack(
            [self.row_sums(centroid[columns] * self.values) for centroid in centroids],
            axis=1,
        )

    def length_classes(self) -> np.ndarray:
        return np.frexp(np.diff(self.bounds))[1]


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letters to their own code point and everything else to 0."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.char.isalpha(code_points.view("U1")), code_points, 0).astype(
        np.uint32
    )


def _count_ngrams(texts: list[bytes], letter_table: np.ndarray) -> _Counts:
    """Count the n-grams of lower-cased words, including word boundaries. A text without letters has none."""
    padded = [
        f" {text.decode(errors='replace').lower()}{' ' * _MAX_NGRAM_SIZE}"
        for text in texts
    ]
    code_points = letter_table[
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ]
    count = len(code_points) - _MAX_NGRAM_SIZE
    is_letter = code_points != 0
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS,
        [len(text) for text in padded],
    )[:count]
    hashes, keys = np.zeros(count, np.uint32), []
    for size in range(1, _MAX_NGRAM_SIZE + 1):
        hashes = (
            (hashes >> 15) ^ hashes ^ (code_points[size - 1 : size - 1 + count] + 1)
        ) * _HASH_MULTIPLIER
        is_word_ngram = is_letter[size // 2 : size // 2 + count] | (
            is_letter[:count] & (size == 2)
        )
        keys.append((rows | hashes >> (32 - _BUCKET_BITS))[is_word_ngram])
    keys = np.sort(np.concatenate(keys))
    key_starts = run_starts(keys)
    distinct_keys = keys[key_starts]
    bounds = np.searchsorted(
        distinct_keys, np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    )
    return _Counts(
        bounds,
        (distinct_keys & (_NUM_BUCKETS - 1)).astype(np.intp),
        np.diff(key_starts, append=len(keys)),
    )


class LanguageModel(NamedTuple):
    """A fitted model, with one entry in ``languages``, ``centroids`` and ``usual`` per centroid.

    Centroids store only the buckets that at least one of them uses; ``columns`` maps each bucket to its column.
    ``usual`` is the median cosine similarity of the language's training texts in each length bin.
    """

    languages: list[str]
    idf: np.ndarray
    columns: np.ndarray
    centroids: np.ndarray
    usual: np.ndarray


def _compute_idf(texts: DataFrame, num_documents: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_table = _build_letter_table()
        doc_freqs = np.zeros(_NUM_BUCKETS, np.int64)
        for batch in batches:
            for _, chunk in iter_chunks(batch["text"]):
                doc_freqs += np.bincount(
                    _count_ngrams(chunk, letter_table).buckets, minlength=_NUM_BUCKETS
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "bucket long, holders long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_BUCKETS)
    doc_freqs[totals["bucket"].to_numpy()] = totals["holders"].to_numpy()
    return (1 + np.log((1 + num_documents) / (1 + doc_freqs))).astype(np.float32)


def _spherical_kmeans(vectors: _Counts, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Return unit centroids and each vector's cosine similarity to the nearest one. Empty clusters are dropped."""
    sizes = np.diff(vectors.bounds)
    # Initialise clusters by length quantile, which separates short texts and needs no random seed.
    assignments = np.argsort(np.argsort(sizes, kind="stable")) * clusters // len(sizes)
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = np.repeat(assignments, sizes) * _NUM_BUCKETS + vectors.buckets
        sums = np.bincount(
            flat_indices, vectors.values, clusters * _NUM_BUCKETS
        ).reshape(clusters, _NUM_BUCKETS)
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        cosines = vectors.cosines(centroids, vectors.buckets)
        assignments = cosines.argmax(axis=1)
    return centroids, cosines.max(axis=1)


def _make_centroid_fitter(
    idf: np.ndarray, clusters: int
) -> Callable[[pa.Table], pa.Table]:
    def fit_centroids(sample: pa.Table) -> pa.Table:
        letter_table = _build_letter_table()
        texts = sample.sort_by("draw")["text"].combine_chunks()
        chunk_counts = [
            _count_ngrams(chunk, letter_table) for _, chunk in iter_chunks(texts)
        ]
        bounds = offsets(
            np.concatenate([np.diff(counts.bounds) for counts in chunk_counts])
        )
        buckets, values = (
            np.concatenate(column) for column in list(zip(*chunk_counts))[1:]
        )
        vectors = _Counts(bounds, buckets, values).unit_tf_idf(idf)
        centroids, similarities = _spherical_kmeans(vectors, clusters)
        length_bins = vectors.length_classes()
        observed_bins = np.unique(length_bins)
        medians = [
            np.median(similarities[length_bins == length_bin])
            for length_bin in observed_bins
        ]
        median_cosines = np.interp(
            np.arange(_NUM_LENGTH_BINS), [0, *observed_bins], [0, *medians]
        )
        return pa.table(
            {
                "lang": [sample["lang"][0].as_py()] * len(centroids),
                "buckets": [np.flatnonzero(centroid) for centroid in centroids],
                "weights": [centroid[centroid > 0] for centroid in centroids],
                "usual": [median_cosines] * len(centroids),
            }
        )

    return fit_centroids


def _sample_per_language(
    texts: DataFrame,
    distinct_counts: dict[str, int],
    sample_size: int,
    sample_bytes: int,
) -> DataFrame:
    """Sample at most ``sample_size`` distinct texts per language, given each one's approximate distinct count."""
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, count in distinct_counts.items()
            for x in (lang, sample_size / count)
        )
    )
    fraction = fractions.cast("map<string,double>")[F.col("lang")]
    sampled = texts.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    ).filter(F.col("draw") < fraction)
    preceding = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_full = (F.count("*").over(preceding) >= sample_size) | (
        F.sum(F.length("text")).over(preceding) >= sample_bytes
    )
    return (
        sampled.dropDuplicates(["lang", "draw"])
        .withColumn("is_full", is_full)
        .filter("is_full IS NOT TRUE")
    )


def fit_language_model(
    labelled: DataFrame,
    clusters: int = 4,
    sample_size: int = 2000,
    sample_bytes: int = 32 * 2**20,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``. Rows with a null language or no letters are ignored.

    Document frequencies are computed over all remaining rows. Each language's centroids are fitted in a
    single task, on at most ``sample_size`` untruncated texts, which are sampled by text hash until their
    total size reaches ``sample_bytes``.
    """
    texts = labelled.filter(F.col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}"))
    texts = texts.select(
        F.col("lang").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    lang_counts = (
        texts.groupBy("lang")
        .agg(F.count("*"), F.approx_count_distinct("text"))
        .collect()
    )
    idf = _compute_idf(texts, sum(num_rows for _, num_rows, _ in lang_counts))

    schema = (
        "lang string, buckets array<long>, weights array<float>, usual array<double>"
    )
    samples = _sample_per_language(
        texts,
        {lang: distinct for lang, _, distinct in lang_counts},
        sample_size,
        sample_bytes,
    ).groupBy("lang")
    fitted = (
        samples.applyInArrow(_make_centroid_fitter(idf, clusters), schema)
        .toArrow()
        .sort_by("lang")
    )

    used_buckets = np.unique(fitted["buckets"].combine_chunks().flatten().to_numpy())
    columns = np.full(_NUM_BUCKETS, len(used_buckets), np.int32)
    columns[used_buckets] = np.arange(len(used_buckets))
    centroids = np.zeros((len(fitted), len(used_buckets) + 1), np.float32)
    for centroid, buckets, weights in zip(
        centroids, fitted["buckets"], fitted["weights"]
    ):
        centroid[columns[buckets.values.to_numpy()]] = weights.values.to_numpy()
    return LanguageModel(
        fitted["lang"].to_pylist(),
        idf,
        columns,
        centroids,
        np.array(fitted["usual"].to_pylist()),
    )


def _predict_language(
    documents: DataFrame, model: LanguageModel, min_similarity_ratio: float
) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def make_classifier() -> Callable[[list[bytes]], Iterable]:
        (languages, idf, columns, centroids, median_cosines), letter_table = (
            broadcast_model.value,
            _build_letter_table(),
        )

        def classify(texts: list[bytes]) -> Iterable:
            vectors = _count_ngrams(texts, letter_table).unit_tf_idf(idf)
            is_empty = np.diff(vectors.bounds) == 0
            if not languages:
                return [UNDETERMINED] * len(texts), np.zeros(len(texts)), is_empty
            cosines = vectors.cosines(
                centroids, columns[vectors.buckets].astype(np.intp)
            )
            nearest = cosines.argmax(axis=1)
            score = cosines.max(axis=1).clip(0, 1)
            labels = [
                UNDETERMINED if empty else languages[index]
                for empty, index in zip(is_empty, nearest)
            ]
            return (
                labels,
                score,
                is_empty
                | (
                    score
                    < min_similarity_ratio
                    * median_cosines[nearest, vectors.length_classes()]
                ),
            )

        return classify

    return map_texts(
        text_or_empty(),
        "lang_pred string, score double, rejected boolean",
        make_classifier,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_similarity_ratio: float = 0.25
) -> DataFrame:
    """Add the predicted language as ``lang_pred``, its cosine similarity as ``score``, and a ``rejected`` flag.

    A text is rejected if its score is below ``min_similarity_ratio`` times the training median for its language
    and length; ``lang_pred`` still holds the nearest language. Ties are broken alphabetically by language.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. A model with no
    languages labels every text ``und`` but rejects only those texts. Long texts are not truncated. Rows are
    scored independently, so duplicate rows get the same result and there is no shuffle. Column name
    collisions and empty tables follow the package conventions.
    """
    return with_struct_fields(
        documents, _predict_language(documents, model, min_similarity_ratio)
    )


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    min_similarity_ratio: float = 0.25,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Return the documents that ``identify_languages`` doesn't reject, with the input schema unchanged.

    If ``wanted`` is given, keep only documents whose predicted language is in it.
    """
    prediction = _predict_language(documents, model, min_similarity_ratio)
    return documents.filter(
        ~prediction["rejected"]
        & (F.lit(True) if wanted is None else prediction["lang_pred"].isin(*wanted))
    )
