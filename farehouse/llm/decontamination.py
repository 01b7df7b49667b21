"""Detect benchmark passages in training documents using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by corpus frequency. A document
can only contain the window if it contains all of them, so the join prefix is just the rarest
shingle. A match determines the window's position in the document. Candidates that would extend
past the document's bounds are dropped, and the rest are verified word by word.

Windows, counts and prefixes are DataFrames, so the corpus is scanned twice regardless of benchmark size:
once to count and once to match. A size-bounded Bloom filter keeps irrelevant shingles out of both joins.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    TokenizedTexts,
    iter_chunks,
    map_texts,
    shingle_hashes,
    split_words,
    sum_counts_by_key,
)
from farehouse.llm.corpus import Corpus, lower_ascii, salted_join, text_or_empty
from farehouse.storage import materialize, release_materialized

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SHINGLE_WORDS = 3
# A hash's high bits select a 64-bit filter block. Its 6-bit fields at these shifts select three bits in that block.
_BIT_SHIFTS = (0, 6, 12)
_PROBE_SCHEMA = (
    "n_words long, probes array<struct<shingle: long, position: long, context: binary>>"
)
_PREFIX_KEY_COLUMNS = ["shingle", "offset", "length"]


class _BloomFilter(NamedTuple):
    """Blocked Bloom filter over shingles whose word counts are in ``sizes``.

    Overfilling it raises the false positive rate but never causes false negatives.
    """

    blocks: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, shingles: DataFrame, max_bytes: int) -> "_BloomFilter":
        count, sizes = shingles.agg(
            F.count("*"), F.collect_set(F.least("length", F.lit(_SHINGLE_WORDS)))
        ).first()
        index_bits = max(min(4 * count, max_bytes // 8), 2).bit_length() - 1
        mask = " | ".join(
            f"shiftleft(1L, int((shingle >> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
        block_masks = (
            shingles.groupBy(F.shiftrightunsigned("shingle", 64 - index_bits))
            .agg(F.expr(f"bit_or({mask})"))
            .toArrow()
        )
        blocks = np.zeros(2**index_bits, np.int64)
        blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
        return cls(blocks.view(np.uint64), sizes)

    def find(self, words: TokenizedTexts) -> np.ndarray:
        """Return the positions and hashes of the shingles that pass the filter, in text order."""
        matches = [np.zeros((2, 0), np.int64)]
        for size in self.sizes:
            hashes = shingle_hashes(words.hashes, size)
            blocks = self.blocks[
                (hashes >> 65 - len(self.blocks).bit_length()).view(np.int64)
            ]
            is_match = (
                np.bitwise_and.reduce(
                    [blocks >> (hashes >> shift & 63) for shift in _BIT_SHIFTS]
                )
                & 1
            )
            positions = np.flatnonzero(is_match)
            positions = positions[
                positions + size <= words.first[words.text_of(positions) + 1]
            ]
            matches.append(np.stack([positions, hashes[positions].view(np.int64)]))
        matches = np.hstack(matches)
        return matches[:, np.argsort(matches[0])]

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = (
            self.find(split_words(texts))[1]
            for batch in batches
            for _, texts in iter_chunks(batch["text"])
        )
        return sum_counts_by_key(
            pa.table({"shingle": hashes, "count": np.ones_like(hashes)})
            for hashes in matches
        )

    def probe(self, texts: list[bytes], radius: int) -> tuple[np.ndarray, pa.Array]:
        """Return each text's word count and its shingles that pass the filter.

        Each shingle's ``context`` holds the words within ``radius`` positions of its start.
        """
        words = split_words(texts)
        positions, hashes = self.find(words)
        text_idx = words.text_of(positions)
        starts = words.starts[np.maximum(positions - radius, words.first[text_idx])]
        stops = words.stops[
            np.minimum(positions + radius, words.first[text_idx + 1] - 1)
        ]
        contexts = [
            b" ".join(words.folded[start:stop].split())
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        fields = {
            "shingle": hashes,
            "position": positions - words.first[text_idx],
            "context": pa.array(contexts, "binary"),
        }
        list_offsets = np.searchsorted(positions, words.first).astype(np.int32)
        return np.diff(words.first), pa.ListArray.from_arrays(
            list_offsets, pa.record_batch(fields).to_struct_array()
        )


def _hash_window_shingles(windows: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each window's word count and shingle hashes. A window shorter than a shingle is hashed whole."""
    words = split_words(windows)
    hashes_by_size = [
        shingle_hashes(words.hashes, size + 1).view(np.int64)
        for size in range(_SHINGLE_WORDS)
    ]
    lengths = np.diff(words.first)
    spans = zip(
        words.first.tolist(),
        words.first[1:].tolist(),
        (np.minimum(lengths, _SHINGLE_WORDS) - 1).tolist(),
    )
    return lengths, [
        hashes_by_size[size_idx][start : stop - size_idx]
        for start, stop, size_idx in spans
    ]


def _build_benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Return each distinct ``window`` with its ``item_ids``, ``length`` in words and ``shingles``."""
    words = F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(WORD_PATTERN), 0)
    items = benchmark.select(
        F.col("item_id").cast("string"), words.alias("words")
    ).filter("size(words) > 0")
    starts = items.select(
        "*", F.expr(f"explode(sequence(0, greatest(size(words) - {size}, 0))) AS start")
    )
    window = F.concat_ws(
        " ", *(F.get("words", F.col("start") + i) for i in range(size))
    )
    windows = starts.groupBy(window.alias("window")).agg(
        F.collect_set("item_id").alias("item_ids")
    )
    hashed = map_texts(
        F.col("window"),
        "length long, shingles array<long>",
        lambda: _hash_window_shingles,
    )
    return windows.withColumn("hashed", hashed).select("window", "item_ids", "hashed.*")


def _select_rarest_shingles(
    texts: DataFrame, benchmark: DataFrame, window: int, filter_bytes: int
) -> DataFrame:
    """Return each window with its rarest ``shingle``, and that shingle's ``offset`` and corpus ``count``.
    Windows containing a shingle that never occurs in the corpus are dropped."""
    windows = materialize(_build_benchmark_windows(benchmark, window))
    shingles = windows.select(
        "window",
        "item_ids",
        "length",
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    partial_counts = texts.select("text").mapInArrow(
        _BloomFilter.of(shingles, filter_bytes).count, "shingle long, count long"
    )
    combined_counts = partial_counts.unionByName(
        shingles.selectExpr("shingle", "1L AS windows"), allowMissingColumns=True
    )
    counts = materialize(
        combined_counts.groupBy("shingle")
        .agg(*(F.sum(c).alias(c) for c in ("count", "windows")))
        .dropna()
    )
    shingles_with_counts = salted_join(
        shingles, counts, ["shingle"], "windows", F.col("window")
    )
    agg_exprs = F.min(F.struct("count", "shingle", "offset")).alias("rarest"), F.count(
        "*"
    ).alias("found")
    complete_windows = (
        shingles_with_counts.groupBy("window", "item_ids", "length")
        .agg(*agg_exprs)
        .filter(f"found > length - {_SHINGLE_WORDS}")
    )
    prefixes = materialize(
        complete_windows.select("window", "item_ids", "length", "rarest.*")
    )
    release_materialized(windows, counts)
    return prefixes


def _find_window_matches(
    corpus: Corpus, benchmark: DataFrame, window: int, filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return document word counts (``row``, ``n_words``) and window matches (``row``, ``span``, ``item_ids``)."""
    texts = corpus.texts.select("row", F.col("text").cast("binary"))
    prefixes = _select_rarest_shingles(texts, benchmark, window, filter_bytes)
    bloom_filter = _BloomFilter.of(prefixes, filter_bytes)
    radius = window - 1
    probed = map_texts(
        F.col("text"),
        _PROBE_SCHEMA,
        lambda: lambda chunk: bloom_filter.probe(chunk, radius),
    )
    probed = materialize(
        texts.select("row", probed.alias("probed")).select("row", "probed.*")
    )

    # Many windows can share a prefix, but there are few distinct (offset, length) pairs. Join on those to limit fan-out.
    alignments = prefixes.groupBy("shingle", "count").agg(
        F.collect_set(F.struct("offset", "length")).alias("shapes")
    )
    probes = probed.select("row", "n_words", F.inline("probes"))
    salt_by = F.struct("row", "position")
    aligned = salted_join(probes, alignments, ["shingle"], "count", salt_by).select(
        "*", F.inline("shapes")
    )
    in_bounds = aligned.filter(
        "position >= offset AND position - offset + length <= n_words"
    )
    window_expr = f"array_join(slice(split(string(context), ' '), least(position, {radius}) - offset + 1, length), ' ')"
    candidates = in_bounds.selectExpr(
        "row", "position", *_PREFIX_KEY_COLUMNS, f"{window_expr} AS window"
    )
    verified = salted_join(
        candidates, prefixes, ["window", *_PREFIX_KEY_COLUMNS], "count", salt_by
    )
    span_expr = (
        "struct(position - offset AS start, position - offset + length AS stop) AS span"
    )
    return probed.select("row", "n_words"), verified.selectExpr(
        "row", span_expr, "item_ids"
    )


def _summarize_contamination(facts: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        newly_covered = F.greatest(
            span["stop"] - F.greatest(span["start"], acc["reach"]), F.lit(0)
        )
        max_stop = F.greatest(acc["reach"], span["stop"])
        return F.struct(
            (acc["hit"] + newly_covered).alias("hit"), max_stop.alias("reach")
        )

    initial = F.struct(
        F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("reach")
    )
    return F.struct(
        facts["n_words"].alias("n_words"),
        F.aggregate(facts["spans"], initial, merge_span)["hit"].alias("n_hit"),
        facts["spans"].alias("spans"),
        facts["item_ids"].alias("item_ids"),
        (F.size(facts["spans"]) > 0).alias("contaminated"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    filter_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` columns to the documents.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words match ``WORD_PATTERN`` after ASCII lowercasing.
    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. ``n_hit`` counts
    the words inside any matched window, ``spans`` are half-open ranges of word positions that cover
    exactly those words, and ``item_ids`` lists the matched items, sorted as strings.

    Null or empty texts have no words, and such items produce no windows. An item with a null id counts
    toward ``n_hit`` but isn't listed, and duplicate items are listed once. Long texts are not truncated.
    Duplicate rows get identical results. Column name conflicts and empty inputs follow the package conventions.

    ``filter_bytes`` caps the size of the Bloom filter sent to each task. It doesn't affect the result.
    """
    corpus = Corpus.of(documents)
    word_counts, matches = _find_window_matches(corpus, benchmark, window, filter_bytes)
    doc_stats = (
        word_counts.unionByName(matches, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.expr("max(n_words) AS n_words"),
            F.expr("sort_array(collect_list(span)) AS spans"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
        )
    )
    return corpus.annotate(doc_stats, _summarize_contamination)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    filter_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, preserving the input schema."""
    corpus = Corpus.of(documents)
    _, matches = _find_window_matches(corpus, benchmark, window, filter_bytes)
    return corpus.without(materialize(matches.select("row").distinct()))
