"""Exact substring deduplication using the suffix order derived from a prefix-free parse.

Sorting the corpus's suffixes by their first ``length`` bytes groups equal ones into blocks. Every suffix in a block
except the earliest is a repeat. This order is derived from the smaller dictionary and parse, never from the corpus:

* If those bytes lie within one phrase, the dictionary's suffix array orders the suffix. Its block consists of
  every occurrence in the parse of the equal dictionary suffixes.
* If they cross the phrase boundary, the suffix is a dictionary suffix followed by a suffix of the parse. It is
  ordered by the dictionary suffix, with ties broken by the suffix array of the parse.

Each phrase's bytes are therefore sorted once, however often it occurs, and the parse is sorted as arrays of ranks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.arrays import HASHED_BYTES, merge_spans
from farehouse.llm.corpus import (
    Corpus,
    eager_shuffle_cleanup,
    salted_join,
    text_or_empty,
)
from farehouse.llm.prefix_free import (
    ParsedCorpus,
    PrefixFreeParser,
    allow_subset_key_bucket_joins,
)
from farehouse.llm.suffix_order import SuffixSorter
from farehouse.operators.frames import union_all
from farehouse.operators.ordered import add_row_numbers
from farehouse.storage import materialize, release_materialized

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("stop", pa.int64())])


def _find_boundary_suffixes(parse_df: DataFrame, sorter: SuffixSorter) -> DataFrame:
    """Return, for each trigger, the location of the suffixes that extend past it. ``ranks`` holds the rank of
    the phrase they start in, followed by the ranks of the phrases they extend into."""
    doc_window = Window.partitionBy("row").orderBy("at")
    lookahead_window = doc_window.rangeBetween(0, sorter.gap - 1)
    lookahead_end = F.max(F.col("at") + F.col("size")).over(lookahead_window)
    return parse_df.select(
        "row",
        "at",
        F.greatest(F.col("at") + sorter.length - lookahead_end, F.lit(1)).alias("near"),
        F.least(
            F.col("at") - F.lag("at", default=0).over(doc_window), F.lit(sorter.gap)
        ).alias("far"),
        F.col("trigger").alias("anchor"),
        F.array_prepend(
            F.collect_list("rank").over(lookahead_window),
            F.lag("rank").over(doc_window),
        ).alias("ranks"),
    ).filter("near <= far")


def _add_context_bytes(
    boundaries_df: DataFrame, parsed: ParsedCorpus, sorter: SuffixSorter
) -> DataFrame:
    """Reconstruct the bytes around each trigger in materialized ``boundaries_df`` from its phrases' heads and tails."""
    gap, width = sorter.gap, sorter.width
    phrase_refs_df = boundaries_df.select(
        "order", F.posexplode("ranks").alias("place", "rank")
    )
    phrase_ends_df = parsed.with_phrases(
        phrase_refs_df.groupBy("rank").count()
    ).selectExpr(
        "rank",
        "count",
        f"substring(phrase, 1, {sorter.length}) AS head",
        f"substring(lpad(substring(phrase, -{gap + width}), {gap + width}, X'00'), 1, {gap}) AS tail",
    )
    lookup_df = materialize(phrase_ends_df)
    # Adjacent phrases overlap by one trigger, so include its bytes only once.
    piece_sql = f"CASE place WHEN 0 THEN tail WHEN 1 THEN head ELSE substring(head, {width + 1}) END AS piece"
    concat_sql = f"reduce(sort_array(collect_list(struct(place, {piece_sql}))).piece, X'', (text, piece) -> text || piece)"
    by_boundary = salted_join(
        phrase_refs_df, lookup_df, ["rank"], "count", F.col("order")
    ).groupBy("order")
    context_df = by_boundary.agg(
        F.expr(f"rpad({concat_sql}, {gap + sorter.length}, X'00') AS bytes")
    )
    segments_df = materialize(
        boundaries_df.drop("ranks").join(context_df.hint("merge"), "order")
    )
    release_materialized(lookup_df)
    return segments_df


def _find_repeats_across_phrases(
    parsed: ParsedCorpus, sorter: SuffixSorter
) -> list[DataFrame]:
    boundaries_df = materialize(_find_boundary_suffixes(parsed.parse, sorter))
    # Boundaries with the same ranks tie in both dictionary and parse order, so only the earliest needs sorting.
    earliest = F.min(F.struct("row", "at")).alias("earliest")
    deduped_df = materialize(
        boundaries_df.groupBy("ranks", "anchor", "near", "far").agg(
            earliest, F.count("*").alias("count")
        )
    )
    duplicate_keys_df = deduped_df.filter("count > 1").select(
        "ranks", "earliest", "count"
    )
    occurrences_df = salted_join(
        boundaries_df, duplicate_keys_df, ["ranks"], "count", F.struct("row", "at")
    )
    duplicates_df = materialize(
        occurrences_df.filter("struct(row, at) <> earliest").select(
            "row", "at", "near", "far"
        )
    )

    shared_anchors_df = materialize(
        deduped_df.groupBy("anchor").count().filter("count > 1")
    )
    candidates_df = salted_join(
        deduped_df.drop("count"), shared_anchors_df, ["anchor"], "count", F.col("ranks")
    )
    candidates_df = candidates_df.select("earliest.*", "near", "far", "anchor", "ranks")
    suffix_array_df = add_row_numbers(
        candidates_df, [F.expr("slice(ranks, 2, size(ranks))"), "row", "at"], "order"
    )
    segments_df = _add_context_bytes(suffix_array_df, parsed, sorter)
    repeats_df = sorter.repeats_among(segments_df)
    release_materialized(boundaries_df, deduped_df, shared_anchors_df, segments_df)
    return [duplicates_df, repeats_df]


def _find_repeats_within_phrases(
    parsed: ParsedCorpus, sorter: SuffixSorter
) -> list[DataFrame]:
    # A dictionary suffix represents every occurrence of its phrase, and only the first can be earliest in its block.
    duplicates_df = parsed.parse.filter(
        f"NOT is_first AND size >= {sorter.length}"
    ).selectExpr(
        "row",
        f"at + size - {sorter.length} AS at",
        "0 AS near",
        f"size - {sorter.length} AS far",
    )
    return [duplicates_df, sorter.repeats_within(parsed)]


def _repeats(texts: DataFrame, sorter: SuffixSorter, phrase_bytes: int) -> DataFrame:
    """Return the ``starts`` and ``stops`` of the repeated byte ranges in each document that has any."""
    parsed = PrefixFreeParser(sorter.width, phrase_bytes, sorter.length).parse(texts)
    location_dfs = _find_repeats_within_phrases(
        parsed, sorter
    ) + _find_repeats_across_phrases(parsed, sorter)
    range_aggs = F.expr("collect_list(at - far) AS starts"), F.expr(
        f"collect_list(at - near + {sorter.length}) AS stops"
    )
    ranges_df = materialize(union_all(location_dfs).groupBy("row").agg(*range_aggs))
    release_materialized(parsed.stored, *location_dfs)
    return ranges_df


def _remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    deduped = texts.to_pylist()
    spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(starts.is_valid().to_numpy(zero_copy_only=False)):
        merged = merge_spans(
            starts[row].values.to_numpy(), stops[row].values.to_numpy()
        )
        span_starts, span_stops = (bounds.tolist() for bounds in merged)
        spans[row] = list(zip(span_starts, span_stops))
        deduped[row] = b"".join(
            deduped[row][start:stop]
            for start, stop in zip([0, *span_stops], [*span_starts, None])
        )
    columns = [pa.array(deduped, pa.binary()), pa.array(spans, pa.list_(_SPAN_TYPE))]
    return pa.StructArray.from_arrays(columns, ["kept", "spans"])


def dedup_substrings(
    documents: DataFrame,
    length: int = 100,
    hot_trigger: int = 1000,
    phrase_bytes: int = 384,
) -> DataFrame:
    """Add ``kept`` (the deduplicated bytes) and ``spans`` (the maximal half-open byte ranges removed).

    A byte of the UTF-8 encoded text is removed if it lies in a substring of ``length`` bytes that also occurs
    earlier, either in an earlier document or in the same one, including overlapping occurrences. Substrings
    are matched against the original input and never cross documents. A span boundary can fall inside a
    multibyte character, so ``kept`` is binary.

    Nothing is removed from null, empty or short texts, and long texts are parsed in full. The second of two
    duplicate rows has all its text removed if it is at least ``length`` bytes. Null IDs, column name conflicts
    and empty tables follow the package's conventions.

    ``phrase_bytes`` is the mean distance between triggers. ``hot_trigger`` is the number of distinct contexts
    above which a trigger's suffixes are distributed across tasks, if they would overload a single task. The
    result depends on neither setting, nor on any hash value.
    """
    if not 2 * HASHED_BYTES <= length <= 1000 or phrase_bytes < 1:
        raise ValueError("length must be from 16 to 1000, and phrase_bytes positive")
    corpus = Corpus.of(documents)
    sorter = SuffixSorter(length, hot_trigger)
    with eager_shuffle_cleanup(documents.sparkSession), allow_subset_key_bucket_joins(
        documents.sparkSession
    ):
        repeats_df = _repeats(
            corpus.texts.select("row", F.col("text").cast("binary")),
            sorter,
            phrase_bytes,
        )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "kept binary, spans array<struct<start:long,stop:long>>"
    )

    def build_result(annotations: Column) -> Column:
        return remove_spans_udf(
            text_or_empty().cast("binary"), annotations["starts"], annotations["stops"]
        )

    return corpus.annotate(repeats_df, build_result)
