"""Token alignment between two tokenizers, A and B, over the same texts, for cross-tokenizer distillation.

A link is a pair of tokens, one per tokenizer, whose byte ranges overlap. Within a batch of documents,
``pandas.merge_asof`` matches each token's start offset to the other tokenizer's token that covers it. When two
tokens overlap, one starts inside the other, so the union of both directions yields all links. An alignment group
ends wherever both tokens of a link end at the same byte.

Each text is tokenized once. Only its distinct ID pairs and their counts are needed for corpus-wide aggregation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    iter_chunks,
    offsets,
    map_texts,
    run_starts,
    sum_counts_by_key,
)
from farehouse.llm.corpus import unique_column_name, text_or_empty, with_struct_fields
from farehouse.llm.tokenizer_files import Tokenizer, TokenizerFile
from farehouse.storage import materialize, release_materialized

_ALIGNMENT_SCHEMA = """
    a_ids array<int>, b_ids array<int>, link_a array<int>, link_b array<int>, n_groups long, groups string, pairs binary
"""
_SCORE_SCHEMA = (
    "n_best long, count_sum long, rare array<struct<pair: long, links: int>>"
)
_PLAIN_WORD_PATTERN = r"^ [\p{L}\p{N}\p{P}]+$"
_WORDS_PER_LINE, _LINES_AT_ONCE = 16, 256
_WORD_CACHE_BYTES = 2**22
_SLAB_BYTES, _SEARCHED_BYTES = 2**20, 2**12
# A token ID pair, encoded as a_id * 2 ** 32 + b_id, and its link count within one document.
_PAIR_DTYPE = np.dtype([("pair", "<i8"), ("links", "<i4")])


def _to_list_array(list_offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), values)


@dataclass(frozen=True)
class _TokenBatch:
    """One tokenizer's output for a batch. ``first`` holds each text's first token index, then the total token count."""

    ids: np.ndarray
    first: np.ndarray
    byte_bounds: np.ndarray

    @property
    def starts(self) -> pd.DataFrame:
        doc_indices = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        columns = {
            "document": doc_indices,
            "start": self.byte_bounds[:-1],
            "token": np.arange(len(self.ids)),
        }
        return pd.DataFrame(columns, copy=False)


class _AlignmentBatch(NamedTuple):
    """The output columns of ``align_tokens`` for a batch of texts."""

    a_ids: pa.Array
    b_ids: pa.Array
    link_a: pa.Array
    link_b: pa.Array
    n_groups: np.ndarray
    groups: pa.Array
    pairs: pa.Array


def _find_covering_tokens(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """For each token in ``left``, return the index of the token in ``right`` that contains its first byte."""
    return pd.merge_asof(left[["document", "start"]], right, on="start", by="document")[
        "token"
    ].to_numpy()


def _find_overlapping_pairs(
    a: _TokenBatch, b: _TokenBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of each overlapping pair, in text order."""
    a_starts, b_starts = a.starts, b.starts
    a_to_b = np.arange(len(a.ids)) << 32 | _find_covering_tokens(a_starts, b_starts)
    b_to_a = _find_covering_tokens(b_starts, a_starts) << 32 | np.arange(len(b.ids))
    sorted_links = np.sort(np.concatenate([a_to_b, b_to_a]), kind="stable")
    links = sorted_links[run_starts(sorted_links)]
    return links >> 32, links & 0xFFFFFFFF


def _pack_pair_counts(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize distinct pairs and their counts, byte-shuffled (grouped by significance) for better compression."""
    records = np.empty(len(pairs), _PAIR_DTYPE)
    records["pair"], records["links"] = pairs, counts
    return records.view(np.uint8).reshape(-1, _PAIR_DTYPE.itemsize).tobytes("F")


def _unpack_pair_counts(blobs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the pair counts of several documents. Return the records and each document's offset into them."""
    planes = [
        np.frombuffer(blob, np.uint8).reshape(_PAIR_DTYPE.itemsize, -1)
        for blob in blobs
    ]
    return np.frombuffer(np.hstack(planes).tobytes("F"), _PAIR_DTYPE), offsets(
        plane.shape[1] for plane in planes
    )


def _find_single_spaces(text: bytes) -> np.ndarray:
    """Return the offsets of spaces with no adjacent whitespace. Non-ASCII whitespace starts with byte C2 or E1-E3."""
    data = np.frombuffer(text + bytes(3), np.uint8)
    spaces = np.flatnonzero(data == 0x20)
    is_3byte_lead = (data >= 0xE1) & (data <= 0xE3)
    whitespace_before = (
        (data[spaces - 1] <= 0x20)
        | (data[spaces - 2] == 0xC2)
        | is_3byte_lead[spaces - 3]
    )
    whitespace_after = (
        (data[spaces + 1] <= 0x20)
        | (data[spaces + 1] == 0xC2)
        | is_3byte_lead[spaces + 1]
    )
    return spaces[~(whitespace_before | whitespace_after)]


def _iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Split the text at single spaces into chunks of roughly ``_SLAB_BYTES``."""
    start, search_pos = 0, _SLAB_BYTES
    while search_pos < len(text):
        # Classifying a space requires three bytes of lookbehind and one of lookahead.
        spaces = (
            _find_single_spaces(text[search_pos - 3 : search_pos + _SEARCHED_BYTES + 1])
            + search_pos
            - 3
        )
        if splits := spaces[spaces >= search_pos].tolist():
            yield text[start : splits[0]]
            start = splits[0] + 1
        search_pos = start + _SLAB_BYTES if splits else search_pos + _SEARCHED_BYTES
    yield text[start:]


def _joined(chunks: Iterator[_AlignmentBatch]) -> _AlignmentBatch:
    """Merge the alignments of one text's chunks. The result has no tokens if any chunk has none."""
    ids = (bytearray(), bytearray())
    indices = (bytearray(), bytearray())
    groups = bytearray()
    n_groups = 0
    link_counts = pd.Series([], pd.Index([], np.int64), np.int64)
    for chunk in chunks:
        if not chunk.n_groups[0]:
            return chunk
        for side, (new_ids, new_indices) in enumerate(
            [(chunk.a_ids, chunk.link_a), (chunk.b_ids, chunk.link_b)]
        ):
            indices[side].extend(
                (new_indices.values.to_numpy() + len(ids[side]) // 4).tobytes()
            )
            ids[side].extend(new_ids.values.to_numpy().tobytes())
        groups += (b";" if groups else b"") + chunk.groups[0].as_buffer().to_pybytes()
        records = _unpack_pair_counts(chunk.pairs.to_pylist())[0]
        n_groups = n_groups + chunk.n_groups
        link_counts = link_counts.add(
            pd.Series(records["links"], records["pair"]), fill_value=0
        )
    lists = [
        _to_list_array(np.array([0, len(buf) // 4]), np.frombuffer(buf, np.int32))
        for buf in (*ids, *indices)
    ]
    group_array = pa.StringArray.from_buffers(
        1, pa.py_buffer(np.array([0, len(groups)], np.int32)), pa.py_buffer(groups)
    )
    return _AlignmentBatch(
        *lists,
        n_groups,
        group_array,
        pa.array([_pack_pair_counts(link_counts.index, link_counts)]),
    )


def _encode_texts(side: Tokenizer, prefixed_texts: pa.Array) -> pa.Array:
    encoded = (
        side.encode([text[1:] for text in batch])
        for batch in batched(prefixed_texts.to_pylist(), _LINES_AT_ONCE)
    )
    return pa.array(chain.from_iterable(encoded), pa.list_(pa.int32()))


def _encode_words(side: Tokenizer, words: pa.Array, is_plain: np.ndarray) -> pa.Array:
    """Return the token IDs of each word. Per-call overhead dominates, so plain words are concatenated into lines
    for encoding, and the output is split before each token that starts with a space."""
    lines = _to_list_array(
        np.append(np.arange(0, is_plain.sum(), _WORDS_PER_LINE), is_plain.sum()),
        words.filter(is_plain),
    )
    ids = _encode_texts(side, pc.binary_join(lines, "")).values
    starts = pc.indices_nonzero(
        pc.starts_with(side.token_bytes, " ").take(ids)
    ).to_numpy()
    if len(starts) != is_plain.sum():
        return _encode_texts(side, words)
    parts = [
        _to_list_array(np.append(starts, len(ids)), ids),
        _encode_texts(side, words.filter(~is_plain)),
    ]
    return pa.concat_arrays(parts).take(
        np.where(is_plain, np.cumsum(is_plain), len(starts) + np.cumsum(~is_plain)) - 1
    )


class _Aligner:
    """Aligns batches of texts, using a bounded word cache if both tokenizers support word-level encoding."""

    def __init__(self, *tokenizers: Tokenizer):
        self.sides = tokenizers
        self.by_word = all(side.by_word for side in tokenizers)
        self.decimals = pa.array(
            np.arange(max(len(side.token_bytes) for side in tokenizers))
        ).cast(pa.string())
        self.known_words = pa.array([], pa.string())
        self.known_ids = [pa.array([], pa.list_(pa.int32()))] * len(tokenizers)

    def _encode(self, texts: list[bytes]) -> list[pa.Array]:
        """Return each tokenizer's IDs for each text. Only words missing from this task's cache are tokenized."""
        prefixed = [f" {text.decode(errors='replace')}".encode() for text in texts]
        joined = b"".join(prefixed)
        text_offsets = offsets(map(len, prefixed))
        splits = (
            np.sort(np.append(text_offsets, _find_single_spaces(joined)))
            if self.by_word
            else text_offsets
        )
        splits = splits[run_starts(splits)].astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(joined)
        )
        encoded = pa.concat_arrays([self.known_words, words]).dictionary_encode()
        n_cached = len(self.known_words)
        new_words = encoded.dictionary[n_cached:]
        word_indices = encoded.indices[n_cached:]
        is_plain = (
            pc.match_substring_regex(new_words, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self.by_word
        )
        new_ids = [_encode_words(side, new_words, is_plain) for side in self.sides]
        lookups = [pa.concat_arrays(parts) for parts in zip(self.known_ids, new_ids)]
        # When the cache is full, evict all words except those that recur in this batch.
        retain = (np.bincount(encoded.indices) > 1) | (
            encoded.dictionary.nbytes <= _WORD_CACHE_BYTES
        )
        self.known_words, self.known_ids = encoded.dictionary.filter(retain), [
            ids.filter(retain) for ids in lookups
        ]
        word_ids = [lookup.take(word_indices) for lookup in lookups]
        return [
            _to_list_array(
                ids.offsets.to_numpy()[np.searchsorted(splits, text_offsets)],
                ids.values,
            )
            for ids in word_ids
        ]

    def _tokens(self, texts: list[bytes]) -> Iterator[_TokenBatch]:
        """Yield each tokenizer's tokens. A text has no tokens unless it round-trips exactly through both."""
        encoded = self._encode(texts)
        prefixed = pa.array([b" " + text for text in texts])
        is_valid = pa.array([bool(text) for text in texts])
        for side, ids in zip(self.sides, encoded):
            decoded = pc.binary_join(
                _to_list_array(
                    ids.offsets.to_numpy(), side.token_bytes.take(ids.values)
                ),
                b"",
            )
            is_valid = pc.and_(is_valid, pc.equal(decoded, prefixed))
        for side, ids in zip(self.sides, encoded):
            valid_ids = ids.filter(is_valid).flatten().to_numpy()
            sizes = pc.if_else(is_valid, ids.value_lengths(), 0).to_numpy()
            yield _TokenBatch(
                valid_ids,
                offsets(sizes),
                offsets(pc.binary_length(side.token_bytes).to_numpy()[valid_ids]),
            )

    def align(self, texts: list[bytes]) -> _AlignmentBatch:
        """Align a batch of texts. Long texts are chunked at single spaces, where both tokenizers end a token."""
        parts = []
        for is_long, run in groupby(
            texts, lambda text: self.by_word and len(text) > _SLAB_BYTES
        ):
            if is_long:
                parts += [
                    _joined(
                        self._align_whole([chunk]) for chunk in _iter_text_chunks(text)
                    )
                    for text in run
                ]
            else:
                parts.append(self._align_whole(list(run)))
        if len(parts) == 1:
            return parts[0]
        concat_fns = (
            np.concatenate if name == "n_groups" else pa.concat_arrays
            for name in _AlignmentBatch._fields
        )
        return _AlignmentBatch(
            *(concat(column) for concat, column in zip(concat_fns, zip(*parts)))
        )

    def _align_whole(self, texts: list[bytes]) -> _AlignmentBatch:
        a, b = self._tokens(texts)
        link_a, link_b = _find_overlapping_pairs(a, b)
        group_ends = np.flatnonzero(
            a.byte_bounds[link_a + 1] == b.byte_bounds[link_b + 1]
        )
        link_offsets = np.searchsorted(link_a, a.first)
        group_offsets = np.searchsorted(group_ends, link_offsets)

        indices, id_strings = [], []
        for side, links in ((a, link_a), (b, link_b)):
            local_indices = links - np.repeat(side.first[:-1], np.diff(link_offsets))
            indices.append(_to_list_array(link_offsets, local_indices.astype(np.int32)))
            id_strings.append(
                pc.binary_join(
                    _to_list_array(
                        np.append(0, links[group_ends] + 1),
                        self.decimals.take(side.ids),
                    ),
                    ",",
                )
            )
        groups = pc.binary_join(
            _to_list_array(
                group_offsets, pc.binary_join_element_wise(*id_strings, "|")
            ),
            ";",
        )
        pairs = np.split(
            a.ids[link_a].astype(np.int64) << 32 | b.ids[link_b], link_offsets[1:-1]
        )
        ids = _to_list_array(a.first, a.ids), _to_list_array(b.first, b.ids)
        packed = pa.array(
            [
                _pack_pair_counts(*np.unique(doc_pairs, return_counts=True))
                for doc_pairs in pairs
            ],
            pa.binary(),
        )
        return _AlignmentBatch(*ids, *indices, np.diff(group_offsets), groups, packed)


def align_tokens(documents: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    """Encode each text, prefixed with a space, with both tokenizers and add the alignment columns.

    * ``a_ids`` and ``b_ids``: the token IDs. Special token strings are treated as plain text.
    * ``link_a`` and ``link_b``: the indices into those arrays of each pair of tokens whose bytes overlap.
    * ``groups`` and ``n_groups``: the spans between shared token boundaries, formatted as ``a1,a2|b1;a3|b2``.
    * ``pairs``: the ID pairs of the links, serialized for ``count_links`` and ``score_links``.

    A text has no tokens if it is null, empty or does not round-trip byte for byte through both tokenizers.
    Long texts are not truncated. Where single spaces allow, they are aligned in chunks of about a megabyte, so
    little memory is needed beyond the result. Only ``text`` is read, so nulls in other columns pass through and
    duplicate rows get identical results. Column name collisions and empty inputs follow the package conventions.
    """
    return with_struct_fields(
        documents,
        map_texts(
            text_or_empty(),
            _ALIGNMENT_SCHEMA,
            lambda: _Aligner(a.load(), b.load()).align,
        ),
    )


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        _unpack_pair_counts(blobs)[0]
        for batch in batches
        for _, blobs in iter_chunks(batch["pairs"])
    )
    return sum_counts_by_key(
        pa.table({"pair": chunk["pair"], "count": chunk["links"].astype(np.int64)})
        for chunk in chunks
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return the corpus-wide link ``count`` per ``a_id`` and ``b_id``. ``best`` flags the most frequent pair for each
    ``b_id``, including ties. The result is the lookup table for mapping one vocabulary to the other.
    """
    partial_df = aligned_df.select("pairs").mapInArrow(
        _partial_counts, "pair long, count long"
    )
    totals_df = partial_df.groupBy("pair").agg(F.sum("count").alias("count"))
    totals_df = totals_df.selectExpr(
        "pair", "int(pair >> 32) AS a_id", f"int(pair % {2**32}) AS b_id", "count"
    )
    # Each window partition has at most one row per token in A's vocabulary.
    return totals_df.withColumn(
        "best", F.expr("count = max(count) OVER (PARTITION BY b_id)")
    )


class _FrequentPairScorer:
    """Scores links against a lookup table of frequent pairs and returns the unmatched pairs."""

    def __init__(self, table: pa.Table):
        self.index = pd.Index(table["pair"].to_numpy())
        # Unmatched pairs get index -1, which selects the appended zero.
        self.values = [
            np.append(table[name].to_numpy(), 0) for name in ("best", "count")
        ]

    def score(self, blobs: list[bytes]) -> list:
        records, doc_offsets = _unpack_pair_counts(blobs)
        indices = self.index.get_indexer(records["pair"])
        has_links = np.diff(doc_offsets) > 0
        sums = np.zeros((len(self.values), len(blobs)), np.int64)
        for total, values in zip(sums, self.values):
            total[has_links] = np.add.reduceat(
                values[indices] * records["links"], doc_offsets[:-1][has_links]
            )
        unmatched = np.flatnonzero(indices < 0)
        rare_pairs = pa.StructArray.from_arrays(
            [records[name][unmatched] for name in _PAIR_DTYPE.names], _PAIR_DTYPE.names
        )
        return [
            *sums,
            _to_list_array(np.searchsorted(unmatched, doc_offsets), rare_pairs),
        ]


def score_links(aligned_df: DataFrame, broadcast_pairs: int = 2**22) -> DataFrame:
    """Replace ``pairs`` with per-document scores based on the corpus-wide counts from ``count_links``.

    ``n_best`` is the number of the document's links whose pair is flagged ``best``, and ``count_sum`` is the sum of
    its links' counts. Both are 0 for a document without tokens. Duplicate rows are counted. All other columns are
    materialized too, so select only the ones you need first.

    Pairs that account for at least ``1 / broadcast_pairs`` of all links are broadcast, which caps their number at
    ``broadcast_pairs``. The rest use a shuffle join, where the same threshold rules out hot keys.
    """
    input_df = materialize(aligned_df)
    counts_df = materialize(count_links(input_df))
    [total_links] = counts_df.agg(F.sum("count")).first()
    is_frequent = F.col("count") >= -(-(total_links or 0) // broadcast_pairs)
    frequent_pairs = (
        counts_df.where(is_frequent).select("pair", "count", "best").toArrow()
    )

    row_id, score_col, rare_col = (
        unique_column_name(aligned_df, name) for name in ("_row", "_own", "_joined")
    )
    scores = map_texts(
        F.col("pairs"), _SCORE_SCHEMA, lambda: _FrequentPairScorer(frequent_pairs).score
    )
    scored_df = materialize(
        input_df.withColumn(score_col, scores)
        .drop("pairs")
        .withColumn(row_id, F.monotonically_increasing_id())
    )
    release_materialized(input_df)
    rare_by_row = (
        scored_df.select(row_id, F.inline(f"{score_col}.rare"))
        .join(counts_df.where(~is_frequent), "pair")
        .groupBy(row_id)
    )
    rare_df = rare_by_row.agg(
        F.expr(
            "struct(sum(IF(best, links, 0)) AS n_best, sum(links * count) AS count_sum)"
        ).alias(rare_col)
    )
    totals = {
        name: F.expr(f"{score_col}.{name} + coalesce({rare_col}.{name}, 0)")
        for name in ("n_best", "count_sum")
    }
    return (
        scored_df.join(rare_df.hint("merge"), row_id, "left")
        .withColumns(totals)
        .drop(row_id, score_col, rare_col)
    )
