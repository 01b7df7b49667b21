"""Build a fixed-depth suffix array, bucket by bucket, and find its blocks of equal suffixes.

Suffixes that share their first ``length`` bytes have the same *anchor*, a window within those bytes, at the same
offset. The array can therefore be partitioned by anchor. Suffixes that start ``near`` to ``far`` bytes before one
occurrence of an anchor are shuffled together as a single byte *segment*. Hashes are used only to choose a bucket or
to show that a suffix is alone in its bucket. Equality is always verified by sorting and comparing bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    HASHED_BYTES,
    iter_chunks,
    merge_spans,
    mix64,
    offsets,
    is_run_start,
    is_duplicated,
    run_starts,
    sliding_hashes,
    span_hashes,
)
from farehouse.llm.corpus import get_shuffle_partitions
from farehouse.llm.prefix_free import ParsedCorpus
from farehouse.storage import materialize, release_materialized

_SLAB_BYTES = 2**21
_COMBINE_BATCH_SIZE = 2**19
_TEXT_BYTES_PER_PARTITION = 2**23
_SEGMENTS_PER_PARTITION = 2**15
# Any anchor outside the most frequent ones has less than 1 / _MAX_HOT_ANCHORS of all segments.
_MAX_HOT_ANCHORS = 2**16
# Redistributing a hot anchor costs one record per suffix. That isn't worthwhile below 1 / _HOT_SHARE_DIVISOR of all
# segments, unless the anchor has more segments than one task should hold.
_HOT_SHARE_DIVISOR = 2**12
_MAX_SEGMENTS_PER_ANCHOR = 2**17
# Locations are merged only within windows of this many bytes, so that ``far`` fits in a short.
_MERGED_BYTES = 2**14

# ``settled`` records are already resolved and only pass through the shuffle, so they are keyed by row, not anchor.
_LOCATION_FIELDS = [
    ("row", "<i8"),
    ("at", "<i4"),
    ("near", "<i2"),
    ("far", "<i2"),
    ("anchor", "<i8"),
]
_MARKER_DTYPE = np.dtype([*_LOCATION_FIELDS, ("settled", "?")])
_LOCATION_SCHEMA = "row long, at int, near short, far short, anchor long"


def _pack_by_partition(records: np.ndarray, parts: int) -> pa.RecordBatch:
    """Pack each partition's records into one row, using a columnar layout for the best shuffle compression.

    A large corpus has many partitions and few records per packed row, so packing and unpacking are both vectorized.
    """
    partition_ids = (
        np.where(
            records["settled"],
            mix64(records["row"].astype(np.uint64)).view(np.int64),
            records["anchor"],
        )
        % parts
    )
    order = np.argsort(partition_ids, kind="stable")
    starts = run_starts(partition_ids[order])

    def pack_field(name: str) -> pa.Array:
        byte_offsets = (
            np.append(starts, len(records)) * records.dtype[name].itemsize
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(records[name][order].tobytes()),
        ]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    return pa.record_batch(
        {"part": partition_ids[order][starts]}
        | {name: pack_field(name) for name in records.dtype.names}
    )


def _unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    def unpack_field(name: str) -> np.ndarray:
        chunks = pa.ListArray.from_arrays(
            [0, len(packed)], packed[name].combine_chunks()
        )
        return np.frombuffer(
            pc.binary_join(chunks, pa.scalar(b"", chunks.type.value_type))[
                0
            ].as_buffer(),
            dtype[name],
        )

    records = np.empty(len(unpack_field("settled")), dtype)
    for name in dtype.names:
        records[name] = unpack_field(name)
    return records


def _by_part(
    rows: DataFrame, send: Callable, dtype: np.dtype, receive: Callable
) -> DataFrame:
    """Shuffle the packed rows from ``send``, and materialize the locations ``receive`` returns for each partition."""

    def reduce_partition(packed: pa.Table) -> pa.Table:
        locations = receive(_unpack_records(packed, dtype))
        return pa.table({name: locations[name] for name, _ in _LOCATION_FIELDS})

    packed_df = rows.mapInArrow(
        send, ", ".join(["part long", *(f"{name} binary" for name in dtype.names)])
    )
    return materialize(
        packed_df.groupBy("part").applyInArrow(reduce_partition, _LOCATION_SCHEMA)
    )


def _rebatch_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Rebatch consecutive arrays into batches of ``size`` to ``2 * size`` elements. The last may be smaller."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= size:
            yield from np.array_split(np.concatenate(buffer), count // size)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _find_duplicate_markers(marks: np.ndarray) -> np.ndarray:
    """Return the markers whose anchor is duplicated.

    Sentinels (``at`` = -1) represent an anchor's markers that were resolved map-side. They have no location, so
    they count toward duplicates but are not returned.
    """
    pending = marks[~marks["settled"]]
    return np.concatenate(
        [
            marks[marks["settled"]],
            pending[is_duplicated(pending["anchor"]) & (pending["at"] >= 0)],
        ]
    )


def _trim_segments(segments: np.ndarray, selected: np.ndarray) -> np.ndarray:
    """Trim each segment to its nearest and farthest selected distances, dropping segments with none selected."""
    has_selection = selected.any(axis=1)
    trimmed = segments[has_selection]
    trimmed["near"] = selected[has_selection].argmax(axis=1)
    trimmed["far"] = (
        selected.shape[1] - 1 - selected[has_selection, ::-1].argmax(axis=1)
    )
    return trimmed


def _compute_ranks_and_lcp(
    strings: np.ndarray, keys: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's rank (by ``keys`` if given, otherwise by bytes) and the longest common prefix (LCP) array."""
    strings = np.ascontiguousarray(strings)
    order = np.argsort(
        strings.view(f"S{strings.shape[1]}").ravel() if keys is None else keys
    )
    mismatches = strings[order[1:]] != strings[order[:-1]]
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank, np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1])
    )


@dataclass(frozen=True)
class SuffixSorter:
    """Sorts suffixes by their first ``length`` bytes. To limit skew, an anchor with over ``hot_anchor`` segments is
    distributed across tasks if they are also a significant share of all segments or too many for one task.

    Results are locations, each denoting the suffixes that start ``near`` to ``far`` bytes before byte offset ``at``
    of a ``row``.
    """

    length: int
    hot_anchor: int = 1000

    @property
    def gap(self) -> int:
        """The maximum distance in bytes from the start of a suffix to its anchor."""
        return (self.length - HASHED_BYTES - 1) // 2

    @property
    def width(self) -> int:
        """The length of an anchor in bytes."""
        return self.length - self.gap - 1

    def anchors(self, data: bytes) -> np.ndarray:
        """Return offsets of windows whose minimum rolling hash is their first or last. No gap exceeds ``gap``."""
        hashes = sliding_hashes(data, HASHED_BYTES, np.minimum)
        span = self.gap + 1
        min_hashes = sliding_hashes(data, span + HASHED_BYTES, np.minimum)
        return np.flatnonzero(
            (min_hashes == hashes[:-span]) | (min_hashes == hashes[span:])
        )

    def repeats_within(self, parsed: ParsedCorpus) -> DataFrame:
        """Sort the dictionary suffixes of at least ``length`` bytes, and materialize the locations of repeats."""
        [dict_bytes] = parsed.parse.filter("is_first").agg(F.sum("size")).first()
        parts = max(
            4 * get_shuffle_partitions(parsed.parse.sparkSession),
            (dict_bytes or 0) // _TEXT_BYTES_PER_PARTITION,
        )
        phrases_df = parsed.dictionary.filter(F.length("phrase") >= self.length).select(
            "rank", "phrase"
        )
        markers_df = _by_part(
            phrases_df,
            lambda batches: self._send_marks(batches, parts),
            _MARKER_DTYPE,
            _find_duplicate_markers,
        )
        by_phrase = markers_df.groupBy(F.col("row").alias("rank"))
        candidates_df = by_phrase.agg(
            F.expr("collect_list(struct(at, near, far, anchor)) AS marks")
        )
        repeats_df = self._repeats(
            parsed.with_phrases(candidates_df), self._cut_stretches, markers_df, []
        )
        release_materialized(markers_df)
        return repeats_df

    def repeats_among(self, segments_df: DataFrame) -> DataFrame:
        """Like ``repeats_within``, for materialized locations whose ``bytes`` run from ``gap`` bytes before the anchor
        to ``length`` bytes after its start. ``order`` must already rank the suffixes that start at the anchors.
        """
        return self._repeats(
            segments_df, self._read_stretches, segments_df, [("order", "<i8")]
        )

    def _marks(self, ranks: np.ndarray, phrases: list[bytes]) -> Iterator[np.ndarray]:
        """Yield a marker for each anchor that is the first anchor of some suffix. ``row`` holds the phrase rank."""
        data = b"".join(phrases)
        bounds = offsets(map(len, phrases))
        for base in range(0, len(data) - self.length + 1, _SLAB_BYTES):
            chunk = data[base : base + _SLAB_BYTES + self.length - 1]
            positions = self.anchors(chunk)
            phrase_idx = np.searchsorted(bounds, positions + base, "right") - 1
            far = np.minimum(
                np.diff(positions, prepend=-1) - 1,
                positions + base - bounds[phrase_idx],
            )
            near = np.maximum(
                positions
                + self.length
                - np.minimum(bounds[phrase_idx + 1] - base, len(chunk)),
                0,
            )
            positions, phrase_idx, near, far = (
                column[near <= far] for column in (positions, phrase_idx, near, far)
            )
            markers = np.zeros(len(positions), _MARKER_DTYPE)
            markers["row"], markers["at"] = (
                ranks[phrase_idx],
                positions + base - bounds[phrase_idx],
            )
            markers["near"], markers["far"] = near, far
            markers["anchor"] = span_hashes(
                chunk, positions, np.full(len(positions), self.width)
            ).view(np.int64)
            yield markers

    def _send_marks(
        self, batches: Iterable[pa.RecordBatch], parts: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield packed markers. Locally duplicated anchors are resolved map-side, so only one sentinel has to be
        shuffled to the anchor's partition."""
        marker_arrays = (
            markers
            for batch in batches
            for rows, phrases in iter_chunks(batch["phrase"])
            for markers in self._marks(batch["rank"].to_numpy()[rows], phrases)
        )
        for markers in _rebatch_arrays(marker_arrays, _COMBINE_BATCH_SIZE):
            markers["settled"] = is_duplicated(markers["anchor"])
            duplicate_anchors = np.sort(markers["anchor"][markers["settled"]])
            sentinels = np.zeros(len(run_starts(duplicate_anchors)), _MARKER_DTYPE)
            sentinels["anchor"], sentinels["at"] = (
                duplicate_anchors[run_starts(duplicate_anchors)],
                -1,
            )
            yield _pack_by_partition(np.concatenate([markers, sentinels]), parts)

    def _cut_stretches(
        self, batch: pa.RecordBatch, dtype: np.dtype
    ) -> Iterator[np.ndarray]:
        for rows, phrases in iter_chunks(batch["phrase"]):
            markers = batch["marks"][rows].flatten()
            counts = batch["marks"][rows].value_lengths().to_numpy()
            segments = np.zeros(len(markers), dtype)
            for name in ("at", "near", "far", "anchor"):
                segments[name] = markers.field(name).to_numpy()
            data = np.frombuffer(
                b"".join([bytes(self.gap), *phrases, bytes(self.length)]), np.uint8
            )
            starts = np.repeat(offsets(map(len, phrases))[:-1], counts) + segments["at"]
            segments["bytes"] = sliding_window_view(data, self.gap + self.length)[
                starts
            ]
            segments["row"] = np.repeat(batch["row"].to_numpy()[rows], counts)
            segments["at"] += np.repeat(batch["at"].to_numpy()[rows], counts)
            yield segments

    def _read_stretches(
        self, batch: pa.RecordBatch, dtype: np.dtype
    ) -> Iterator[np.ndarray]:
        segments = np.zeros(len(batch), dtype)
        for name in (*dict(_LOCATION_FIELDS), "order"):
            segments[name] = batch[name].to_numpy()
        segments["bytes"] = np.frombuffer(
            b"".join(batch["bytes"].to_pylist()), dtype["bytes"]
        )
        yield segments

    def _repeats(
        self,
        rows: DataFrame,
        to_segments: Callable,
        locations_df: DataFrame,
        extra_fields: list,
    ) -> DataFrame:
        dtype = np.dtype(
            [
                *_MARKER_DTYPE.descr,
                ("bytes", "u1", (self.gap + self.length,)),
                *extra_fields,
            ]
        )
        num_segments = locations_df.count()
        counts_df = locations_df.groupBy("anchor").agg(
            F.expr("count(*) AS count"), F.expr("sum(far - near + 1) AS suffixes")
        )
        hot_threshold = max(
            self.hot_anchor,
            min(num_segments // _HOT_SHARE_DIVISOR, _MAX_SEGMENTS_PER_ANCHOR),
        )
        hot_df = (
            counts_df.filter(F.col("count") > hot_threshold)
            .orderBy(F.desc("count"), "anchor")
            .limit(_MAX_HOT_ANCHORS)
        )
        hot, suffix_counts = (
            column.to_numpy()
            for column in hot_df.select("anchor", "suffixes").toArrow().columns
        )
        parts = max(
            4 * get_shuffle_partitions(rows.sparkSession),
            (num_segments + int(suffix_counts.sum())) // _SEGMENTS_PER_PARTITION,
        )

        def combine_and_pack(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segments = (
                chunk for batch in batches for chunk in to_segments(batch, dtype)
            )
            combined = (
                records
                for chunk in _rebatch_arrays(segments, _SEGMENTS_PER_PARTITION)
                for records in self._combined(chunk, hot)
            )
            return (
                _pack_by_partition(records, parts)
                for records in _rebatch_arrays(combined, _SEGMENTS_PER_PARTITION)
            )

        def resolve_repeats(records: np.ndarray) -> np.ndarray:
            pending = records[~records["settled"]]
            return np.concatenate(
                [
                    records[records["settled"]],
                    self._settled(pending, self._not_earliest(pending)),
                ]
            )

        return _by_part(rows, combine_and_pack, dtype, resolve_repeats)

    def _combined(self, segments: np.ndarray, hot: np.ndarray) -> Iterator[np.ndarray]:
        """Combine segments that share an anchor map-side, so only the earliest of equal suffixes is shuffled."""
        is_hot = np.isin(segments["anchor"], hot)
        distances = np.arange(self.gap + 1)
        is_shared = is_hot | is_duplicated(segments["anchor"])
        shared = segments[is_shared]
        is_hot = is_hot[is_shared]
        is_repeat = self._not_earliest(shared)
        is_pending = (
            (shared["near"][:, None] <= distances)
            & (distances <= shared["far"][:, None])
            & ~is_repeat
        )
        yield segments[~is_shared]
        yield self._settled(shared, is_repeat)
        yield _trim_segments(shared[~is_hot], is_pending[~is_hot])
        yield from self._spread(shared[is_hot], is_pending[is_hot])

    def _spread(
        self, segments: np.ndarray, selected: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield one record per selected suffix, bucketed by a hash of all its ``length`` bytes."""
        suffixes = np.argwhere(selected)
        data = segments["bytes"].tobytes()
        for batch_start in range(0, len(suffixes), _SEGMENTS_PER_PARTITION):
            segment_idx, distance = suffixes[
                batch_start : batch_start + _SEGMENTS_PER_PARTITION
            ].T
            records = segments[segment_idx]
            records["near"] = records["far"] = distance
            starts = segment_idx * (self.gap + self.length) + self.gap - distance
            records["anchor"] = span_hashes(
                data, starts, np.full(len(starts), self.length)
            ).view(np.int64)
            yield records

    def _not_earliest(self, segments: np.ndarray) -> np.ndarray:
        """Return a mask, by segment and distance to the anchor, of the suffixes that equal an earlier suffix.

        A suffix is ranked by its bytes through the end of the anchor, then by the suffix that starts at the anchor.
        """
        is_repeat = np.zeros((len(segments), self.gap + 1), bool)
        if not len(segments):
            return is_repeat
        # Sorting the reversed bytes makes equal prefixes through the anchor adjacent at every distance.
        leading_rank, leading_lcp = _compute_ranks_and_lcp(
            segments["bytes"][:, self.gap + self.width - 1 :: -1]
        )
        sort_keys = segments["order"] if "order" in segments.dtype.names else None
        trailing_rank, trailing_lcp = _compute_ranks_and_lcp(
            segments["bytes"][:, self.gap :], sort_keys
        )
        location_order = np.lexsort((segments["at"], segments["row"]))
        near = segments["near"][location_order]
        far = segments["far"][location_order]
        for distance in range(self.gap + 1):
            active = location_order[(near <= distance) & (distance <= far)]
            leading_ids = np.cumsum(leading_lcp < distance + self.width)[
                leading_rank[active]
            ]
            trailing_ids = np.cumsum(trailing_lcp < self.length - distance)[
                trailing_rank[active]
            ]
            block_ids = leading_ids * (len(segments) + 1) + trailing_ids
            suffix_array = np.argsort(block_ids, kind="stable")
            is_repeat[
                active[suffix_array[~is_run_start(block_ids[suffix_array])]], distance
            ] = True
        return is_repeat

    def _settled(self, segments: np.ndarray, is_repeat: np.ndarray) -> np.ndarray:
        """Merge each run of overlapping or adjacent repeats into one resolved location.

        A run's first and last suffixes are enough to delimit the bytes that the whole run covers.
        """
        repeats = _trim_segments(segments, is_repeat)
        first, last = (
            repeats["at"].astype(np.int64) - repeats[field] for field in ("far", "near")
        )
        order = np.lexsort((first, repeats["row"]))
        rows = repeats["row"][order]
        first = first[order]
        last = last[order]
        is_group_start = is_run_start(rows) | is_run_start(first // _MERGED_BYTES)
        group_offsets = (np.cumsum(is_group_start) - 1) << 32
        starts, stops = merge_spans(
            group_offsets + first, group_offsets + last + self.length
        )
        runs = np.zeros(len(starts), segments.dtype)
        runs["row"], runs["at"] = (
            rows[is_group_start][starts >> 32],
            (stops - self.length) % 2**32,
        )
        runs["far"], runs["settled"] = stops - self.length - starts, True
        return runs
