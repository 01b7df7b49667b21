"""NumPy and Arrow helpers for tasks that process text in chunks of about one megabyte."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_CHUNK_BYTES = 2**20
_CHUNK_ROWS = 4096
_LONG_SPAN_THRESHOLD = 256
_MAX_BUFFERED_COUNTS = 2**20
HASHED_BYTES = 8
# Odd constants from the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Digits, letters and non-ASCII bytes are word characters. A-Z are lowercased; non-word bytes map to spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def iter_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Split a binary array into chunks of bounded size. An oversized value is never split."""
    weights = pc.binary_length(texts).to_numpy() + _CHUNK_BYTES // _CHUNK_ROWS
    starts = run_starts(np.cumsum(weights) // _CHUNK_BYTES).tolist()
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield slice(start, stop), texts[start:stop].to_pylist()


def map_texts(
    text: Column,
    schema_ddl: str,
    make_mapper: Callable[[], Callable[[list[bytes]], Iterable]],
) -> Column:
    """Compute a struct column from each text's bytes with an Arrow UDF. ``make_mapper`` runs once per task and
    returns a function that maps a chunk of texts to one sequence per struct field."""
    schema = DataType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for batch in batches:
            for _, texts in iter_chunks(batch):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(mapper(texts), arrow_type)
                ]
                yield pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    return apply(text.cast("binary"))


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by ``key`` so that no group spans two batches."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if pending is None else pa.concat_tables([pending, table])
        last_group_start = (
            int(run_starts(table[key].to_numpy())[-1]) if len(table) else 0
        )
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start)
    if pending is not None and len(pending):
        yield pending


def sum_counts_by_key(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Partially sum ``count`` by key: aggregate when the buffer fills, and flush if too many distinct keys remain."""

    def aggregate_counts(buffered: list[pa.Table]) -> pa.Table:
        key = buffered[0].column_names[0]
        totals = (
            pa.concat_tables(buffered)
            .group_by(key, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.select([key, "count_sum"]).rename_columns([key, "count"])

    buffered = []
    for table in tables:
        buffered.append(table)
        if sum(map(len, buffered)) > _MAX_BUFFERED_COUNTS:
            buffered = [aggregate_counts(buffered)]
            if len(buffered[0]) > _MAX_BUFFERED_COUNTS // 2:
                yield from buffered.pop().to_batches()
    if buffered:
        yield from aggregate_counts(buffered).to_batches()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(is_run_start(values))


def is_run_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    duplicated = np.empty(len(values), bool)
    is_start = is_run_start(values[order])
    duplicated[order] = ~(is_start & np.roll(is_start, -1))
    return duplicated


def offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_stops[:-1]
    return starts[is_start], max_stops[np.roll(is_start, -1)]


def connected_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges from ``src`` to ``dst``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = values * GOLDEN
    values ^= values >> np.uint64(32)
    values *= _SCRAMBLE
    values ^= values >> np.uint64(29)
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def sliding_hashes(
    data: bytes, width: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """For each sliding window of ``width`` bytes, combine the 32-bit hashes of its 8-byte n-grams by doubling."""
    hashes = (
        (sliding_uint64(data)[: len(data) - HASHED_BYTES + 1] * GOLDEN) >> np.uint64(32)
    ).astype(np.uint32)
    covered = 1
    ngrams_per_window = width - HASHED_BYTES + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = combine(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    blocks = sliding_uint64(data)
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _SCRAMBLE
    )
    pending = np.flatnonzero(lengths > 8)
    for span in pending[lengths[pending] > _LONG_SPAN_THRESHOLD]:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    pending = pending[lengths[pending] <= _LONG_SPAN_THRESHOLD]
    offset = 8
    while len(pending):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
        offset = offset + 8
    return hashes


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of every shingle of ``size`` consecutive words."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:count].copy()
    for step in range(1, size):
        hashes *= GOLDEN
        hashes += word_hashes[step : step + count]
    return hashes


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened into one sequence."""

    folded: bytes
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    # Index of each text's first word, followed by the total word count.
    first: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, "right") - 1


def split_words(texts: list[bytes]) -> TokenizedTexts:
    """Split texts into words: runs of digits, letters and non-ASCII characters, with A-Z lowercased."""
    normalized = b" ".join([b"", *texts, b""]).translate(_WORD_TRANSLATION_TABLE)
    is_word_byte = np.frombuffer(normalized, np.uint8) != 0x20
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    stops = boundaries[1::2].copy()
    word_offsets = np.searchsorted(starts, offsets(len(text) + 1 for text in texts) + 1)
    return TokenizedTexts(
        normalized,
        starts,
        stops,
        span_hashes(normalized, starts, stops - starts),
        word_offsets,
    )
