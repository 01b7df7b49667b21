"""Pack vectors into compact byte strings for cheap grouping in Spark. Packed values are equal iff the vectors are."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CELLS_PER_BATCH = 2**20
_INTEGER_TYPES = ("<i1", "<i2", "<i4", "<i8")
_FLOAT_TYPES = ("<f4", "<f8")
_MAX_GRID_MAGNITUDE = 2**62


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes an element ``c``, cast to double, to the integer ``floor(scale * c) + offset``.

    Quantization collapses near-duplicate vectors and makes sums exact. Elements with a scaled magnitude of 2 ** 62
    or more are out of range.
    """

    scale: float
    offset: int = 0

    def __post_init__(self) -> None:
        if not self.scale > 0 or abs(self.offset) >= _MAX_GRID_MAGNITUDE:
            raise ValueError("scale must be positive, and offset below 2 ** 62 in size")


def _convert_entries(
    elements: pa.Array, grid: QuantizationGrid | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the elements as 64-bit values, without the grid offset, and a validity mask. Invalid ones are zeroed."""
    values = elements.fill_null(0).to_numpy(zero_copy_only=False)
    is_valid = elements.is_valid().to_numpy(zero_copy_only=False)
    if grid is None and pa.types.is_integer(elements.type):
        return values.astype(np.int64), is_valid
    with np.errstate(over="ignore"):
        values = values.astype(np.float64) * (grid.scale if grid else 1)
    is_valid = is_valid & (np.abs(values) < (_MAX_GRID_MAGNITUDE if grid else np.inf))
    values[~is_valid] = 0
    # Adding zero normalizes -0.0 to 0.0.
    return np.floor(values).astype(np.int64) if grid else values + 0, is_valid


def pack(vectors: pa.Array, grid: QuantizationGrid | None = None) -> pa.StructArray:
    """Pack each vector into a struct of its ``length`` and its ``vector`` bytes, using the narrowest lossless dtype.

    Vectors that are null, empty or contain a null, non-finite or out-of-range element get length 0.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    (elements, is_valid), starts = (
        _convert_entries(vectors.flatten(), grid),
        np.cumsum(lengths) - lengths,
    )
    packed_lengths = np.zeros(len(vectors), np.int32)
    packed = np.full(len(vectors), b"", object)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        indices = starts[rows, None] + np.arange(length)
        is_valid_row = is_valid[indices].all(axis=1)
        rows = rows[is_valid_row]
        matrix = elements[indices[is_valid_row]]
        packed_lengths[rows] = length
        for dtype in _INTEGER_TYPES if elements.dtype == np.int64 else _FLOAT_TYPES:
            with np.errstate(over="ignore"):
                downcast = matrix.astype(dtype)
            is_exact = (downcast == matrix).all(axis=1)
            packed[rows[is_exact]] = (
                downcast[is_exact]
                .view(f"V{length * downcast.itemsize}")
                .ravel()
                .astype(object)
            )
            rows, matrix = rows[~is_exact], matrix[~is_exact]
    return pa.StructArray.from_arrays(
        [packed_lengths, pa.array(packed, pa.binary())], ["length", "vector"]
    )


def pack_in_slices(
    batches: Iterator[pa.Array], grid: QuantizationGrid | None = None
) -> Iterator[pa.StructArray]:
    """Apply ``pack`` to each batch in slices with a bounded number of elements."""
    for batch in batches:
        max_rows = max(
            MAX_CELLS_PER_BATCH // (pc.max(batch.value_lengths()).as_py() or 1), 1
        )
        yield from (
            pack(batch.slice(start, max_rows), grid)
            for start in range(0, len(batch), max_rows)
        )


def pack_vector_column(vector: Column, grid: QuantizationGrid | None = None) -> Column:
    """Apply ``pack`` to a numeric array column."""

    @F.arrow_udf("length int, vector binary")
    def pack_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from pack_in_slices(batches, grid)

    return pack_udf(vector)


@dataclass(frozen=True)
class VectorSpace:
    """Describes fixed-length vectors of either doubles or integers. Integers are packed without their ``offset``."""

    dimensions: int
    is_integral: bool = False
    offset: int = 0

    def unpack(self, vectors: pa.Array) -> np.ndarray:
        """Convert packed vectors or plain lists to a matrix with one row per vector."""
        if pa.types.is_list(vectors.type):
            return vectors.flatten().to_numpy().reshape(-1, self.dimensions)
        matrix = np.empty(
            (len(vectors), self.dimensions),
            np.int64 if self.is_integral else np.float64,
        )
        widths = pc.binary_length(vectors).to_numpy() // self.dimensions
        for width in np.unique(widths):
            buffer = b"".join(
                vectors.filter(widths == width).to_numpy(zero_copy_only=False)
            )
            elements = np.frombuffer(buffer, f"<{matrix.dtype.kind}{width}")
            matrix[widths == width] = elements.reshape(-1, self.dimensions)
        return matrix + self.offset

    def matrices(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield batches of bounded size, each paired with its ``vector`` column unpacked as a matrix."""
        max_rows = max(MAX_CELLS_PER_BATCH // max(self.dimensions, 1), 1)
        for chunk in (
            batch.slice(start, max_rows)
            for batch in batches
            for start in range(0, len(batch), max_rows)
        ):
            yield chunk, self.unpack(chunk["vector"])
