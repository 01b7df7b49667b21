"""PCA whitening of embeddings, using a covariance that weights each distinct vector by its row count.

Vectors are packed and deduplicated first, and all arithmetic runs on the distinct vectors: one pass for the
weighted mean, one for per-task scatter matrices, and one to whiten them. The results are joined back to the input
rows, salting heavily duplicated vectors across tasks. Only sums and one square matrix are collected to the driver.

A fitted model can be saved and applied to new vectors, making them comparable with the training vectors.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from farehouse.functions.values import quoted
from farehouse.llm.corpus import eager_shuffle_cleanup, salted_join
from farehouse.llm.vectors import (
    QuantizationGrid,
    VectorSpace,
    pack_in_slices,
    pack_vector_column,
)
from farehouse.operators.frames import union_all
from farehouse.storage import materialize, read_text, release_materialized, write_text


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    Attributes:
        weight: The total sample weight, which is also the covariance denominator.
        sums: The weighted sum of each dimension; exact integers for integer vectors.
        axes: Unit eigenvectors of the covariance as columns, each with its largest-magnitude element positive.
        variances: The corresponding eigenvalues, in descending order.
        trace: The sum of all eigenvalues, including those of dropped components.
        grid: Optional quantization applied to vectors before fitting and whitening.
    """

    weight: int
    sums: list[int] | list[float]
    axes: np.ndarray
    variances: np.ndarray
    trace: float
    grid: QuantizationGrid | None = None

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.trace for variance in self.variances.tolist()]

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix. If ``grid`` is set, they must already be quantized."""
        return (vectors - _mean(self.sums, self.weight)) @ (
            self.axes / np.sqrt(self.variances)
        )

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return each row's squared distance from the mean, scaled by ``weight`` squared. For integer vectors the
        scaling makes the result an exact integer, which is null if it overflows 64 bits.
        """
        centred = vectors - _mean(self.sums, self.weight)
        if vectors.dtype != np.int64:
            return pa.array(np.square(self.weight * centred).sum(axis=1))
        quotients, remainders = np.array(
            [divmod(total, self.weight) for total in self.sums]
        ).T
        # int64 wraps on overflow. Detect this with a float64 estimate, or with the sign for values near 2 ** 63.
        exact = np.square(
            self.weight * (deltas := vectors - quotients) - remainders
        ).sum(axis=1)
        estimate = np.square(float(self.weight) * deltas - remainders).sum(axis=1)
        return pa.array(
            exact,
            mask=(exact < 0)
            | (estimate > 1.5 * 2**63)
            | (np.abs(centred).max(axis=1) > 2**62),
        )


@dataclass(frozen=True)
class WhiteningResult:
    """The output ``rows`` with their ``whitened`` vectors, and the fitted model as ``fit``. ``identity_error`` is the
    maximum absolute difference between the materialized vectors' weighted covariance and the identity matrix.
    """

    rows: DataFrame
    fit: WhiteningModel
    identity_error: float


def _mean(sums: list[int] | list[float], weight: int) -> np.ndarray:
    return np.array([total / weight for total in sums])


def _exact_weighted_sums(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return weighted sums as Python integers, accumulated in 16-bit limbs to avoid overflow."""
    limbs = {shift: vectors >> shift & 0xFFFF for shift in (0, 16, 32)} | {
        48: vectors >> 48
    }
    return sum(
        np.einsum("r,rd->d", weights, limb).astype(object) << shift
        for shift, limb in limbs.items()
    )


def _compute_weighted_sums(
    df: DataFrame, space: VectorSpace
) -> list[int] | list[float]:
    """Return the per-dimension sum of ``weight * vector``."""
    py_type, sum_fn, sql_type = (
        (int, _exact_weighted_sums, "decimal(38, 0)")
        if space.is_integral
        else (float, np.dot, "double")
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, vectors in space.matrices(batches):
            sums = sum_fn(batch["weight"].to_numpy(), vectors).tolist()
            totals = pa.array(
                sums, pa.decimal128(38) if space.is_integral else pa.float64()
            )
            yield pa.record_batch(
                {"place": np.arange(space.dimensions), "total": totals}
            )

    partial_df = df.select("vector", "weight").mapInArrow(
        compute_partial_sums, f"place long, total {sql_type}"
    )
    return [
        py_type(total)
        for _, total in sorted(partial_df.groupBy("place").sum("total").collect())
    ]


def _compute_covariance(
    df: DataFrame, space: VectorSpace, mean: np.ndarray, weight: int
) -> np.ndarray:
    """Return the weighted covariance. Centring first preserves precision when the mean is much larger than the spread."""
    n_dims = space.dimensions

    def compute_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((n_dims, n_dims))
        for batch, vectors in space.matrices(batches):
            centred = vectors - mean
            scatter += (centred.T * batch["weight"].to_numpy()) @ centred
        indices = np.flatnonzero(np.tril(scatter))
        yield pa.record_batch({"cell": indices, "product": scatter.ravel()[indices]})

    partial_df = df.select("vector", "weight").mapInArrow(
        compute_scatter, "cell long, product double"
    )
    totals = partial_df.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    lower = np.zeros((n_dims, n_dims))
    lower.ravel()[totals["cell"].to_numpy()] = totals["product"].to_numpy() / weight
    return lower + np.tril(lower, -1).T


def _fit_whitening(
    df: DataFrame, space: VectorSpace, weight: int, components: int | None
) -> WhiteningModel:
    if not (sums := _compute_weighted_sums(df, space)):
        return WhiteningModel(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    mean = _mean(sums, weight)
    covariance = _compute_covariance(df, space, mean, weight)
    variances, axes = np.linalg.eigh(covariance)
    # Variances below the noise floor may be rounding error in the covariance or mean, which whitening would amplify.
    precision = len(sums) * np.finfo(float).eps
    noise_floor = (
        8 * precision * variances.max() + (precision * np.abs(mean).max()) ** 2
    )
    selected = np.flatnonzero(variances > noise_floor)[::-1][:components]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(sums))])
    return WhiteningModel(
        weight,
        sums,
        (axes * signs)[:, selected],
        variances[selected],
        float(np.trace(covariance)),
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _infer_vector_space(
    df: DataFrame, column: str, length: int, grid: QuantizationGrid | None
) -> VectorSpace:
    is_integral = grid is not None or isinstance(
        df.schema[column].dataType.elementType, IntegralType
    )
    return VectorSpace(length, is_integral, grid.offset if grid else 0)


def _whiten_groups(
    df: DataFrame, space: VectorSpace, model: WhiteningModel
) -> DataFrame:
    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in space.matrices(batches):
            results = {
                "whitened": _matrix_to_list_array(model.apply(vectors)),
                "deviation": model.deviations(vectors),
            }
            yield pa.record_batch(
                {"digest": batch["digest"], "copies": batch["copies"]} | results
            )

    deviation_type = "long" if space.is_integral else "double"
    return df.mapInArrow(
        whiten_batches,
        f"digest binary, copies long, whitened array<double>, deviation {deviation_type}",
    )


def _identity_error(whitened_df: DataFrame, model: WhiteningModel) -> float:
    if not (space := VectorSpace(len(model.variances))).dimensions:
        return 0.0
    covariance = _compute_covariance(
        whitened_df,
        space,
        _mean(_compute_weighted_sums(whitened_df, space), model.weight),
        model.weight,
    )
    return float(np.abs(covariance - np.eye(space.dimensions)).max())


def _vector_digest() -> Column:
    """Return the join key. It must be non-nullable, or the join adds a null filter that packs every vector again."""
    return F.expr(
        "coalesce(unhex(sha2(concat(binary(length || ':'), vector), 256)), X'') AS digest"
    )


def whiten(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    count_copies: bool = True,
    id_column: str = "vec_id",
    grid: QuantizationGrid | None = None,
) -> WhiteningResult:
    """Fit PCA whitening on a vector column and add each row's top ``components`` as ``whitened``.

    Each distinct vector is weighted by its row count, or by 1 if ``count_copies`` is False. ``id_column`` is only
    used to salt the join, so it may contain nulls or duplicates. If ``grid`` is given, vectors are quantized
    first. Each row also gets a ``deviation``, as defined by ``WhiteningModel.deviations``.

    All rows are preserved. A vector is excluded from the fit and gets null results if it is null or empty, contains
    a null, non-finite or out-of-range element, or does not have the most common length (ties go to the longest).
    Zero-variance directions are dropped, so few or identical vectors yield fewer components, or none. Axes with
    equal variance form an arbitrary orthonormal basis of their eigenspace, shared by all rows. Other columns pass
    through unless their names collide with an output column. Empty input yields empty output and no components.
    """
    passthrough = F.struct(
        *map(quoted, df.drop("whitened", "deviation").columns)
    ).alias("others")
    keyed_df = df.select(
        passthrough,
        F.col(quoted(id_column)).alias("id"),
        pack_vector_column(F.col(quoted(column)), grid).alias("key"),
    )
    keyed_df = keyed_df.select("others", "id", "key.*")
    fit_weight = (F.col("copies") if count_copies else F.lit(1).cast("long")).alias(
        "weight"
    )
    with eager_shuffle_cleanup(df.sparkSession):
        distinct_df = materialize(
            keyed_df.groupBy("length", "vector").agg(F.count("*").alias("copies"))
        )
        lengths_df = (
            distinct_df.filter("length > 0")
            .groupBy("length")
            .agg(F.sum("copies").alias("rows"), F.sum(fit_weight))
        )
        length, _, weight = lengths_df.orderBy(
            F.desc("rows"), F.desc("length")
        ).first() or (0, 0, 0)
        space = _infer_vector_space(df, column, length, grid)
        is_valid = F.col("length") == (length or -1)
        model = _fit_whitening(
            distinct_df.filter(is_valid).select("vector", fit_weight),
            space,
            weight,
            components,
        )
        hashed_df = distinct_df.select(_vector_digest(), "*")
        invalid_df = hashed_df.filter(~is_valid).select("digest", "copies")
        results_df = materialize(
            union_all(
                [_whiten_groups(hashed_df.filter(is_valid), space, model), invalid_df]
            )
        )
        release_materialized(distinct_df)
        error = _identity_error(
            results_df.select(F.col("whitened").alias("vector"), fit_weight).dropna(),
            model,
        )

    joined_df = salted_join(
        keyed_df.select("others", "id", _vector_digest()),
        results_df,
        ["digest"],
        "copies",
        F.col("id"),
    )
    return WhiteningResult(
        joined_df.select("others.*", "whitened", "deviation"),
        replace(model, grid=grid),
        error,
    )


def apply_whitening(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened`` using a model fitted by ``whiten``. Nothing is shuffled or materialized, so streams work too.

    All rows are preserved. The result is null if a vector is null or empty, contains a null, non-finite or
    out-of-range element, or does not have the fitted length. Duplicate vectors within a batch are whitened once.
    Other columns pass through.
    """
    space = _infer_vector_space(df, column, len(model.sums), model.grid)

    @F.arrow_udf("array<double>")
    def whiten_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in pack_in_slices(batches, model.grid):
            is_valid = pc.equal(packed.field("length"), space.dimensions or -1)
            encoded = pc.if_else(
                is_valid, packed.field("vector"), None
            ).dictionary_encode()
            yield _matrix_to_list_array(
                model.apply(space.unpack(encoded.dictionary))
            ).take(encoded.indices)

    return df.withColumn("whitened", whiten_udf(F.col(quoted(column))))


def write_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save a model losslessly as a new JSON file on any file system that Spark can write to."""
    write_text(spark, path, json.dumps(asdict(model), default=np.ndarray.tolist))


def read_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model saved by ``write_whitening``."""
    params = json.loads(read_text(spark, path))
    axes = np.reshape(params["axes"], (len(params["sums"]), len(params["variances"])))
    grid = params["grid"] and QuantizationGrid(**params["grid"])
    return WhiteningModel(
        **params
        | {"axes": axes, "variances": np.array(params["variances"]), "grid": grid}
    )
