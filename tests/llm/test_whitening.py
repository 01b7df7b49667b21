"""Test whitening against a singular value decomposition of all rows, including duplicates."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farehouse.llm import queries
from farehouse.llm.vectors import QuantizationGrid, VectorSpace, pack
from farehouse.llm.whitening import (
    WhiteningModel,
    apply_whitening,
    read_whitening,
    whiten,
    write_whitening,
)
from farehouse.operators.frames import create_literal_df
from tests.comparison import get_executed_plan
from tests.llm.samples import preserves_colliding_columns, with_colliding_columns

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, float("nan"), 2.0],
    [float("-inf"), 1.0, 2.0],
]


def make_embeddings_df(spark, vectors: list):
    return create_literal_df(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    ).repartition(3)


def whiten_with_svd(
    train_vectors: np.ndarray, vectors: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened vectors and each component's explained variance ratio."""
    mean = train_vectors.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(train_vectors - mean, full_matrices=False)
    whitened = (
        (vectors - mean)
        @ axes[:n_components].T
        / singular_values[:n_components]
        * len(train_vectors) ** 0.5
    )
    return whitened, (singular_values**2 / (singular_values**2).sum())[:n_components]


def allclose_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> bool:
    return np.allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-7
    )


def test_query_matches_svd_of_all_valid_rows(spark, small_dir, tmp_path):
    valid_vectors = pq.read_table(f"{small_dir}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    valid_vectors += valid_vectors[:1] * 300
    embeddings = pa.array(
        [*valid_vectors, *INVALID_VECTORS, [1e30] * 64, [float("nan")] * 64],
        pa.list_(pa.float32()),
    )
    input_table = pa.table({"vec_id": range(len(embeddings)), "embedding": embeddings})
    pq.write_table(input_table, tmp_path / "embeddings.parquet")
    actual_pdf = (
        queries.whitened_components(spark, str(tmp_path))
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    columns = {
        name: values.to_numpy().reshape(len(valid_vectors), 32)
        for name, values in actual_pdf.items()
    }

    x = np.floor(64 * np.array(valid_vectors)).astype(np.int64) + 1_000_000
    whitened, explained = whiten_with_svd(x, x, 32)
    assert (columns["vec_id"].T == range(len(x))).all() and (
        columns["component"] == range(1, 33)
    ).all()
    assert (columns["n"] == len(x)).all() and (
        columns["deviation"].T == ((len(x) * x - x.sum(0)) ** 2).sum(1)
    ).all()
    assert allclose_up_to_sign(columns["whitened"], whitened) and np.allclose(
        columns["explained"], explained, rtol=1e-9
    )
    assert (
        actual_pdf["identity_error"].nunique() == 1
        and 0 < actual_pdf["identity_error"].max() < 1e-10
    )


@pytest.mark.parametrize("grid", [None, QuantizationGrid(64, 10**6)])
def test_saved_model_handles_unseen_and_invalid_vectors_without_shuffle(
    spark, tmp_path, grid
):
    train_vectors, unseen_vectors = np.random.default_rng(2).normal(size=(2, 50, 3)) * [
        3,
        2,
        1,
    ]
    result = whiten(
        make_embeddings_df(spark, train_vectors.tolist()), components=2, grid=grid
    )
    model_path = str(tmp_path / "fit.json")
    write_whitening(spark, result.fit, model_path)
    valid_vectors = np.vstack([train_vectors, unseen_vectors, unseen_vectors[:5]])
    input_rows = list(enumerate([*valid_vectors.tolist(), *INVALID_VECTORS, [1.0] * 4]))
    input_df = with_colliding_columns(
        create_literal_df(spark, input_rows, "vec_id long, embedding array<double>")
    )
    whitened_df = apply_whitening(input_df, read_whitening(spark, model_path))

    rows = sorted(whitened_df.collect())
    actual = np.array([row.whitened for row in rows[: len(valid_vectors)]])
    svd_inputs = (
        np.floor(64 * vectors) if grid else vectors
        for vectors in (train_vectors, valid_vectors)
    )
    assert allclose_up_to_sign(actual, whiten_with_svd(*svd_inputs, 2)[0])
    assert np.allclose(
        actual[: len(train_vectors)],
        [row.whitened for row in sorted(result.rows.collect())],
        0,
        1e-12,
    )
    assert [row.whitened for row in rows[len(valid_vectors) :]] == [None] * (
        len(INVALID_VECTORS) + 1
    ) and preserves_colliding_columns(rows)
    assert (
        "Exchange" not in get_executed_plan(whitened_df)
        and apply_whitening(input_df.limit(0), result.fit).isEmpty()
    )


def test_supports_streaming_and_empty_model_returns_nulls(spark, tmp_path):
    df = make_embeddings_df(spark, [[1.0], [3.0], None])
    write_whitening(spark, whiten(df.limit(0)).fit, str(tmp_path / "fit.json"))
    empty_model_df = apply_whitening(
        df, read_whitening(spark, str(tmp_path / "fit.json"))
    )
    assert [row.whitened for row in empty_model_df.collect()] == [None] * 3

    df.write.parquet(str(tmp_path / "in"))
    stream_df = apply_whitening(
        spark.readStream.schema(df.schema).parquet(str(tmp_path / "in")), whiten(df).fit
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    assert writer.start(str(tmp_path / "out"), "parquet").awaitTermination(120)
    assert [
        row.whitened
        for row in sorted(spark.read.parquet(str(tmp_path / "out")).collect())
    ] == [[-1], [1], None]


@pytest.mark.parametrize("count_copies", [True, False])
def test_duplicate_weighting_is_configurable_and_large_offset_preserves_precision(
    spark, count_copies
):
    distinct_vectors = (
        np.random.default_rng(1).normal(size=(40, 5)) * [5, 4, 3, 2, 1] + 1e6
    )
    vectors = np.vstack(
        [distinct_vectors, np.repeat(distinct_vectors[:1], 500, axis=0)]
    )
    result = whiten(
        make_embeddings_df(spark, vectors.tolist()),
        components=3,
        count_copies=count_copies,
    )
    whitened, explained = whiten_with_svd(
        vectors if count_copies else distinct_vectors, vectors, 3
    )
    assert allclose_up_to_sign(
        np.array([row.whitened for row in sorted(result.rows.collect())]), whitened
    )
    assert np.allclose(result.fit.explained, explained) and result.identity_error < 1e-9


def test_pack_udf_is_evaluated_once_before_join(spark, small_dir):
    assert (
        get_executed_plan(queries.whitened_components(spark, small_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_keeps_invalid_rows_and_drops_zero_variance_components(spark):
    # A planar square with equal variance on both axes. Each corner appears twice, one duplicate with a negative zero.
    square = [[0.0, 0.0, 7.0], [2.0, 0.0, 7.0], [0.0, 2.0, 7.0], [2.0, 2.0, 7.0]]
    df = make_embeddings_df(
        spark, [*square, [-0.0, 0.0, 7.0], *square[1:], *INVALID_VECTORS, [1.0, 2.0]]
    )
    colliding_columns = {
        name: F.lit(name)
        for name in ("whitened", "vector", "digest", "copies", "others", "id", "_salt")
    }
    result = whiten(
        with_colliding_columns(df).withColumns(
            colliding_columns | {"vec_id": F.expr("nullif(vec_id % 2, 0)")}
        ),
        "embedding",
    )
    rows = result.rows.collect()
    assert (
        len(rows) == 14
        and preserves_colliding_columns(rows)
        and all(row.digest == "digest" for row in rows)
    )
    corners = np.array([row.whitened for row in rows if row.whitened is not None])
    assert corners.shape == (8, 2) and np.allclose(corners.T @ corners / 8, np.eye(2))
    assert whiten(df, count_copies=False).fit.weight == 4


@pytest.mark.parametrize(
    "vectors, whitened",
    [([], []), (INVALID_VECTORS, [None] * 5), ([[0.1, 0.7]] * 3, [[]] * 3)],
)
def test_zero_variance_input_yields_no_components(spark, vectors, whitened):
    result = whiten(make_embeddings_df(spark, vectors))
    assert [row.whitened for row in result.rows.collect()] == whitened
    assert result.fit.explained == [] and result.identity_error == 0


@pytest.mark.parametrize(
    "entries, widths",
    [
        (
            [0, 127, -128, 128, -(2**15), 2**15, 2**31, -(2**63), 2**63 - 1],
            [1, 1, 1, 2, 2, 4, 8, 8, 8],
        ),
        ([0.0, -0.0, 0.5, 0.1, 1e300, 5e-324], [4, 4, 4, 8, 8, 8]),
    ],
)
def test_packing_is_lossless_and_independent_of_other_rows(entries, widths):
    vectors = [[entry, entries[0], entries[0]] for entry in entries]
    packed_batch = pack(pa.array([[entries[1]], None, [], [None], *vectors]).slice(1))
    assert packed_batch.field("length").to_pylist() == [0] * 3 + [3] * len(vectors)
    assert packed_batch[3:].to_pylist() == [
        pack(pa.array([vector]))[0].as_py() for vector in vectors
    ]
    packed = packed_batch.field("vector")[3:]
    assert [
        len(vector_bytes) // 3 for vector_bytes in packed.to_pylist()
    ] == widths and len(packed.unique()) == len(set(entries))
    assert (
        VectorSpace(3, isinstance(entries[0], int)).unpack(packed).tolist() == vectors
    )


def test_quantization_rounds_down_and_rejects_out_of_range_values():
    packed = pack(
        pa.array([[-0.01, 0.99], [-0.25, 0.75], [1e308, 0.0], [2.0**60, 0.0]]),
        QuantizationGrid(4, 100),
    )
    assert packed.field("length").to_pylist() == [2, 2, 0, 0]
    assert (
        VectorSpace(2, True, 100).unpack(packed.field("vector")[:2]).tolist()
        == [[99, 103]] * 2
    )


@pytest.mark.parametrize(
    "weight, mean", [(1, 0), (3, 2**62), (7, -(2**63)), (10**9, 10**6)]
)
def test_deviations_are_exact_within_int64_and_null_on_overflow(weight, mean):
    sums = [weight * mean + weight // 2, 0]
    overflow_threshold = int(2**31.5) // weight
    offsets = [
        0,
        1,
        *range(overflow_threshold - 2, overflow_threshold + 3),
        2**32 // weight,
        2**32,
        2**63 - 1 - mean,
    ]
    vectors = [[mean + offset, y] for offset in offsets for y in (0, -1, 2**16)]
    exact_deviations = [
        sum((weight * x - total) ** 2 for x, total in zip(vector, sums))
        for vector in vectors
    ]
    actual = WhiteningModel(weight, sums, np.eye(2), np.ones(2), 2.0).deviations(
        np.array(vectors)
    )
    assert actual.to_pylist() == [
        value if value < 2**63 else None for value in exact_deviations
    ]
    assert 0 < actual.null_count < len(actual)


def test_integer_sums_are_exact_beyond_64_bits_and_vector_lengths_are_distinguished(
    spark,
):
    # The last two vectors pack into the same two bytes.
    vectors = [[2**63 - 1, -(2**63)]] * 5 + [[-3, 70_000], [1, 1], [257]]
    result = whiten(
        create_literal_df(
            spark, list(enumerate(vectors)), "vec_id long, embedding array<long>"
        )
    )
    assert result.fit.sums == list(map(sum, zip(*vectors[:-1])))
    assert [row.whitened is None for row in sorted(result.rows.collect())] == [
        False
    ] * 7 + [True]
