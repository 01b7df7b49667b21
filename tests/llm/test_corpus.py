import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from farehouse.llm import arrays, corpus
from farehouse.storage import materialize
from tests.llm.brute_force import words_of
from tests.llm.samples import make_documents_df


def test_salted_join_matches_regular_join_on_skewed_key(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.expr("IF(id % 3 = 0, -1, id % 5000)")
    )
    counts_df = materialize(skewed_df.groupBy("key").count())
    joined_df = corpus.salted_join(skewed_df, counts_df, ["key"], "count", F.col("id"))
    assert sorted(joined_df.select("id", "key", "count").collect()) == sorted(
        skewed_df.join(counts_df, "key").select("id", "key", "count").collect()
    )
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()


def test_skips_broadcast_when_ids_exceed_threshold(spark, monkeypatch):
    docs = corpus.Corpus.of(make_documents_df(spark, {1: "a", 2: "b", 3: "c"}))
    excluded_df = materialize(spark.range(2, 4).toDF("row"))
    assert [row.doc_id for row in docs.without(excluded_df).collect()] == [1]
    monkeypatch.setattr(corpus, "_BROADCAST_IDS", 1)
    remaining_df = docs.without(excluded_df)
    assert "broadcast" not in remaining_df._jdf.queryExecution().analyzed().toString()
    assert [row.doc_id for row in remaining_df.collect()] == [1]


def test_row_keys_sort_by_id_then_text_with_null_ids_last(spark):
    texts_df = corpus.Corpus.of(
        make_documents_df(spark, [(None, "a"), (7, "b"), (7, "a"), (-1, None)])
    ).texts
    assert texts_df.orderBy("row").select("doc_id", "text").collect() == [
        (-1, ""),
        (7, "a"),
        (7, "b"),
        (None, "a"),
    ]


def test_split_words_matches_regex_and_hashes_consistently():
    texts = [
        "",
        "Über-ALL, x_y 42",
        "\x00",
        "a" * 300 + " " + "a" * 300 + " " + "a" * 299,
        "abcdefghi abcdefghj x",
    ]
    words = arrays.split_words([text.encode() for text in texts])
    actual = [
        words.folded[start:stop].decode()
        for start, stop in zip(words.starts, words.stops)
    ]
    assert actual == [word for text in texts for word in words_of(text)]
    assert np.diff(words.first).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


def test_rebatch_by_key_merges_groups_spanning_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1, 2], [], [2, 2], [3])
    ]
    assert [
        table["key"].to_pylist() for table in arrays.rebatch_by_key(batches, "key")
    ] == [[1, 1, 1], [2, 2, 2], [3]]
