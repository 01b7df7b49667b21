import random

import pytest

from farehouse.llm import queries
from farehouse.llm.decontamination import drop_contaminated, find_contamination
from farehouse.operators.frames import create_literal_df
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.samples import (
    LONG,
    REPEATED,
    collect_by_id,
    make_documents_df,
    preserves_colliding_columns,
    make_edge_case_documents_df,
)

WORDS = "zero one two three four five six seven eight nine ten eleven twelve thirteen".split()


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def test_query_matches_reference_sql(spark, small_dir, small_tables):
    result_df = queries.benchmark_contamination(spark, small_dir)
    assert_matches_sql(
        result_df, small_tables, queries.get_reference_sql("benchmark_contamination")
    )


@pytest.mark.parametrize("filter_bytes", [2**20, 1])
def test_counts_matched_words_regardless_of_filter_size(spark, filter_bytes):
    items = [
        (10, " ".join(WORDS)),
        (9, "Two, three!"),
        (9, "Two, three!"),
        (7, "?!"),
        (6, None),
        (None, "Über"),
    ]
    texts = {
        1: "so " + "-".join(WORDS[1:12]).upper() + " on",
        2: " ".join(WORDS[4:13]),
        3: " ".join(WORDS[4:9]),
        4: " ".join(WORDS[9:]),
        5: "über Über two",
        6: "three two three two three",
        7: " ".join(WORDS[4:8] + WORDS[9:] + WORDS[8:9]),
    }
    result_df = find_contamination(
        make_documents_df(spark, texts).coalesce(1),
        make_benchmark_df(spark, items),
        filter_bytes=filter_bytes,
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids", "contaminated") == {
        1: (13, 11, ["10", "9"], True),
        2: (9, 0, [], False),
        3: (5, 0, [], False),
        4: (5, 0, [], False),
        5: (3, 1, [], True),
        6: (5, 4, ["9"], True),
        7: (10, 0, [], False),
    }


def test_matches_brute_force_with_small_vocabulary_and_saturated_filter(spark):
    """With a four-word vocabulary, every shingle is frequent and many windows share the same rarest shingle."""
    rng = random.Random(0)
    items = {
        n: " ".join(rng.choices("abcÉ", k=1 + n if n < 3 else rng.randint(5, 12)))
        for n in range(300)
    }
    texts = {n: ", ".join(rng.choices("aBcÉ", k=rng.randrange(40))) for n in range(400)}
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, list(items.items())),
        6,
        filter_bytes=16,
    )
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == brute_force.compute_contamination(texts, items, 6)


def test_handles_edge_case_rows(spark):
    benchmark_df = make_benchmark_df(spark, [(1, REPEATED), (2, LONG.splitlines()[-1])])
    rows = find_contamination(
        make_edge_case_documents_df(spark), benchmark_df
    ).collect()
    assert preserves_colliding_columns(rows)
    expected = [
        (0, 0),
        (0, 0),
        (40, 0),
        (40, 0),
        (60, 60),
        (60, 60),
        (60, 60),
        (60_000, 12),
    ]
    assert sorted((row.n_words, row.n_hit) for row in rows) == expected
    clean_df = drop_contaminated(make_edge_case_documents_df(spark), benchmark_df)
    assert clean_df.columns == make_edge_case_documents_df(spark).columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 4, 4]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents_df(spark, {}), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    documents_df = make_documents_df(spark, {1: "A b", 2: None})
    assert collect_by_id(
        find_contamination(documents_df, make_benchmark_df(spark, [])),
        "n_words",
        "n_hit",
    ) == {1: (2, 0), 2: (0, 0)}
    assert drop_contaminated(documents_df, make_benchmark_df(spark, [])).count() == 2
