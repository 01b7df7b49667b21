import random

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm import corpus, jaccard_join, queries
from farehouse.llm.jaccard_join import (
    JaccardConfig,
    drop_near_duplicates,
    assign_jaccard_classes,
)
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    preserves_colliding_columns,
    make_edge_case_documents_df,
    generate_text,
)


def test_query_matches_brute_force(spark, small_dir, small_texts):
    actual = collect_by_id(
        queries.near_duplicate_classes(spark, small_dir), "class_id", "n_links"
    )
    assert actual == brute_force.find_jaccard_clusters(small_texts)


@pytest.mark.parametrize("tile", [512, 16])
def test_clusters_chains_and_borderline_pairs_match_brute_force(spark, tile):
    rng = random.Random(0)
    base_words = generate_text(200, seed=5).split()
    chain_words = [f"w{n}" for n in range(600)]
    texts = [" ".join(chain_words[start : start + 104]) for start in range(0, 400, 10)]
    for _ in range(120):
        edit_positions = set(rng.sample(range(200), rng.randrange(5)))
        texts.append(
            " ".join(
                f"x{rng.random()}" if i in edit_positions else word
                for i, word in enumerate(base_words)
            )
        )
    borderline_words = [f"e{n}" for n in range(14)]
    texts += [" ".join(borderline_words[:size]) for size in (14, 12, 11)]
    texts += ["Two words", "two, WORDS!", "words two", "?!", "?!", "!?"]
    texts += texts[::7] + [texts[50]] * 100
    texts = dict(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    result_df = assign_jaccard_classes(
        make_documents_df(spark, texts), JaccardConfig(tile=tile)
    )
    expected = brute_force.find_jaccard_clusters(texts)
    assert collect_by_id(result_df, "class_id", "n_links") == expected
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, texts), JaccardConfig(tile=tile)
    )
    assert collect_by_id(deduped_df, "text").keys() == {
        class_id for class_id, _ in expected.values()
    }


def test_deduplicates_large_cluster_without_pairwise_comparison(spark, monkeypatch):
    texts = {n: f"{generate_text(120, seed=5)} x{n}" for n in range(3000)}
    part_counts = []
    original_fn = jaccard_join._candidate_seats

    def record_part_count(members_df, config):
        part_counts.append(members_df.selectExpr("coalesce(sum(parts), 0)").first()[0])
        return original_fn(members_df, config)

    monkeypatch.setattr(jaccard_join, "_candidate_seats", record_part_count)
    monkeypatch.setattr(corpus, "_BROADCAST_IDS", 0)
    assert list(
        collect_by_id(drop_near_duplicates(make_documents_df(spark, texts)), "text")
    ) == [0] and part_counts == [0]


def test_evaluates_candidate_pair_only_in_first_shared_band():
    config = JaccardConfig()
    signature = bytes(range(160))
    signatures = [signature, b"x" + signature[1:5] + b"y" + signature[6:]]
    rows = [
        {"tile": b, "band": b, "side": 2, "label": n, "signature": signatures[n]}
        for b in range(2, 32)
        for n in (0, 1)
    ]
    assert [
        np.stack(pairs).tolist()
        for pairs in config.candidates(pa.Table.from_pylist(rows))
    ] == [[[0], [1]]]


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config = JaccardConfig()
    rng = np.random.default_rng(0)
    num_pairs = 20_000

    def count_retained_pairs(similarity: float) -> int:
        base, noise = rng.integers(0, 256, (2, num_pairs, config.values), np.uint8)
        signatures = np.concatenate(
            [base, np.where(rng.random(base.shape) < similarity, base, noise)]
        )
        return len(
            config.prune(
                signatures, np.arange(num_pairs), np.arange(num_pairs) + num_pairs
            )[0]
        )

    assert (count_retained_pairs(0.8), count_retained_pairs(0.35)) == (num_pairs, 0)


def test_handles_edge_case_rows(spark):
    rows = assign_jaccard_classes(make_edge_case_documents_df(spark)).collect()
    assert preserves_colliding_columns(rows)
    expected = [(1, 1), (1, 1), (3, 2), (3, 2), (3, 2), (4, 0), (4, 0), (5, 0)]
    assert sorted((row.class_id, row.n_links) for row in rows) == expected
    deduped_df = drop_near_duplicates(make_edge_case_documents_df(spark))
    assert deduped_df.columns == make_edge_case_documents_df(spark).columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 4, 4, 5]


def test_handles_empty_input(spark):
    assert assign_jaccard_classes(make_documents_df(spark, {})).collect() == []
