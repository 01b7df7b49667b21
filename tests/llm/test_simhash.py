"""Test SimHash connected components against brute-force bitwise fingerprinting and pairwise comparison."""

import random
from itertools import combinations

import pytest

from farehouse.llm import queries, simhash
from farehouse.llm.simhash import (
    SimHash,
    drop_simhash_duplicates,
    cluster_fingerprints,
    assign_simhash_components,
)
from farehouse.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.samples import (
    LONG,
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_documents_df,
    preserves_colliding_columns,
    make_edge_case_documents_df,
    generate_text,
)


def test_query_matches_brute_force(spark, small_dir, small_texts):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in small_texts.items()
    }
    components = brute_force.find_hamming_components(fingerprints, 2)
    actual = collect_by_id(
        queries.simhash_groups(spark, small_dir), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    }
    assert len(set(components.values())) < len(components)


def test_fingerprints_match_brute_force_on_edge_cases():
    texts = [
        "",
        " \t\x0b\x0c\r\n",
        "One",
        "ONE\x0btwo",
        "a b c",
        "a b c d",
        "É\xa0é\x1c\x85 x\0 y z",
    ]
    texts += ["a b c " * 40_000, LONG * 3, "x" * 2**21 + " y z w"]
    actual = (
        SimHash().fingerprints([text.encode() for text in texts]).view("u8").tolist()
    )
    assert actual == list(map(brute_force.simhash, texts))


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius_at_every_level(radius):
    mask = 0
    while (
        len(unset_bits := [1 << bit for bit in range(64) if not mask >> bit & 1])
        > radius
    ):
        child_masks = SimHash(radius=radius).covering_masks(mask)
        assert len(child_masks) == 2 ** (radius + 1) - 1 and all(
            child & mask == mask != child for child in child_masks
        )
        assert all(
            any(not child & sum(bits) for child in child_masks)
            for bits in combinations(unset_bits, radius)
        )
        mask = child_masks[-1]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng, hasher = random.Random(1), SimHash(bucket=8)
    cluster_center = rng.getrandbits(63)
    chain_start = rng.getrandbits(63)
    dense_cluster = {
        cluster_center
        ^ sum(1 << bit for bit in rng.sample(range(40), rng.randint(3, 5)))
        for _ in range(600)
    }
    fingerprints = dict(
        enumerate(
            dense_cluster
            | {chain_start ^ (4**step - 1) for step in range(30)}
            | {0, -1, -(2**63), 7}
        )
    )
    nodes_df = create_literal_df(
        spark, [(value,) for value in fingerprints.values()], "node long"
    )

    members_df, levels = simhash._assign_bounded_buckets(nodes_df, hasher)
    assert (
        len(levels) > 1
        and members_df.groupBy("bucket").count().filter("count > 8").isEmpty()
    )
    actual = dict(cluster_fingerprints(nodes_df, hasher).collect())
    expected = brute_force.find_hamming_components(
        {key: value % 2**64 for key, value in fingerprints.items()}, 2
    )
    id_pairs = {
        (expected[key], actual.get(value, value)) for key, value in fingerprints.items()
    }
    assert (
        len(id_pairs)
        == len({expected_id for expected_id, _ in id_pairs})
        == len({actual_id for _, actual_id in id_pairs})
        < len(fingerprints) - 100
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = assign_simhash_components(make_edge_case_documents_df(spark)).collect()
    expected = [
        (doc_id or 0, f"{brute_force.simhash(text):016x}")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert sorted((row.doc_id or 0, row.fingerprint) for row in rows) == sorted(
        expected
    ) and preserves_colliding_columns(rows)
    assert {row.doc_id: row.component_id for row in rows} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        None: 3,
        5: 5,
    }
    empty_df = assign_simhash_components(make_documents_df(spark, []))
    assert empty_df.isEmpty() and empty_df.columns == [
        "doc_id",
        "text",
        "fingerprint",
        "component_id",
    ]


def test_keeps_only_lowest_doc_id_in_large_duplicate_group(spark):
    texts = {
        doc_id: generate_text(30, seed=doc_id if doc_id % 100 == 0 else 1)
        for doc_id in range(3000)
    }
    assert sorted(
        collect_by_id(drop_simhash_duplicates(make_documents_df(spark, texts)), "text")
    ) == sorted([1, *range(0, 3000, 100)])
