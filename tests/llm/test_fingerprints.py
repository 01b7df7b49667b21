import random

import pytest
from pyspark.sql import functions as F

from farehouse.llm.fingerprints import OrderMinHash, add_fingerprints
from farehouse.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.samples import (
    LONG,
    collect_by_id,
    make_documents_df,
    preserves_colliding_columns,
    make_edge_case_documents_df,
    generate_text,
)


def compute_similarities(
    spark, pairs: list[tuple[str, str]], minhash: OrderMinHash
) -> list[float]:
    pairs_df = create_literal_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints_df = add_fingerprints(
        add_fingerprints(pairs_df, "a", "a", minhash), "b", "b", minhash
    )
    return [
        row[1]
        for row in sorted(
            fingerprints_df.select(
                "n", minhash.likeness(F.col("a"), F.col("b"))
            ).collect()
        )
    ]


def test_similarity_decreases_with_edit_count(spark):
    words = generate_text(3000, seed=0).split()
    edit_intervals = 9999, 200, 20, 2
    edited_texts = [
        " ".join("x" if i % interval == 0 else word for i, word in enumerate(words, 1))
        for interval in edit_intervals
    ]
    no_edits, few_edits, many_edits, most_edits = compute_similarities(
        spark, [(" ".join(words), edited) for edited in edited_texts], OrderMinHash()
    )
    assert no_edits == 1 and 1 > few_edits > 0.7 > many_edits > 0.15 > most_edits


@pytest.mark.parametrize("size", [12, 3000])
def test_similarity_estimates_probability_of_same_kmers_in_same_order(spark, size):
    """The two lowest-ranked k-mers keep their order half the time after shuffling, and almost never after reversal."""
    words = [f"w{n}" for n in range(size)]
    minhash = OrderMinHash(words=1, entries=512)
    shuffled = random.Random(0).sample(words, size)
    concordant_pairs = sum(
        int(a[1:]) < int(b[1:])
        for i, a in enumerate(shuffled)
        for b in shuffled[i + 1 :]
    )
    variants = shuffled, words[::-1], words[: size // 2]
    similarities = compute_similarities(
        spark, [(" ".join(words), " ".join(variant)) for variant in variants], minhash
    )
    assert similarities == pytest.approx(
        [concordant_pairs / (size * (size - 1) / 2), 0, 0.25], abs=0.1
    )


def test_similarity_accounts_for_kmer_multiplicity(spark):
    """Both texts contain the same two k-mers but share only 2% of their occurrences."""
    [similarity] = compute_similarities(
        spark,
        [("a " * 1000 + "b " * 20, "a " * 20 + "b " * 1000)],
        OrderMinHash(words=1),
    )
    assert similarity < 0.1


def test_similarity_stays_high_after_single_edit_to_text_without_whitespace(spark):
    rng = random.Random(0)
    text, unrelated_text = (
        "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(3000))
        for _ in range(2)
    )
    edited_similarity, unrelated_similarity = compute_similarities(
        spark,
        [(text, f"{text[:1500]}x{text[1501:]}"), (text, unrelated_text)],
        OrderMinHash(),
    )
    assert edited_similarity > 0.9 and unrelated_similarity < 0.05


def test_fingerprints_match_reference_implementation(spark):
    texts = dict(
        enumerate(
            [
                "",
                "one",
                generate_text(6, 0),
                generate_text(40, 1),
                generate_text(900, 2),
                "a b " * 200,
                "x 😀" + "日本語" * 30,
            ]
        )
    )
    actual = collect_by_id(
        add_fingerprints(make_documents_df(spark, texts)), "fingerprint"
    )
    assert actual == {
        doc_id: brute_force.compute_order_minhash(text)
        for doc_id, text in texts.items()
    }


def test_truncating_long_text_reduces_similarity(spark):
    [similarity] = compute_similarities(
        spark, [(LONG, LONG[: len(LONG) * 9 // 10])], OrderMinHash()
    )
    assert 0.6 < similarity < 1


def test_handles_edge_case_rows(spark):
    fingerprints_df = add_fingerprints(make_edge_case_documents_df(spark))
    rows = fingerprints_df.collect()
    assert preserves_colliding_columns(rows) and {
        len(row.fingerprint) for row in rows
    } == {256}
    assert (
        len({(row.text or "", row.fingerprint) for row in rows})
        == len({row.fingerprint for row in rows})
        == 5
    )
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )
    assert add_fingerprints(make_documents_df(spark, {})).collect() == []
