import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm import queries, suffix_order
from farehouse.llm.prefix_free import PrefixFreeParser, allow_subset_key_bucket_joins
from farehouse.llm.substring_dedup import dedup_substrings
from farehouse.llm.suffix_order import SuffixSorter
from tests.comparison import get_executed_plan
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.samples import (
    LONG,
    REPEATED,
    collect_by_id,
    make_documents_df,
    preserves_colliding_columns,
    make_edge_case_documents_df,
    generate_text,
)

SETTINGS = [(100, 1000, 384), (100, 2, 20), (16, 1000, 3), (23, 1, 40)]


def run_substring_dedup(spark, texts: dict, **options) -> dict:
    results = collect_by_id(
        dedup_substrings(make_documents_df(spark, texts), **options), "kept", "spans"
    )
    return {
        doc_id: (kept_bytes, len(spans))
        for doc_id, (kept_bytes, spans) in results.items()
    }


def test_query_matches_brute_force(spark, small_dir, small_texts):
    expected = {
        doc_id: (
            size := len(small_texts[doc_id].encode()),
            size - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, n_spans) in remove_repeated_substrings(
            small_texts, 100
        ).items()
    }
    columns = "n_bytes", "n_removed", "n_spans", "kept_sha256"
    assert (
        collect_by_id(queries.repeated_byte_removal(spark, small_dir), *columns)
        == expected
    )


@pytest.mark.parametrize("length, hot_trigger, phrase_bytes", SETTINGS)
def test_repetitive_texts_match_brute_force(spark, length, hot_trigger, phrase_bytes):
    rng = random.Random(length)
    passage = generate_text(40, seed=7, lang="bb")
    texts = [
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "\x00" * 250,
        "ab" * 300,
        "é" * 200,
        passage[:60],
        passage[60:120],
    ]
    for _ in range(120):
        start = rng.randrange(150)
        noise = "".join(rng.choices("ab\x00", k=rng.randrange(70)))
        texts.append(
            noise
            + passage[start : start + rng.randrange(80, 130)]
            + noise[::-1] * rng.randrange(4)
        )
    texts = dict(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    actual = run_substring_dedup(
        spark, texts, length=length, hot_trigger=hot_trigger, phrase_bytes=phrase_bytes
    )
    assert actual == remove_repeated_substrings(texts, length)


def test_dictionary_is_distinct_and_sorted_and_parse_reconstructs_corpus(spark):
    """One passage is repeated often enough that its phrases span several sort tasks."""
    texts = {n: generate_text(30, seed=n if n % 10 == 0 else 1) for n in range(400)}
    parser = PrefixFreeParser(width=10, spacing=100, depth=20)
    parsed = parser.parse(
        make_documents_df(spark, texts).selectExpr(
            "doc_id AS row", "binary(text) AS text"
        )
    )
    ranks, phrases, *first_occurrence_columns = zip(
        *sorted(parsed.dictionary.drop("task").collect())
    )
    assert len(ranks) == len(set(ranks)) == len(set(phrases))
    assert list(phrases) == sorted(phrases, key=lambda p: p[:20])

    reconstructed = dict.fromkeys(texts, b"")
    first_occurrences = {}
    for row_id, offset, _, rank, is_first, _ in sorted(parsed.parse.collect()):
        reconstructed[row_id] += phrases[ranks.index(rank)][
            parser.width if offset else 0 :
        ]
        assert is_first == (
            first_occurrences.setdefault(rank, (row_id, offset)) == (row_id, offset)
        )
    assert reconstructed == {
        n: text.encode() for n, text in texts.items()
    } and first_occurrences == dict(zip(ranks, zip(*first_occurrence_columns)))
    with allow_subset_key_bucket_joins(spark):
        plan = get_executed_plan(parsed.with_phrases(spark.range(9).toDF("rank")))
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    # These two texts were constructed to collide under the bucketing hash.
    prefix = "dwtgmlqucavltalsfyxaaoyjfkaflmggflhavoqezwdissykvrhpwwnpagukeosrjlnunkmabszpkenz"
    texts = {1: prefix + "uowgnyplhoyauvxtvnol", 2: prefix + "orawtqykm[Y/w:bVvnol"}
    assert run_substring_dedup(spark, texts, hot_trigger=1) == {
        doc_id: (text.encode(), 0) for doc_id, text in texts.items()
    }


def test_repeated_byte_runs_do_not_trigger_phrase_boundaries():
    parser = PrefixFreeParser(SuffixSorter(100).width, 384, 100)
    assert not any(len(parser.triggers(bytes([byte]) * 200)) for byte in range(128))


def test_text_spanning_multiple_chunks_is_fully_parsed(spark):
    long_text = (
        np.random.default_rng(0)
        .integers(97, 123, 2**21 + 2000, np.uint8)
        .tobytes()
        .decode()
    )
    boundary_text = long_text[2**21 - 70 : 2**21 + 70]
    assert run_substring_dedup(
        spark, {1: long_text, 2: f"<{boundary_text}>", 3: long_text}
    ) == {1: (long_text.encode(), 0), 2: (b"<>", 1), 3: (b"", 1)}


@pytest.fixture
def shuffled_bytes(monkeypatch) -> list[int]:
    """Record the uncompressed size of each shuffle in the suffix sort."""
    shuffle_sizes = []
    original_by_part = suffix_order._by_part

    def instrumented_by_part(df, send, dtype, receive):
        def measure_batch_sizes(batches):
            return (
                pa.record_batch({"size": [batch.nbytes]}) for batch in send(batches)
            )

        shuffle_sizes.append(
            sum(
                row.size
                for row in df.mapInArrow(measure_batch_sizes, "size long").collect()
            )
        )
        return original_by_part(df, send, dtype, receive)

    monkeypatch.setattr(suffix_order, "_by_part", instrumented_by_part)
    return shuffle_sizes


def test_low_frequency_lines_are_not_shuffled_once_per_byte(spark, shuffled_bytes):
    """Every line appears in more than ``hot_trigger`` contexts, which becomes more common as a corpus grows."""
    rng = random.Random(0)
    lines = [rng.randbytes(45).hex() for _ in range(3000)]
    texts = {
        n: rng.randbytes(30).hex() + line + rng.randbytes(30).hex()
        for n, line in enumerate(lines * 3)
    }
    texts[len(texts)] = texts[0][40:170]
    assert run_substring_dedup(
        spark, texts, hot_trigger=2
    ) == remove_repeated_substrings(texts, 100)
    assert sum(shuffled_bytes) < 8 * sum(map(len, texts.values()))


def test_duplicates_within_a_task_are_resolved_locally(spark, shuffled_bytes):
    texts = {n: f"{n:05} again and " * 300 for n in range(100)} | {
        100: "long " * 20_000
    }
    assert run_substring_dedup(spark, texts) == remove_repeated_substrings(texts, 100)
    assert sum(shuffled_bytes[1:]) < sum(map(len, texts.values()))


@pytest.mark.parametrize("length", [16, 17, 100])
def test_every_window_contains_a_complete_anchor(length):
    sorter = SuffixSorter(length)
    anchors = sorter.anchors(np.random.default_rng(0).bytes(200_000))
    assert np.diff(anchors, prepend=-1).max() - 1 <= sorter.gap <= length - sorter.width


def test_handles_edge_cases_and_empty_input(spark):
    rows = dedup_substrings(make_edge_case_documents_df(spark)).collect()
    assert preserves_colliding_columns(rows)
    assert sorted(row.kept for row in rows if row.doc_id == 3) == [
        b"",
        REPEATED.encode(),
    ]
    kept_by_id = {row.doc_id: row.kept for row in rows}
    assert (kept_by_id[1], kept_by_id[2], kept_by_id[None], kept_by_id[5]) == (
        b"",
        b"",
        b"",
        LONG.encode(),
    )
    assert dedup_substrings(make_documents_df(spark, {})).collect() == []
