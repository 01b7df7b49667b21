"""Test token alignment against a reference that encodes full texts with both libraries and aligns them byte by byte."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from farehouse.llm import queries, token_alignment
from farehouse.llm.token_alignment import align_tokens, count_links, score_links
from farehouse.llm.tokenizer_files import read_tokenizer
from tests.llm.brute_force import load_token_ranks
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_documents_df,
    preserves_colliding_columns,
    make_edge_case_documents_df,
)

# Synthetic text fragments that tokenizers tend to split differently.
FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    "\u2003",
    "\u180e",
    "\u3000",
    "\0",
]
FRAGMENTS += [
    "the",
    "Zürich",
    "'s",
    "'",
    "12345",
    "...",
    "日本語",
    "😀",
    "e\u0301",
    "\ufffd",
    "ﬁ",
    "\u0c5c",
]
FRAGMENTS += ["<|endoftext|>", "<s>", "<unk>", "<0x41>", "unbelievably"]


@pytest.fixture(scope="module")
def sides(spark):
    return [read_tokenizer(spark, name) for name in queries.ALIGNED_TOKENIZERS]


@pytest.fixture(scope="module")
def align():
    """Return a reference aligner that maps a text to its A ids, B ids, links (token index pairs) and groups."""
    a_path, b_path = (
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in queries.ALIGNED_TOKENIZERS
    )
    a_tokenizer = tokenizers.Tokenizer.from_file(a_path)
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_tokenizer.encode_special_tokens = True
    a_bytes_by_id = {
        rank: token for token, rank in load_token_ranks("byte_bpe_50k.tiktoken").items()
    }

    def decode_b_token(token_id: int) -> bytes:
        piece = b_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> tuple[list, list, list, str]:
        ids = a_tokenizer.encode(
            f" {text}", add_special_tokens=False
        ).ids, b_tokenizer.encode(text or "")
        tokens = [a_bytes_by_id[token_id] for token_id in ids[0]], list(
            map(decode_b_token, ids[1])
        )
        if not text or any(b"".join(side) != f" {text}".encode() for side in tokens):
            return [], [], [], ""
        token_index_by_byte = [
            [index for index, token in enumerate(side) for _ in token]
            for side in tokens
        ]
        end_offsets = [list(accumulate(map(len, side))) for side in tokens]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        serialized_sides = [
            "".join(
                f"{n}{';' if end in shared_boundaries else ','}"
                for n, end in zip(*side)
            )
            for side in zip(ids, end_offsets)
        ]
        groups = map(
            "|".join,
            zip(*(serialized[:-1].split(";") for serialized in serialized_sides)),
        )
        return *ids, sorted(set(zip(*token_index_by_byte))), ";".join(groups)

    return align_text


def summarize_alignments(
    alignments: list[tuple],
) -> tuple[list[tuple[int, int]], Counter]:
    """Return each alignment's number of best links and sum of pair counts, plus the total count of each id pair."""
    pairs_by_doc = [
        [(a_ids[i], b_ids[j]) for i, j in links]
        for a_ids, b_ids, links, _ in alignments
    ]
    counts = Counter(pair for pairs in pairs_by_doc for pair in pairs)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (sum(counts[p] == max_counts[p[1]] for p in pairs), sum(map(counts.get, pairs)))
        for pairs in pairs_by_doc
    ], counts


def as_alignment(row) -> tuple:
    return row.a_ids, row.b_ids, list(zip(row.link_a, row.link_b)), row.groups


def test_query_matches_brute_force(spark, small_dir, small_texts, align):
    alignments = list(map(align, small_texts.values()))
    expected = {}
    for doc_id, (a_ids, b_ids, links, groups), scores in zip(
        small_texts, alignments, summarize_alignments(alignments)[0]
    ):
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        expected[doc_id] = (
            len(a_ids),
            len(b_ids),
            groups.count("|"),
            len(links),
            *scores,
            digest,
        )
    actual_df = queries.token_alignments(spark, small_dir)
    assert collect_by_id(actual_df, *actual_df.columns[1:]) == expected


def test_edge_case_texts_match_reference_whether_pairs_are_broadcast_or_joined(
    spark, sides, align
):
    rng = random.Random(1)
    texts = [*FRAGMENTS, "a▁b", "lossy ▁ word", "x" * 5000]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(2, 12))) for _ in range(9000)
    ]
    alignments = list(map(align, texts))
    scores, counts = summarize_alignments(alignments)
    aligned_df = align_tokens(
        make_documents_df(spark, dict(enumerate(texts))).coalesce(1), *sides
    )
    assert {
        (row.a_id, row.b_id): row["count"] for row in count_links(aligned_df).collect()
    } == counts
    for broadcast_pairs in (1, 100):
        rows = sorted(score_links(aligned_df, broadcast_pairs).collect())
        assert list(map(as_alignment, rows)) == alignments
        assert [(row.n_best, row.count_sum) for row in rows] == scores


def test_full_text_encoding_matches_per_word_encoding(sides):
    word_aligner, full_text_aligner = (
        token_alignment._Aligner(*(side.load() for side in sides)) for _ in range(2)
    )
    full_text_aligner.by_word, texts = False, [
        b"two  spaced words",
        b"",
        b"not UTF-8 \xff",
    ]
    assert (
        word_aligner.by_word
        and word_aligner.align(texts)[5] == full_text_aligner.align(texts)[5]
    )
    assert list(word_aligner.align(texts)[4] > 0) == [True, False, False]


@pytest.mark.parametrize("slab_bytes, searched_bytes", [(3, 1), (10, 4), (60, 4096)])
def test_chunked_alignment_matches_unchunked(
    sides, align, monkeypatch, slab_bytes, searched_bytes
):
    rng = random.Random(slab_bytes)
    aligner = token_alignment._Aligner(*(side.load() for side in sides))
    texts = [
        "",
        "x" * 200,
        "ab",
        f"{'word ' * 30}lossy ▁ word",
        *(f"some{fragment} {fragment} end{fragment} x" for fragment in FRAGMENTS),
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(40)]
    unchunked = aligner.align([text.encode() for text in texts])
    monkeypatch.setattr(token_alignment, "_SLAB_BYTES", slab_bytes)
    monkeypatch.setattr(token_alignment, "_SEARCHED_BYTES", searched_bytes)
    chunked = aligner.align([text.encode() for text in texts])
    assert (
        sum(
            len(list(token_alignment._iter_text_chunks(text.encode()))) > 1
            for text in texts
        )
        > 20
    )
    rows = zip(*(column.to_pylist() for column in (*chunked[:4], chunked.groups)))
    assert [
        (a_ids, b_ids, list(zip(*links)), groups)
        for a_ids, b_ids, *links, groups in rows
    ] == list(map(align, texts))
    assert chunked.pairs == unchunked.pairs and list(chunked.n_groups) == list(
        unchunked.n_groups
    )


def test_scores_multi_chunk_and_short_texts_in_same_partition(
    spark, sides, align, small_texts
):
    alignable_text = " ".join(text for text in small_texts.values() if align(text)[0])
    texts = [
        "before it",
        " ".join([alignable_text] * (2**20 // len(alignable_text) + 1)),
        "after it",
    ]
    rows = sorted(
        score_links(
            align_tokens(
                make_documents_df(spark, dict(enumerate(texts))).coalesce(1), *sides
            )
        ).collect()
    )
    alignments = list(map(align, texts))
    assert list(map(as_alignment, rows)) == alignments and rows[1].n_groups > 100_000
    assert [(row.n_best, row.count_sum) for row in rows] == summarize_alignments(
        alignments
    )[0]


def test_handles_edge_cases_and_input_without_tokens(spark, sides, align):
    rows = score_links(
        align_tokens(
            make_edge_case_documents_df(spark).withColumn("_row", F.lit(7)), *sides
        )
    ).collect()
    alignments = [align(row.text) for row in rows]
    assert (
        len(rows) == len(EDGE_CASE_DOCUMENTS)
        and preserves_colliding_columns(rows)
        and {row["_row"] for row in rows} == {7}
    )
    assert list(map(as_alignment, rows)) == alignments
    assert [(row.n_best, row.count_sum) for row in rows] == summarize_alignments(
        alignments
    )[0]
    for texts in ({}, {1: None}):
        actual_df = score_links(align_tokens(make_documents_df(spark, texts), *sides))
        assert collect_by_id(
            actual_df, "n_groups", "groups", "n_best", "count_sum"
        ) == dict.fromkeys(texts, (0, "", 0, 0))
