import random
import struct
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from farehouse.llm import queries
from farehouse.llm.bpe import (
    Vocabulary,
    decode_documents,
    encode_documents,
    read_vocabulary,
)
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    preserves_colliding_columns,
    make_edge_case_documents_df,
)

BYTE_VOCABULARY = {chr(byte): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return read_vocabulary(spark, queries.VOCABULARY_FILE)


def encode_with_reference_tokenizer(
    vocabulary: Vocabulary, texts: dict
) -> dict[int, bytes]:
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
    encoding = tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    token_ids_by_doc = {
        doc_id: encoding.encode_ordinary(text or "") for doc_id, text in texts.items()
    }
    return {
        doc_id: struct.pack(f"<{len(token_ids)}I", *token_ids)
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_query_matches_tiktoken_and_round_trips(
    spark, small_dir, small_texts, vocabulary
):
    expected = {
        doc_id: (
            len(packed_ids) // 4,
            sha256(packed_ids).hexdigest(),
            sha256(small_texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, packed_ids in encode_with_reference_tokenizer(
            vocabulary, small_texts
        ).items()
    }
    assert (
        collect_by_id(
            queries.token_round_trip(spark, small_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_edge_case_texts_match_tiktoken(spark, vocabulary):
    rng = random.Random(0)
    alphabet = "aeinst AE'\n\t\r\x00\x1c\x85\u00a0\u3000.,09²é\u0301ßЖ中文🙂"
    texts = ["a" * 5001, " " * 999 + "x", "<|endoftext|>", "I'll've 'T", "=" * 777]
    texts = dict(
        enumerate(texts + ["".join(rng.choices(alphabet, k=80)) for _ in range(300)])
    )
    assert collect_by_id(
        encode_documents(make_documents_df(spark, texts), vocabulary), "token_ids"
    ) == encode_with_reference_tokenizer(vocabulary, texts)


def test_pretokenization_matches_tiktoken_for_all_code_points(spark):
    """Every byte merges with a following ``a``, ``1`` or ``.``, so token IDs reveal each code point's character class."""
    pairs = [chr(byte) + suffix for byte in range(256) for suffix in "a1."]
    vocabulary = Vocabulary(
        BYTE_VOCABULARY | {pair: 256 + rank for rank, pair in enumerate(pairs)}
    )
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = {
        n: "".join(f"{c}a{c}1{c}." for c in chars[n : n + 4096])
        for n in range(0, len(chars), 4096)
    }
    encoded_df = encode_documents(
        make_documents_df(spark, texts).repartition(8), vocabulary
    )
    assert collect_by_id(encoded_df, "token_ids") == encode_with_reference_tokenizer(
        vocabulary, texts
    )


def test_backtracking_matches_bpe_merging_with_random_ranks(spark):
    """Random ranks produce tokens that no merge can reach and longest matches that force backtracking."""
    rng = random.Random(1)
    tokens = list(
        dict.fromkeys(
            "".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(90)
        )
    )
    vocabulary = Vocabulary(
        BYTE_VOCABULARY | {token: 256 + rank for rank, token in enumerate(tokens)}
    )
    texts = {n: "".join(rng.choices("abc", k=rng.randint(1, 40))) for n in range(1000)}
    assert collect_by_id(
        encode_documents(make_documents_df(spark, texts), vocabulary), "token_ids"
    ) == encode_with_reference_tokenizer(vocabulary, texts)


def test_backtracking_skips_empty_token_and_non_token_prefixes(spark):
    vocabulary = Vocabulary(
        BYTE_VOCABULARY | {"cd": 256, "ab": 257, "abc": 258, "abcxy": 259, "": 260}
    )
    texts = {0: "abcd", 1: "abcx", 2: "abcdabcxabcxy" * 500}
    assert collect_by_id(
        encode_documents(make_documents_df(spark, texts), vocabulary), "token_ids"
    ) == encode_with_reference_tokenizer(vocabulary, texts)


def test_round_trips_edge_case_rows(spark, vocabulary):
    rows = decode_documents(
        encode_documents(make_edge_case_documents_df(spark), vocabulary), vocabulary
    ).collect()
    assert len(rows) == 8 and preserves_colliding_columns(rows)
    assert all(
        row.decoded == (row.text or "").encode()
        and (row.n_tokens > 0) == bool(row.text)
        for row in rows
    )
    assert encode_documents(make_documents_df(spark, {}), vocabulary).collect() == []


def test_unknown_and_null_ids_decode_to_empty_bytes(spark):
    token_ids = F.when(
        F.col("id") == 1, F.lit(struct.pack("<3I", 104, 9999, 105) + b"\x01")
    )
    encoded_df = spark.range(2).select(
        F.col("id").alias("doc_id"), token_ids.alias("token_ids")
    )
    assert collect_by_id(
        decode_documents(encoded_df, Vocabulary(BYTE_VOCABULARY)), "decoded"
    ) == {0: b"", 1: b"hi"}
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({"a": 0})
