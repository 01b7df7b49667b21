"""Linear-time byte-level BPE encoding and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes. So instead of replaying the merges, the encoder greedily takes the
longest token compatible with the previous one and backtracks when there is none. Every prefix has
only one compatible encoding, so no position is reached twice.
"""

import base64
import os
import re
import struct
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.arrays import offsets, map_texts
from farehouse.llm.corpus import text_or_empty, with_struct_fields

# The pre-tokenization pattern that the public rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The ``regex`` package recognizes them, but the reference
# tokenizers for the rank files still split text according to Unicode 16, where they are unassigned.
_POST_UNICODE_16_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_CODE_POINTS
)
# Check the overall range first: it is cheaper, and most text has no code points that high.
_POST_UNICODE_16_RE = re.compile(
    f"[{_POST_UNICODE_16_RANGES[0]}-{_POST_UNICODE_16_RANGES[-1]}](?<=[{_POST_UNICODE_16_RANGES}])"
)
_UNASSIGNED_CHAR = "\uffff"

_ID_BYTES = 4
_CACHE_MAX_ENTRIES = 500_000
_CACHE_MAX_KEY_LENGTH = 64
# Sentinel id for the empty token that precedes the first token of a piece.
_START_TOKEN_ID = -1


@dataclass(frozen=True)
class Vocabulary:
    """Maps tokens (bytes decoded as Latin-1) to their ranks. A token's rank is also its id."""

    ranks: dict[str, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(chr(byte) not in self.ranks for byte in range(256)):
            raise ValueError("a vocabulary needs all 256 bytes")


def read_vocabulary(
    spark: SparkSession, filename: str, directory: str | None = None
) -> Vocabulary:
    """Read a file of base64 tokens and ranks from any file system. ``directory`` defaults to ``TOKENIZER_DIR``."""
    directory = directory or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    lines = (
        spark.read.text(f"{directory}/{filename}")
        .filter("value <> ''")
        .toArrow()["value"]
    )
    entries = (line.split() for line in lines.to_pylist())
    return Vocabulary(
        {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in entries
        }
    )


class _BoundedCache(dict):
    """Memoizes a function for short keys, clearing the whole cache when it is full."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value


def _is_valid_token_pair(
    vocabulary: dict[str, int], tokens: dict[int, str], ids: tuple[int, int]
) -> bool:
    """Check whether BPE-merging the bytes of two tokens yields the same two tokens. The first may be empty."""
    get_rank, no_merge = vocabulary.get, float("inf")
    pair = tokens[ids[0]], tokens[ids[1]]
    parts = list(pair[0] + pair[1])
    ranks = [get_rank(a + b, no_merge) for a, b in zip(parts, parts[1:])]
    while ranks and (min_rank := min(ranks)) != no_merge:
        i = ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del ranks[i]
        if i:
            ranks[i - 1] = get_rank(parts[i - 1] + parts[i], no_merge)
        if i < len(ranks):
            ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
    return parts == [token for token in pair if token]


class _PieceEncoder:
    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self.reach = max(map(len, ranks))
        self.tokens = {rank: token for token, rank in ranks.items()} | {
            _START_TOKEN_ID: ""
        }
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in filter(None, ranks):
            automaton.add_word(token)
        self.longest_match = automaton.longest_prefix
        self.compatible = _BoundedCache(
            partial(_is_valid_token_pair, ranks, self.tokens)
        )

    def _ids(self, piece: str) -> list[int]:
        """Encode a piece as token ids. Shorter matches are prefixes of the longest, and only tried if it fails."""
        get_rank = self.ranks.get
        compatible = self.compatible
        if (piece_id := get_rank(piece)) is not None:
            return [piece_id]
        ids, pos = [_START_TOKEN_ID], 0
        while pos < len(piece):
            lookahead = piece[pos : pos + self.reach]
            token = lookahead[: self.longest_match(lookahead)]
            while (
                not token
                or (token_id := get_rank(token)) is None
                or not compatible[ids[-1], token_id]
            ):
                if not token:
                    token = self.tokens[ids.pop()]
                    pos -= len(token)
                token = token[:-1]
            ids.append(token_id)
            pos += len(token)
        return ids[1:]

    def pack(self, piece: str) -> bytes:
        ids = self._ids(piece.encode().decode("latin-1"))
        return struct.pack(f"<{len(ids)}I", *ids)


def _pretokenize(pattern: "regex.Pattern", text: str) -> list[str]:
    """Split the text into matches of the pattern, using Unicode 16 character classes."""
    if text.isascii() or not _POST_UNICODE_16_RE.search(text):
        # concurrent=False avoids releasing and reacquiring the GIL for every match.
        return pattern.findall(text, concurrent=False)
    return [
        text[match.start() : match.end()]
        for match in pattern.finditer(_POST_UNICODE_16_RE.sub(_UNASSIGNED_CHAR, text))
    ]


def _make_encoder(ranks: dict[str, int], pattern: str) -> Callable[[bytes], bytes]:
    """Build an encoder. Its caches have no reference cycles, so a reused worker frees them when the task ends."""
    split = partial(_pretokenize, regex.compile(pattern))
    piece_cache = _BoundedCache(_PieceEncoder(ranks).pack)
    return lambda text: b"".join(
        map(piece_cache.__getitem__, split(text.decode(errors="replace")))
    )


def _make_decoder(ranks: dict[str, int]) -> Callable[[list[bytes]], list[bytes]]:
    tokens_by_id = {rank: token.encode("latin-1") for token, rank in ranks.items()}
    lookup_table = pa.array(
        [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 2)],
        pa.large_binary(),
    )

    def decode(packed: list[bytes]) -> list[bytes]:
        aligned = [ids[: len(ids) - len(ids) % _ID_BYTES] for ids in packed]
        ids = np.minimum(np.frombuffer(b"".join(aligned), "<u4"), len(lookup_table) - 1)
        tokens = pa.LargeListArray.from_arrays(
            offsets(map(len, aligned)) // _ID_BYTES, lookup_table.take(ids)
        )
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())).to_pylist()

    return decode


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``.

    Each match of the vocabulary's pattern is encoded independently, and there are no special tokens.
    With ``round_trip``, the ids are also decoded in the same pass and the bytes added as ``decoded``.

    Null or empty text yields no tokens, long text is not truncated, and invalid UTF-8 is replaced
    with U+FFFD. Rows are encoded independently, so duplicate rows get identical ids and no shuffle
    is needed. Column name collisions and empty tables follow the ``farehouse.llm`` conventions.
    """
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    pattern = vocabulary.pattern

    def make_mapper() -> Callable[[list[bytes]], Iterable]:
        encode_text = _make_encoder(broadcast_ranks.value, pattern)
        decode = _make_decoder(broadcast_ranks.value)

        def encode_chunk(texts: list[bytes]) -> Iterable:
            packed = [encode_text(text) for text in texts]
            yield packed
            yield [len(ids) // _ID_BYTES for ids in packed]
            if round_trip:
                yield decode(packed)

        return encode_chunk

    schema_ddl = "token_ids binary, n_tokens long" + (
        ", decoded binary" if round_trip else ""
    )
    return with_struct_fields(
        documents, map_texts(text_or_empty(), schema_ddl, make_mapper)
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null, unknown and truncated ids yield no bytes."""
    broadcast_ranks = encoded.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def make_mapper() -> Callable[[list[bytes]], Iterable]:
        decode = _make_decoder(broadcast_ranks.value)
        return lambda packed: [decode(packed)]

    return with_struct_fields(
        encoded,
        map_texts(F.coalesce("token_ids", F.lit(b"")), "decoded binary", make_mapper),
    )
