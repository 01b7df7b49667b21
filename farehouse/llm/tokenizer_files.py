"""Load trained tokenizers from files: byte-level BPE (``.json``) and SentencePiece (``.model``)."""

import os
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

_SENTENCEPIECE_SPACE = "▁"
# Byte-level vocabularies map these bytes to themselves and all other bytes, in order, to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer loaded within a Spark task.

    Attributes:
        encode: Returns the token IDs of each text, prefixed with a space, without special tokens.
        token_bytes: The bytes of each token, indexed by ID.
        by_word: True if no token spans a single space between words, so words can be encoded independently.
    """

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: pa.Array
    by_word: bool


def _load_byte_level_bpe(content: bytes) -> Tokenizer:
    # Disable parallelism because each Spark task has a single core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(content)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in model.encode_batch_fast(
                [f" {text}" for text in texts], add_special_tokens=False
            )
        ]

    tokens = (
        model.id_to_token(token_id) or "" for token_id in range(model.get_vocab_size())
    )
    token_bytes = [
        token.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1", "replace")
        for token in tokens
    ]
    pre_tokenizer = model.pre_tokenizer
    by_word = (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
    )
    return Tokenizer(
        encode, pa.array(token_bytes), by_word and model.normalizer is None
    )


def _load_sentencepiece(content: bytes) -> Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(model.vocab_size())))
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]
    by_word = not any(
        _SENTENCEPIECE_SPACE in piece.lstrip(_SENTENCEPIECE_SPACE) for piece in pieces
    )
    return Tokenizer(
        lambda texts: model.encode(texts, num_threads=1), pa.array(token_bytes), by_word
    )


_LOADERS = {"json": _load_byte_level_bpe, "model": _load_sentencepiece}


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, serialized with each task so executors don't need access to its directory."""

    suffix: str
    content: bytes

    def load(self) -> Tokenizer:
        return _LOADERS[self.suffix](self.content)


def read_tokenizer(
    spark: SparkSession, name: str, directory: str | None = None
) -> TokenizerFile:
    """Read a tokenizer file from any Spark-readable directory, defaulting to ``$TOKENIZER_DIR``."""
    if (suffix := name.rpartition(".")[2]) not in _LOADERS:
        raise ValueError(f"{name} is neither a .json nor a .model file")
    file_df = spark.read.format("binaryFile").load(
        f"{directory or os.environ['TOKENIZER_DIR']}/{name}"
    )
    return TokenizerFile(suffix, bytes(file_df.first().content))
