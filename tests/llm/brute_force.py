"""Brute-force reference implementations of the corpus operators, for small test inputs."""

import base64
import os
import re
import string
from collections import Counter, defaultdict
from pathlib import Path

import xxhash

from farehouse.llm.decontamination import WORD_PATTERN

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def compute_contamination(
    texts: dict, items: dict, ngram_size: int
) -> dict[int, tuple[int, int, list[str]]]:
    """Return the word count, matched word count and matched benchmark item IDs for each document."""
    ngram_index, results = defaultdict(set), {}
    for item_id, words in zip(items, map(words_of, items.values())):
        for i in range(max(len(words) - ngram_size, 0) + 1):
            ngram_index[tuple(words[i : i + ngram_size])].add(str(item_id))
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        spans = [
            (a, b)
            for b in range(len(words) + 1)
            for a in range(b)
            if tuple(words[a:b]) in ngram_index
        ]
        matched_ids = {
            item_id for a, b in spans for item_id in ngram_index[tuple(words[a:b])]
        }
        results[doc_id] = (
            len(words),
            len({i for a, b in spans for i in range(a, b)}),
            sorted(matched_ids),
        )
    return results


def remove_shared_lines(
    texts: dict[int, str | None],
) -> dict[int, tuple[str, int, int]]:
    """Return the deduplicated text, line count and dropped line count for each document."""
    first_doc_ids, results = {}, {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        keys = [
            line.strip(string.whitespace).translate(_ASCII_LOWERCASE_TABLE)
            for line in lines
        ]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        results[doc_id] = (
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return results


def remove_repeated_substrings(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[bytes, int]]:
    """Return the remaining bytes and the number of removed spans for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = kept_bytes, len(re.findall(b"\x01+", removal_mask))
    return results


def find_jaccard_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, tuple[int, int]]:
    """Return the cluster ID and the number of near-duplicate neighbors for each document."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = words_of(text)
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(len(words) - 4)
        } or {tuple(words) or text or ""}
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    adjacency = {}
    for node, shingles in shingle_sets.items():
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != node
        )
        adjacency[node] = [
            other
            for other, n in overlaps.items()
            if n / (len(shingles) + len(shingle_sets[other]) - n) >= threshold
        ]
    cluster_ids = find_connected_components(adjacency)
    return {doc_id: (cluster_ids[doc_id], len(adjacency[doc_id])) for doc_id in texts}


def find_connected_components(adjacency: dict[int, list[int]]) -> dict[int, int]:
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or (
        [words] if words else []
    )
    hash_counts = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def find_hamming_components(hashes: dict[int, int], radius: int) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component, linking hashes within Hamming distance ``radius``."""
    return find_connected_components(
        {
            a: [b for b in hashes if (hashes[a] ^ hashes[b]).bit_count() <= radius]
            for a in hashes
        }
    )


def load_token_ranks(filename: str) -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def _chained_hash(*values: bytes) -> int:
    """Compute Spark's multi-column xxhash64 as an unsigned integer, using each hash as the seed for the next value."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed


def compute_order_minhash(text: str) -> str:
    """Compute an Order MinHash signature with 64 buckets of two five-word k-mers each.

    K-mers are assigned to buckets in rounds until there are at least 512 assignments, at most once per bucket.
    """

    def to_bytes(number: int, size: int = 8) -> bytes:
        return (number % 256**size).to_bytes(size, "little")

    words = [
        word
        for token in text.split()
        for word in (token if len(token) > 32 else [token])
    ]
    kmers = [
        _chained_hash(*map(str.encode, words[i : i + 5]))
        for i in range(max(len(words) - 5, 0) + 1)
    ]
    occurrences = Counter()
    buckets = defaultdict(list)
    for position, kmer in enumerate(kmers):
        unsigned_id = (
            kmer ^ _chained_hash(to_bytes(occurrences[kmer], 4))
            if occurrences[kmer]
            else kmer
        ) % 2**36
        element_id = unsigned_id - 2**36 * (unsigned_id >> 35)
        occurrences[kmer] += 1
        for round_index in range(min(-(-512 // len(kmers)), 64)):
            rank = (
                _chained_hash(to_bytes(element_id), to_bytes(round_index)) % 2**51 >> 28
            )
            buckets[(element_id + round_index * (element_id >> 20 | 1)) % 64].append(
                (round_index, rank, position)
            )
    selected_positions = [
        sorted(position for *_, position in sorted(buckets[bucket])[:2])
        for bucket in range(64)
    ]
    hash_inputs = [
        [to_bytes(2 * n, 4), *(to_bytes(kmers[i]) for i in positions)]
        for n, positions in enumerate(selected_positions)
    ]
    return "".join(f"{_chained_hash(*values) % 2**16:04x}" for values in hash_inputs)
