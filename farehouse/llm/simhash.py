"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

Covering LSH (Pagh, 2016) assigns each bit a non-zero label of ``radius + 1`` bits and builds one hash table per
non-zero vector of that length. A table's mask selects the bits whose label has an odd dot product with its vector.
The labels of at most ``radius`` differing bits can't span the space, so some vector is orthogonal to all of them
and its mask excludes every differing bit. There are therefore no false negatives within the Hamming radius.

Identical fingerprints are deduplicated into one node before any table is built. Buckets that are still oversized
are split recursively, using covering masks over the bits that their own mask excluded, until all are within the
size limit. This bounds the comparisons per node, and tasks emit only a spanning forest of the edges they find.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import connected_component_labels, map_texts, rebatch_by_key
from farehouse.llm.corpus import Corpus, eager_shuffle_cleanup, salted_join
from farehouse.operators.clusters import connected_components
from farehouse.operators.frames import union_all
from farehouse.storage import materialize, release_materialized

_FINGERPRINT_BITS = 64
_MAX_HASHES_PER_BATCH = 2**15
# Matches about 1 MiB of text, ending at a word boundary. In bytes patterns, whitespace is only \x20 and \x09 to \x0D.
_TEXT_CHUNK_RE = re.compile(rb".{1,1048576}\S*", re.DOTALL)


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: ``words`` per shingle, the XXH64 ``seed``, and the maximum Hamming distance ``radius``.

    ``bucket`` is the maximum number of nodes compared pairwise in one bucket. It doesn't affect the result.
    """

    words: int = 3
    radius: int = 2
    seed: int = 42
    bucket: int = 256

    def __post_init__(self) -> None:
        if self.words < 1 or self.radius < 0 or self.bucket < 2**self.radius:
            raise ValueError(
                "words must be positive, radius not negative, and bucket at least 2 ** radius"
            )

    def _shingles(self, text: bytes) -> Iterable[bytes]:
        words = chain.from_iterable(
            chunk.group().lower().split() for chunk in _TEXT_CHUNK_RE.finditer(text)
        )
        if len(head := list(islice(words, self.words))) < self.words:
            return [b" ".join(head)] if head else []
        shifted = (
            islice(stream, shift, None)
            for shift, stream in enumerate(tee(chain(head, words), self.words))
        )
        return map(b" ".join, zip(*shifted))

    def fingerprints(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's fingerprint as an int64. A bit is set if it is set in over half of the shingle hashes."""
        bit_counts = np.zeros((len(texts), _FINGERPRINT_BITS), np.int64)
        totals = np.zeros((len(texts), 1), np.int64)
        for row, text in enumerate(texts):
            hashes = map(xxhash.xxh64_digest, self._shingles(text), repeat(self.seed))
            while hash_batch := b"".join(islice(hashes, _MAX_HASHES_PER_BATCH)):
                bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(
                    -1, _FINGERPRINT_BITS
                )
                bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
                totals[row] += len(bits)
        return np.packbits(2 * bit_counts > totals).view(">i8").astype(np.int64)

    def covering_masks(self, mask: int = 0) -> list[int]:
        """Return masks that extend ``mask``. Any ``radius`` bits unset in ``mask`` stay unset in at least one."""
        # Put unit vectors first so that every mask gains a bit, even when few unset bits remain.
        vectors = sorted(range(1, 2 ** (self.radius + 1)), key=int.bit_count)
        unset_bits = [bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1]
        labels = {bit: vectors[i % len(vectors)] for i, bit in enumerate(unset_bits)}
        added = [
            sum(
                1 << bit for bit in unset_bits if (labels[bit] & vector).bit_count() % 2
            )
            for vector in vectors
        ]
        return [
            mask | bits for bits in np.array(added, np.uint64).view(np.int64).tolist()
        ]

    def forests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an edge from each matched ``node`` to its local component's minimum. Requires ``bucket`` order."""
        for table in rebatch_by_key(batches, "bucket"):
            buckets = table["bucket"].to_numpy()
            nodes = table["node"].to_numpy()
            rows, edges = np.arange(len(nodes)), []
            for step in range(1, len(nodes) + 1):
                rows = rows[rows + step < len(nodes)]
                rows = rows[buckets[rows] == buckets[rows + step]]
                matches = rows[
                    np.bitwise_count((nodes[rows] ^ nodes[rows + step]).view(np.uint64))
                    <= self.radius
                ]
                edges.append(np.stack([matches, matches + step]))
                if not len(rows):
                    break
            unique_nodes, inverse = np.unique(nodes, return_inverse=True)
            roots = unique_nodes[
                connected_component_labels(
                    len(unique_nodes), *inverse[np.hstack(edges)]
                )
            ]
            yield pa.record_batch({"a": unique_nodes, "b": roots}).filter(
                unique_nodes != roots
            )


def _assign_bounded_buckets(
    nodes_df: DataFrame, simhash: SimHash
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the (``bucket``, ``node``) pairs and the materialized lists of oversized buckets they depend on."""
    members_df, masks, level_dfs, materialized_dfs = (
        nodes_df.selectExpr("node", "0L AS mask"),
        [0],
        [],
        [],
    )
    while masks:
        families = [
            F.array(
                *(F.lit(child).cast("long") for child in simhash.covering_masks(mask))
            )
            for mask in masks
        ]
        child_masks = F.map_from_arrays(
            F.lit(masks).cast("array<long>"), F.array(*families)
        )
        members_df = members_df.select(
            "node", F.explode(child_masks[F.col("mask")]).alias("mask")
        )
        members_df = members_df.withColumn(
            "bucket", F.expr("xxhash64(mask, node & mask)")
        )
        oversized_df = materialize(
            members_df.groupBy("mask", "bucket")
            .count()
            .filter(F.col("count") > simhash.bucket)
        )
        materialized_dfs.append(oversized_df)
        # The collect is bounded: there are at most (mask family size) ** level distinct masks.
        masks = [mask for (mask,) in oversized_df.select("mask").distinct().collect()]
        level_dfs.append(
            members_df.join(oversized_df, ["mask", "bucket"], "left_anti")
            if masks
            else members_df
        )
        members_df = members_df.join(oversized_df, ["mask", "bucket"], "left_semi")
    return union_all(level_dfs).select("bucket", "node"), materialized_dfs


def cluster_fingerprints(
    nodes_df: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return the connected ``component`` of each 64-bit ``node`` that has a neighbor within the Hamming radius.

    ``nodes_df`` must be materialized and its nodes distinct.
    """
    members_df, materialized_dfs = _assign_bounded_buckets(nodes_df, simhash)
    edges_df = (
        members_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(simhash.forests, "a long, b long")
    )
    components_df = connected_components(edges_df, [])
    release_materialized(*materialized_dfs)
    return components_df


def _label_components(corpus: Corpus, simhash: SimHash) -> DataFrame:
    """Return each ``row`` with its fingerprint as ``node`` and its component's ``least_row`` and ``least_id``."""
    fingerprint = map_texts(
        F.col("text"), "node long", lambda: lambda texts: [simhash.fingerprints(texts)]
    )
    min_aggs = F.min("least_row").alias("least_row"), F.min("least_id").alias(
        "least_id"
    )
    with eager_shuffle_cleanup(corpus.rows.sparkSession):
        fingerprints_df = materialize(
            corpus.texts.select("row", "doc_id", fingerprint["node"].alias("node"))
        )
        nodes_df = fingerprints_df.toDF("least_row", "least_id", "node").groupBy("node")
        nodes_df = materialize(nodes_df.agg(*min_aggs, F.count("*").alias("copies")))
        components_df = cluster_fingerprints(nodes_df, simhash)
        matched_df = nodes_df.join(components_df, "node")
        canonical_df = materialize(
            matched_df.groupBy("component").agg(*min_aggs, F.count("*").alias("nodes"))
        )
        relabeled_df = salted_join(
            matched_df.drop("least_row", "least_id"),
            canonical_df,
            ["component"],
            "nodes",
            F.col("node"),
        )
        labels_df = materialize(
            nodes_df.join(components_df, "node", "left_anti").unionByName(
                relabeled_df.select(*nodes_df.columns)
            )
        )
    release_materialized(nodes_df, components_df, canonical_df)
    return salted_join(
        fingerprints_df.drop("doc_id"), labels_df, ["node"], "copies", F.col("row")
    )


def assign_simhash_components(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` (the minimum ``doc_id`` in the connected component).

    Texts are split into words on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle
    counts, and a bit that is set in exactly half of the hashes is 0. A text shorter than the shingle size is
    treated as a single shingle.

    Null, empty and blank texts have a fingerprint of zero, which is matched like any other. Long texts are
    processed in full, in chunks of about 1 MiB. Duplicate rows share a component. ``component_id`` is null if no
    document in the component has an ID. Column name conflicts and empty tables follow the package's conventions.
    """
    corpus = Corpus.of(documents)

    def build_result(annotations: Column) -> Column:
        hex_digits = F.lpad(
            F.lower(F.hex(annotations["node"])), _FINGERPRINT_BITS // 4, "0"
        )
        return F.struct(
            hex_digits.alias("fingerprint"),
            annotations["least_id"].alias("component_id"),
        )

    return corpus.annotate(
        _label_components(corpus, simhash).select("row", "node", "least_id"),
        build_result,
    )


def drop_simhash_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep the earliest document of each ``assign_simhash_components`` component, preserving the input columns."""
    corpus = Corpus.of(documents)
    return corpus.without(
        materialize(
            _label_components(corpus, simhash).filter("row <> least_row").select("row")
        )
    )
