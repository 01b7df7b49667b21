"""Jaccard similarity self-join over word shingles, with Bayesian candidate pruning.

This follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Documents with identical shingle sets are deduplicated into one node, which gets a MinHash signature.
2. Nodes that match on a signature band are candidates. Each pair is evaluated only in the first band
   it shares: the signatures are compared incrementally, and the pair is pruned once it is too unlikely
   to reach the threshold.
3. The remaining pairs are verified against their full shingle sets.

Pairs exist only as array entries inside a task, never as rows. Large buckets are split into tiles of
bounded size. For verification, each node is assigned to a size-bounded block (the ``pack`` column), which
similar nodes tend to share. Each pair of blocks forms a verification group containing only the nodes that
still have a candidate in the other block. Every candidate pair is therefore verified in a single group,
which outputs link counts and a spanning forest of its links.

When only the classes are needed, the nodes of an oversized group are first verified against one pivot (the
``leader`` column). Nodes linked to the pivot needn't be compared with each other, so a large group of
near-duplicates takes roughly linear work.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    iter_chunks,
    connected_component_labels,
    mix64,
    offsets,
    is_run_start,
    map_texts,
    concat_ranges,
    run_starts,
    shingle_hashes,
    split_words,
    rebatch_by_key,
)
from farehouse.llm.corpus import (
    Corpus,
    broadcast_ids_if_small,
    eager_shuffle_cleanup,
    salted_join,
)
from farehouse.operators.clusters import connected_components
from farehouse.storage import materialize, no_rows, release_materialized

# Only one byte of each MinHash value is kept, so different values collide with this probability.
_CHANCE_COLLISION_RATE = 1 / 256
_VALUES_PER_STEP = 32
_MAX_PAIRS_PER_BATCH = 2**17
_MAX_CELLS_PER_BATCH = 2**22
_BYTES_PER_PACKED_NODE = 8192
_LINK_SCHEMA = "node long, links long, root long"


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity threshold and LSH search parameters. Pairs at or above the threshold are linked.

    With the defaults, a pair at the threshold shares no band with a probability of 3 in a million,
    and far less for more similar pairs. A pair is pruned when its posterior probability of reaching the
    threshold falls below ``tolerance``. ``tile`` is the approximate maximum number of nodes per tile side.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-7
    tile: int = 512

    def __post_init__(self) -> None:
        if not 1 <= self.band_size <= 8:
            raise ValueError("a band has 1 to 8 values")

    @property
    def values(self) -> int:
        return self.bands * self.band_size

    def posterior(self, matches: int, compared: int) -> float:
        """Return the probability that the similarity reaches the threshold, assuming a uniform prior."""
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) * _CHANCE_COLLISION_RATE
        log_likelihood = matches * np.log(match_prob) + (compared - matches) * np.log1p(
            -match_prob
        )
        density = np.exp(log_likelihood - log_likelihood.max())
        return density[similarity >= self.threshold].sum() / density.sum()

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to survive each pruning step, keyed by the number of values compared."""
        steps = [*range(_VALUES_PER_STEP, self.values, _VALUES_PER_STEP), self.values]
        return {
            n: next((m for m in range(n) if self.posterior(m, n) >= self.tolerance), n)
            for n in steps
        }

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches, start = np.zeros(len(left), np.int16), 0
        for stop, min_matches in self.least_matches.items():
            segment = signatures[:, start:stop]
            matches += (segment[left] == segment[right]).sum(axis=1, dtype=np.int16)
            keep = matches >= min_matches
            left = left[keep]
            right = right[keep]
            matches = matches[keep]
            start = stop
        return left, right

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A text shorter than a shingle gets a single hash of its words, or of its raw bytes if it has no words.
        """
        words = split_words(texts)
        hashes = mix64(shingle_hashes(words.hashes, self.words))
        sets = []
        for text, start, stop in zip(
            texts, words.first.tolist(), words.first[1:].tolist()
        ):
            if stop - start >= self.words:
                sorted_hashes = np.sort(hashes[start : stop - self.words + 1])
                sets.append(sorted_hashes[is_run_start(sorted_hashes)])
            else:
                content = words.hashes[start:stop].tobytes() or text
                sets.append(np.array([xxhash.xxh3_64_intdigest(content)], np.uint64))
        return sets

    def sketch(self, texts: list[bytes]) -> Iterable:
        """Return each text's shingle set digest, MinHash signature and size in bytes."""
        sets = self.shingle_sets(texts)
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = offsets(map(len, sets))[:-1]
        seeds = (
            mix64(np.arange(1, 2 * self.values + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        min_hashes = np.empty((len(sets), self.values), np.uint64)
        permuted = np.empty_like(shingles)
        for i, (mask, factor) in enumerate(seeds):
            np.multiply(
                np.bitwise_xor(shingles, mask, out=permuted), factor | 1, out=permuted
            )
            min_hashes[:, i] = np.minimum.reduceat(permuted, starts)
        digests = [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets]
        return (
            digests,
            [signature.tobytes() for signature in mix64(min_hashes).astype(np.uint8)],
            list(map(len, texts)),
        )

    def candidates(self, tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row pairs that share no ``band`` before their tile's, differ in ``label`` and survive pruning."""
        signatures = np.frombuffer(
            b"".join(tiles["signature"].to_pylist()), np.uint8
        ).reshape(-1, self.values)
        by_band = signatures.reshape(-1, self.bands, self.band_size).transpose(1, 0, 2)
        band_keys = by_band @ 256 ** np.arange(self.band_size, dtype=np.uint64)
        bands = tiles["band"].to_numpy()
        labels = tiles["label"].to_numpy()
        for left, right in _iter_tile_pairs(
            tiles["side"].to_numpy(), run_starts(tiles["tile"].to_numpy())
        ):
            for band, key in enumerate(band_keys):
                is_new = (key[left] != key[right]) | (bands[left] <= band)
                left, right = left[is_new], right[is_new]
            labels_differ = labels[left] != labels[right]
            yield self.prune(signatures, left[labels_differ], right[labels_differ])

    def needed_meetings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each node with its own block (``pack``) and the blocks of its surviving candidates (``met``)."""
        for tiles in rebatch_by_key(batches, "tile"):
            blocks, row_to_block = np.unique(
                tiles["pack"].to_numpy(), return_inverse=True
            )
            nodes, first_row, row_to_node = np.unique(
                tiles["node"].to_numpy(), return_index=True, return_inverse=True
            )
            node_block_keys = [np.zeros(0, np.int64)]
            for left, right in self.candidates(tiles):
                for src, dst in ((left, right), (right, left)):
                    node_block_keys.append(
                        np.unique(row_to_node[src] * len(blocks) + row_to_block[dst])
                    )
            node_idx, block_idx = np.divmod(
                np.unique(np.concatenate(node_block_keys)), len(blocks)
            )
            starts = run_starts(node_idx)
            candidate_blocks = pa.ListArray.from_arrays(
                np.append(starts, len(node_idx)).astype(np.int32), blocks[block_idx]
            )
            own_blocks = blocks[row_to_block[first_row[node_idx[starts]]]]
            yield pa.record_batch(
                {
                    "node": nodes[node_idx[starts]],
                    "pack": own_blocks,
                    "met": candidate_blocks,
                }
            )

    def verify(self, group: pa.Table) -> pa.Table:
        """Compute exact Jaccard similarities within a verification group.

        Return each linked node with its number of linked documents and the smallest node in its component.
        """
        group = group.sort_by("node")
        sets = [
            shingles
            for _, texts in iter_chunks(group["text"].combine_chunks())
            for shingles in self.shingle_sets(texts)
        ]
        sizes = np.array(list(map(len, sets)))
        overlap = _intersection_sizes(sets)
        side = group["side"].to_numpy()
        pair_mask = ((side[:, None] != side) | (side == 2)) & ~np.eye(
            len(sets), dtype=bool
        )
        src, dst = np.nonzero(
            pair_mask & (overlap / (sizes[:, None] + sizes - overlap) >= self.threshold)
        )
        link_counts = np.bincount(
            src, group["copies"].to_numpy()[dst], len(group)
        ).astype(np.int64)
        roots = group["node"].take(connected_component_labels(len(group), src, dst))
        return pa.table(
            {"node": group["node"], "links": link_counts, "root": roots}
        ).filter(link_counts > 0)


def _iter_tile_pairs(
    side: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs in bounded batches.

    Tiles begin at ``starts``. Within a tile, side 0 rows pair with side 1 rows, and side 2 rows with each other.
    """
    rows = np.arange(len(side))
    sizes = np.diff(starts, append=len(side))
    right_side_start = np.repeat(
        starts + np.add.reduceat(side == 0, starts, dtype=np.int64), sizes
    )
    first_partner = np.where(side == 2, rows + 1, right_side_start)
    partner_counts = np.where(
        side == 1, 0, np.repeat(starts + sizes, sizes) - first_partner
    )
    for batch in np.split(
        rows, run_starts(np.cumsum(partner_counts) // _MAX_PAIRS_PER_BATCH)[1:]
    ):
        yield np.repeat(batch, partner_counts[batch]), concat_ranges(
            first_partner[batch], partner_counts[batch]
        )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only shingles that occur in more than one set are counted.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = np.repeat(np.arange(len(sets)), [len(shingle_set) for shingle_set in sets])[
        order
    ][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    batch_width = max(_MAX_CELLS_PER_BATCH // len(sets), 1)
    sizes = np.zeros((len(sets), len(sets)))
    split_points = run_starts(columns // batch_width)[1:]
    for row_idx, col_idx in zip(
        np.split(rows, split_points), np.split(columns % batch_width, split_points)
    ):
        incidence = np.zeros((len(sets), col_idx.max(initial=0) + 1), np.float32)
        incidence[row_idx, col_idx] = 1
        sizes += incidence @ incidence.T
    return sizes


def _assign_partition(parts: Column) -> Column:
    """Range-partition nodes by hash into ``parts`` partitions, so each bucket partition overlaps few blocks."""
    return F.floor(F.shiftrightunsigned(F.xxhash64("node"), 12) / 2**52 * parts)


def _tile_side(own: str, other: str) -> Column:
    return F.expr(
        f"CAST(CASE WHEN {own} < {other} THEN 0 WHEN {own} > {other} THEN 1 ELSE 2 END AS BYTE) AS side"
    )


def _pack_candidates(nodes: DataFrame, search: JaccardConfig) -> DataFrame:
    """Assign a block (``pack``) to each node that shares an LSH bucket with another node.

    Also return the node's shared ``buckets``, the smallest node in them as its pivot (``leader``),
    and whether that pivot's group is oversized and needs multiple blocks (``in_crowd``).
    """
    band_size = search.band_size
    band_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_size + 1, band_size)
        )
        for band in range(search.bands)
    ]
    members = nodes.select(
        "node", F.posexplode(F.array(*band_keys)).alias("band", "bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("node").alias("leader")
    )
    shared_buckets = materialize(bucket_stats.filter("members > 1"))
    buckets = F.collect_list(
        F.struct(
            "bucket", "band", F.ceil(F.col("members") / search.tile).alias("parts")
        )
    )
    with_pivots = salted_join(
        members, shared_buckets, ["bucket"], "members", F.col("node")
    ).groupBy("node")
    with_pivots = materialize(
        with_pivots.agg(F.min("leader").alias("leader"), buckets.alias("buckets")).join(
            nodes, "node"
        )
    )
    node_weight = F.floor(F.col("bytes") / _BYTES_PER_PACKED_NODE) + 1
    pivot_loads = materialize(
        with_pivots.groupBy("leader").agg(F.sum(node_weight).alias("load"))
    )
    block_id = F.xxhash64(
        "leader", _assign_partition(F.ceil(F.col("load") / search.tile))
    ).alias("pack")
    blocked_nodes = salted_join(
        with_pivots, pivot_loads, ["leader"], "load", F.col("node")
    )
    is_oversized = (F.col("load") > search.tile).alias("in_crowd")
    blocked_nodes = materialize(
        blocked_nodes.select(
            "node", "signature", "buckets", "leader", block_id, is_oversized
        )
    )
    release_materialized(shared_buckets, with_pivots, pivot_loads)
    return blocked_nodes


def _assign_pivot_comparisons(oversized_groups: DataFrame) -> DataFrame:
    """Assign verification groups (``seats``) that compare each block of an oversized group with its pivot."""
    members = oversized_groups.selectExpr("node", "pack", "1Y AS side")
    pivots = oversized_groups.selectExpr(
        "leader AS node", "pack", "0Y AS side"
    ).distinct()
    return (
        members.union(pivots)
        .groupBy("node")
        .agg(F.expr("collect_list(struct(pack low, pack high, side)) AS seats"))
    )


def _all_bucket_members(blocked_nodes: DataFrame) -> DataFrame:
    """Return one row per node and bucket, with its partition (``own``) and how many to compare with (``parts``)."""
    members = blocked_nodes.select(
        "node", "pack", "signature", F.col("node").alias("label"), F.inline("buckets")
    )
    return members.withColumn("own", _assign_partition(F.col("parts")))


def _unresolved_bucket_members(
    blocked_nodes: DataFrame, known: DataFrame, search: JaccardConfig
) -> DataFrame:
    """Like ``_all_bucket_members``, but skip comparisons within each bucket's largest component of ``known`` links."""
    labels = known.groupBy("node").agg(F.min("root").alias("root"))
    labelled = blocked_nodes.join(labels, "node", "left").withColumn(
        "label", F.coalesce("root", "node")
    )
    members = labelled.select("node", "pack", "signature", "label", F.inline("buckets"))
    label_counts = members.groupBy("bucket", "label").count().groupBy("bucket")
    bucket_stats = label_counts.agg(
        F.expr("max(struct(count, label)) AS main"), F.sum("count").alias("members")
    )
    unresolved_buckets = materialize(bucket_stats.filter("main.count < members"))
    unresolved_members = salted_join(
        members, unresolved_buckets, ["bucket"], "members", F.col("node")
    )
    main_parts, other_parts = (
        F.ceil(F.expr(count) / search.tile)
        for count in ("main.count", "members - main.count")
    )
    in_main = F.col("label") == F.col("main.label")
    partition = F.when(in_main, other_parts + _assign_partition(main_parts)).otherwise(
        _assign_partition(other_parts)
    )
    return unresolved_members.withColumns(
        {
            "own": partition,
            "parts": F.when(in_main, other_parts).otherwise(other_parts + main_parts),
        }
    )


def _candidate_seats(members: DataFrame, search: JaccardConfig) -> DataFrame:
    """Assign each node to verification groups (``seats``), one per block where it has a surviving candidate."""
    tiles = (
        members.withColumn("other", F.expr("explode(sequence(0, parts - 1))"))
        .withColumn(
            "tile",
            F.expr("xxhash64(bucket, band, least(own, other), greatest(own, other))"),
        )
        .select(
            "tile",
            _tile_side("own", "other"),
            "band",
            "node",
            "label",
            "pack",
            "signature",
        )
    )
    candidate_blocks = tiles.repartition("tile").sortWithinPartitions("tile", "side")
    candidate_blocks = candidate_blocks.mapInArrow(
        search.needed_meetings, "node long, pack long, met array<long>"
    )
    assignment = F.struct(
        F.least("pack", "col").alias("low"),
        F.greatest("pack", "col").alias("high"),
        _tile_side("pack", "col"),
    )
    return (
        candidate_blocks.select("node", "pack", F.explode("met"))
        .groupBy("node")
        .agg(F.collect_set(assignment).alias("seats"))
    )


def _verify_candidates(
    corpus: Corpus, nodes: DataFrame, assignments: DataFrame, search: JaccardConfig
) -> DataFrame:
    """Shuffle each node's text to its assigned verification groups and materialize the verified links."""
    assignments = materialize(assignments)
    texts = corpus.texts.select(
        F.col("row").alias("node"), F.col("text").cast("binary")
    )
    candidate_texts = texts.join(
        broadcast_ids_if_small(assignments.select("node")), "node", "left_semi"
    )
    group_rows = (
        assignments.join(nodes, "node")
        .join(candidate_texts, "node")
        .select(F.inline("seats"), "node", "copies", "text")
    )

    def verify(group: pa.Table) -> pa.Table:
        return search.verify(group)

    links = materialize(
        group_rows.groupBy("low", "high").applyInArrow(verify, _LINK_SCHEMA)
    )
    release_materialized(assignments)
    return links


def _find_components(links: DataFrame) -> DataFrame:
    """Return each linked node with its link count (``links``) and its component's smallest node (``least``)."""
    linked_nodes = links.groupBy("node").agg(
        F.sum("links").alias("links"), F.expr("collect_set(root) AS roots")
    )
    linked_nodes = materialize(linked_nodes.withColumn("root", F.array_min("roots")))
    # Most components are fully resolved within one verification group, so only edges between different roots remain.
    root_edges = (
        linked_nodes.select(F.col("root").alias("a"), F.explode("roots").alias("b"))
        .filter("a <> b")
        .distinct()
    )
    components = connected_components(root_edges, [])
    roots = (
        linked_nodes.groupBy("root")
        .count()
        .join(components.withColumnRenamed("node", "root"), "root", "left")
    )
    component_id = F.expr("coalesce(component, struct(-1 AS step, root AS merged))")
    roots = materialize(roots.withColumn("component", component_id))
    min_roots = materialize(
        roots.groupBy("component").agg(
            F.min("root").alias("least"), F.count("*").alias("roots")
        )
    )
    labelled_roots = materialize(
        salted_join(roots, min_roots, ["component"], "roots", F.col("root")).drop(
            "component"
        )
    )
    classes = salted_join(
        linked_nodes, labelled_roots.drop("roots"), ["root"], "count", F.col("node")
    )
    classes = materialize(classes.select("node", "links", "least"))
    release_materialized(linked_nodes, components, roots, min_roots, labelled_roots)
    return classes


def _compute_class_memberships(
    corpus: Corpus, search: JaccardConfig, all_links: bool
) -> DataFrame:
    """Return each linked document's ``row``, the smallest row in its class (``least``) and the ``n_links`` found."""
    sketch = map_texts(
        F.col("text"),
        "digest binary, signature binary, bytes long",
        lambda: search.sketch,
    )
    with eager_shuffle_cleanup(corpus.rows.sparkSession):
        sketches = materialize(
            corpus.texts.select("row", sketch.alias("sketch")).select("row", "sketch.*")
        )
        first_row_aggs = F.min("row").alias("node"), F.min_by("bytes", "row").alias(
            "bytes"
        )
        nodes = materialize(
            sketches.groupBy("digest", "signature").agg(
                *first_row_aggs, F.count("*").alias("copies")
            )
        )
        blocked_nodes = _pack_candidates(nodes, search)
        oversized_groups = blocked_nodes.filter("in_crowd AND node <> leader")
        if all_links or oversized_groups.isEmpty():
            pivot_links, members = no_rows(
                nodes.sparkSession, _LINK_SCHEMA
            ), _all_bucket_members(blocked_nodes)
        else:
            pivot_links = _verify_candidates(
                corpus, nodes, _assign_pivot_comparisons(oversized_groups), search
            )
            members = _unresolved_bucket_members(blocked_nodes, pivot_links, search)
        links = _verify_candidates(
            corpus, nodes, _candidate_seats(members, search), search
        )
        classes = _find_components(links.union(pivot_links))
        linked_nodes = nodes.join(classes, "node", "left").selectExpr(
            "digest",
            "copies",
            "coalesce(least, node) AS least",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        linked_nodes = materialize(linked_nodes.filter("n_links > 0"))
        members = salted_join(
            sketches.select("row", "digest"),
            linked_nodes,
            ["digest"],
            "copies",
            F.col("row"),
        )
        members = materialize(members.select("row", "least", "n_links"))
    release_materialized(
        sketches, nodes, blocked_nodes, pivot_links, links, classes, linked_nodes
    )
    return members


def assign_jaccard_classes(
    documents: DataFrame, search: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Add ``class_id`` and ``n_links``, the number of other documents at or above the similarity threshold.

    A class is a connected component of the link graph, identified by the ``doc_id`` of its earliest document.
    Words are runs of digits, letters and non-ASCII characters, compared after ASCII lowercasing.

    Texts shorter than a shingle are linked if their words are equal, and texts without words if their bytes
    are equal, so null and empty texts form one class. Long texts are not truncated. Duplicate rows are linked
    to each other. Null ids, column name conflicts and empty inputs follow the package conventions.

    Exact duplicates take linear work. Counting the links among n distinct near-duplicates takes O(n^2)
    comparisons, which are distributed across tiles.
    """
    corpus = Corpus.of(documents)
    members = _compute_class_memberships(corpus, search, all_links=True)
    class_sizes = members.groupBy("least").count()
    class_ids = materialize(
        class_sizes.join(
            corpus.texts.selectExpr("row AS least", "doc_id AS class_id"), "least"
        )
    )
    memberships = salted_join(
        members, class_ids, ["least"], "count", F.col("row")
    ).select("row", "class_id", "n_links")

    def build_result(membership: Column) -> Column:
        class_id = F.when(membership.isNull(), F.col("doc_id")).otherwise(
            membership["class_id"]
        )
        return F.struct(
            class_id.alias("class_id"),
            F.coalesce(membership["n_links"], F.lit(0)).alias("n_links"),
        )

    return corpus.annotate(memberships, build_result)


def drop_near_duplicates(
    documents: DataFrame, search: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the earliest document of each class from ``assign_jaccard_classes``, preserving the input schema.

    Link counts aren't needed, so near-duplicates that all link to their earliest document skip pairwise comparison.
    """
    corpus = Corpus.of(documents)
    return corpus.without(
        _compute_class_memberships(corpus, search, all_links=False).filter(
            "row <> least"
        )
    )
