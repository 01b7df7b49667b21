"""Partition a corpus into shards, minimizing the size of the largest shard.

Identical texts form an atomic group, and groups are ordered by text hash. Binary search finds the
minimum shard capacity at which a greedy pass fits all groups.

The search uses aggregates over blocks of consecutive groups, never the full list of groups.
Splitting only at block boundaries gives an upper bound on the capacity, and splitting anywhere
inside a block gives a lower bound. Spark then subdivides only the blocks that may contain a shard
boundary, until the bounds converge. The result is exact, and the number of blocks depends on the
number of shards rather than on the size of the corpus.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.values import quoted
from farehouse.llm.corpus import unique_column_name, text_or_empty
from farehouse.operators.ordered import add_row_numbers
from farehouse.storage import materialize, release_materialized, write_table

_GROUP_BITS = 62
_MIN_BITS_PER_PASS = 3


class _HashBlock(NamedTuple):
    """Aggregates for the groups whose hashes differ only in their lowest ``free_bits`` bits."""

    first_group: int
    last_group: int
    size: int
    rows: int
    free_bits: int


class _BlockLayout:
    """A sequence of consecutive hash blocks, addressed by cumulative byte offset."""

    def __init__(self, blocks: Sequence[_HashBlock]):
        self.blocks = blocks
        self.bounds = [0, *accumulate(block.size for block in blocks)]
        self.total = self.bounds[-1]

    def block_at(self, offset: int) -> int:
        return bisect_right(self.bounds, offset) - 1

    def is_atomic(self, block_idx: int) -> bool:
        return self.blocks[block_idx].first_group == self.blocks[block_idx].last_group

    def reach(self, start: int, capacity: int, divisible: bool = False) -> int:
        """Return the end offset of the largest shard from ``start``. An oversized group gets its own shard."""
        if start + capacity >= self.total:
            return self.total
        first_idx = self.block_at(start)
        last_idx = self.block_at(start + capacity)
        end = (
            start + capacity
            if divisible and not self.is_atomic(last_idx)
            else self.bounds[last_idx]
        )
        return max(
            end,
            (
                self.bounds[first_idx + 1]
                if divisible or self.is_atomic(first_idx)
                else start
            ),
        )

    def greedy_cuts(
        self, num_shards: int, capacity: int, divisible: bool = False
    ) -> list[int]:
        return list(
            accumulate(
                range(num_shards),
                lambda offset, _: self.reach(offset, capacity, divisible),
                initial=0,
            )
        )

    def least_capacity(self, num_shards: int, divisible: bool = False) -> int:
        def fits(capacity: int) -> bool:
            return self.greedy_cuts(num_shards, capacity, divisible)[-1] == self.total

        return bisect_left(range(self.total), True, key=fits)

    def doubtful_blocks(self, num_shards: int) -> set[int]:
        """Return the indices of the blocks that must be split to determine the exact minimum capacity."""
        low = self.least_capacity(num_shards, divisible=True)
        high = self.least_capacity(num_shards)
        if low == high:
            return set()
        # Split blocks that may contain an oversized group first, since they keep the bounds far apart.
        if oversized := {
            i
            for i, block in enumerate(self.blocks)
            if block.size > low and not self.is_atomic(i)
        }:
            return oversized
        cut_ranges = zip(
            self.greedy_cuts(num_shards, low),
            self.greedy_cuts(num_shards, high, divisible=True),
        )
        candidates = {
            i
            for start, end in cut_ranges
            for i in range(self.block_at(start), self.block_at(end) + 1)
        }
        return {i for i in candidates if i < len(self.blocks) and not self.is_atomic(i)}

    def even_cuts(self, num_shards: int) -> list[int]:
        """Return balanced shard boundaries within the minimum capacity, so the last shards don't get all the slack."""
        capacity = self.least_capacity(num_shards)
        max_tail_bytes = _BlockLayout(self.blocks[::-1]).greedy_cuts(
            num_shards, capacity
        )
        cuts = [0]
        for remaining in reversed(range(num_shards)):
            start = cuts[-1]
            target = start + (self.total - start) / (remaining + 1)
            next_idx = bisect_left(self.bounds, target)
            candidates = [
                bound
                for bound in self.bounds[max(next_idx - 1, 0) : next_idx + 1]
                if bound > start
            ]
            nearest = min(
                candidates, key=lambda bound: abs(bound - target), default=start
            )
            cuts.append(
                min(
                    max(nearest, self.total - max_tail_bytes[remaining]),
                    self.reach(start, capacity),
                )
            )
        return cuts


def _split_blocks(
    sizes_df: DataFrame, parents: Sequence[_HashBlock], split_bits: int
) -> list[_HashBlock]:
    """Split each parent block by aggregating its groups on a hash prefix that is ``split_bits`` bits longer."""
    prefixes_by_free_bits = defaultdict(list)
    for block in parents:
        prefixes_by_free_bits[block.free_bits].append(
            f"{block.first_group >> block.free_bits}L"
        )
    when_clauses = " ".join(
        f"WHEN shiftright(hash, {free_bits}) IN ({', '.join(prefixes)}) THEN {max(free_bits - split_bits, 0)}"
        for free_bits, prefixes in prefixes_by_free_bits.items()
    )
    matched_df = sizes_df.withColumn("free", F.expr(f"CASE {when_clauses} END")).filter(
        "free IS NOT NULL"
    )
    by_prefix = matched_df.groupBy(F.expr("shiftright(hash, free)"), "free")
    totals = by_prefix.agg(
        F.min("hash"), F.max("hash"), F.sum("size"), F.count("*")
    ).toArrow()
    _, free_bits, *aggregates = (column.to_pylist() for column in totals.columns)
    return list(map(_HashBlock, *aggregates, free_bits))


def _refine_block_layout(
    sizes_df: DataFrame, num_shards: int, blocks_per_pass: int
) -> _BlockLayout:
    resolved = []
    parents = [_HashBlock(0, 2**_GROUP_BITS - 1, 0, 0, _GROUP_BITS)]
    while parents:
        split_bits = max(
            (blocks_per_pass // len(parents)).bit_length() - 1, _MIN_BITS_PER_PASS
        )
        layout = _BlockLayout(
            sorted([*resolved, *_split_blocks(sizes_df, parents, split_bits)])
        )
        split_indices = layout.doubtful_blocks(num_shards)
        parents = [layout.blocks[i] for i in split_indices]
        resolved = [
            block for i, block in enumerate(layout.blocks) if i not in split_indices
        ]
    return layout


def _find_shard_and_slot(
    row_number: Column, starts: Sequence[tuple[int, int]]
) -> Column:
    """Map a row number to its shard and slot by binary search over each shard's first row number."""
    if len(starts) == 1:
        [(shard, first_row)] = starts
        return F.struct(
            F.lit(shard).alias("shard"), (row_number - first_row).alias("slot")
        )
    mid = len(starts) // 2
    left = _find_shard_and_slot(row_number, starts[:mid])
    right = _find_shard_and_slot(row_number, starts[mid:])
    return F.when(row_number < starts[mid][1], left).otherwise(right)


def assign_shards(
    documents: DataFrame,
    shards: int,
    keep: Sequence[str] | None = None,
    row_overhead: int = 16,
    blocks_per_pass: int = 2**14,
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and consecutive ``slot`` within that shard.

    The size is the text's UTF-8 byte length plus a positive ``row_overhead``. The assignment minimizes
    the largest shard over all contiguous partitions of the groups. A group that exceeds the capacity of
    the other shards gets its own shard, and trailing shards are empty if there are fewer groups than
    shards. ``keep`` selects the input columns to return, which can avoid shuffling the text.

    Null and empty texts form one group, and duplicate rows share a group. Slots are ordered by group and
    then ``doc_id``, nulls first. They are numbered using range partitioning, so no single task has to
    process a whole shard or skewed group. Column name conflicts and empty tables follow the package's
    conventions.
    """
    if shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be positive")
    output_cols = ("size", "shard", "slot")
    keep_cols = [
        column
        for column in keep or documents.columns
        if column.lower() not in output_cols
    ]
    group_col, tie_col, position_col = (
        unique_column_name(documents, name) for name in ("_group", "_tie", "_position")
    )
    sized_df = materialize(
        documents.select(
            *map(quoted, keep_cols),
            (F.octet_length(text_or_empty()).cast("long") + row_overhead).alias("size"),
            F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - _GROUP_BITS).alias(
                group_col
            ),
            F.col("doc_id").alias(tie_col),
        )
    )
    layout = _refine_block_layout(
        sized_df.select(F.col(group_col).alias("hash"), "size"), shards, blocks_per_pass
    )
    row_offsets = [0, *accumulate(block.rows for block in layout.blocks)]
    starts = [
        (shard, row_offsets[layout.block_at(cut)])
        for shard, cut in enumerate(layout.even_cuts(shards)[:-1])
    ]
    numbered_df = add_row_numbers(
        sized_df, [group_col, tie_col], position_col, keep=[*keep_cols, "size"]
    )
    release_materialized(sized_df)
    assignment = _find_shard_and_slot(F.col(position_col), starts)
    return numbered_df.withColumns(
        {"shard": assignment["shard"], "slot": assignment["slot"]}
    ).drop(position_col)


def write_shards(documents: DataFrame, path: str, shards: int) -> DataFrame:
    """Write the documents as Parquet partitioned by shard, and return the table read back from ``path``."""
    return write_table(assign_shards(documents, shards), path, ["shard"])
