import random
import zlib
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from farehouse.llm import queries
from farehouse.llm.sharding import assign_shards, write_shards
from tests.llm.samples import (
    make_documents_df,
    preserves_colliding_columns,
    make_edge_case_documents_df,
)


def collect_validated_shards(rows: list) -> dict[int, list]:
    """Group rows by shard in slot order, asserting that slots are contiguous and identical texts share a shard."""
    shards = defaultdict(list)
    shard_ids_by_text = defaultdict(set)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
        shard_ids_by_text[row.text or ""].add(row.shard)
    assert all(len(shard_ids) == 1 for shard_ids in shard_ids_by_text.values())
    return shards


def compute_optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    @cache
    def minimize_max_size(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), minimize_max_size(end, remaining_shards - 1))
            for end in range(start, len(sizes) + 1)
        )

    return minimize_max_size(0, num_shards)


@pytest.mark.parametrize(("copies", "blocks_per_pass"), [(0, 2**14), (0, 4), (80, 4)])
def test_max_shard_size_is_optimal_for_contiguous_partitioning(
    spark, copies, blocks_per_pass
):
    rng = random.Random(copies)
    texts = [f"{n} " + "é" * int(rng.paretovariate(1.5) * 20) for n in range(150)] + [
        "a hot text " * 5
    ] * copies
    rows = assign_shards(
        make_documents_df(spark, dict(enumerate(texts))),
        7,
        blocks_per_pass=blocks_per_pass,
    ).collect()
    shards = collect_validated_shards(rows)
    group_sizes = defaultdict(int)
    for row in (row for shard in shards.values() for row in shard):
        group_sizes[row.text] += len(row.text.encode()) + 16
    assert len(rows) == len(texts) and list(shards) == list(range(7))
    max_shard_size = max(sum(row.size for row in shard) for shard in shards.values())
    assert max_shard_size == compute_optimal_max_shard_size([*group_sizes.values()], 7)


def test_query_assigns_every_document_to_a_shard(spark, small_dir, small_texts):
    rows = queries.balanced_shards(spark, small_dir).collect()
    encoded = {doc_id: text.encode() for doc_id, text in small_texts.items()}
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded.items()
    }
    assert {row.shard for row in rows} == set(range(40))
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}


def test_handles_edge_cases_and_fewer_groups_than_shards(spark):
    rows = assign_shards(
        make_edge_case_documents_df(spark).withColumn("shard", F.lit("old")), 9
    ).collect()
    assert preserves_colliding_columns(rows)
    assert sorted(map(len, collect_validated_shards(rows).values())) == [1, 1, 1, 2, 3]
    assert assign_shards(make_documents_df(spark, {}), 3).collect() == []


def test_shards_are_written_as_partition_directories(spark, tmp_path):
    written_df = write_shards(
        make_documents_df(spark, {n: f"text {n}" for n in range(9)}), str(tmp_path), 3
    )
    assert [
        len(shard) for shard in collect_validated_shards(written_df.collect()).values()
    ] == [3, 3, 3]
    assert sorted(path.name for path in tmp_path.glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
