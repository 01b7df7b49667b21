"""Prefix-free parsing (Boucher et al., 2019): encode a corpus as a phrase dictionary and a parse of phrase ranks.

A *trigger* is a window of bytes whose rolling hash falls in a small fraction of its range. Triggers split each text
into phrases, and adjacent phrases overlap by one trigger. Splits are content-defined, so a repetitive corpus has few
distinct phrases. No phrase suffix that ends in a trigger is a prefix of another, so two suffixes of the corpus
are ordered by the phrase suffixes that they start with, and ties are broken by the rest of the parse.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.llm.arrays import iter_chunks, offsets, sliding_hashes
from farehouse.llm.corpus import session_setting, get_shuffle_partitions
from farehouse.sources.buckets import MAX_BUCKETS, materialize_bucketed
from farehouse.storage import materialize

_SLAB_BYTES = 2**21
_HASH_BASE = np.uint32(0x9E3779B1)
_PHRASE_SCHEMA = "phrase binary, row long, at long"
# A global rank packs the id of the first sort partition containing the phrase with its local rank there.
_GLOBAL_RANK_SQL = "shiftleft(bigint(task), 32) + local_rank"
_RANK_SCHEMA = "local_rank long, is_new boolean, edges array<binary>"


class ParsedCorpus(NamedTuple):
    """The dictionary and the parse, both views of the materialized ``stored`` table.

    Attributes:
        dictionary: One row per distinct ``phrase``, with its ``rank`` and the ``row`` and byte offset (``at``) of its
            first occurrence. Phrases are deduplicated on all their bytes, but ranked by the first ``depth`` bytes.
            Ranks are increasing but not consecutive. Rows are bucketed by ``task``, the partition that ranked them.
        parse: One row per phrase occurrence, with its ``row``, ``at``, ``size`` and ``rank``, an ``is_first`` flag for
            the first occurrence of that rank, and a hash of its leading ``trigger``.
    """

    dictionary: DataFrame
    parse: DataFrame
    stored: DataFrame

    def with_phrases(self, rows: DataFrame) -> DataFrame:
        """Join the dictionary to rows with distinct ``rank``. ``allow_subset_key_bucket_joins`` avoids shuffling it."""
        keyed_rows = rows.withColumn("task", F.expr("int(rank >> 32)")).hint("merge")
        return self.dictionary.join(keyed_rows, ["task", "rank"])


def allow_subset_key_bucket_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow bucketed joins when a table is bucketed on only a subset of the join keys."""
    return session_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


@dataclass(frozen=True)
class PrefixFreeParser:
    """A parser with triggers of ``width`` bytes, about ``spacing`` apart. Suffixes are ordered by ``depth`` bytes."""

    width: int
    spacing: int
    depth: int

    def triggers(self, data: bytes) -> np.ndarray:
        """Return the start offset of each trigger."""
        positions = [np.zeros(0, np.int64)]
        for slab_start in range(0, len(data) - self.width + 1, _SLAB_BYTES):
            slab = data[slab_start : slab_start + _SLAB_BYTES + self.width - 1]
            # Hashing differences maps a run of one repeated byte to zero, so the run isn't split at every byte.
            hashes = sliding_hashes(
                slab, self.width, lambda left, right: (left - right) * _HASH_BASE
            )
            positions.append(
                slab_start + np.flatnonzero(~hashes <= (2**32 - 1) // self.spacing)
            )
        return np.concatenate(positions)

    def _phrases(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                joined, bounds = b"".join(texts), offsets(map(len, texts))
                splits = self.triggers(joined)
                splits = splits[
                    splits + self.width
                    <= bounds[np.searchsorted(bounds, splits, "right")]
                ]
                starts = np.union1d(splits, bounds[:-1])
                text_indices = np.searchsorted(bounds, starts, "right") - 1
                stops = np.minimum(
                    np.append(starts[1:], len(joined)) + self.width,
                    bounds[text_indices + 1],
                )
                phrases = [
                    joined[start:stop]
                    for start, stop in zip(starts.tolist(), stops.tolist())
                ]
                positions = {
                    "row": batch["row"][rows].take(text_indices),
                    "at": starts - bounds[text_indices],
                }
                yield pa.record_batch({"phrase": phrases} | positions)

    def parse(self, texts: DataFrame) -> ParsedCorpus:
        """Parse the binary ``text`` of each ``row``, skipping texts under ``depth`` bytes. The text is shuffled once.

        A single range sort groups equal phrases, earliest first. The partition key includes the position, so a very
        frequent phrase spreads over many partitions instead of causing skew; its ranks are reconciled afterwards.
        """
        phrases = texts.filter(F.length("text") >= self.depth).mapInArrow(
            self._phrases, _PHRASE_SCHEMA
        )
        # Spark samples the range partition keys, so use a prefix and a hash rather than the full phrase.
        phrase_keys = F.substring("phrase", 1, self.depth), F.xxhash64("phrase")
        num_partitions = get_shuffle_partitions(texts.sparkSession)
        partitioned = phrases.repartitionByRange(
            num_partitions, *phrase_keys, "row", "at"
        )
        sorted_phrases = partitioned.sortWithinPartitions(
            *phrase_keys, "phrase", "row", "at"
        ).selectExpr(
            "spark_partition_id() AS task",
            "row",
            "at",
            "length(phrase) AS size",
            f"xxhash64(substring(phrase, 1, {self.width})) AS trigger",
            "phrase",
        )
        locally_ranked = sorted_phrases.mapInArrow(
            _rank_phrases,
            f"{sorted_phrases.schema.toNullable().toDDL()}, {_RANK_SCHEMA}",
        )
        stored = materialize_bucketed(
            locally_ranked, "task", min(2 * num_partitions, MAX_BUCKETS)
        )
        # The boundary ranks are small enough to broadcast: one row per sort partition.
        ranked = stored.join(
            F.broadcast(materialize(_find_boundary_ranks(stored))), "task"
        ).filter("row IS NOT NULL")
        carried_rank = F.expr("IF(local_rank = 1, carried, NULL)")
        rank = F.coalesce(carried_rank, F.expr(_GLOBAL_RANK_SQL))
        is_first = F.col("is_new") & carried_rank.isNull()
        ranked = ranked.withColumns({"rank": rank, "is_first": is_first})
        return ParsedCorpus(
            ranked.filter("is_first").select("rank", "phrase", "row", "at", "task"),
            ranked.select("row", "at", "size", "rank", "is_first", "trigger"),
            stored,
        )


def _rank_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dense-rank a partition's sorted phrases from 1, keeping the bytes of first occurrences only. A final summary
    row, with a null position, holds the partition's last rank and, as ``edges``, its first and last phrase.
    """
    edges, last_rank = [], 0
    for batch in filter(len, batches):
        phrases = batch["phrase"]
        previous_phrases = pa.concat_arrays(
            [pa.array(edges[1:] or [b""], phrases.type), phrases[:-1]]
        )
        is_new = pc.not_equal(phrases, previous_phrases)
        ranks = last_rank + np.cumsum(is_new.to_numpy(zero_copy_only=False))
        edges = [edges[0] if edges else phrases[0].as_py(), phrases[-1].as_py()]
        last_rank = ranks[-1]
        rank_columns = {
            "local_rank": ranks,
            "is_new": is_new,
            "edges": pa.nulls(len(batch), pa.list_(phrases.type)),
        }
        input_columns = dict(zip(batch.schema.names, batch.columns)) | {
            "phrase": pc.if_else(is_new, phrases, None)
        }
        yield (ranked := pa.record_batch(input_columns | rank_columns))
    if edges:
        summary = {
            "task": ranked["task"][0].as_py(),
            "local_rank": last_rank,
            "edges": edges,
        }
        yield pa.RecordBatch.from_pylist([summary], ranked.schema)


def _find_boundary_ranks(stored: DataFrame) -> DataFrame:
    """Return the rank ``carried`` over to each partition's first phrase, if the previous partition ends with it."""
    task_window = Window.orderBy("task")
    summaries = stored.filter("row IS NULL").withColumn(
        "before", F.lag(F.col("edges")[1]).over(task_window)
    )
    last_new_rank = F.expr(
        f"IF(edges[0] = before AND local_rank = 1, NULL, {_GLOBAL_RANK_SQL})"
    )
    previous_rank = F.last(last_new_rank, ignorenulls=True).over(
        task_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return summaries.select(
        "task", F.when(F.expr("edges[0] = before"), previous_rank).alias("carried")
    )
