"""Helpers for assigning document keys and joining results back to documents without data skew."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from farehouse.operators.ordered import add_row_numbers

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Maximum number of ids to broadcast (8 MB of values).
_BROADCAST_IDS = 1_000_000
# Any key outside the top N holds less than 1/N of the rows. Also caps the number of salts per key.
_MAX_HOT_KEYS = 2048
_ROWS_PER_SALT = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so its lambdas don't recompute it for every element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unique_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    name = unique_column_name(rows, "_result")
    rows = rows.withColumn(name, struct_col)
    return rows.withColumns(
        {field: rows[name][field] for field in rows.schema[name].dataType.names}
    ).drop(name)


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique, order-preserving bigint ``key`` column."""

    rows: DataFrame
    key: str

    @classmethod
    def of(cls, documents: DataFrame) -> "Corpus":
        """Key by ``doc_id`` if it is a unique, non-null integer. Otherwise add row numbers and materialize."""
        key = unique_column_name(documents, "_key")
        if isinstance(documents.schema["doc_id"].dataType, IntegralType):
            if (
                documents.groupBy("doc_id")
                .count()
                .filter("count > 1 OR doc_id IS NULL")
                .isEmpty()
            ):
                return cls(documents.withColumn(key, F.col("doc_id").cast("long")), key)
        return cls(
            add_row_numbers(
                documents, [F.col("doc_id").asc_nulls_last(), text_or_empty()], key
            ),
            key,
        )

    @property
    def texts(self) -> DataFrame:
        """The key as ``row``, plus ``doc_id`` and a non-null ``text``."""
        return self.rows.select(
            F.col(self.key).alias("row"), "doc_id", text_or_empty().alias("text")
        )

    def annotate(
        self, facts: DataFrame, build_result: Callable[[Column], Column]
    ) -> DataFrame:
        """Left join ``facts`` to the documents and add the fields of the struct returned by ``build_result``.

        ``build_result`` receives the matching row of ``facts`` as a struct, or null if there is no match.
        """
        name = unique_column_name(self.rows, "_facts")
        struct_df = facts.select(
            F.col("row").alias(self.key),
            F.struct(*facts.drop("row").columns).alias(name),
        )
        # Never broadcast facts: it grows with the corpus and can be far larger than its size on disk.
        joined_df = self.rows.join(struct_df.hint("merge"), self.key, "left")
        return with_struct_fields(joined_df, build_result(F.col(name))).drop(
            self.key, name
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the documents whose key is not in the ``row`` column of the materialized ``excluded_df``."""
        ids = broadcast_ids_if_small(excluded_df.select(F.col("row").alias(self.key)))
        return self.rows.join(ids, self.key, "left_anti").drop(self.key)


def broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Count a materialized bigint column and hint a broadcast join if it is small, else a sort-merge join."""
    return F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids.hint("merge")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count: str,
    salt_by: Column,
) -> DataFrame:
    """Inner join ``rows`` to a materialized lookup table, salting hot keys to avoid skew.

    ``lookup_df`` has one row per key, and its ``count`` column holds the number of rows with that key.
    Rows with a hot key are salted by a hash of ``salt_by``, and their lookup row is replicated for each salt.
    """
    num_salts = F.least(
        F.ceil(F.col(count) / _ROWS_PER_SALT), F.lit(_MAX_HOT_KEYS)
    ).cast("int")
    hot_keys = (
        lookup_df.filter(F.col(count) > _ROWS_PER_SALT)
        .orderBy(F.desc(count), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    salt_counts = F.broadcast(hot_keys.select(*keys, num_salts.alias("_ways")))
    num_salts = F.coalesce("_ways", F.lit(1))
    left = rows.join(salt_counts, list(keys), "left").withColumn(
        "_salt", F.pmod(F.hash(salt_by), num_salts)
    )
    right = lookup_df.join(salt_counts, list(keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return left.drop("_ways").join(right.drop("_ways"), [*keys, "_salt"]).drop("_salt")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files as soon as each action ends, instead of waiting for garbage collection."""
    return session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")
