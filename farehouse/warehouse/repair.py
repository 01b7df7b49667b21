"""Repair stored star tables that have duplicate, conflicting or orphaned trip ids."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.frames import union_with_labels
from farehouse.sources.versions import DraftVersion, VersionedTables
from farehouse.storage import materialize, release_materialized, run_concurrently
from farehouse.warehouse import star


def _compare_rows_by_trip_id(table: DataFrame) -> DataFrame:
    """Return each trip id's minimum row as ``row``, and whether all of its rows are identical as ``agree``."""
    row_expr = (
        f"struct({', '.join(name for name in table.columns if name != 'tripid')})"
    )
    return (
        table.filter("tripid IS NOT NULL")
        .groupBy("tripid")
        .agg(
            F.expr(f"min({row_expr}) AS row"),
            F.expr(f"min({row_expr}) <=> max({row_expr}) AS agree"),
        )
    )


def get_conflict_free_rows(table: DataFrame) -> DataFrame:
    """Return one row for each trip id whose rows are all identical, so that joins on the id are one-to-one."""
    return _compare_rows_by_trip_id(table).filter("agree").select("tripid", "row.*")


def _find_invalid_trip_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the invalid trip ids with a reason. A missing ``trips`` row is expected when a zone is unknown."""
    reason_expr = (
        "CASE WHEN NOT bool_and(agree) THEN 'conflict' WHEN count_if(role = 'payments') = 0 THEN 'no_payment' "
        "WHEN count_if(role = 'admin') = 0 THEN 'no_admin' END"
    )
    return (
        union_with_labels(
            {
                name: _compare_rows_by_trip_id(df).drop("row")
                for name, df in tables.items()
            },
            "role",
        )
        .groupBy("tripid")
        .agg(F.expr(f"{reason_expr} AS outcome"))
        .filter("outcome IS NOT NULL")
    )


def _classify_rows(table: DataFrame, faulty: DataFrame) -> DataFrame:
    """Return a table's distinct rows with their occurrence count (``copies``) and ``outcome``."""
    return materialize(
        table.groupBy(*table.columns)
        .agg(F.count("*").alias("copies"))
        .join(faulty, "tripid", "left")
        .withColumn(
            "outcome", F.expr("IF(tripid IS NULL, 'no_id', coalesce(outcome, 'kept'))")
        )
    )


def repair_tables(tables: Mapping[str, DataFrame], base_path: str) -> DataFrame:
    """Publish ``payments``, ``trips`` and ``admin`` as one bucketed version in which they pass the key checks.

    Identical rows are deduplicated. Rows with a null id, and all rows of an id that conflicts in any
    table or lacks its payment or admin row, go to ``<table>_quarantine`` with the reason in ``outcome``.
    Returns the number of original rows and of distinct rows written, per table and outcome.
    """
    return _repair_into(
        star.create_amendment_draft(
            VersionedTables(tables["payments"].sparkSession, base_path), "repair"
        ),
        tables,
    )


def repair_published(spark: SparkSession, base_path: str) -> DataFrame:
    """Repair the current version like ``repair_tables``, without disrupting readers. A rollback undoes the repair."""
    versions = VersionedTables(spark, base_path)
    draft = star.create_amendment_draft(
        versions, f"repair version {versions.open().number}"
    )
    return _repair_into(draft, {name: draft[name] for name in star.LAYOUTS})


def _repair_into(draft: DraftVersion, tables: Mapping[str, DataFrame]) -> DataFrame:
    invalid_ids = materialize(_find_invalid_trip_ids(tables))
    tasks = [partial(_classify_rows, df, invalid_ids) for df in tables.values()]
    classified_tables = dict(
        zip(tables, run_concurrently(invalid_ids.sparkSession, *tasks))
    )
    valid_tables = {
        name: df.filter("outcome = 'kept'").select(*tables[name].columns)
        for name, df in classified_tables.items()
    }
    quarantine_tables = {
        f"{name}_quarantine": df.filter("outcome <> 'kept'")
        for name, df in classified_tables.items()
    }
    draft.write(valid_tables | quarantine_tables, star.LAYOUTS)
    draft.commit()
    release_materialized(invalid_ids)
    return (
        union_with_labels(
            {
                name: df.select("outcome", "copies")
                for name, df in classified_tables.items()
            }
        )
        .groupBy("table_name", "outcome")
        .agg(F.sum("copies").alias("stored_rows"), F.count("*").alias("written_rows"))
    )
