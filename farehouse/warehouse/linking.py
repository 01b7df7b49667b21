"""Migrate a stored trip dimension from zone names to location ids, using only unambiguous matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.storage import run_concurrently, write_table

# Location id column for each side of a trip.
_ZONE_ID_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}
LINK_COLUMNS = [
    name
    for side, id_column in _ZONE_ID_COLUMNS.items()
    for name in (f"{side}_location", f"{side}_match", id_column, f"{side}_borough")
]


def _build_zone_name_lookup(locations: DataFrame) -> DataFrame:
    """Return one row per zone name, with its candidate ids and their borough if it is unambiguous."""
    return locations.groupBy(F.col("zone").alias("name")).agg(
        F.expr("sort_array(collect_set(locationid)) AS candidates"),
        F.expr("IF(min(borough) = max(borough), min(borough), NULL) AS borough"),
    )


def link_zones(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each side's location id, borough and match status: ``unique``, ``ambiguous``, ``unknown`` or ``missing``.

    Names must match exactly, and an id is assigned only if the name maps to a single id. No rows are dropped
    or duplicated.
    """
    for side, id_column in _ZONE_ID_COLUMNS.items():
        match_expr = (
            f"CASE WHEN coalesce({side}_location, '') = '' THEN 'missing' WHEN candidates IS NULL THEN 'unknown' "
            "WHEN size(candidates) = 1 THEN 'unique' ELSE 'ambiguous' END"
        )
        trips = trips.join(
            _build_zone_name_lookup(locations),
            F.expr(f"{side}_location = name"),
            "left",
        ).selectExpr(
            *trips.columns,
            f"{match_expr} AS {side}_match",
            f"IF(size(candidates) = 1, candidates[0], NULL) AS {id_column}",
            f"borough AS {side}_borough",
        )
    return trips


def find_unlinked_names(linked_trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the unknown and ambiguous zone names with their candidate ids and pickup and dropoff row counts."""
    side_structs = ", ".join(
        f"struct('{side}' AS side, {side}_location AS name, {side}_match AS match)"
        for side in _ZONE_ID_COLUMNS
    )
    return (
        linked_trips.selectExpr(f"inline(array({side_structs}))")
        .filter("match IN ('unknown', 'ambiguous')")
        .groupBy("name", "match")
        .agg(
            *[
                F.expr(f"count_if(side = '{side}') AS {side}_rows")
                for side in _ZONE_ID_COLUMNS
            ]
        )
        .join(_build_zone_name_lookup(locations).drop("borough"), "name", "left")
        .withColumn("candidates", F.expr("coalesce(candidates, array())"))
    )


def migrate(trips: DataFrame, locations: DataFrame, base_path: str) -> DataFrame:
    """Write ``linked_trips`` and ``unlinked_names`` under ``base_path``, and return the trips read back from storage."""
    linked_trips = write_table(
        link_zones(trips, locations), f"{base_path}/linked_trips"
    )
    source_count, linked_count, _ = run_concurrently(
        trips.sparkSession,
        trips.count,
        linked_trips.count,
        lambda: write_table(
            find_unlinked_names(linked_trips, locations), f"{base_path}/unlinked_names"
        ),
    )
    if source_count != linked_count:
        raise RuntimeError(
            f"{base_path}/linked_trips has {linked_count} rows, but the original has {source_count}"
        )
    return linked_trips
