"""Parse zone lookup exports and build the zone history and current location dimension from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse import storage
from farehouse.functions.values import is_valid_sql
from farehouse.operators import incremental
from farehouse.operators.frames import repartition_if_small, union_all
from farehouse.schemas import LOCATIONS_SCHEMA
from farehouse.sources import columnar_json
from farehouse.warehouse.zones import ATTRIBUTE_COLUMNS

# JSON keys of an export, in the same order as the lookup's columns.
JSON_KEYS = ("LocationID", "Borough", "Zone", "service_zone", "latitude", "longitude")

_STATE_STRUCT_SQL = f"struct({', '.join(ATTRIBUTE_COLUMNS)})"


def rows(exports_df: DataFrame) -> DataFrame:
    """Explode each valid export into one lookup row per ``row_label``, keeping incomplete and duplicate rows."""
    return columnar_json.explode_documents(
        repartition_if_small(exports_df, exports_df, "export_id"),
        dict(zip(JSON_KEYS, LOCATIONS_SCHEMA)),
        keep=["export_id", "exported_at"],
    )


def parse_complete_rows(exports_df: DataFrame) -> DataFrame:
    return rows(exports_df).filter(
        " AND ".join(is_valid_sql(field) for field in LOCATIONS_SCHEMA)
    )


def quarantine_invalid_exports(exports_df: DataFrame, path: str) -> DataFrame:
    """Write unparseable exports to ``path`` in full so the sender can fix them."""
    return storage.write_table(columnar_json.find_invalid_documents(exports_df), path)


def get_latest_valid_export(exports_df: DataFrame) -> DataFrame:
    """Return the latest valid export, breaking ties by highest ID. The result is empty if none is valid."""
    valid_df = exports_df.filter(
        f"{columnar_json.parse_document_sql('content')} IS NOT NULL"
    )
    return valid_df.orderBy(F.desc("exported_at"), F.desc("export_id")).limit(1)


def extract_zone_snapshots(exports_df: DataFrame) -> DataFrame:
    """Return one snapshot per zone and export time, as a ``state`` struct with its source ``export_id``.

    Ties are broken by the highest export ID, then by the zone's lowest-sorting row within that export.
    """
    return (
        parse_complete_rows(exports_df)
        .groupBy("locationid", "exported_at")
        .agg(
            F.expr(
                f"min(struct(~export_id AS reversed_id, {_STATE_STRUCT_SQL} AS state)) AS said"
            )
        )
        .selectExpr(
            "locationid", "exported_at", "~said.reversed_id AS export_id", "said.state"
        )
    )


def history(exports_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each zone: versions numbered from 1, with their validity periods.

    Runs of identical snapshots are found within each day. One summary row per zone and day then determines
    whether the day's first run continues from the previous day, so no window spans all of a zone's snapshots.
    """
    intraday_window = Window.partitionBy("locationid", "day").orderBy("exported_at")
    state_changed = ~F.col("state").eqNullSafe(F.lag("state").over(intraday_window))
    runs_df = storage.materialize(
        extract_zone_snapshots(exports_df)
        .withColumn("day", F.to_date("exported_at"))
        .withColumns(
            {
                "changed": state_changed.cast("int"),
                "next_at": F.lead("exported_at").over(intraday_window),
            }
        )
        .withColumn("run", F.sum("changed").over(intraday_window))
        .groupBy("locationid", "day", "run")
        .agg(
            F.expr("first(state) AS state"),
            F.expr("min(exported_at) AS valid_from"),
            F.expr("max_by(next_at, exported_at) AS valid_to"),
            F.expr("count(*) AS observations"),
        )
    )
    zone_window = Window.partitionBy("locationid").orderBy("day")
    continues_previous_day = (
        F.col("opening").eqNullSafe(F.lag("closing").over(zone_window)).cast("int")
    )
    daily_summary_df = (
        runs_df.groupBy("locationid", "day")
        .agg(
            F.expr("min_by(state, run) AS opening"),
            F.expr("max_by(state, run) AS closing"),
            F.expr("max(run) AS runs"),
            F.expr("min(valid_from) AS opens_at"),
        )
        .withColumn("new_versions", F.col("runs") - continues_previous_day)
        .select(
            "locationid",
            "day",
            (F.sum("new_versions").over(zone_window) - F.col("runs")).alias("before"),
            F.lead("opens_at").over(zone_window).alias("next_day_at"),
        )
    )
    return (
        runs_df.join(daily_summary_df, ["locationid", "day"])
        .groupBy("locationid", F.expr("int(before + run) AS version_no"))
        .agg(
            F.expr("first(state) AS state"),
            F.expr("min(valid_from) AS valid_from"),
            F.expr("max_by(coalesce(valid_to, next_day_at), valid_from) AS valid_to"),
            F.expr("sum(observations) AS observations"),
        )
        .select(
            "locationid",
            "version_no",
            "state.*",
            "valid_from",
            "valid_to",
            "observations",
        )
    )


def merge_exports(
    initial_zones_df: DataFrame, exports_df: DataFrame, path: str
) -> DataFrame:
    """Upsert exports into the location dimension at ``path``, seeding it from ``initial_zones_df`` on the first run.

    Each row tracks its source export and is overwritten only by a later one, so the merge is
    idempotent and order-independent. ``status`` compares each row with its initial state.
    """
    spark = initial_zones_df.sparkSession
    seed_df = initial_zones_df.selectExpr(
        "*",
        "bigint(NULL) AS export_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS exported_at",
        f"{_STATE_STRUCT_SQL} AS initial",
    )
    incremental.resume_staged_overwrite(spark, path, seed_df.schema)
    table_exists = storage.is_write_complete(spark, path)
    current_df = (
        storage.read_table(spark, path, seed_df.schema) if table_exists else seed_df
    )
    # One sort key ranks both exports and the rows within them, so each map task emits a single row per zone.
    latest_state_sql = (
        "min(struct(export_id IS NULL, TIMESTAMP_NTZ '2000-01-01' - exported_at, ~export_id, "
        f"{_STATE_STRUCT_SQL} AS state, export_id, exported_at)) AS last"
    )
    merged_df = (
        union_all([current_df, parse_complete_rows(exports_df)])
        .groupBy("locationid")
        .agg(F.expr(latest_state_sql), F.expr("max(initial) AS initial"))
        .select(
            "locationid",
            "last.state.*",
            "last.export_id",
            "last.exported_at",
            "initial",
        )
    )
    incremental.overwrite_via_staging(merged_df, path)
    return storage.read_table(spark, path, seed_df.schema).selectExpr(
        *LOCATIONS_SCHEMA.names,
        "export_id",
        f"CASE WHEN initial IS NULL THEN 'new' WHEN initial = {_STATE_STRUCT_SQL} THEN 'same' "
        "ELSE 'changed' END AS status",
    )
