"""Append-only streaming jobs: clean trips, long trips, delivered files and predictions."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse import storage
from farehouse.models import regression
from farehouse.schemas import CLEAN_TRIP_SCHEMA
from farehouse.streaming.batches import Batch, run_stream
from farehouse.warehouse import trip_files
from farehouse.warehouse.star import LONG_TRIP_MILES
from farehouse.warehouse.trips import (
    RECORD_COLUMNS,
    SUBMISSION_COLUMNS,
    parse_complete_records,
    parse_complete_submissions,
    get_rejected_rows,
    cast_to_clean_schema,
)
from farehouse.warehouse.zones import join_pickup_and_dropoff_zones

_TRIPS_SCHEMA = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in CLEAN_TRIP_SCHEMA
)
_LONG_TRIPS_SCHEMA = (
    "submission_id bigint, pickup_time timestamp_ntz, pickup_location string, "
    "dropoff_location string, distance double, total_amount double"
)
_LEDGER_SCHEMA = "file_id bigint, file_name string, status string, records bigint, accepted bigint, rejected bigint"
_PREDICTIONS_SCHEMA = "submission_id bigint, duration_s bigint, predicted_s double"


def deduplicate_submissions(batch: Batch, table: str, df: DataFrame) -> DataFrame:
    """Append and return unseen submissions. Redeliveries are exact duplicates, so they share a ``received_at``."""
    return batch.admit(table, df, ["submission_id"], "received_at")


def ingest_clean_trips(feed_df: DataFrame, output_path: str) -> DataFrame:
    """Append each clean trip to ``trips`` exactly once, even if it arrives late or repeatedly.

    Incomplete rows are written to ``rejected`` along with the columns that failed validation.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        storage.run_concurrently(
            batch.spark,
            lambda: batch.append(
                "trips",
                cast_to_clean_schema(
                    batch.admit(
                        "seen",
                        parse_complete_records(batch_df),
                        RECORD_COLUMNS,
                        "pickup_time",
                    )
                ),
            ),
            lambda: batch.append("rejected", get_rejected_rows(batch_df)),
        )

    return run_stream(feed_df, output_path, process_batch, "trips", _TRIPS_SCHEMA)


def long_trips(
    feed_df: DataFrame,
    zones_df: DataFrame,
    output_path: str,
    threshold_miles: float = LONG_TRIP_MILES,
) -> DataFrame:
    """Append submissions of long trips between known zones to ``long_trips``, enriched with zone names."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        enriched_df = join_pickup_and_dropoff_zones(
            parse_complete_submissions(batch_df).filter(
                F.col("distance") > threshold_miles
            ),
            zones_df,
            location="zone",
        )
        output_cols = [
            "pickup_time",
            "pickup_location",
            "dropoff_location",
            "distance",
            "total_amount",
        ]
        deduplicate_submissions(
            batch, "long_trips", enriched_df.select(*SUBMISSION_COLUMNS, *output_cols)
        )

    return run_stream(
        feed_df, output_path, process_batch, "long_trips", _LONG_TRIPS_SCHEMA
    )


def ingest_delivered_files(files_df: DataFrame, output_path: str) -> DataFrame:
    """Load each delivered CSV file into ``records`` once, and log its status and row counts in ``ledger``."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch.append(
            "ledger",
            trip_files.load(batch_df, batch.folder("records")).ledger(batch_df),
        )

    return run_stream(files_df, output_path, process_batch, "ledger", _LEDGER_SCHEMA)


def predict_durations(
    feed_df: DataFrame, stored_trips_df: DataFrame, output_path: str
) -> DataFrame:
    """Append a predicted duration for each plausible submission to ``predictions``.

    The first run fits the model on the stored trips and saves it. Later runs load the saved model,
    so predictions are stable across restarts. If there is no training data, the feed is not consumed.
    """
    spark = feed_df.sparkSession
    model = regression.DURATION_MODEL
    model_path = f"{output_path}/model"
    if not storage.exists(spark, f"{model_path}/_SAVED"):
        training_df = storage.materialize(model.examples(stored_trips_df))
        if training_df.isEmpty():
            return storage.no_rows(spark, _PREDICTIONS_SCHEMA)
        regression.save(model.fit(training_df), model_path)
        storage.mark(spark, f"{model_path}/_SAVED")
    fitted_model = PipelineModel.load(model_path)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        features_df = model.examples(
            parse_complete_submissions(batch_df), *SUBMISSION_COLUMNS
        )
        deduplicate_submissions(
            batch,
            "predictions",
            model.predict(fitted_model, features_df, *SUBMISSION_COLUMNS, model.truth),
        )

    return run_stream(
        feed_df, output_path, process_batch, "predictions", _PREDICTIONS_SCHEMA
    )
