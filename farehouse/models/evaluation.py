"""Time-based train/test splitting and error reporting against a baseline."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from farehouse.storage import materialize, write_table

log = logging.getLogger(__name__)


def split_by_time(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips into pickups before ``cutoff`` and the rest, materializing first so cleaning runs only once."""
    materialized_df = materialize(trips)
    before_cutoff = f"pickup_time < TIMESTAMP_NTZ '{cutoff}'"
    return materialized_df.filter(before_cutoff), materialized_df.filter(
        f"NOT {before_cutoff}"
    )


def report_errors(
    predictions_df: DataFrame,
    metric: str,
    model_loss: str,
    baseline_loss: str,
    base_path: str,
) -> None:
    """Write the mean model and baseline losses to ``base_path/errors`` and log them."""
    errors_df = predictions_df.selectExpr(
        f"'{metric}' AS metric",
        "count(*) AS test_rows",
        f"double(avg({model_loss})) AS model_error",
        f"double(avg({baseline_loss})) AS baseline_error",
    )
    written_df = write_table(errors_df, f"{base_path}/errors")
    if log.isEnabledFor(logging.INFO):
        log.info("%s over %d test rows: model %s, baseline %s", *written_df.first())
