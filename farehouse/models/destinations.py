"""Predict a trip's destination at pickup time.

The model is a lookup table of the most likely destinations per pickup zone. Zone counts are smoothed
with a citywide prior, so rare zones lean on the top citywide destinations and unseen zones fall back to them.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.models.evaluation import report_errors, split_by_time
from farehouse.operators.frames import union_all
from farehouse.storage import materialize, write_table

PREDICTION_COLUMNS = ["guess_1", "guess_2", "guess_3"]

# Weight of the citywide prior, as a pseudo-count of trips per zone.
_CITYWIDE_PRIOR_WEIGHT = 10.0


def fit(train_df: DataFrame) -> DataFrame:
    """Return the top destinations per ``pulocationid``. The null-id row is the fallback for unseen zones."""
    route_counts = materialize(train_df.groupBy("pulocationid", "dolocationid").count())
    total_trips = route_counts.agg(F.sum("count")).first()[0] or 1
    priors_df = route_counts.groupBy("dolocationid").agg(
        (F.sum("count") * (_CITYWIDE_PRIOR_WEIGHT / total_trips)).alias("prior")
    )
    # A destination never observed for a zone can only rank in its top three if it also does citywide.
    top_destinations = (
        priors_df.orderBy(F.desc("prior"), "dolocationid")
        .limit(len(PREDICTION_COLUMNS))
        .collect()
    )
    top_ids_sql = ", ".join(f"{row.dolocationid}L" for row in top_destinations)
    fallback_zone_df = train_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "bigint(NULL) AS pulocationid"
    )
    citywide_candidates = union_all(
        [route_counts.select("pulocationid").distinct(), fallback_zone_df]
    ).selectExpr(
        "pulocationid",
        f"explode(CAST(array({top_ids_sql}) AS ARRAY<BIGINT>)) AS dolocationid",
        "0L AS count",
    )
    rank_window = Window.partitionBy("pulocationid").orderBy(
        F.expr("count + prior").desc(), "dolocationid"
    )
    return (
        union_all([route_counts, citywide_candidates])
        .groupBy("pulocationid", "dolocationid")
        .agg(F.sum("count").alias("count"))
        .join(priors_df, "dolocationid")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {len(PREDICTION_COLUMNS)}")
        .groupBy("pulocationid")
        .agg(
            *[
                F.expr(f"max(IF(place = {i}, dolocationid, NULL)) AS {name}")
                for i, name in enumerate(PREDICTION_COLUMNS, 1)
            ]
        )
    )


def get_fallback_predictions(model: DataFrame) -> list[str]:
    """Return the predictions for unseen zones as SQL literals."""
    row = model.filter("pulocationid IS NULL").select(*PREDICTION_COLUMNS).first() or [
        None
    ] * len(PREDICTION_COLUMNS)
    return ["bigint(NULL)" if zone_id is None else f"{zone_id}L" for zone_id in row]


def predict(model: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the top three predicted destinations to ``trips``, joining on ``pulocationid``."""
    return trips.join(model, "pulocationid", "left").selectExpr(
        *trips.columns,
        *[
            f"coalesce({name}, {fallback}) AS {name}"
            for name, fallback in zip(
                PREDICTION_COLUMNS, get_fallback_predictions(model)
            )
        ],
    )


def train_and_evaluate(trips: DataFrame, cutoff: date, base_path: str) -> DataFrame:
    """Fit on the trips before ``cutoff`` and predict destinations for the rest.

    Writes ``model``, ``predictions`` and ``errors`` under ``base_path``. The baseline always predicts
    the three most frequent destinations in the training set.
    """
    train_df, test_df = split_by_time(
        trips.select("pickup_time", "pulocationid", "dolocationid"), cutoff
    )
    model = write_table(fit(train_df), f"{base_path}/model")
    predictions_df = write_table(predict(model, test_df), f"{base_path}/predictions")
    loss_template = "IF(dolocationid IN ({}), 0, 1)"
    report_errors(
        predictions_df,
        "miss_rate",
        loss_template.format(", ".join(PREDICTION_COLUMNS)),
        loss_template.format(", ".join(get_fallback_predictions(model))),
        base_path,
    )
    return predictions_df
