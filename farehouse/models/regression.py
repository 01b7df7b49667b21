"""Predict a trip's duration, payment type and party size.

All three are linear models over numeric and target-encoded categorical features. Encoding replaces a
zone or an hour with its smoothed mean target, so the fitted model stays small, an unseen zone gets
the overall mean, and training takes a fixed number of passes regardless of the number of trips.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from farehouse.codes import CARD, CASH
from farehouse.functions.times import DURATION_S
from farehouse.models.evaluation import report_errors, split_by_time
from farehouse.storage import run_concurrently, write_table
from farehouse.warehouse.trips import (
    IS_PLAUSIBLE,
    MAX_DURATION_S,
    MAX_MILES,
    MIN_DURATION_S,
)

# Target-encoding smoothing: the trip count at which a category's mean and the overall mean have equal weight.
_SMOOTHING = 20.0
_RIDGE_PENALTY = 1e-6

_CLAMPED_MILES_SQL = f"least(greatest(distance, 0.05), {MAX_MILES})"

# SQL expressions for the features available to the models.
NUMERIC_FEATURES = {
    "log_miles": f"ln({_CLAMPED_MILES_SQL})",
    "log_miles_squared": f"pow(ln({_CLAMPED_MILES_SQL}), 2)",
    "soft_log_miles": f"ln(1 + {_CLAMPED_MILES_SQL})",
    "log_fare": "ln(1 + least(abs(fare_amount), 500))",
}
CATEGORICAL_FEATURES = {
    "hour_and_weekend": "hour(pickup_time) + IF(weekday(date(pickup_time)) >= 5, 24, 0)",
    "weekday": "weekday(date(pickup_time))",
    "pickup_zone": "pulocationid",
    "dropoff_zone": "dolocationid",
    "vendor": "vendorid",
}
# These ids can be arbitrary integers, so they are mapped to dense indices before encoding.
_ID_FEATURES = ("pickup_zone", "dropoff_zone", "vendor")


@dataclass(frozen=True)
class TripModel:
    """Specification of a model's target, eligible trips and features.

    Attributes:
        eligible: SQL filter for the trips that the model applies to.
        outcome: SQL expression for the target, stored in the examples' ``outcome`` column.
        truth: SQL expression for the ground-truth column in the results.
        output: Name of the prediction column.
        numbers: Feature names from ``NUMERIC_FEATURES``.
        categories: Feature names from ``CATEGORICAL_FEATURES``.
        label: SQL expression for the training label.
        encoded: SQL expression averaged per category for target encoding.
        answer: SQL expression that converts the raw ``prediction`` back to the target's scale.
        binary: Whether the target is 0 or 1, in which case the output is a probability.
        metric: Evaluation metric, ``mse`` or ``mae``.
    """

    eligible: str
    outcome: str
    truth: str
    output: str
    numbers: Sequence[str]
    categories: Sequence[str]
    label: str = "outcome"
    encoded: str = "label"
    answer: str = "prediction"
    binary: bool = False
    metric: str = "mse"

    def features(self, trips: DataFrame, *passthrough_exprs: str) -> DataFrame:
        """Select ``passthrough_exprs`` followed by the model's features from clean trips."""
        return trips.selectExpr(
            *passthrough_exprs,
            *[f"double({NUMERIC_FEATURES[name]}) AS {name}" for name in self.numbers],
            *[f"{CATEGORICAL_FEATURES[name]} AS {name}" for name in self.categories],
        )

    def examples(self, trips: DataFrame, *passthrough_exprs: str) -> DataFrame:
        """Select ``passthrough_exprs``, ``outcome`` and the features from eligible trips."""
        return self.features(
            trips.filter(self.eligible),
            *passthrough_exprs,
            f"{self.outcome} AS outcome",
        )

    def fit(self, train_df: DataFrame) -> PipelineModel:
        """Fit the pipeline on examples, which must be materialized and non-empty."""
        encoded_cols = [f"{name}_mean" for name in self.categories]
        index_cols = {
            name: f"{name}_index" for name in self.categories if name in _ID_FEATURES
        }
        indexer = StringIndexer(
            inputCols=list(index_cols),
            outputCols=list(index_cols.values()),
            handleInvalid="keep",
        )
        encoder = TargetEncoder(
            inputCols=[index_cols.get(name, name) for name in self.categories],
            outputCols=encoded_cols,
            labelCol="encoded",
            targetType="continuous",
            smoothing=_SMOOTHING,
            handleInvalid="keep",
        )
        assembler = VectorAssembler(
            inputCols=[*self.numbers, *encoded_cols], outputCol="features"
        )
        if self.binary:
            estimator = LogisticRegression(
                regParam=_RIDGE_PENALTY, maxIter=20, tol=1e-4, family="binomial"
            )
        else:
            # Same least-squares fit as LinearRegression, but avoids its second pass for the training summary.
            estimator = GeneralizedLinearRegression(
                regParam=_RIDGE_PENALTY, family="gaussian"
            )
        stages = [
            *([indexer] if index_cols else []),
            *([encoder] if encoded_cols else []),
            assembler,
            estimator,
        ]
        labelled_df = train_df.selectExpr("*", f"double({self.label}) AS label")
        return Pipeline(stages=stages).fit(
            labelled_df.selectExpr("*", f"{self.encoded} AS encoded")
        )

    def predict(
        self,
        pipeline_model: PipelineModel,
        features_df: DataFrame,
        *passthrough_exprs: str,
    ) -> DataFrame:
        """Return ``passthrough_exprs`` and the prediction for rows produced by ``features`` or ``examples``."""
        predictions_df = pipeline_model.transform(features_df)
        if self.binary:
            predictions_df = predictions_df.withColumn(
                "prediction", vector_to_array("probability")[1]
            )
        return predictions_df.selectExpr(
            *passthrough_exprs, f"double({self.answer}) AS {self.output}"
        )

    def score(self, path: str, trips: DataFrame) -> DataFrame:
        """Add predictions from the model saved at ``path`` to new trips, which may be unlabelled."""
        return self.predict(
            PipelineModel.load(path), self.features(trips, "*"), *trips.columns
        )


# Duration is fitted on a log scale, so congestion effects are multiplicative and the fit targets the median.
# Hours and zones are encoded by pace, so that those with long trips aren't mistaken for slow ones.
DURATION_MODEL = TripModel(
    eligible=IS_PLAUSIBLE,
    outcome=DURATION_S,
    truth="outcome AS duration_s",
    output="predicted_s",
    numbers=["log_miles", "log_miles_squared", "soft_log_miles"],
    categories=["hour_and_weekend", "pickup_zone", "dropoff_zone"],
    label="ln(outcome)",
    encoded="label - soft_log_miles",
    answer=f"least(greatest(exp(prediction), {MIN_DURATION_S}), {MAX_DURATION_S})",
    metric="mae",
)

# Tips are recorded only for card payments, so the tip and total are excluded to avoid target leakage.
CARD_PAYMENT_MODEL = TripModel(
    eligible=f"payment_type IN ({CARD}, {CASH})",
    outcome=f"int(payment_type = {CARD})",
    truth=f"IF(outcome = 1, {CARD}, {CASH}) AS payment_type",
    output="card_probability",
    numbers=["log_miles", "log_fare"],
    categories=["hour_and_weekend", "pickup_zone", "dropoff_zone"],
    binary=True,
)

PARTY_SIZE_MODEL = TripModel(
    eligible="passengers BETWEEN 1 AND 9",
    outcome="passengers",
    truth="outcome AS passengers",
    output="expected_passengers",
    numbers=["log_miles"],
    categories=list(CATEGORICAL_FEATURES),
    answer="least(greatest(prediction, 1), 9)",
)


def save(pipeline_model: PipelineModel, path: str) -> None:
    pipeline_model.write().overwrite().save(path)


def train_and_test(
    model: TripModel,
    trips: DataFrame,
    cutoff: date,
    base_path: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Fit on the trips before ``cutoff`` and predict on the rest.

    Writes ``model``, ``predictions`` and ``errors`` under ``base_path``, and returns the pickup time,
    ``passthrough_cols``, the ground truth and the prediction. The baseline predicts the training
    median for ``mae`` and the training mean for ``mse``. Returns no rows if the training set is empty.
    """
    passthrough_cols = ["pickup_time", *passthrough_cols]
    train_df, test_df = split_by_time(model.examples(trips, *passthrough_cols), cutoff)
    # Targets are integers in a small range, so computing the exact median needs little memory.
    baseline_sql = {"mae": "percentile(outcome, 0.5)", "mse": "avg(outcome)"}[
        model.metric
    ]
    baseline = train_df.selectExpr(baseline_sql).first()[0]
    if baseline is None:
        return test_df.selectExpr(
            *passthrough_cols, model.truth, f"0D AS {model.output}"
        ).limit(0)

    pipeline_model = model.fit(train_df)
    loss_template = {"mae": "abs(outcome - {})", "mse": "pow(outcome - {}, 2)"}[
        model.metric
    ]

    def predict_and_evaluate() -> DataFrame:
        predictions_df = write_table(
            model.predict(
                pipeline_model, test_df, *passthrough_cols, model.truth, "outcome"
            ),
            f"{base_path}/predictions",
        )
        report_errors(
            predictions_df,
            model.metric,
            loss_template.format(model.output),
            loss_template.format(f"{baseline}D"),
            base_path,
        )
        return predictions_df.drop("outcome")

    return run_concurrently(
        trips.sparkSession,
        predict_and_evaluate,
        lambda: save(pipeline_model, f"{base_path}/model"),
    )[0]
