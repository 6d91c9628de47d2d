"""Predict trip duration from distance and pickup hour.

The model is a small table of additive effects on log pace (minutes per mile): one per distance
band, since long trips use faster roads, and one per hour, for congestion. Each effect is a median,
so it is robust to outliers from faulty meters. Training aggregates the trips into counts in a
single scan.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.clock import hour_of_day
from starkiln.operators.joins import lookup_join, union_by_name
from starkiln.operators.quantiles import MEDIAN, quantiles_of_counts, value_counts
from starkiln.plans.lake.silver import PICKUP_MONTH, ROUTE, silver_trips
from starkiln.sources.monthly import distinct_months
from starkiln.sources.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)

_BANDS_PER_DOUBLING = 3
_PACE_STEP = 0.005
_OVERALL = "overall"
_BAND = "distance_band"
_HOUR = "hour"


class ModelErrors(NamedTuple):
    """Mean absolute errors in minutes. The baseline applies the median pace to every trip."""

    model: float | None
    baseline: float | None


def train_duration_model(trips: DataFrame, model_path: str) -> None:
    """Fit the model and save it as rows of ``feature``, ``level`` and ``effect``."""
    log_pace = F.log(F.col("trip_duration_mins") / F.col("trip_distance"))
    training_df = _with_features(trips).withColumn(
        "pace", F.rint(log_pace / _PACE_STEP) * _PACE_STEP
    )
    counts = materialize(value_counts(training_df, [_OVERALL, _BAND, _HOUR], "pace"))

    band_effects = materialize(_median_pace(counts, _BAND))
    residuals = lookup_join(
        counts, _get_feature_effects(band_effects, _BAND), _BAND
    ).withColumn("pace", F.col("pace") - F.col(f"{_BAND}_effect"))
    model = union_by_name(
        [_median_pace(counts, _OVERALL), band_effects, _median_pace(residuals, _HOUR)]
    )
    model.write.parquet(model_path)


def predict_durations(trips: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_mins`` and ``baseline_mins`` from a saved model (null for an empty model)."""
    model = trips.sparkSession.read.parquet(model_path)
    scored = _with_features(trips)
    for feature in (_BAND, _HOUR):
        scored = lookup_join(scored, _get_feature_effects(model, feature), feature)
    overall_effect = (
        model.filter(F.col("feature") == _OVERALL).select("effect").scalar()
    )
    log_pace = F.coalesce(f"{_BAND}_effect", overall_effect) + F.coalesce(
        f"{_HOUR}_effect", F.lit(0.0)
    )
    return scored.select(
        *trips.columns,
        _log_pace_to_minutes(log_pace).alias("predicted_mins"),
        _log_pace_to_minutes(overall_effect).alias("baseline_mins"),
    )


def measure_errors(predictions: DataFrame) -> ModelErrors:
    """Compute the mean absolute error of the model and the baseline against actual durations."""
    mae_exprs = (
        F.avg(F.abs(F.col(name) - F.col("trip_duration_mins")))
        for name in ("predicted_mins", "baseline_mins")
    )
    return ModelErrors(*predictions.agg(*mae_exprs).first())


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all but the latest month, then predict trip durations for that holdout month."""
    trips = silver_trips(spark, data_dir)
    year, month = max(distinct_months(trips, PICKUP_MONTH), default=(0, 0))
    is_holdout = (F.col("pickup_year") == year) & (F.col("pickup_month") == month)
    model_path = f"{scratch_folder(spark, 'models')}/duration"
    train_duration_model(trips.filter(~is_holdout), model_path)

    output_cols = ("pickup_datetime", *ROUTE, "trip_distance", "trip_duration_mins")
    predictions = predict_durations(
        trips.filter(is_holdout).select(*output_cols), model_path
    )
    log.info("Duration errors on the latest month: %s", measure_errors(predictions))
    return predictions.drop("baseline_mins")


def _with_features(trips: DataFrame) -> DataFrame:
    band = F.floor(F.log2("trip_distance") * _BANDS_PER_DOUBLING).cast("int")
    hour = hour_of_day("pickup_datetime")
    return trips.withColumns({_OVERALL: F.lit(0), _BAND: band, _HOUR: hour})


def _median_pace(counts: DataFrame, feature: str) -> DataFrame:
    pace_counts = counts.groupBy(feature, "pace").agg(
        F.sum("occurrences").alias("occurrences")
    )
    medians = quantiles_of_counts(pace_counts, [feature], "pace", {"effect": MEDIAN})
    return medians.select(
        F.lit(feature).alias("feature"), F.col(feature).alias("level"), "effect"
    )


def _get_feature_effects(model: DataFrame, feature: str) -> DataFrame:
    effects = model.filter(F.col("feature") == feature)
    return effects.select(
        F.col("level").alias(feature), F.col("effect").alias(f"{feature}_effect")
    )


def _log_pace_to_minutes(log_pace: Column) -> Column:
    return F.col("trip_distance") * F.exp(log_pace)
