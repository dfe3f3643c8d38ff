"""Queries for supply forecasts, forecast accuracy and model predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cropledger.analytics import forecasts, models
from cropledger.plans.inputs import Inputs
from cropledger.tables import FORECAST, HARVEST, MOVEMENTS

# Models are trained on the days before this date and predict the remaining days.
TRAINING_CUTOFF = date(2016, 4, 15)


def _read_forecast_and_harvest(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, folder)
    return inputs.read(FORECAST), inputs.read(HARVEST)


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each farm's one- to five-day forecasts with its actual harvest."""
    return forecasts.compute_daily_accuracy(*_read_forecast_and_harvest(spark, folder))


def weekly_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the next-week forecasts of the older layouts with the actual harvest."""
    return forecasts.compute_weekly_accuracy(*_read_forecast_and_harvest(spark, folder))


def monthly_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each farm's latest next-month forecast with that month's actual harvest."""
    return forecasts.compute_monthly_accuracy(
        *_read_forecast_and_harvest(spark, folder)
    )


def forecast_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of actual harvest on the next-day forecast for each farm."""
    return forecasts.fit_forecast_calibration(
        *_read_forecast_and_harvest(spark, folder)
    )


def supply_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected supply per product and day."""
    return forecasts.compute_supply_outlook(Inputs(spark, folder).read(FORECAST))


def predict_next_day_harvest(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model and predict the next day's harvest per farm and product."""
    inputs = Inputs(spark, folder)
    return models.next_day_harvest(inputs.read(HARVEST), inputs.read(FORECAST), cutoff)


def predict_expiry_risk(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model and predict the probability of a same-day expiry loss on premium stock."""
    inputs = Inputs(spark, folder)
    return models.expiry_risk(inputs.read(MOVEMENTS), inputs.catalogues, cutoff)
