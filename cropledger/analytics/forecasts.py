"""Supply outlook and accuracy metrics for farm-submitted forecasts.

Days on which a farm reported no harvest lines are excluded from scoring. If the farm harvested
only other products that day, the forecast is scored against an actual of 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    expr,
    regr_intercept,
    regr_slope,
    when,
)

from cropledger.execution import join_group_aggregate
from cropledger.functions.quantities import (
    cast_to_total,
    safe_divide,
    total,
    sum_columns,
    zero_if_null,
)
from cropledger.functions.stamps import month_start, week_start
from cropledger.operators.latest import (
    with_report_date,
    get_max_row_per_key,
    get_latest_harvest,
)
from cropledger.tables import FORECAST_DAYS, FORECAST_WEEKDAYS

FORECAST_KEY = ["farm", "product_code", "target_date"]


def get_latest_forecasts(
    forecast_df: DataFrame, period: Column, columns: Sequence[str]
) -> DataFrame:
    """Return the latest forecast per farm, product and ``period`` of report dates."""
    df = with_report_date(forecast_df).withColumn("period", period)
    latest_df = get_max_row_per_key(
        df, ["farm", "product_code", "period"], ["stamp", "row_id", *columns]
    )
    return latest_df.drop("stamp", "row_id")


def get_next_day_forecasts(forecast_df: DataFrame) -> DataFrame:
    """Return the previous day's latest ``forecast_kg`` per farm, product and ``target_date``."""
    return get_latest_forecasts(forecast_df, col("report_date"), ["day_1"]).selectExpr(
        "farm", "product_code", "period + 1 AS target_date", "day_1 AS forecast_kg"
    )


def aggregate_actuals(harvest_df: DataFrame) -> DataFrame:
    """Return ``actual_kg`` for each farm, product and ``target_date`` with a reported harvest."""
    return get_latest_harvest(with_report_date(harvest_df)).selectExpr(
        "farm", "product_code", "report_date AS target_date", "harvest_kg AS actual_kg"
    )


def _get_harvest_days(harvest_df: DataFrame) -> DataFrame:
    return (
        with_report_date(harvest_df)
        .selectExpr("farm", "report_date AS target_date")
        .distinct()
    )


def _unpivot_forecast_days(
    forecast_df: DataFrame, base_date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into ``forecast_kg`` rows; the n-th targets the base date plus n days."""
    stack_args = ", ".join(
        f"{lead_days}, {column}" for lead_days, column in enumerate(columns, 1)
    )
    return forecast_df.selectExpr(
        "*", f"stack({len(columns)}, {stack_args}) AS (lead_days, forecast_kg)"
    ).withColumn("target_date", date_add(base_date_col, "lead_days"))


def _add_forecast_errors(forecast_df: DataFrame, harvest_df: DataFrame) -> DataFrame:
    return (
        join_group_aggregate(
            forecast_df,
            _get_harvest_days(harvest_df),
            ["farm", "target_date"],
            "left_semi",
        )
        .join(aggregate_actuals(harvest_df), FORECAST_KEY, "left")
        .withColumn(
            "abs_error_kg",
            F.abs(zero_if_null("forecast_kg") - zero_if_null("actual_kg")),
        )
    )


def compute_daily_accuracy(forecast_df: DataFrame, harvest_df: DataFrame) -> DataFrame:
    """Compute each farm's forecast error at lead times of one to five days."""
    latest_df = get_latest_forecasts(forecast_df, col("report_date"), FORECAST_DAYS)
    unpivoted_df = _unpivot_forecast_days(latest_df, "period", FORECAST_DAYS).filter(
        "forecast_kg IS NOT NULL"
    )
    return (
        _add_forecast_errors(unpivoted_df, harvest_df)
        .groupBy("farm", "lead_days")
        .agg(
            count("*").alias("pair_count"),
            *sum_columns("forecast_kg", "actual_kg", "abs_error_kg"),
        )
        .withColumn("error_rate", safe_divide(col("abs_error_kg"), col("actual_kg")))
    )


def compute_weekly_accuracy(forecast_df: DataFrame, harvest_df: DataFrame) -> DataFrame:
    """Compare each week's latest legacy-template forecast with the actual harvest, day by day."""
    weekly_df = forecast_df.filter("next_week_total IS NOT NULL")
    week_end = date_add(week_start("report_date"), 6)
    latest_df = get_latest_forecasts(weekly_df, week_end, FORECAST_WEEKDAYS)
    return (
        _add_forecast_errors(
            _unpivot_forecast_days(latest_df, "period", FORECAST_WEEKDAYS), harvest_df
        )
        .groupBy("farm", "product_code", date_add("period", 1).alias("week_start"))
        .agg(
            count("*").cast("int").alias("days_compared"),
            *sum_columns("forecast_kg", "actual_kg", "abs_error_kg"),
        )
    )


def compute_monthly_accuracy(
    forecast_df: DataFrame, harvest_df: DataFrame
) -> DataFrame:
    """Compare each farm's latest forecast for a month with that month's actual harvest."""
    next_month = add_months(month_start("report_date"), 1)
    latest_df = get_latest_forecasts(forecast_df, next_month, ["month_1"])
    month = month_start("target_date").alias("period")
    coverage_df = (
        _get_harvest_days(harvest_df)
        .groupBy("farm", month)
        .agg(count("*").cast("int").alias("days_reported"))
    )
    actuals_df = (
        aggregate_actuals(harvest_df)
        .groupBy("farm", "product_code", month)
        .agg(*sum_columns("actual_kg"))
    )
    joined_df = latest_df.join(actuals_df, ["farm", "product_code", "period"], "left")
    return (
        join_group_aggregate(joined_df, coverage_df, ["farm", "period"])
        .select(
            "farm",
            "product_code",
            col("period").alias("month_start"),
            "days_reported",
            cast_to_total("month_1").alias("forecast_kg"),
            cast_to_total("actual_kg").alias("actual_kg"),
        )
        .withColumn("error_kg", expr("forecast_kg - actual_kg"))
    )


def compute_supply_outlook(forecast_df: DataFrame) -> DataFrame:
    """Compute expected supply per day and product from each farm's latest forecast for that day."""
    unpivoted_df = _unpivot_forecast_days(
        with_report_date(forecast_df), "report_date", FORECAST_DAYS
    )
    latest_df = get_max_row_per_key(
        unpivoted_df.filter("forecast_kg IS NOT NULL"),
        FORECAST_KEY,
        ["stamp", "row_id", "forecast_kg", "lead_days"],
    )
    return latest_df.groupBy("target_date", "product_code").agg(
        total("forecast_kg").alias("expected_kg"),
        count("*").alias("farm_count"),
        F.max("lead_days").alias("max_lead_days"),
    )


def fit_forecast_calibration(
    forecast_df: DataFrame, harvest_df: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of actual harvests on next-day forecasts for each farm."""
    has_variance = F.min("forecast_kg") < F.max("forecast_kg")
    return (
        get_next_day_forecasts(forecast_df)
        .join(aggregate_actuals(harvest_df), FORECAST_KEY)
        .filter("forecast_kg > 0 AND actual_kg > 0")
        .groupBy("farm")
        .agg(
            count("*").alias("pair_count"),
            when(has_variance, regr_slope("actual_kg", "forecast_kg")).alias("slope"),
            when(has_variance, regr_intercept("actual_kg", "forecast_kg")).alias(
                "intercept"
            ),
        )
    )
