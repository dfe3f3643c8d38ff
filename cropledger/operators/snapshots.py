"""Derive the report's snapshot input from the loaded fact tables.

Snapshots normally come from an upstream system. Their equivalence to these sums is inferred from
the matching column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cropledger.functions.quantities import sum_columns
from cropledger.tables import MOVEMENTS, SNAPSHOT_MEASURES

_KEY = ("farm", "product_code", "stamp")


def derive_snapshots(movements: DataFrame, forecast: DataFrame) -> DataFrame:
    """Aggregate the snapshot measures to one row per farm, product and stamp.

    A measure with no values defaults to 0, because a null would drop the product from the report.
    """
    movement_measures = movements.select(
        *_KEY, *(m for m in SNAPSHOT_MEASURES if m in MOVEMENTS.columns)
    )
    forecast_measures = forecast.selectExpr(*_KEY, "day_1 AS forecast_tomorrow")
    return (
        movement_measures.unionByName(forecast_measures, allowMissingColumns=True)
        .groupBy(*_KEY)
        .agg(*sum_columns(*SNAPSHOT_MEASURES))
    )
