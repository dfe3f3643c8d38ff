"""Time series analytics for stock levels.

Every window is partitioned by farm and product and runs after the facts have been reduced to one
row per day. Partition size is therefore bounded by the number of days, regardless of farm skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_date,
)

from cropledger.functions.quantities import cast_to_total, safe_divide, sum_columns
from cropledger.operators.fact_views import STOCK, get_view_tags, with_view_columns
from cropledger.operators.latest import (
    get_current_summary_rows,
    with_report_date,
    get_latest_snapshots,
)

PREMIUM_STOCK_TAG = 4

_SERIES_KEY = ("farm", "product_code")


def _daily_window() -> WindowSpec:
    return Window.partitionBy(*_SERIES_KEY).orderBy(unix_date("report_date"))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _cast_to_totals(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: cast_to_total(name) for name in columns})


def _filter_valid_snapshots(snapshots_df: DataFrame) -> DataFrame:
    return with_report_date(snapshots_df).filter(
        "farm IS NOT NULL AND product_code IS NOT NULL"
    )


def _get_daily_premium_stock(movements_df: DataFrame, *columns: str) -> DataFrame:
    return get_current_summary_rows(movements_df, [PREMIUM_STOCK_TAG], columns).fillna(
        0, list(columns)
    )


def find_carryover_mismatches(movements_df: DataFrame) -> DataFrame:
    """Find days on which a farm's opening stock differs from the previous day's closing stock."""
    balance_cols = ["opening_kg", "closing_kg"]
    daily_df = (
        get_current_summary_rows(
            with_view_columns(movements_df, STOCK),
            get_view_tags(STOCK),
            ["grade", *balance_cols],
        )
        .select(*_SERIES_KEY, "grade", "report_date", *balance_cols)
        .fillna(0, balance_cols)
    )
    grade_window = Window.partitionBy(*_SERIES_KEY, "grade").orderBy("report_date")
    mismatches_df = (
        daily_df.withColumn("previous_closing_kg", lag("closing_kg").over(grade_window))
        .withColumn("previous_date", lag("report_date").over(grade_window))
        .filter("previous_date = report_date - 1 AND opening_kg != previous_closing_kg")
        .withColumn("gap_kg", expr("opening_kg - previous_closing_kg"))
        .drop("closing_kg", "previous_date")
    )
    return _cast_to_totals(mismatches_df, "opening_kg", "previous_closing_kg", "gap_kg")


def positions(snapshots_df: DataFrame, carry_days: int = 6) -> DataFrame:
    """Compute daily stock per product, forward-filling each farm for up to ``carry_days`` days.

    A snapshot is valid until the farm's next one. Snapshots with the same validity interval are
    summed across farms before the intervals are exploded into days.
    """
    valid_df = _filter_valid_snapshots(snapshots_df)
    max_report_date = valid_df.agg(F.max("report_date")).scalar()
    intervals_df = (
        get_latest_snapshots(valid_df)
        .withColumn("next_date", lead("report_date").over(_daily_window()))
        .withColumn(
            "valid_until", expr(f"least(next_date - 1, report_date + {carry_days})")
        )
        .groupBy("product_code", "report_date", "valid_until")
        .agg(count("*").alias("farms"), *sum_columns("premium_stock", "standard_stock"))
    )
    return (
        intervals_df.withColumn(
            "valid_until", least(col("valid_until"), max_report_date)
        )
        .withColumn("as_of", explode(sequence("report_date", "valid_until")))
        .groupBy("as_of", "product_code")
        .agg(
            F.sum("farms").alias("farm_count"),
            expr("sum(if(report_date < as_of, farms, 0)) AS carried_farms"),
            *sum_columns("premium_stock", "standard_stock"),
        )
    )


def compute_days_of_cover(snapshots_df: DataFrame) -> DataFrame:
    """Compute how many days each farm's stock lasts at its trailing seven-day average outflow."""
    week_window = _daily_window().rangeBetween(-6, Window.currentRow)
    stock = expr("coalesce(premium_stock, 0) + coalesce(standard_stock, 0)")
    outflow = expr("coalesce(premium_out, 0) + coalesce(standard_out, 0)")
    return (
        get_latest_snapshots(_filter_valid_snapshots(snapshots_df))
        .select(
            *_SERIES_KEY,
            "report_date",
            cast_to_total(stock).alias("stock_kg"),
            count("*").over(week_window).cast("int").alias("days_reported"),
            cast_to_total(F.sum(outflow).over(week_window)).alias("week_out_kg"),
        )
        .withColumn(
            "cover_days",
            safe_divide(expr("stock_kg * days_reported"), col("week_out_kg")),
        )
    )


def recompute_premium_stock(movements_df: DataFrame) -> DataFrame:
    """Recompute premium stock from its inflows and outflows, with the drift of the reported stock.

    The balance is floored at 0. This needs no iteration over days: it equals the unconstrained
    running balance minus its running minimum, whenever that minimum is negative.
    """
    inflow_cols = ("premium_stock_local_in", "premium_stock_transfer_in")
    outflow_cols = ("premium_stock_out", "expired_loss")
    daily_df = _get_daily_premium_stock(
        movements_df, "premium_opening", "premium_stock", *inflow_cols, *outflow_cols
    )
    running_window = _cumulative_window(_daily_window())
    running_balance = first("premium_opening").over(running_window) + F.sum(
        "net_kg"
    ).over(running_window)
    recomputed_df = (
        daily_df.withColumn(
            "net_kg", expr(" - ".join([" + ".join(inflow_cols), *outflow_cols]))
        )
        .withColumn("running", running_balance)
        .withColumn("lift", greatest(-F.min("running").over(running_window), lit(0)))
        .withColumn("earlier_lift", lag("lift").over(_daily_window()))
        .selectExpr(
            *_SERIES_KEY,
            "report_date",
            "net_kg",
            "running + lift AS replayed_kg",
            "lift - coalesce(earlier_lift, 0) AS shortfall_kg",
            "premium_stock - running - lift AS drift_kg",
        )
    )
    return _cast_to_totals(
        recomputed_df, "net_kg", "replayed_kg", "shortfall_kg", "drift_kg"
    )


def compute_premium_stock_age(movements_df: DataFrame) -> DataFrame:
    """Compute the age of each day's premium stock, assuming first in, first out (FIFO).

    Each inflow covers a range of offsets in the series' cumulative inflow. A day's stock is the
    last ``stock_kg`` received, so its oldest date is that of the inflow containing its start
    offset. Sorting inflow and stock offsets together finds it in one pass, with no lookback limit.
    """
    daily_df = _get_daily_premium_stock(
        movements_df,
        "premium_stock",
        "premium_stock_local_in",
        "premium_stock_transfer_in",
    ).selectExpr(
        *_SERIES_KEY,
        "report_date",
        "premium_stock AS stock_kg",
        "greatest(premium_stock_local_in + premium_stock_transfer_in, 0) AS inflow",
    )
    offsets_df = daily_df.withColumns(
        {
            "received": F.sum("inflow").over(_cumulative_window(_daily_window())),
            "recent_inflow": F.sum("inflow").over(_daily_window().rangeBetween(-2, -1)),
        }
    ).selectExpr(
        "*",
        "stack(2, false, received - inflow, true, received - stock_kg) AS (is_stock, start)",
    )
    offset_window = _cumulative_window(
        Window.partitionBy(*_SERIES_KEY).orderBy("start", "is_stock")
    )
    inflow_date = expr("if(is_stock, NULL, report_date)")
    stock_age_df = (
        offsets_df.withColumn("oldest_date", F.max(inflow_date).over(offset_window))
        .filter("is_stock AND stock_kg > 0")
        .withColumn("fresh_kg", least("stock_kg", "inflow"))
        .withColumn(
            "recent_kg", expr("least(stock_kg - fresh_kg, coalesce(recent_inflow, 0))")
        )
        .withColumn("old_kg", expr("stock_kg - fresh_kg - recent_kg"))
    )
    weight_cols = ("stock_kg", "fresh_kg", "recent_kg", "old_kg")
    return _cast_to_totals(stock_age_df, *weight_cols).select(
        *_SERIES_KEY, "report_date", *weight_cols, "oldest_date"
    )
