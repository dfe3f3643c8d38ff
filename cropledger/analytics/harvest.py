"""Harvest analytics: revisions, outliers, plot yields, picker output and processing yields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    split,
    transform,
    unix_date,
)

from cropledger.execution import join_group_aggregate
from cropledger.functions.quantities import (
    cast_to_total,
    safe_divide,
    total,
    sum_columns,
)
from cropledger.functions.stamps import date_from_serial, report_date, week_start
from cropledger.functions.text import ASCII_SPACE, clean_label
from cropledger.operators.latest import (
    FARM_DAY_PRODUCT,
    get_current_harvest_lines,
    get_current_summary_rows,
    with_report_date,
    aggregate_harvest_versions,
    get_latest_harvest,
    get_latest_snapshots,
    with_trimmed_code,
)
from cropledger.operators.medians import compute_medians, value_counts
from cropledger.sources.catalogues import Catalogues
from cropledger.sources.scratch import cut_lineage

# Weights have three decimal places, so each bucket holds at most 64,000 distinct values.
_HISTOGRAM_BUCKET_KG = 64
_NAME_SEPARATORS = "[,，、]"
_IDEOGRAPHIC_SPACE = "　"


def parse_serial_dates(harvest_df: DataFrame) -> DataFrame:
    """Parse the spreadsheet serial dates that legacy templates store in ``harvest_date``."""
    picked_on = date_from_serial("harvest_date")
    return harvest_df.select(
        "row_id",
        "harvest_date",
        picked_on.alias("picked_on"),
        date_from_serial("harvest_date", date_system=1904).alias("picked_on_1904"),
        datediff(report_date("stamp"), picked_on).alias("days_before_report"),
    )


def compute_harvest_revisions(harvest_df: DataFrame) -> DataFrame:
    """Compute the change in harvest between consecutive uploads per farm, day and product."""
    # A day has at most 25 stamps, which bounds the window partition size.
    window = Window.partitionBy(*FARM_DAY_PRODUCT).orderBy("stamp")
    versions_df = aggregate_harvest_versions(with_report_date(harvest_df)).withColumn(
        "harvest_kg", cast_to_total("harvest_kg")
    )
    previous_kg = lag("harvest_kg").over(window)
    return versions_df.select(
        "farm",
        "product_code",
        "stamp",
        "report_date",
        lag("stamp").over(window).alias("previous_stamp"),
        previous_kg.alias("previous_kg"),
        "harvest_kg",
        (col("harvest_kg") - previous_kg).alias("change_kg"),
        isnull(lead("stamp").over(window)).alias("is_final"),
    ).filter("previous_stamp IS NOT NULL")


def find_outliers(
    harvest_df: DataFrame, mad_threshold: int = 10, min_lines: int = 10
) -> DataFrame:
    """Return harvest lines more than ``mad_threshold`` MADs from their group's median.

    The median and the median absolute deviation (MAD) are both exact and are computed from one
    histogram per farm and product.
    """
    group_cols = ["farm", "product_code"]
    lines_df = with_trimmed_code(harvest_df)
    histogram_df = cut_lineage(value_counts(lines_df, group_cols, "harvest_kg"))
    medians_df = (
        compute_medians(histogram_df, group_cols, _HISTOGRAM_BUCKET_KG)
        .filter(col("size") >= min_lines)
        .selectExpr(*group_cols, "lower_median AS median_kg")
    )
    deviations_df = cut_lineage(
        join_group_aggregate(histogram_df, medians_df, group_cols).withColumn(
            "value", expr("abs(value - median_kg)")
        )
    )
    group_stats_df = (
        compute_medians(deviations_df, [*group_cols, "median_kg"], _HISTOGRAM_BUCKET_KG)
        .selectExpr(*group_cols, "median_kg", "lower_median AS spread_kg")
        .filter("spread_kg > 0")
    )
    metric_cols = (
        cast_to_total(name).alias(name)
        for name in ("harvest_kg", "median_kg", "spread_kg")
    )
    return (
        join_group_aggregate(lines_df, group_stats_df, group_cols)
        .filter(f"abs(harvest_kg - median_kg) > {mad_threshold} * spread_kg")
        .select("row_id", *group_cols, *metric_cols)
    )


def compute_plot_yields(harvest_df: DataFrame) -> DataFrame:
    """Compute harvest, residue and yield per plot and crop; yield uses only lines with an area."""
    measured_area = expr("if(area > 0, area, NULL)")
    measured_kg = expr("if(area > 0, harvest_kg, NULL)")
    return (
        get_current_harvest_lines(harvest_df)
        .withColumn("plot", clean_label("plot"))
        .filter("plot IS NOT NULL")
        .groupBy("farm", "plot", "product_code")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            count_distinct("report_date").alias("picking_days"),
            *sum_columns("harvest_kg", "residue_kg"),
            total(measured_area).alias("area"),
            safe_divide(F.sum(measured_kg), F.sum(measured_area)).alias("kg_per_area"),
        )
    )


def _split_picker_names(column: str) -> Column:
    whitespace = lit(ASCII_SPACE + _IDEOGRAPHIC_SPACE)
    names = transform(
        split(column, _NAME_SEPARATORS), lambda name: btrim(name, whitespace)
    )
    return array_remove(array_distinct(names), "")


def allocate_harvest_to_pickers(harvest_df: DataFrame) -> DataFrame:
    """Compute weekly harvest weight per picker, splitting multi-picker lines equally."""
    allocations_df = (
        get_current_harvest_lines(harvest_df)
        .filter("harvest_kg > 0")
        .withColumn("names", _split_picker_names("picker"))
        .withColumn("kg", expr("try_divide(double(harvest_kg), size(names))"))
        .withColumn("picker", explode("names"))
    )
    return (
        allocations_df.groupBy(
            "farm", "picker", week_start("report_date").alias("week_start")
        )
        .agg(
            count("*").alias("line_count"),
            # Count distinct days with a weekday bitmask to avoid a second shuffle.
            expr(
                "bigint(bit_count(bit_or(shiftleft(1, weekday(report_date))))) AS days_worked"
            ),
            F.sum("kg").alias("credited_kg"),
        )
        .withColumn("kg_per_day", expr("credited_kg / days_worked"))
    )


def rank_top_products(
    harvest_df: DataFrame, catalogues: Catalogues, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` products by harvest per farm and week, with the prior week's harvest."""
    weekly_df = (
        get_latest_harvest(with_report_date(harvest_df))
        .groupBy("farm", "product_code", week_start("report_date").alias("week_start"))
        .agg(*sum_columns("harvest_kg"))
    )
    product_window = Window.partitionBy("farm", "product_code").orderBy(
        unix_date("week_start")
    )
    rank_window = Window.partitionBy("farm", "week_start").orderBy(
        desc("harvest_kg"), "product_code"
    )
    return (
        weekly_df.withColumn(
            "previous_week_kg",
            F.max("harvest_kg").over(product_window.rangeBetween(-7, -7)),
        )
        .filter("harvest_kg > 0")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(catalogues.products(), "product_code", "left")
        .select(
            "farm",
            "week_start",
            "place",
            "product_code",
            "product_name",
            "harvest_kg",
            "previous_week_kg",
        )
    )


def compute_processing_yields(
    harvest_df: DataFrame, movements_df: DataFrame
) -> DataFrame:
    """Compare each week's harvest with the resulting premium, standard and waste quantities."""
    daily_harvest_df = get_latest_harvest(with_report_date(harvest_df)).select(
        *FARM_DAY_PRODUCT, "harvest_kg"
    )
    processed_df = get_current_summary_rows(
        movements_df,
        (2, 3),
        ["premium_processed", "standard_processed", "standard_waste"],
    ).selectExpr(
        *FARM_DAY_PRODUCT,
        "if(sheet = 2, premium_processed, NULL) AS premium_kg",
        "if(sheet = 3, standard_processed, NULL) AS standard_kg",
        "if(sheet = 3, standard_waste, NULL) AS waste_kg",
    )
    return (
        daily_harvest_df.unionByName(processed_df, allowMissingColumns=True)
        .groupBy("farm", "product_code", week_start("report_date").alias("week_start"))
        .agg(*sum_columns("harvest_kg", "premium_kg", "standard_kg", "waste_kg"))
        .withColumn(
            "yield_rate",
            safe_divide(expr("premium_kg + standard_kg"), col("harvest_kg")),
        )
    )


def aggregate_daily_processed(
    snapshots_df: DataFrame, catalogues: Catalogues
) -> DataFrame:
    """Sum processed quantities per day and product, using each farm's latest snapshot."""
    totals_df = (
        get_latest_snapshots(with_report_date(snapshots_df))
        .groupBy("report_date", "product_code")
        .agg(
            count("*").alias("farm_count"),
            *sum_columns("premium_processed", "standard_processed"),
        )
    )
    premium_share = safe_divide(
        col("premium_processed"), expr("premium_processed + standard_processed")
    )
    return totals_df.join(catalogues.categorised_products(), "product_code").select(
        "report_date",
        "product_code",
        "product_name",
        "category_name",
        "farm_count",
        "premium_processed",
        "standard_processed",
        premium_share.alias("premium_share"),
    )
