"""Sales analytics by channel, customer and order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, row_number

from cropledger.functions.quantities import safe_divide, total, sum_columns
from cropledger.functions.stamps import month_start, week_start
from cropledger.functions.text import clean_label
from cropledger.operators.latest import (
    FARM_DAY_PRODUCT,
    get_current_harvest_lines,
    get_current_movement_lines,
    get_current_summary_rows,
)
from cropledger.sources.catalogues import Catalogues

GROUP_SALES_TAG = 9
DAILY_SALES_TAG = 13
SALES_TAGS = (GROUP_SALES_TAG, DAILY_SALES_TAG)
GROUP_CHANNELS = ("vip", "catering", "gift")

# Maps each outbound channel's column name to the tag of its source sheet.
OUTBOUND_CHANNELS = {
    "premium_out_picked": 8,
    "premium_out_group": 8,
    "premium_out_transfer": 8,
    "standard_out_daily": 11,
    "standard_out_transfer": 11,
}


def unpivot_sales_channels(sales_df: DataFrame) -> DataFrame:
    """Unpivot sales to one row per channel, adding ``channel``, ``kg`` and ``customer``."""

    def build_struct_sql(channel: str, kg_expr: str, customer_expr: str) -> str:
        return f"named_struct('channel', '{channel}', 'kg', {kg_expr}, 'customer', {customer_expr})"

    group_structs = ", ".join(
        build_struct_sql(name, f"{name}_kg", f"{name}_customer")
        for name in GROUP_CHANNELS
    )
    daily_struct = build_struct_sql("daily", "standard_sold", "string(NULL)")
    return sales_df.selectExpr(
        "*",
        f"inline(if(sheet = {GROUP_SALES_TAG}, array({group_structs}), array({daily_struct})))",
    )


def rank_top_customers(movements_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top ``top_n`` group-purchase customers by weight per month and channel."""
    customers_df = (
        unpivot_sales_channels(
            get_current_movement_lines(movements_df, [GROUP_SALES_TAG])
        )
        .withColumn("customer", clean_label("customer"))
        .filter("kg > 0 AND customer IS NOT NULL")
        .groupBy(month_start("report_date").alias("month_start"), "channel", "customer")
        .agg(
            total("kg").alias("kg"),
            count("*").alias("purchase_count"),
            count_distinct("farm").alias("farm_count"),
        )
    )
    # Spark applies the limit in every task before the shuffle, so no task processes a whole month.
    rank_window = Window.partitionBy("month_start", "channel").orderBy(
        desc("kg"), "customer"
    )
    return (
        customers_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "month_start",
            "channel",
            "place",
            "customer",
            "kg",
            "purchase_count",
            "farm_count",
        )
    )


def compute_channel_mix(movements_df: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Compute each outbound channel's weight and share per week and category."""
    channels = list(OUTBOUND_CHANNELS)
    channel_totals = (
        total(expr(f"if(sheet = {tag}, {channel}, NULL)")).alias(channel)
        for channel, tag in OUTBOUND_CHANNELS.items()
    )
    return (
        get_current_summary_rows(
            movements_df, set(OUTBOUND_CHANNELS.values()), channels
        )
        .join(catalogues.categorised_products(), "product_code", "left")
        .fillna({"category_name": ""})
        .groupBy(week_start("report_date").alias("week_start"), "category_name")
        .agg(*channel_totals)
        .withColumn("all_channels", expr(" + ".join(channels)))
        .unpivot(
            ["week_start", "category_name", "all_channels"], channels, "channel", "kg"
        )
        .withColumn("kg_share", safe_divide(col("kg"), col("all_channels")))
        .drop("all_channels")
    )


def aggregate_order_totals(harvest_df: DataFrame, movements_df: DataFrame) -> DataFrame:
    """Aggregate each farm's harvest by production order and its sales by sales order."""
    production_df = get_current_harvest_lines(harvest_df).selectExpr(
        *FARM_DAY_PRODUCT,
        "'production' AS order_kind",
        "production_order AS order_number",
        "harvest_kg AS kg",
    )
    group_kg_sql = " + ".join(
        f"coalesce({channel}_kg, 0)" for channel in GROUP_CHANNELS
    )
    sales_df = get_current_movement_lines(movements_df, SALES_TAGS).selectExpr(
        *FARM_DAY_PRODUCT,
        "'sales' AS order_kind",
        "sales_order AS order_number",
        f"if(sheet = {GROUP_SALES_TAG}, {group_kg_sql}, standard_sold) AS kg",
    )
    return (
        production_df.unionByName(sales_df)
        .withColumn("order_number", clean_label("order_number"))
        .filter("order_number IS NOT NULL")
        .groupBy("farm", "order_kind", "order_number")
        .agg(
            count("*").alias("line_count"),
            count_distinct("product_code").alias("product_count"),
            *sum_columns("kg"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
    )
