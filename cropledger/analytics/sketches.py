"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    substring,
    when,
    xxhash64,
)

from cropledger.analytics.sales import GROUP_CHANNELS, GROUP_SALES_TAG
from cropledger.functions.text import clean_label
from cropledger.operators.latest import (
    with_report_date,
    filter_by_sheet_tags,
    with_trimmed_code,
)

# 2^14 registers give a standard error of 0.8% and are exact in practice for small counts.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Tracking this many customers bounds each count's error to 0.04% of total mentions.
_MAX_TRACKED_CUSTOMERS = 10_000


def estimate_harvest_activity(harvest_df: DataFrame) -> DataFrame:
    """Estimate distinct farms, plots and production orders per product, monthly and overall.

    The overall period, ``all``, merges the monthly sketches, so the input is scanned once.
    """
    plot = clean_label("plot")
    order = clean_label("production_order")
    sketch_inputs = {
        "farm_count": xxhash64("farm"),
        "plot_count": when(isnotnull(plot), xxhash64("farm", plot)),
        "order_count": order,
    }
    monthly_df = (
        with_trimmed_code(with_report_date(harvest_df))
        .withColumns(sketch_inputs)
        .groupBy("product_code", substring("stamp", 1, 6).alias("month"))
        .agg(
            count("*").alias("line_count"),
            *(
                hll_sketch_agg(name, _HLL_LG_CONFIG_K).alias(name)
                for name in sketch_inputs
            ),
        )
    )
    return (
        monthly_df.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("product_code", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def estimate_weight_quantiles(harvest_df: DataFrame) -> DataFrame:
    """Estimate line weight quantiles per product, as plausibility limits for new reports."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "harvest_kg", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        with_trimmed_code(harvest_df.filter("harvest_kg > 0"))
        .groupBy("product_code")
        .agg(
            count("*").alias("line_count"),
            F.min("harvest_kg").alias("min_kg"),
            *(
                estimates[index].alias(f"p{percentile}_kg")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("harvest_kg").alias("max_kg"),
        )
    )


def find_frequent_customers(
    movements_df: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find customers that account for at least ``min_share`` of mentions on group-sales lines.

    The threshold is set 10% below that share so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    customer_names = array(
        *(clean_label(f"{channel}_customer") for channel in GROUP_CHANNELS)
    )
    top_k = min(int(2 / threshold), _MAX_TRACKED_CUSTOMERS)
    return (
        filter_by_sheet_tags(movements_df, [GROUP_SALES_TAG])
        .select(explode(customer_names).alias("customer"))
        .filter("customer IS NOT NULL")
        .selectExpr(
            f"approx_top_k(customer, {top_k}, {_MAX_TRACKED_CUSTOMERS}) AS top",
            "count(*) AS total_mentions",
        )
        .selectExpr("inline(top) AS (customer, mentions)", "total_mentions")
        .filter(col("mentions") >= threshold * col("total_mentions"))
    )
