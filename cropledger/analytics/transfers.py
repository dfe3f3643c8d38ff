"""Transfers between farms: a dispatch at one farm and a receipt at another, under one order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    expr,
    greatest,
    least,
    lit,
    nullif,
)

from cropledger.execution import join_group_aggregate
from cropledger.functions.quantities import safe_divide, total, zero_if_null
from cropledger.functions.text import clean_farm_name, clean_label
from cropledger.operators.fact_views import TRANSFERS, get_view_tags, with_view_columns
from cropledger.operators.graph import connected_components, find_earliest_arrivals
from cropledger.operators.latest import get_current_movement_lines
from cropledger.sources.scratch import cut_lineage

MAX_TRANSIT_DAYS = 3
RECEIPT_TAGS = (5, 7)
TRANSFER_TAGS = get_view_tags(TRANSFERS)

_SHIPMENT_KEY = ("grade", "transfer_order", "product_code")


def to_transfer_legs(movements_df: DataFrame) -> DataFrame:
    """Add ``grade``, ``direction``, ``kg``, ``loss_kg`` and ``other_farm`` to transfer lines."""
    return with_view_columns(movements_df, TRANSFERS)


def filter_legs_with_order(legs_df: DataFrame) -> DataFrame:
    """Normalise ``transfer_order`` and drop legs that have none."""
    cleaned_df = legs_df.withColumn("transfer_order", clean_label("transfer_order"))
    return cleaned_df.filter("transfer_order IS NOT NULL")


def match_transfer_legs(
    dispatch_legs_df: DataFrame, receipt_legs_df: DataFrame
) -> DataFrame:
    """Join dispatches to the receipts that arrive within ``MAX_TRANSIT_DAYS``.

    Candidate arrival dates are exploded into the join key. The join therefore produces only valid
    pairs, even where farms have reused one order number for months.
    """
    dispatches_df = dispatch_legs_df.filter("direction = 'out'").selectExpr(
        *_SHIPMENT_KEY,
        "row_id AS dispatch_id",
        "farm AS origin",
        "kg AS sent_kg",
        "report_date",
        f"explode(sequence(0, {MAX_TRANSIT_DAYS})) AS transit_days",
    )
    receipts_df = receipt_legs_df.filter("direction = 'in'").selectExpr(
        *_SHIPMENT_KEY,
        "row_id AS receipt_id",
        "farm AS destination",
        "kg AS received_kg",
        "report_date AS arrival_date",
    )
    candidates_df = dispatches_df.withColumn(
        "arrival_date", date_add("report_date", "transit_days")
    )
    return candidates_df.join(receipts_df, [*_SHIPMENT_KEY, "arrival_date"])


def reconcile_transfers(movements_df: DataFrame) -> DataFrame:
    """Reconcile sent, received and lost weights per transfer order, grade and product."""
    legs_df = filter_legs_with_order(
        to_transfer_legs(get_current_movement_lines(movements_df, TRANSFER_TAGS))
    )
    totals_df = legs_df.groupBy(*_SHIPMENT_KEY).agg(
        total(expr("if(direction = 'out', kg, NULL)")).alias("sent_kg"),
        total(expr("if(direction = 'in', kg, NULL)")).alias("received_kg"),
        total("loss_kg").alias("loss_kg"),
        expr("any(direction = 'out') AS was_sent"),
        expr("any(direction = 'in') AS was_received"),
    )
    status = """CASE WHEN NOT was_received THEN 'not_received'
                     WHEN NOT was_sent THEN 'not_sent'
                     WHEN gap_kg = 0 THEN 'balanced'
                     ELSE 'differs' END"""
    return (
        totals_df.withColumn("gap_kg", expr("sent_kg - received_kg - loss_kg"))
        .withColumn("status", expr(status))
        .drop("was_sent", "was_received")
    )


def _get_receipts(movements_df: DataFrame) -> DataFrame:
    receipts_df = to_transfer_legs(
        get_current_movement_lines(movements_df, RECEIPT_TAGS)
    )
    return receipts_df.withColumn(
        "origin", clean_farm_name("other_farm")
    ).withColumnRenamed("farm", "destination")


def compute_route_losses(movements_df: DataFrame) -> DataFrame:
    """Compute received weight, lost weight and loss rate per route and grade.

    The rate excludes receipts from older templates, which had no cell for losses.
    """
    shipped_kg_with_known_loss = F.sum(zero_if_null("kg") + col("transfer_loss"))
    return (
        _get_receipts(movements_df)
        .fillna({"origin": ""})
        .groupBy("origin", "destination", "grade")
        .agg(
            count("*").alias("line_count"),
            total("kg").alias("received_kg"),
            total("transfer_loss").alias("loss_kg"),
            safe_divide(F.sum("transfer_loss"), shipped_kg_with_known_loss).alias(
                "loss_rate"
            ),
        )
    )


def find_connected_farms(movements_df: DataFrame) -> DataFrame:
    """Find each farm's connected component in the transfer graph, named after its first member."""
    farm_cols = ("farm", "other_farm")
    farm_pairs_df = to_transfer_legs(movements_df).select(*farm_cols).distinct()
    edges_df = cut_lineage(
        farm_pairs_df.withColumns(
            {name: nullif(clean_farm_name(name), lit("")) for name in farm_cols}
        )
        .filter("farm IS NOT NULL")
        # greatest and least skip nulls, so a farm without a partner becomes a self-loop.
        .select(greatest(*farm_cols).alias("high"), least(*farm_cols).alias("low"))
        .distinct()
    )
    farms_df = (
        edges_df.filter("low IS NOT NULL")
        .selectExpr("explode(array(high, low)) AS node", "high != low AS is_link")
        .groupBy("node")
        .agg(count_if("is_link").alias("partner_count"))
        .join(connected_components(edges_df.filter("high != low")), "node", "left")
        .selectExpr(
            "node AS farm", "coalesce(component, node) AS group_name", "partner_count"
        )
    )
    group_sizes_df = farms_df.groupBy("group_name").agg(count("*").alias("group_size"))
    return join_group_aggregate(farms_df, group_sizes_df, ["group_name"]).select(
        "farm", "group_name", "group_size", "partner_count"
    )


def trace_recall(movements_df: DataFrame, farm: str, since: date) -> DataFrame:
    """Find, per product, the farms that may have received produce from ``farm`` since ``since``."""
    recent_df = movements_df.filter(col("stamp") >= since.isoformat().replace("-", ""))
    edges_df = (
        _get_receipts(recent_df)
        .filter("kg > 0")
        .withColumnRenamed("report_date", "day")
    )
    return find_earliest_arrivals(edges_df, farm, ["product_code"]).withColumnRenamed(
        "node", "farm"
    )
