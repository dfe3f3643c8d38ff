"""Queries about stock, transfers and sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cropledger.analytics import sales, sketches, stock, transfers
from cropledger.plans.inputs import Inputs
from cropledger.tables import FARM_SNAPSHOTS, HARVEST, MOVEMENTS


def stock_position_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily stock per product, forward-filling missing farm reports for up to six days."""
    return stock.positions(Inputs(spark, folder).read(FARM_SNAPSHOTS))


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each farm's days of stock cover at its recent outflow rate."""
    return stock.compute_days_of_cover(Inputs(spark, folder).read(FARM_SNAPSHOTS))


def stock_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Premium stock rebuilt from its flows, and the reported stock's drift from it."""
    return stock.recompute_premium_stock(Inputs(spark, folder).read(MOVEMENTS))


def stock_age_fifo(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the age of premium stock on a first-in, first-out (FIFO) basis."""
    return stock.compute_premium_stock_age(Inputs(spark, folder).read(MOVEMENTS))


def transfer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile dispatches against receipts by transfer order."""
    return transfers.reconcile_transfers(Inputs(spark, folder).read(MOVEMENTS))


def transfer_lane_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the produce received and lost on each route between farms."""
    return transfers.compute_route_losses(Inputs(spark, folder).read(MOVEMENTS))


def transfer_network_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the farm transfer graph."""
    return transfers.find_connected_farms(Inputs(spark, folder).read(MOVEMENTS))


def recall_reach(
    spark: SparkSession, folder: str, farm: str = "北京", since: date = date(2016, 4, 1)
) -> DataFrame:
    """Find the farms affected by a recall of one farm's produce."""
    return transfers.trace_recall(Inputs(spark, folder).read(MOVEMENTS), farm, since)


def top_group_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten group-purchase customers per month and channel."""
    return sales.rank_top_customers(Inputs(spark, folder).read(MOVEMENTS))


def approx_frequent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent customers on group-sales lines."""
    return sketches.find_frequent_customers(Inputs(spark, folder).read(MOVEMENTS))


def outbound_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the outbound channel mix per week and category."""
    inputs = Inputs(spark, folder)
    return sales.compute_channel_mix(inputs.read(MOVEMENTS), inputs.catalogues)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the weight harvested per production order and sold per sales order."""
    inputs = Inputs(spark, folder)
    return sales.aggregate_order_totals(inputs.read(HARVEST), inputs.read(MOVEMENTS))
