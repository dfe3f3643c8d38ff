"""Queries about harvesting and processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropledger.analytics import harvest, models, sketches
from cropledger.plans.inputs import Inputs
from cropledger.tables import HARVEST, MOVEMENTS


def harvest_serial_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the harvest dates that older loads stored as Excel serial numbers."""
    return harvest.parse_serial_dates(Inputs(spark, folder).read(HARVEST))


def intraday_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in a farm's reported harvest between successive uploads of a day."""
    return harvest.compute_harvest_revisions(Inputs(spark, folder).read(HARVEST))


def plot_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compute harvest, residue and yield per unit area for each plot and crop."""
    return harvest.compute_plot_yields(Inputs(spark, folder).read(HARVEST))


def picker_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the harvest weight allocated to each picker per week."""
    return harvest.allocate_harvest_to_pickers(Inputs(spark, folder).read(HARVEST))


def weekly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top three products by harvest per farm and week."""
    inputs = Inputs(spark, folder)
    return harvest.rank_top_products(inputs.read(HARVEST), inputs.catalogues)


def processing_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each week's harvest with the resulting processed output and waste."""
    inputs = Inputs(spark, folder)
    return harvest.compute_processing_yields(
        inputs.read(HARVEST), inputs.read(MOVEMENTS)
    )


def cluster_farms_by_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster farms into four peer groups by the category mix of their harvest."""
    inputs = Inputs(spark, folder)
    return models.cluster_farms(
        models.compute_category_mix(inputs.read(HARVEST), inputs.catalogues)
    )


def approx_harvest_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct farms, plots and production orders per product."""
    return sketches.estimate_harvest_activity(Inputs(spark, folder).read(HARVEST))


def approx_harvest_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of harvest line weight per product."""
    return sketches.estimate_weight_quantiles(Inputs(spark, folder).read(HARVEST))
