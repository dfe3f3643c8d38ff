"""Build the daily product report from each farm's latest harvest, stock, outbound and forecast data.

A report has at most one row per catalogue product, so row numbering and pagination operate on
small groups regardless of the size of the fact tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, explode, expr, lit, row_number

from cropledger.functions.parameters import DEFAULT_MENUS, PAGE_SIZE, Menus, count_pages
from cropledger.functions.quantities import sum_columns, zero_if_null
from cropledger.functions.stamps import today, is_within_day
from cropledger.operators.latest import (
    FARM_DAY_PRODUCT,
    with_report_date,
    get_latest_harvest,
    get_latest_snapshots,
)
from cropledger.sources.catalogues import Catalogues
from cropledger.tables import REPORT_MEASURES, STOCK_MEASURES, TOTAL_TYPE

REPORT_COLUMNS = ("product_code", "product_name", "category_name", *REPORT_MEASURES)

_MEASURES_SUM_SQL = " + ".join(REPORT_MEASURES)


def union_measures(harvest: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Union the latest harvests and snapshots so that they can be aggregated without a join."""
    return harvest.select(*FARM_DAY_PRODUCT, "harvest_kg").unionByName(
        snapshots.select(*FARM_DAY_PRODUCT, *STOCK_MEASURES), allowMissingColumns=True
    )


def get_latest_farm_measures(
    dated_harvest: DataFrame, dated_snapshots: DataFrame
) -> DataFrame:
    """Return the union of the latest harvest and latest snapshot per farm, day and product."""
    return union_measures(
        get_latest_harvest(dated_harvest), get_latest_snapshots(dated_snapshots)
    )


def aggregate_product_lines(
    farm_measures: DataFrame,
    catalogues: Catalogues,
    report_keys: Sequence[str],
    keep_partial: bool = False,
) -> DataFrame:
    """Sum farm measures by product, producing one report per ``report_keys`` group.

    A report includes the categorised products whose six measures sum to more than 0. A product with
    no value for a measure is excluded, unless ``keep_partial`` fills it with 0 and sets ``is_partial``.
    """
    product_totals = farm_measures.groupBy(*report_keys, "product_code").agg(
        *(
            expr(f"CAST(sum({name}) AS {TOTAL_TYPE}) AS {name}")
            for name in REPORT_MEASURES
        )
    )
    if keep_partial:
        product_totals = product_totals.withColumn(
            "is_partial", expr(f"{_MEASURES_SUM_SQL} IS NULL")
        )
        product_totals = product_totals.withColumns(
            {name: zero_if_null(name) for name in REPORT_MEASURES}
        )
    positive_totals = product_totals.filter(f"{_MEASURES_SUM_SQL} > 0")
    return positive_totals.join(catalogues.categorised_products(), "product_code")


def with_line_numbers(lines: DataFrame, report_keys: Sequence[str]) -> DataFrame:
    """Add ``seq``, the 1-based row number within each report, ordered by product code."""
    window = Window.partitionBy(*report_keys).orderBy("product_code")
    return lines.withColumn("seq", row_number().over(window))


def compute_report_totals(
    lines: DataFrame, report_keys: Sequence[str] = (), page_size: int = PAGE_SIZE
) -> DataFrame:
    """Compute each report's totals row, including ``product_count`` and ``page_count``."""
    return (
        lines.groupBy(*report_keys)
        .agg(*sum_columns(*REPORT_MEASURES), count("*").alias("product_count"))
        .withColumn("page_count", count_pages(col("product_count"), page_size))
    )


def get_report_page(
    report: DataFrame, page: int | None = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of a numbered report. Pages are 1-based; any page past the end is empty."""
    last_seq = max(page or 1, 1) * page_size
    return report.filter(f"seq > {last_seq - page_size} AND seq <= {last_seq}").orderBy(
        "seq"
    )


def daily_report(
    harvest: DataFrame,
    snapshots: DataFrame,
    catalogues: Catalogues,
    day: date | None = None,
    farm_number: int | None = None,
    category_number: int | None = None,
    *,
    keep_partial: bool = False,
    menus: Menus = DEFAULT_MENUS,
    zone: str = "UTC",
) -> DataFrame:
    """Build the report for one day, ordered by product code.

    ``day`` defaults to today in the farms' time ``zone``. A farm or category number that is not in
    ``menus`` selects all farms or categories.
    """
    day = day or today(zone)
    predicate = is_within_day("stamp", day)
    if farm_number in menus.farms:
        predicate &= col("farm") == menus.farms[farm_number]
    report_date = lit(day.isoformat()).cast("date")
    farm_measures = get_latest_farm_measures(
        harvest.filter(predicate).withColumn("report_date", report_date),
        snapshots.filter(predicate).withColumn("report_date", report_date),
    )
    lines = aggregate_product_lines(
        farm_measures, catalogues, ["report_date"], keep_partial
    )
    if category_number in menus.categories:
        lines = lines.filter(col("category_name") == menus.categories[category_number])
    return (
        with_line_numbers(lines, ["report_date"])
        .select("seq", *REPORT_COLUMNS)
        .orderBy("seq")
    )


def build_daily_reports(
    farm_measures: DataFrame, catalogues: Catalogues, keep_partial: bool = False
) -> DataFrame:
    """Build a numbered report for each day in ``farm_measures``."""
    lines = aggregate_product_lines(
        farm_measures, catalogues, ["report_date"], keep_partial
    )
    flag_columns = ["is_partial"] if keep_partial else []
    return with_line_numbers(lines, ["report_date"]).select(
        "report_date", "seq", *REPORT_COLUMNS, *flag_columns
    )


def build_report_history(
    harvest: DataFrame,
    snapshots: DataFrame,
    catalogues: Catalogues,
    keep_partial: bool = False,
) -> DataFrame:
    """Build the report for every day with data. Values are not carried forward between days."""
    return build_daily_reports(
        get_latest_farm_measures(
            with_report_date(harvest), with_report_date(snapshots)
        ),
        catalogues,
        keep_partial,
    )


def build_farm_reports(
    harvest: DataFrame, snapshots: DataFrame, catalogues: Catalogues
) -> DataFrame:
    """Build a paginated report for each farm and day."""
    report_keys = ["farm", "report_date"]
    farm_measures = get_latest_farm_measures(
        with_report_date(harvest), with_report_date(snapshots)
    ).filter("farm IS NOT NULL")
    return (
        with_line_numbers(
            aggregate_product_lines(farm_measures, catalogues, report_keys), report_keys
        )
        .withColumn("page", count_pages(col("seq")).cast("int"))
        .select(*report_keys, "page", "seq", *REPORT_COLUMNS)
    )


def add_rollup_rows(df: DataFrame, column: str) -> DataFrame:
    """Duplicate each row where ``column`` is not null, setting it to null ("all") in the copy.

    A single aggregation can then produce both the filtered and the unfiltered report.
    """
    rollup_values_sql = f"if({column} IS NULL, array({column}), array({column}, NULL))"
    return df.withColumn(column, explode(expr(rollup_values_sql)))


def compute_totals_by_filter(
    harvest: DataFrame, snapshots: DataFrame, catalogues: Catalogues
) -> DataFrame:
    """Compute daily totals for every combination of farm and category filters in one pass.

    Per-farm totals may not sum to the daily total, since each report filters products independently.
    """
    farm_measures = add_rollup_rows(
        get_latest_farm_measures(
            with_report_date(harvest), with_report_date(snapshots)
        ),
        "farm",
    )
    lines = aggregate_product_lines(farm_measures, catalogues, ["report_date", "farm"])
    report_keys = ["report_date", "farm", "category_name"]
    return compute_report_totals(
        add_rollup_rows(lines, "category_name"), report_keys
    ).selectExpr(
        "report_date",
        """CASE WHEN farm IS NULL AND category_name IS NULL THEN 'all'
                WHEN farm IS NULL THEN 'category'
                WHEN category_name IS NULL THEN 'farm'
                ELSE 'farm_category' END AS scope""",
        "coalesce(farm, '') AS farm",
        "coalesce(category_name, '') AS category_name",
        "product_count",
        *REPORT_MEASURES,
    )
