"""Serve a log of report page requests in a single batch.

The menu filters allow only a few dozen distinct reports per day. Each is computed once, and the
requests are then joined to the results.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    replace,
    struct,
    when,
)

from cropledger.execution import with_column_no_pushdown, join_group_aggregate
from cropledger.functions.parameters import (
    DEFAULT_MENUS,
    Menus,
    parse_menu_choice,
    count_pages,
    parse_requested_day,
    parse_requested_page,
)
from cropledger.functions.quantities import format_kg
from cropledger.functions.ranges import build_range_filter
from cropledger.functions.stamps import (
    enclosing_day,
    to_local_stamp,
    to_local_timestamp,
)
from cropledger.operators import report
from cropledger.operators.latest import with_report_date
from cropledger.sources.catalogues import Catalogues
from cropledger.tables import REPORT_MEASURES

# These columns identify a report; an empty choice means all farms or all categories.
_REPORT_KEY = ("report_date", "farm_choice", "category_choice")
_UNFILTERED = {"farm_choice": "", "category_choice": ""}


def _resolve_requests(requests: DataFrame, menus: Menus) -> DataFrame:
    """Parse each request's parameters into a report key and page number."""
    return requests.select(
        "request_id",
        parse_requested_day("day_param", "requested_at").alias("report_date"),
        parse_menu_choice("farm_param", menus.farms).alias("farm_choice"),
        parse_menu_choice("category_param", menus.categories).alias("category_choice"),
        parse_requested_page("page_param").alias("page"),
    ).fillna(_UNFILTERED)


def _collect_requested_days(parsed_requests: DataFrame) -> list[int]:
    """Collect the distinct days as ``yyyyMMdd`` integers. The calendar bounds the result size."""
    date_key = replace(col("report_date").cast("string"), lit("-"), lit("")).cast(
        "bigint"
    )
    return [
        day for (day,) in parsed_requests.select(date_key).dropna().distinct().collect()
    ]


def filter_to_days(df: DataFrame, days: Collection[int]) -> DataFrame:
    """Keep rows whose stamp sorts within one of ``days`` and add that day as ``report_date``."""
    stamp_ranges = [(day * 100, day * 100 + 24) for day in days]
    day_literals = ", ".join(f"'{day:08d}'" for day in days) or "NULL"
    df = df.filter(build_range_filter("stamp", stamp_ranges, "{:010d}".format))
    df = df.filter(f"left(stamp, 8) IN ({day_literals})")
    return with_column_no_pushdown(df, "report_date", enclosing_day("stamp")).dropna(
        subset="report_date"
    )


def _expand_filter_choices(
    df: DataFrame, choice_column: str, column: str, menu: Mapping[int, str]
) -> DataFrame:
    """Emit each row for the unfiltered report, and again if its ``column`` value is in the menu."""
    menu_value = when(col(column).isin(*menu.values()), col(column))
    return report.add_rollup_rows(
        df.withColumn(choice_column, menu_value), choice_column
    )


def _build_filtered_reports(
    parsed_requests: DataFrame,
    harvest: DataFrame,
    snapshots: DataFrame,
    catalogues: Catalogues,
    menus: Menus,
) -> DataFrame:
    """Build the report lines for every combination of menu filters on the requested days."""
    days = _collect_requested_days(parsed_requests)
    measures = report.get_latest_farm_measures(
        filter_to_days(harvest, days), filter_to_days(snapshots, days)
    )
    measures = _expand_filter_choices(measures, "farm_choice", "farm", menus.farms)
    lines = report.aggregate_product_lines(
        measures, catalogues, ["report_date", "farm_choice"]
    )
    lines = _expand_filter_choices(
        lines, "category_choice", "category_name", menus.categories
    )
    return lines.fillna(_UNFILTERED)


def format_measures(df: DataFrame) -> DataFrame:
    """Format the six report measures for display."""
    return df.withColumns({name: format_kg(name) for name in REPORT_MEASURES})


def serve_page_requests(
    requests: DataFrame,
    harvest: DataFrame,
    snapshots: DataFrame,
    catalogues: Catalogues,
    menus: Menus = DEFAULT_MENUS,
) -> DataFrame:
    """Return the formatted rows of the requested page for each request."""
    parsed_requests = _resolve_requests(requests, menus)
    lines = _build_filtered_reports(
        parsed_requests, harvest, snapshots, catalogues, menus
    )
    paginated = report.with_line_numbers(lines, _REPORT_KEY).withColumn(
        "page", count_pages(col("seq")).cast("int")
    )
    responses = join_group_aggregate(
        parsed_requests.distinct(), format_measures(paginated), [*_REPORT_KEY, "page"]
    )
    return responses.select("request_id", "page", "seq", *report.REPORT_COLUMNS)


def serve_totals_requests(
    requests: DataFrame,
    harvest: DataFrame,
    snapshots: DataFrame,
    catalogues: Catalogues,
    menus: Menus = DEFAULT_MENUS,
) -> DataFrame:
    """Return each request's ``page``, report counts and formatted totals (zeros if empty)."""
    parsed_requests = _resolve_requests(requests, menus)
    lines = _build_filtered_reports(
        parsed_requests, harvest, snapshots, catalogues, menus
    )
    totals = report.compute_report_totals(lines, _REPORT_KEY)
    responses = join_group_aggregate(
        parsed_requests.distinct(), totals, _REPORT_KEY, "left"
    )
    return (
        format_measures(responses)
        .fillna(0, ["product_count", "page_count"])
        .select("request_id", "page", "product_count", "page_count", *REPORT_MEASURES)
    )


def compute_coverage_at_request_time(
    requests: DataFrame, uploads: DataFrame, zone: str, menus: Menus = DEFAULT_MENUS
) -> DataFrame:
    """Count the farms that reported for each request's day, overall and as of the request time.

    The as-of counts are the farms that had made their first and their last upload of that day.
    Stamps are hours in the farms' time ``zone``, which also sets the default day for requests
    without one. Farms are pre-aggregated by day and hour, so each request joins to at most one row
    regardless of the number of farms.
    """
    join_keys = ["report_date", "farm_choice"]
    parsed_requests = requests.select(
        "request_id",
        parse_requested_day(
            "day_param", to_local_timestamp("requested_at", zone)
        ).alias("report_date"),
        coalesce(parse_menu_choice("farm_param", menus.farms), lit("")).alias(
            "farm_choice"
        ),
        to_local_stamp("requested_at", zone).alias("now"),
    )
    farm_stamp_ranges = (
        with_report_date(uploads)
        .groupBy("report_date", "farm")
        .agg(F.min("stamp").alias("first_stamp"), F.max("stamp").alias("last_stamp"))
    )
    hourly_counts = (
        _expand_filter_choices(farm_stamp_ranges, "farm_choice", "farm", menus.farms)
        .fillna({"farm_choice": ""})
        .selectExpr(
            *join_keys,
            "stack(2, first_stamp, 1, 0, last_stamp, 0, 1) AS (stamp, began, ended)",
        )
        .groupBy(*join_keys, "stamp")
        .agg(F.sum("began").alias("began"), F.sum("ended").alias("ended"))
        .groupBy(*join_keys)
        .agg(collect_list(struct("stamp", "began", "ended")).alias("hours"))
    )

    def count_farms_sql(field: str, condition: str) -> str:
        return f"coalesce(aggregate(hours, 0L, (n, h) -> n + if({condition}, h.{field}, 0)), 0)"

    return join_group_aggregate(
        parsed_requests.distinct(), hourly_counts, join_keys, "left"
    ).selectExpr(
        "request_id",
        "report_date",
        f"{count_farms_sql('began', 'true')} AS farms_eventually",
        f"{count_farms_sql('began', 'h.stamp <= now')} AS farms_reported",
        f"{count_farms_sql('ended', 'h.stamp <= now')} AS farms_final",
    )
