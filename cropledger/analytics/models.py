"""Next-day harvest regression, expiry risk classification and farm clustering.

Features are built with DataFrame operations and fitted with MLlib. The two linear models are then
applied as plain column expressions, with coefficients rounded to a few decimals so that
predictions do not depend on task completion order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expm1,
    greatest,
    lit,
    sort_array,
    unix_date,
    when,
)

from cropledger.analytics.forecasts import (
    FORECAST_KEY,
    aggregate_actuals,
    get_next_day_forecasts,
)
from cropledger.analytics.stock import PREMIUM_STOCK_TAG
from cropledger.execution import cached, join_group_aggregate
from cropledger.functions.parameters import CATEGORY_MENU
from cropledger.functions.quantities import cast_to_total, safe_divide, total
from cropledger.operators.latest import (
    get_current_summary_rows,
    with_report_date,
    get_latest_harvest,
)
from cropledger.sources.catalogues import Catalogues
from cropledger.sources.scratch import cut_lineage

SHARE_CATEGORIES = dict(
    zip(("root_share", "leaf_share", "fruit_share"), CATEGORY_MENU.values())
)
SHARE_COLUMNS = (*SHARE_CATEGORIES, "other_share")

_COEFFICIENT_DECIMALS = 5
_MAX_ITERATIONS = 1000
_CLUSTERING_ATTEMPTS = 20
_MIXES_PER_TASK = 500_000


def _build_clip_sql(expr: str, limit: float) -> str:
    """Build SQL that clips ``expr`` to +/- ``limit`` to dampen data entry errors; null becomes 0."""
    return f"least(greatest(coalesce({expr}, 0D), -{limit}D), {limit}D)"


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def _fit_linear(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> Column | None:
    """Fit ``label`` and return the linear predictor, or ``None`` without two distinct labels."""
    if not train_df.selectExpr("min(label) < max(label)").first()[0]:
        return None
    model = estimator.fit(_assemble_features(train_df, feature_cols))
    weights = {"1": model.intercept, **dict(zip(feature_cols, model.coefficients))}
    return F.expr(
        " + ".join(
            f"{w:.{_COEFFICIENT_DECIMALS}f}D * {name}" for name, w in weights.items()
        )
    )


def _build_harvest_features(harvest_df: DataFrame, forecast_df: DataFrame) -> DataFrame:
    """Join actuals to forecasts and add log-scale values, a one-day lag and a rolling median."""
    series_window = Window.partitionBy("farm", "product_code").orderBy(
        unix_date("target_date")
    )
    trailing_window = series_window.rowsBetween(-7, -1)
    return (
        aggregate_actuals(harvest_df)
        .join(get_next_day_forecasts(forecast_df), FORECAST_KEY, "left")
        .withColumn("log_actual", F.expr("log1p(greatest(actual_kg, 0))"))
        .withColumns(
            {
                "log_forecast": F.expr("if(forecast_kg > 0, log1p(forecast_kg), NULL)"),
                "previous_kg": F.max("actual_kg").over(
                    series_window.rangeBetween(-1, -1)
                ),
                "recent": sort_array(collect_list("log_actual").over(trailing_window)),
            }
        )
        .withColumn(
            "level",
            F.expr(
                "(get(recent, (size(recent) - 1) div 2) + get(recent, size(recent) div 2)) / 2"
            ),
        )
        .drop("recent")
    )


def next_day_harvest(
    harvest_df: DataFrame, forecast_df: DataFrame, cutoff: date
) -> DataFrame:
    """Predict each harvest from ``cutoff`` onward that has a harvest on the previous day.

    The baseline is the median of the series' last seven harvests. A linear regression adjusts it
    using the previous day's harvest, a weekend flag and the farm's own forecast, corrected for that
    farm's bias before ``cutoff``. If no model can be fitted, the prediction falls back to the
    log-scale midpoint of the baseline and the forecast.
    """
    history_df = cut_lineage(_build_harvest_features(harvest_df, forecast_df))
    is_train = f"target_date < DATE '{cutoff.isoformat()}'"
    error_sql = (
        f"CAST({_build_clip_sql('log_actual - log_forecast', 2)} AS decimal(9,6))"
    )
    farm_bias_df = (
        history_df.filter(f"{is_train} AND log_forecast IS NOT NULL")
        .groupBy("farm")
        .agg(F.expr(f"double(sum({error_sql})) / (count(*) + 1) AS bias"))
    )
    features = {
        "forecast_pull": _build_clip_sql("log_forecast + coalesce(bias, 0) - level", 2),
        "previous_pull": _build_clip_sql("log1p(greatest(previous_kg, 0)) - level", 1),
        "is_weekend": "double(weekday(target_date) >= 5)",
    }
    samples_df = join_group_aggregate(
        history_df.filter("previous_kg IS NOT NULL"), farm_bias_df, ["farm"], "left"
    )
    samples_df = samples_df.selectExpr(
        "*",
        f"{_build_clip_sql('log_actual - level', 2)} AS label",
        *(f"{expr} AS {name}" for name, expr in features.items()),
    )
    regression = LinearRegression(solver="normal", regParam=1e-3)
    adjustment = _fit_linear(regression, samples_df.filter(is_train), list(features))
    if adjustment is None:
        adjustment = F.expr("forecast_pull / 2")
    return samples_df.filter(f"NOT {is_train}").select(
        *FORECAST_KEY,
        cast_to_total("previous_kg").alias("previous_kg"),
        cast_to_total("actual_kg").alias("actual_kg"),
        greatest(expm1(col("level") + adjustment), lit(0.0)).alias("predicted_kg"),
    )


def _build_expiry_features(
    movements_df: DataFrame, catalogues: Catalogues
) -> DataFrame:
    """Build the daily expiry label with opening stock, inflow and trailing loss counts."""
    inflow_cols = ("premium_stock_local_in", "premium_stock_transfer_in")
    trailing_window = (
        Window.partitionBy("farm", "product_code")
        .orderBy("report_date")
        .rowsBetween(-30, -1)
    )
    return (
        get_current_summary_rows(
            movements_df,
            [PREMIUM_STOCK_TAG],
            ["expired_loss", "premium_opening", *inflow_cols],
        )
        .filter("expired_loss IS NOT NULL")
        .fillna(0, list(inflow_cols))
        .join(catalogues.categorised_products(), "product_code", "left")
        .selectExpr(
            "farm",
            "product_code",
            "report_date",
            "coalesce(category_name, '') AS category_name",
            "double(greatest(premium_opening, 0)) AS opening",
            f"double(greatest({' + '.join(inflow_cols)}, 0)) AS inflow",
            "double(expired_loss > 0) AS label",
        )
        .withColumns(
            {
                "past_losses": F.sum("label").over(trailing_window),
                "past_days": count("*").over(trailing_window),
            }
        )
    )


def _fit_category_loss_rate(train_df: DataFrame) -> Column:
    """Return the loss rate of each row's category, smoothed toward a prior of 1/5.

    The catalogue bounds the number of categories, so the rates are collected and inlined.
    """
    rates_df = train_df.groupBy("category_name").agg(
        F.expr("(sum(label) + 1) / (count(*) + 5)")
    )
    lookup = lit(1 / 5)
    for name, rate in rates_df.collect():
        lookup = when(col("category_name") == name, rate).otherwise(lookup)
    return lookup


def expiry_risk(
    movements_df: DataFrame, catalogues: Catalogues, cutoff: date
) -> DataFrame:
    """Predict the daily probability of a premium stock expiry loss from ``cutoff`` onward.

    The features are leftover stock and inflow, the category's loss rate before ``cutoff``, and the
    farm's recent loss rate for the product. If the training data has only one class, no model can
    be fitted and the prediction falls back to that recent loss rate.
    """
    daily_df = cut_lineage(_build_expiry_features(movements_df, catalogues))
    is_train = f"report_date < DATE '{cutoff.isoformat()}'"
    features = {
        "log_opening": "log1p(opening)",
        "log_inflow": "log1p(inflow)",
        "leftover_share": "opening / (opening + inflow + 1)",
        "no_inflow": "double(inflow = 0)",
        "category_odds": "ln(category_rate / (1 - category_rate))",
        # Smooth the series' rate toward its category's rate with a prior weight of ten days.
        "own_rate": "(coalesce(past_losses, 0) + 10 * category_rate) / (past_days + 10)",
    }
    samples_df = daily_df.withColumn(
        "category_rate", _fit_category_loss_rate(daily_df.filter(is_train))
    ).selectExpr("*", *(f"{expr} AS {name}" for name, expr in features.items()))
    regression = LogisticRegression(regParam=1e-2, maxIter=20, tol=1e-4)
    log_odds = _fit_linear(regression, samples_df.filter(is_train), list(features))
    risk = col("own_rate") if log_odds is None else 1 / (1 + exp(-log_odds))
    return samples_df.filter(f"NOT {is_train}").select(
        "farm",
        "product_code",
        "report_date",
        F.expr("label > 0 AS had_loss"),
        risk.alias("risk"),
    )


def compute_category_mix(harvest_df: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Compute the root, leaf, fruit and other vegetable shares of each farm's harvest."""
    # Clamp negative corrections to 0 rather than drop them: they still determine the latest upload.
    lines_df = with_report_date(harvest_df).withColumn(
        "harvest_kg", F.expr("greatest(harvest_kg, 0)")
    )
    category = coalesce("category_name", lit(""))
    conditions = {share: category == name for share, name in SHARE_CATEGORIES.items()}
    conditions["other_share"] = ~category.isin(*SHARE_CATEGORIES.values())
    return (
        get_latest_harvest(lines_df)
        .filter("harvest_kg > 0")
        .join(catalogues.categorised_products(), "product_code", "left")
        .groupBy("farm")
        .agg(
            *(
                safe_divide(
                    total(when(condition, col("harvest_kg"))), F.sum("harvest_kg")
                ).alias(share)
                for share, condition in conditions.items()
            )
        )
    )


def cluster_farms(mix_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the farms' category shares until convergence."""
    mix_df = cut_lineage(mix_df)
    distinct_mix_count = mix_df.select(*SHARE_COLUMNS).distinct().count()
    k = min(num_clusters, distinct_mix_count)
    if k < 2:
        return mix_df.withColumn("cluster_no", lit(0))
    # Initialisation samples by row position, so make partitioning and row order deterministic.
    num_partitions = num_clusters + distinct_mix_count // _MIXES_PER_TASK
    partitioned_df = mix_df.repartition(num_partitions, "farm").sortWithinPartitions(
        "farm"
    )
    k_means = KMeans(
        k=k, initSteps=k, tol=1e-6, maxIter=_MAX_ITERATIONS, predictionCol="cluster_no"
    )
    with cached(_assemble_features(partitioned_df, SHARE_COLUMNS)) as features_df:
        for seed in range(_CLUSTERING_ATTEMPTS):
            model = k_means.setSeed(seed).fit(features_df)
            if model.summary.numIter >= _MAX_ITERATIONS:
                raise RuntimeError(
                    f"k-means did not settle in {_MAX_ITERATIONS} iterations"
                )
            cluster_sizes = model.summary.clusterSizes
            if len(cluster_sizes) == k and all(cluster_sizes):
                return model.transform(_assemble_features(mix_df, SHARE_COLUMNS)).drop(
                    "features"
                )
    raise RuntimeError(f"k-means left a group empty {_CLUSTERING_ATTEMPTS} times")
