"""Monthly lead time forecasts per supplier.

Individual suppliers have too little history to estimate seasonality, so one seasonal pattern is
pooled across all of them. Each deseasonalised series is fitted with a linear trend using ridge
regression, weighted by delivery count and recency. The decay rate and slope penalty are selected by
backtesting. Every fit is computed with plain aggregations.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.functions.dates import month_index, month_start
from tierwatch.functions.rows import named, explode_rows
from tierwatch.sources.scratch import stage

# Hyperparameter grid for the backtest. The first value of each is used if there is no test data.
_MONTHLY_DECAYS = (0.9, 1.0, 0.6)
_SLOPE_PENALTIES = (300, 30, 3000)

DAMPING = 0.9

_SEASON_PRIOR_MONTHS = 30
_BASELINE_MONTHS = 3


def forecast_lead_times(
    monthly: DataFrame,
    first_month: date,
    horizon: int = 3,
    min_months: int = 6,
    damping: float = DAMPING,
) -> DataFrame:
    """Forecast `horizon` months starting at `first_month`, using the earlier rows of `monthly`.

    Each row includes a naive baseline (the mean of the last three months) and the actual value if
    `monthly` has it. Suppliers with fewer than `min_months` months of history are excluded.

    The trend is damped: after a supplier's last observed month, each monthly increment is `damping`
    times the previous one. A value of 1 disables damping.
    """
    if not 0 <= damping <= 1:
        raise ValueError("damping must be from 0 to 1")
    monthly = stage(
        monthly.select("supplier_id", "month_start", "deliveries", "avg_lead_days")
    )
    history = monthly.filter(F.col("month_start") < first_month)
    seasonality = _seasonal_effect(history)
    history = history.withColumn("value", F.col("avg_lead_days") - seasonality)
    best_params = _select_hyperparameters(
        history, month_start(first_month, -horizon), damping
    )

    recency_window = Window.partitionBy("supplier_id").orderBy(F.desc("month_start"))
    is_recent = F.row_number().over(recency_window) <= _BASELINE_MONTHS
    trends = _fit_linear_trends(
        history.withColumn("recent_days", F.when(is_recent, F.col("avg_lead_days"))),
        [best_params],
        months=F.count("*"),
        baseline_days=F.avg("recent_days"),
    )
    forecast_months = F.lit([month_start(first_month, step) for step in range(horizon)])
    forecast = F.greatest(_predict_trend(damping) + seasonality, F.lit(0.0)).alias(
        "forecast_days"
    )
    actuals = monthly.drop("deliveries").withColumnRenamed(
        "avg_lead_days", "actual_days"
    )
    return (
        trends.filter(F.col("months") >= min_months)
        .withColumn("month_start", F.explode(forecast_months))
        .select("supplier_id", "month_start", forecast, "baseline_days")
        .join(actuals, ["supplier_id", "month_start"], "left")
    )


def _seasonal_effect(history: DataFrame) -> Column:
    """Return the additive effect of each row's calendar month in days, pooled across suppliers."""
    supplier_mean = F.avg("avg_lead_days").over(Window.partitionBy("supplier_id"))
    deviation = F.col("avg_lead_days") - supplier_mean
    by_month = history.withColumn("deviation", deviation).groupBy(
        F.month("month_start")
    )
    smoothed_mean = F.sum("deviation") / (F.count("*") + _SEASON_PRIOR_MONTHS)
    effects = dict(by_month.agg(smoothed_mean).collect())
    effect_lookup = F.lit([effects.get(month, 0.0) for month in range(1, 13)])
    return F.element_at(effect_lookup, F.month("month_start"))


def _select_hyperparameters(
    history: DataFrame, cutoff: date, damping: float
) -> tuple[float, int]:
    """Return the decay and penalty with the lowest holdout MAE, training on pre-`cutoff` months."""
    param_grid = list(product(_MONTHLY_DECAYS, _SLOPE_PENALTIES))
    is_holdout = F.col("month_start") >= cutoff
    errors = (
        _fit_linear_trends(history.filter(~is_holdout), param_grid)
        .join(history.filter(is_holdout), "supplier_id")
        .groupBy("decay", "penalty")
        .agg(
            F.round(F.avg(F.abs(_predict_trend(damping) - F.col("value"))), 6).alias(
                "error"
            )
        )
        .select("error", "decay", "penalty")
        .collect()
    )
    return min(errors)[1:] if errors else param_grid[0]


def _fit_linear_trends(
    history: DataFrame, param_grid: list[tuple[float, int]], **extra_aggs: Column
) -> DataFrame:
    """Fit a weighted ridge regression per supplier and parameter pair; time 0 is its last month."""
    month = month_index(F.col("month_start"))
    time = month - F.col("last_month")
    value = F.col("value")
    weight = F.col("deliveries") * F.pow("decay", -time)

    def weighted_mean(term: Column) -> Column:
        return F.sum(weight * term) / F.sum(weight)

    covariance = weighted_mean(time * value) - weighted_mean(time) * weighted_mean(
        value
    )
    variance = weighted_mean(time**2) - weighted_mean(time) ** 2
    slope = covariance / (variance + F.col("penalty") / F.sum(weight))
    return (
        history.withColumn(
            "last_month", F.max(month).over(Window.partitionBy("supplier_id"))
        )
        .select(
            "*",
            explode_rows(
                {"decay": F.lit(d), "penalty": F.lit(p)} for d, p in param_grid
            ),
        )
        .groupBy("supplier_id", "last_month", "decay", "penalty")
        .agg(
            *named(
                level=weighted_mean(value),
                mean_time=weighted_mean(time),
                slope=slope,
                **extra_aggs
            )
        )
    )


def _predict_trend(damping: float) -> Column:
    months_ahead = month_index(F.col("month_start")) - F.col("last_month")
    time = (
        months_ahead
        if damping == 1
        else damping * (1 - F.pow(damping, months_ahead)) / (1 - damping)
    )
    return F.col("level") + F.col("slope") * (time - F.col("mean_time"))
