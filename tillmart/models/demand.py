"""Monthly unit forecasts for the whole catalogue, from a single regression pooled across products.

Most products have too few sales to fit a per-product model. Pooling lets them share the trend and
seasonality estimated from the rest of the catalogue.
"""

from collections.abc import Collection, Mapping, Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.dates import calendar_months_between
from tillmart.models.training import fit_linear
from tillmart.operators.cleaning import valid_sales
from tillmart.scale.staging import materialize

HORIZON_MONTHS = 3
HISTORY_MONTHS = 12


def product_demand_forecast(
    clean: DataFrame, holdout_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Return forecast, actual and naive baseline units per product over a three-month horizon.

    The latest month is incomplete and is skipped; the forecast origin is ``holdout_months`` before
    it. Only products sold in the year before the origin are included. The model is trained on
    rolling forecast origins over all earlier history.
    """
    units = F.sum("quantity").alias("units")
    monthly = materialize(
        valid_sales(clean).groupBy("stock_code", "invoice_month").agg(units)
    )
    origin = monthly.agg(F.add_months(F.max("invoice_month"), -holdout_months)).scalar()
    monthly = monthly.withColumn(
        "lag", calendar_months_between(origin, "invoice_month")
    ).dropna()
    history = monthly.filter(F.col("lag") > 0)
    levels = dict(history.groupBy("lag").agg(F.log(F.sum(F.log1p("units")))).collect())
    train_offsets = _forecast_origin_offsets(levels.keys())
    features = _features(_seasonal_effect(levels, [0, *train_offsets]))
    log_units = fit_linear(
        _forecast_rows(history, train_offsets), features, F.log1p("actual")
    )
    return _forecast_rows(monthly, [0]).select(
        "stock_code",
        F.add_months(origin, F.col("step")).alias("forecast_month"),
        F.col("actual").alias("actual_quantity"),
        _lagged_units(1).alias("naive_quantity"),
        F.expm1(F.greatest(log_units, F.lit(0.0))).alias("forecast_quantity"),
    )


def _forecast_origin_offsets(lags: Collection[int]) -> list[int]:
    """Return the training origins in months back, given the ``lags`` of the months with sales.

    An origin requires sales both one month and one year earlier. If no month qualifies, as with a
    short history, only the previous month is required. An isolated outlier date therefore never
    becomes an origin.
    """
    origins = sorted(lag for lag in lags if lag >= HORIZON_MONTHS and lag + 1 in lags)
    return (
        [lag for lag in origins if lag + HISTORY_MONTHS in lags]
        or origins
        or [HORIZON_MONTHS]
    )


def _forecast_rows(monthly: DataFrame, months_back: Sequence[int]) -> DataFrame:
    """Return the ``past`` year's units and the ``actual`` per product, origin and ``step``."""
    lag = F.col("lag") - F.col("months_back")

    def units_at(lags: range) -> Column:
        return F.array(
            *[F.sum(F.when(lag == n, F.col("units")).otherwise(0)) for n in lags]
        )

    return (
        monthly.withColumn("months_back", F.explode(F.lit(list(months_back))))
        .filter(lag.between(1 - HORIZON_MONTHS, HISTORY_MONTHS))
        .groupBy("stock_code", "months_back")
        .agg(
            units_at(range(1, HISTORY_MONTHS + 1)).alias("past"),
            units_at(range(0, -HORIZON_MONTHS, -1)).alias("ahead"),
        )
        .filter(F.array_max("past") > 0)
        .select(
            "stock_code",
            "months_back",
            "past",
            F.posexplode("ahead").alias("step", "actual"),
        )
    )


def _lagged_units(months_before_origin: Column | int) -> Column:
    return F.element_at("past", months_before_origin)


def _seasonal_effect(levels: Mapping[int, float], months_back: Sequence[int]) -> Column:
    """Estimate the catalogue-wide seasonal change from a row's origin to its forecast month.

    The effect is the mean log ratio over all earlier years, or 0 with less than a year of history.
    """

    def mean_log_ratio(lag: int, step: int) -> float:
        log_ratios = [
            levels[origin - step] - fmean(levels[origin + n] for n in (1, 2, 3))
            for origin in range(
                lag + HISTORY_MONTHS, max(levels, default=0), HISTORY_MONTHS
            )
            if {origin - step, origin + 1, origin + 2, origin + 3} <= levels.keys()
        ]
        return fmean(log_ratios) if log_ratios else 0.0

    effects = F.lit(
        [
            [mean_log_ratio(lag, step) for step in range(HORIZON_MONTHS)]
            for lag in months_back
        ]
    )
    return F.map_from_arrays(F.lit(list(months_back)), effects)[F.col("months_back")][
        F.col("step")
    ]


def _features(seasonal_effect: Column) -> list[Column]:
    def mean_log(months: int) -> Column:
        return sum(F.log1p(_lagged_units(lag)) for lag in range(1, months + 1)) / months

    def log_mean(months: int) -> Column:
        return F.log1p(sum(_lagged_units(lag) for lag in range(1, months + 1)) / months)

    same_month_last_year = F.log1p(_lagged_units(HISTORY_MONTHS - F.col("step")))
    has_recent_sales = F.signum(log_mean(3))
    return [
        *[mean_log(months) for months in (1, 3, 6, HISTORY_MONTHS)],
        *[log_mean(months) for months in (3, HISTORY_MONTHS)],
        has_recent_sales,
        has_recent_sales * mean_log(HISTORY_MONTHS),
        same_month_last_year,
        has_recent_sales * same_month_last_year,
        seasonal_effect * mean_log(6),
    ]
