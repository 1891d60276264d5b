"""Monthly revenue series and the linear trend plus month-of-year forecast.

Many series are fitted at once, one per key (state, seller, category) or a
single series with no key.  The least-squares fit has a closed form
(``y = a[month] + b * t``): per (key, calendar month) sufficient statistics
give the pooled within-month slope ``b`` and the month levels ``a``.  The
series are shuffled once by key to number their months; every later step
(month statistics, key statistics, joins back) reuses that partitioning, and
the month levels travel as a small map per key instead of a second join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import month_start, round_half_even

MODEL_NAME = "LinearTrend"
FORECAST_COLUMNS = ("ds", "yhat", "yhat_lower", "yhat_upper", "actual", "model", "is_forecast", "mape")


def monthly_series(monthly: DataFrame, value: str = "gmv", keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., ds, y)``: month start and value as double, present months only."""
    return monthly.select(
        *keys, month_start("order_month").alias("ds"), F.col(value).cast("double").alias("y")
    )


def number_months(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``t``, the 0-based position of each month within its series."""
    w = Window.partitionBy(*keys).orderBy("ds") if keys else Window.orderBy("ds")
    return series.withColumn("t", (F.row_number().over(w) - 1).cast("long"))


def fit(numbered: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One coefficient row per series: slope, month levels, mean level, size, last month."""
    keys = list(keys)
    t = F.col("t").cast("double")
    y = F.col("y")
    per_month = numbered.groupBy(*keys, F.month("ds").alias("m")).agg(
        F.count(F.lit(1)).cast("double").alias("c"),
        F.sum(t).alias("st"),
        F.sum(y).alias("sy"),
        F.sum(t * y).alias("sty"),
        F.sum(t * t).alias("stt"),
    )
    within_xy = F.col("sty") - F.col("st") * F.col("sy") / F.col("c")
    within_xx = F.col("stt") - F.col("st") * F.col("st") / F.col("c")
    per_key = per_month.groupBy(*keys).agg(
        F.sum(within_xy).alias("wxy"),
        F.sum(within_xx).alias("wxx"),
        F.max("c").alias("max_c"),
        F.sum("c").alias("n"),
        F.sum("st").alias("st"),
        F.sum("sy").alias("sy"),
        F.sum("sty").alias("sty"),
        F.sum("stt").alias("stt"),
        F.map_from_entries(
            F.collect_list(F.struct("m", F.struct("c", "st", "sy").alias("s")))
        ).alias("month_sums"),
    )
    centred_ty = F.col("sty") - F.col("st") * F.col("sy") / F.col("n")
    centred_tt = F.col("stt") - F.col("st") * F.col("st") / F.col("n")
    slope = F.when(F.col("max_c") > 1, F.col("wxy") / F.col("wxx")).otherwise(
        centred_ty / (F.lit(1.0) + centred_tt)
    )
    with_b = per_key.withColumn("b", slope)
    levels = F.transform_values(
        "month_sums", lambda _, s: s["sy"] / s["c"] - F.col("b") * s["st"] / s["c"]
    )
    with_levels = with_b.withColumn("levels", levels)
    mean_level = F.aggregate(
        F.map_values("levels"), F.lit(0.0), lambda acc, v: acc + v
    ) / F.size("levels")
    return with_levels.select(*keys, "b", "levels", mean_level.alias("a_mean"), F.col("n").cast("long").alias("n"))


def _predict(t_col: F.Column, ds_col: F.Column) -> F.Column:
    level = F.coalesce(F.try_element_at(F.col("levels"), F.month(ds_col)), F.col("a_mean"))
    return level + F.col("b") * t_col.cast("double")


def linear_seasonal_forecast(
    series: DataFrame, keys: Sequence[str] = (), periods: int = 6, band: float = 0.15
) -> DataFrame:
    """Fitted history plus ``periods`` future months per series.

    ``yhat_lower``/``yhat_upper`` are ``yhat * (1 -/+ band)``; they swap
    places when ``yhat`` is negative, as the band is a plain scaling.
    """
    keys, series, unkeyed = _with_series_key(series, keys)
    numbered = number_months(series, keys)
    coefs = fit(numbered, keys)
    last = numbered.groupBy(*keys).agg(F.max("ds").alias("last_ds"))
    history = numbered.join(coefs, keys).select(
        *keys,
        "ds",
        _predict(F.col("t"), F.col("ds")).alias("yhat"),
        F.col("y").alias("actual"),
        F.lit(0).alias("is_forecast"),
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("h")
    future = (
        coefs.join(last, keys)
        .select(*keys, "b", "levels", "a_mean", "n", "last_ds", steps)
        .withColumn("ds", F.add_months("last_ds", F.col("h")))
        .select(
            *keys,
            "ds",
            _predict(F.col("n") - 1 + F.col("h"), F.col("ds")).alias("yhat"),
            F.lit(None).cast("double").alias("actual"),
            F.lit(1).alias("is_forecast"),
        )
    )
    out = history.unionByName(future)
    out = out.select(
        *keys,
        "ds",
        "yhat",
        (F.col("yhat") * F.lit(1.0 - band)).alias("yhat_lower"),
        (F.col("yhat") * F.lit(1.0 + band)).alias("yhat_upper"),
        "actual",
        F.lit(MODEL_NAME).alias("model"),
        F.col("is_forecast").cast("int").alias("is_forecast"),
        F.lit(None).cast("double").alias("mape"),
    )
    return out.drop(*unkeyed)


def _with_series_key(series: DataFrame, keys: Sequence[str]) -> tuple[list[str], DataFrame, list[str]]:
    """A single unkeyed series gets a constant key so joins have a column to use."""
    keys = list(keys)
    if keys:
        return keys, series, []
    return ["_series"], series.withColumn("_series", F.lit(1)), ["_series"]


def forecast_backtest(series: DataFrame, keys: Sequence[str] = (), holdout: int = 3) -> DataFrame:
    """Fit on all but the last ``holdout`` months, predict them, report MAPE.

    Series shorter than ``holdout + 1`` months give no rows.  Months with an
    actual of 0 are left out of the error mean.
    """
    keys, series, unkeyed = _with_series_key(series, keys)
    numbered = number_months(series, keys)
    w_all = Window.partitionBy(*keys)
    sized = numbered.withColumn("_n", F.count(F.lit(1)).over(w_all)).where(
        F.col("_n") >= holdout + 1
    )
    train = sized.where(F.col("t") < F.col("_n") - holdout)
    test = sized.where(F.col("t") >= F.col("_n") - holdout)
    coefs = fit(train, keys)
    pred = test.join(coefs, keys).select(
        *keys, "ds", F.col("y").alias("actual"), _predict(F.col("t"), F.col("ds")).alias("yhat")
    )
    ape = F.when(
        F.col("actual") != 0, F.abs(F.col("actual") - F.col("yhat")) / F.abs(F.col("actual"))
    )
    mape = round_half_even(F.avg(ape).over(Window.partitionBy(*keys)) * F.lit(100.0), 2)
    out = pred.withColumn("mape", mape).select(*keys, "ds", "actual", "yhat", "mape")
    return out.drop(*unkeyed)


def forecast_table(series: DataFrame, periods: int = 6, holdout: int = 3) -> DataFrame:
    """Forecast rows of one unkeyed series with the backtest MAPE on every row."""
    fc = linear_seasonal_forecast(series, periods=periods).drop("mape")
    bt = forecast_backtest(series, holdout=holdout).agg(F.first("mape", ignorenulls=True).alias("mape"))
    return attach_scalars(fc, bt).select(*FORECAST_COLUMNS)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a global aggregate (exactly one row) to every row."""
    k = "_scalar_key"
    side = F.broadcast(one_row.withColumn(k, F.lit(1)))
    return df.withColumn(k, F.lit(1)).join(side, k, "left").drop(k)


def holiday_features(series: DataFrame, holidays: DataFrame) -> DataFrame:
    """Distinct holiday names falling exactly on each series month start."""
    days = holidays.select(F.col("holiday_date").alias("ds"), "holiday_name").distinct()
    return (
        series.join(days, "ds", "left")
        .groupBy("ds", "y")
        .agg(F.count_distinct("holiday_name").cast("int").alias("holiday_count"))
    )
