"""Linear seasonal forecast against a numpy least-squares fit, and series checks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import duckdb_sql as sql
from cartwheel.operators import forecast

from marketplace_data import compare_with_sql, data_dir


def _month(i: int) -> dt.date:
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def lstsq_fit(months, y):
    """Intercept + t + month dummies, centred then min-norm least squares."""
    t = np.arange(len(y), dtype=float)
    levels = sorted(set(months))
    d = np.array([[1.0 if m == lv else 0.0 for lv in levels] for m in months])
    x = np.column_stack([t, d])
    xm, ym = x.mean(axis=0), np.mean(y)
    coef, *_ = np.linalg.lstsq(x - xm, np.asarray(y) - ym, rcond=None)
    return x @ coef + (ym - xm @ coef)


@pytest.mark.parametrize("n", [1, 2, 5, 12, 13, 23, 30])
def test_history_matches_least_squares(spark, n):
    rng = np.random.default_rng(n)
    idx = sorted(rng.choice(40, size=n, replace=False).tolist())
    ds = [_month(i) for i in idx]
    y = (1000 + 50 * np.arange(n) + rng.normal(0, 30, n)).tolist()
    series = spark.createDataFrame(list(zip(ds, y)), "ds date, y double")
    got = forecast.linear_seasonal_forecast(series).where("is_forecast = 0").orderBy("ds").collect()
    expect = lstsq_fit([d.month for d in ds], y)
    assert np.allclose([r.yhat for r in got], expect, rtol=1e-7, atol=1e-6)
    assert [r.actual for r in got] == y


def test_future_rows_and_band(spark):
    ds = [_month(i) for i in range(14)]
    y = [100.0 + 10 * i + (5 if i % 12 == 0 else 0) for i in range(14)]
    series = spark.createDataFrame(list(zip(ds, y)), "ds date, y double")
    rows = forecast.linear_seasonal_forecast(series).where("is_forecast = 1").orderBy("ds").collect()
    assert [r.ds for r in rows] == [_month(i) for i in range(14, 20)]
    # Months seen once have level y - b t; the slope comes from the repeated months.
    b = 10.0
    assert abs(rows[0].yhat - (y[2] - b * 2 + b * 14)) < 1e-6
    for r in rows:
        assert r.actual is None and r.model == "LinearTrend" and r.mape is None
        assert abs(r.yhat_lower - 0.85 * r.yhat) < 1e-9 and abs(r.yhat_upper - 1.15 * r.yhat) < 1e-9


def test_keyed_equals_separate_fits(spark):
    rows = []
    for key, slope in (("a", 3.0), ("b", -2.0)):
        for i in range(15):
            rows.append((key, _month(i), 50 + slope * i + (i % 4)))
    df = spark.createDataFrame(rows, "k string, ds date, y double")
    keyed = forecast.linear_seasonal_forecast(df, keys=["k"])
    for key in ("a", "b"):
        alone = forecast.linear_seasonal_forecast(df.where(F.col("k") == key).drop("k"))
        a = sorted((r.ds, r.yhat) for r in keyed.where(F.col("k") == key).collect())
        b = sorted((r.ds, r.yhat) for r in alone.collect())
        assert [x[0] for x in a] == [x[0] for x in b]
        assert np.allclose([x[1] for x in a], [x[1] for x in b])


def test_backtest_short_series_gives_no_rows(spark):
    df = spark.createDataFrame([(_month(i), 1.0 + i) for i in range(3)], "ds date, y double")
    assert forecast.forecast_backtest(df).count() == 0


def test_backtest_mape(spark):
    ds = [_month(i) for i in range(10)]
    y = [100.0 + 3 * i for i in range(10)]
    df = spark.createDataFrame(list(zip(ds, y)), "ds date, y double")
    rows = forecast.forecast_backtest(df).orderBy("ds").collect()
    assert [r.ds for r in rows] == ds[-3:]
    # Seven training months never repeat a calendar month: the slope is
    # Sty / (1 + Stt) on centred sums and unseen months use the mean level.
    t = np.arange(7.0)
    yt = np.array(y[:7])
    b = ((t - t.mean()) * (yt - yt.mean())).sum() / (1 + ((t - t.mean()) ** 2).sum())
    a_mean = np.mean(yt - b * t)
    pred = [a_mean + b * k for k in (7, 8, 9)]
    assert np.allclose([r.yhat for r in rows], pred)
    ape = np.mean([abs(a - p) / a for a, p in zip(y[7:], pred)]) * 100
    assert all(r.mape == round(ape, 2) for r in rows)


def test_forecast_kpis_and_matrix_match_duckdb(spark, duck):
    from cartwheel.plans import marts, reports

    src = data_dir("odd")
    compare_with_sql(reports.forecast_kpis(spark, src), duck("odd"), sql.FORECAST_KPIS_SQL, rel_tol=1e-7)
    compare_with_sql(marts.cohort_matrix(spark, src), duck("odd"), sql.COHORT_MATRIX_SQL)
