"""Optimised weights, backtests, contributions and bar history against plain Python on small made-up series."""

from __future__ import annotations

import itertools
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.config import BENCHMARK, MetricSettings
from riskloom.operators import contributions, history
from riskloom.operators.cleaning import BAR_COLUMNS, keep_first
from riskloom.operators.portfolio import series_arrays
from riskloom.operators.weights import minimum_variance_weights

D0 = date(2023, 12, 27)


def stock_returns(spark, matrix):
    """Stocks S000, S001, ... from the columns of a date x stock matrix."""
    rows = [(f"S{j:03d}", D0 + timedelta(days=i), float(r)) for i, row in enumerate(matrix) for j, r in enumerate(row)]
    return spark.createDataFrame(rows, "Ticker string, Date date, DailyReturn double").repartition(3)


def market(n_dates, n_stocks, seed=1):
    draw = np.random.default_rng(seed)
    common = draw.normal(0, 0.01, (n_dates, 1))
    return common * draw.uniform(0.3, 1.7, n_stocks) + draw.normal(0, 1, (n_dates, n_stocks)) * draw.uniform(0.004, 0.03, n_stocks)


def universe_of(spark, tickers):
    return spark.createDataFrame([(t, f"Sector {i % 2}") for i, t in enumerate(tickers)], "ticker string, sector string")


def test_least_variance_weights_of_three_stocks(spark):
    matrix = market(60, 3)
    found = {r.Ticker: r.Weight for r in minimum_variance_weights(stock_returns(spark, matrix)).collect()}
    steps = [(a, b, 200 - a - b) for a, b in itertools.product(range(201), repeat=2) if a + b <= 200]
    best = (matrix @ (np.array(steps).T / 200)).var(0, ddof=1).min()
    weights = np.array([found[f"S{j:03d}"] for j in range(3)])
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-6)
    assert (matrix @ weights).var(ddof=1) <= 1.001 * best


@pytest.mark.parametrize("block", [7, 512])
def test_least_variance_weights_reach_the_optimum_in_blocks(spark, block):
    matrix = market(150, 60)
    found = {r.Ticker: r.Weight for r in minimum_variance_weights(stock_returns(spark, matrix), block).collect()}
    weights = np.array([found[f"S{j:03d}"] for j in range(60)])
    assert len(found) == 60 and weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-6)
    covariance = np.cov(matrix.T) @ weights
    variance = weights @ covariance
    # no portfolio can lie further below: the variance is convex
    assert 2 * (variance - covariance.min()) <= 0.001 * variance
    assert (weights > 0).sum() < 60


def test_least_variance_needs_two_dates(spark):
    assert minimum_variance_weights(stock_returns(spark, market(1, 3))).count() == 0
    flat = {r.Weight for r in minimum_variance_weights(stock_returns(spark, np.zeros((3, 4)))).collect()}
    assert flat == {0.25}


def test_risk_contributions_equal_recomputing_without_each_stock(spark):
    matrix = market(40, 5)
    universe = universe_of(spark, [f"S{j:03d}" for j in range(5)])
    found = {r.Ticker: r for r in contributions.portfolio_risk_contributions(stock_returns(spark, matrix), universe).collect()}
    assert sum(r.RiskShare for r in found.values()) == pytest.approx(1)
    for j in range(5):
        others = np.delete(matrix, j, axis=1).mean(1)
        assert found[f"S{j:03d}"].VolatilityWithout == pytest.approx(others.std(ddof=1) * 252 ** 0.5)
    alone = contributions.portfolio_risk_contributions(stock_returns(spark, matrix[:, :1]), universe).collect()
    assert [(r.RiskShare, r.VolatilityWithout) for r in alone] == [(pytest.approx(1), None)]


def test_return_contributions_add_up_to_each_year(spark):
    matrix = market(20, 3)
    universe = universe_of(spark, ["S000", "S001", "S002"])
    rows = contributions.portfolio_return_contributions(stock_returns(spark, matrix), universe).collect()
    for year in (2023, 2024):
        own = [i for i in range(20) if (D0 + timedelta(days=i)).year == year]
        assert sum(r.Contribution for r in rows if r.Year == year) == pytest.approx(np.prod(1 + matrix[own].mean(1)) - 1)


def line(ticker, day, hour, run, number, price):
    bars = [price, price, price, price, price, None if price is None else int(price)]
    return (ticker, D0 + timedelta(days=day), datetime(2024, 2, 1, hour), run, number, *bars)


def test_bar_history_holds_every_past_state(spark):
    draw = np.random.default_rng(4)
    lines = [line(t, int(d), int(h), int(r), int(n), p) for t in ("A", "B") for d, h, r, n, p in zip(
        draw.integers(0, 3, 60), draw.integers(0, 9, 60), draw.integers(1, 3, 60), draw.permutation(60), draw.choice([1.0, 2.0, None], 60))]
    df = spark.createDataFrame(lines, "Ticker string, Date date, LoadedAt timestamp, RunId long, LineNo long, Open double, High double, "
                                      "Low double, Close double, AdjClose double, Volume long")
    versions = history.bar_version_history(df).cache()
    for hour in range(9):
        moment = F.lit(datetime(2024, 2, 1, hour))
        want = keep_first(df.where(F.col("LoadedAt") <= moment)).select("Ticker", "Date", *BAR_COLUMNS)
        assert sorted(history.bars_as_of(versions, moment).collect(), key=str) == sorted(want.collect(), key=str)
    by_bar = {}
    for v in sorted(versions.collect(), key=lambda v: v.ValidFrom):
        before = by_bar.get((v.Ticker, v.Date))
        assert before is None or (before.ValidTo == v.ValidFrom and before[4:] != v[4:])
        by_bar[v.Ticker, v.Date] = v
    assert all(v.ValidTo is None for v in by_bar.values())


def test_redownload_plan_covers_exactly_the_missing_days(spark):
    days = [0, 1, 2, 5, 6, 7, 8]  # the benchmark's; two days without trading lie between
    marks = [(BENCHMARK, d, True) for d in days] + [(BENCHMARK, 9, False)]
    marks += [("WHOLE", d, True) for d in [*days, 3]]
    marks += [("GAPS", 1, True), ("GAPS", 2, False), ("GAPS", 3, False), ("GAPS", 6, True), ("GAPS", 7, True)]
    marks += [("BAD", 5, False), ("OTHER", 1, True)]
    marked = spark.createDataFrame([(t, D0 + timedelta(days=d), ok) for t, d, ok in marks], "Ticker string, Date date, Clean boolean")
    plan = history.redownload_plan(marked, universe_of(spark, ["WHOLE", "GAPS", "BAD", "NEVER"])).collect()
    found = sorted((r.Ticker, (r.RangeStart - D0).days, (r.RangeEnd - D0).days, r.MissingDays, r.BadPriceDays) for r in plan)
    assert found == [("BAD", 0, 9, 7, 1), ("GAPS", 0, 1, 1, 0), ("GAPS", 2, 6, 2, 1), ("GAPS", 8, 9, 1, 0), ("NEVER", 0, 9, 7, 0)]
    assert history.redownload_plan(marked.where("false"), universe_of(spark, ["NEVER"])).count() == 0


def test_settings_reach_the_metrics(spark):
    from riskloom.operators.metrics import series_metrics

    matrix = market(50, 2)
    series = stock_returns(spark, matrix).withColumnRenamed("DailyReturn", "r")
    bench = series.where("Ticker = 'S001'").select("Date", F.col("r").alias("m"))
    own = series.where("Ticker = 'S000'")
    usual, = series_metrics(own, ["Ticker"], bench).collect()
    other, = series_metrics(own, ["Ticker"], bench, settings=MetricSettings(0.02, 12, (0.9, 0.975))).collect()
    r = matrix[:, 0]
    assert other.VaR_90_Daily == pytest.approx(-np.quantile(r, 0.1))
    assert other.VaR_97_5_Daily == pytest.approx(-np.quantile(r, 0.025))
    assert other.CVaR_90_Daily == pytest.approx(-r[r <= np.quantile(r, 0.1)].mean())
    assert other.SharpeRatio == pytest.approx((r.mean() - (1.02 ** (1 / 12) - 1)) / r.std(ddof=1) * 12 ** 0.5)
    assert other.AnnualizedVolatility == pytest.approx(r.std(ddof=1) * 12 ** 0.5)
    assert (other.Beta, other.MaxDrawdown) == (usual.Beta, usual.MaxDrawdown) and other.Alpha != usual.Alpha


def test_ranks_and_quartiles_of_sectors_beyond_one_task(spark):
    from riskloom.operators.reports import sector_sharpe_rank, sector_volatility_distribution

    draw = np.random.default_rng(6)
    rows = [(f"T{i:03d}", draw.choice(["Large", "Large", "Small"]), 0.1, float(draw.integers(1, 40)) if i % 9 else None, float(draw.integers(0, 25)) if i % 7 else None)
            for i in range(300)]
    metrics = spark.createDataFrame(rows, "Ticker string, Sector string, AnnualizedReturn double, AnnualizedVolatility double, SharpeRatio double")
    for report in (sector_sharpe_rank, sector_volatility_distribution):
        assert sorted(report(metrics, single_task_rows=10).collect()) == sorted(report(metrics).collect())
    for sector in ("Large", "Small"):
        own = [v for _, s, _, v, _ in rows if s == sector and v is not None]
        box = next(r for r in sector_volatility_distribution(metrics).collect() if r.Sector == sector)
        assert (box.Q1, box.Median, box.Q3) == pytest.approx(tuple(np.quantile(own, (0.25, 0.5, 0.75))))
