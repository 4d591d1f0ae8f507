"""Stress losses, risk by source, candidates, market values and metric changes against plain Python and the standard metrics."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.config import BENCHMARK, MARKET_VALUE_TICKER, PORTFOLIO_TICKER
from riskloom.operators import calendar, factors, portfolio, screening, stress
from riskloom.operators.metrics import METRIC_COLUMNS
from riskloom.plans import jobs, queries
from riskloom.plans.pipeline import Pipeline
from riskloom.sources.tables import PRICE_BARS_SCHEMA, Tables, read_tables
from tests.conftest import data_dir
from tests.test_portfolio_analysis import D0, market, stock_returns, universe_of


def returns_with_benchmark(spark, matrix):
    """Stocks from all columns but the last, which is the benchmark."""
    name = f"S{matrix.shape[1] - 1:03d}"
    return stock_returns(spark, matrix).withColumn("Ticker", F.when(F.col("Ticker") == name, BENCHMARK).otherwise(F.col("Ticker")))


def day(i):
    return D0 + timedelta(days=i)


def test_stress_losses_follow_the_benchmarks_falls(spark):
    bench = [0.1, -0.1, -0.2, 0.1, 0.5, -0.1, 0.2, -0.3, 0.05]
    stock = [0.0, 0.1, 0.2, 0.3, 0.0, -0.5, 0.0, 0.1, 0.9]
    returns = returns_with_benchmark(spark, np.array([stock, bench]).T)
    rows = stress.benchmark_stress_losses(returns, falls=2).collect()
    found = {(r.StressRank, r.Ticker): (r.StartDate, r.TroughDate, pytest.approx(r.PeriodReturn)) for r in rows}
    assert len(rows) == 6
    assert found[1, BENCHMARK] == (day(7), day(7), -0.3) and found[1, "S000"] == (day(7), day(7), 0.1)
    assert found[2, BENCHMARK] == (day(1), day(2), 0.9 * 0.8 - 1)
    assert found[2, "S000"] == found[2, PORTFOLIO_TICKER] == (day(1), day(2), 1.1 * 1.2 - 1)
    assert stress.benchmark_stress_losses(returns.withColumn("DailyReturn", F.lit(0.01))).count() == 0


def test_risk_sources_equal_least_squares(spark):
    matrix = market(80, 8)
    universe = universe_of(spark, [f"S{j:03d}" for j in range(7)])
    found = {r.Ticker: r for r in factors.market_sector_specific_risk(returns_with_benchmark(spark, matrix), universe).collect()}
    m = matrix[:, 7]
    for j in range(7):
        others = [k for k in range(j % 2, 7, 2) if k != j]
        line = np.column_stack([np.ones(80), m])
        s = matrix[:, others].mean(1)
        u = s - line @ np.linalg.lstsq(line, s, rcond=None)[0]
        r, both = matrix[:, j], np.column_stack([line, u])
        _, b, c = np.linalg.lstsq(both, r, rcond=None)[0]
        rest = r - both @ np.linalg.lstsq(both, r, rcond=None)[0]
        row = found[f"S{j:03d}"]
        assert row.SectorBeta == pytest.approx(c)
        assert (row.MarketShare, row.SectorShare, row.SpecificShare) == pytest.approx(
            tuple(np.var(part) / np.var(r) for part in (b * m, c * u, rest)))
        assert row.SpecificVolatility == pytest.approx(rest.std(ddof=1) * 252 ** 0.5)


def test_risk_sources_without_a_sector_or_a_market(spark):
    matrix = market(30, 4)
    matrix[:, 2] = 2 * matrix[:, 3]  # the third stock only follows the market
    universe = spark.createDataFrame([("S000", "Alone"), ("S001", "Pair"), ("S002", "Pair")], "ticker string, sector string")
    found = {r.Ticker: r for r in factors.market_sector_specific_risk(returns_with_benchmark(spark, matrix), universe).collect()}
    for ticker in ("S000", "S001"):
        assert found[ticker].SectorBeta is None and found[ticker].SectorShare == 0
        assert found[ticker].MarketShare + found[ticker].SpecificShare == pytest.approx(1)
    assert found["S002"].MarketShare == pytest.approx(1)
    for few in (matrix[:3], np.column_stack([matrix[:, :3], np.zeros(30)])):
        rows = factors.market_sector_specific_risk(returns_with_benchmark(spark, few), universe).collect()
        assert len(rows) == 3 and all(set(r[2:]) == {None} for r in rows)
    matrix[:, 1] = 0
    flat, = factors.market_sector_specific_risk(returns_with_benchmark(spark, matrix), universe).where("Ticker = 'S001'").collect()
    assert flat.MarketShare is flat.SectorShare is flat.SpecificShare is None and flat.SpecificVolatility == 0


def test_candidates_change_the_portfolio_as_if_they_were_in_it(spark):
    folder = data_dir("sf0.001")
    tables = read_tables(spark, folder)
    stocks = sorted(r.ticker for r in tables.universe.collect())
    # leave three stocks out of the universe; the first has no bars on some dates
    outside, gaps = stocks[:3], F.dayofmonth("trade_date").isin(5, 6, 17)
    bars = tables.price_bars.filter(~((F.col("ticker") == outside[0]) & gaps))
    smaller = replace(tables, price_bars=bars, universe=tables.universe.filter(~F.col("ticker").isin(outside)))
    p = Pipeline(smaller)
    stock_bars = calendar.stock_returns(calendar.aligned_bars(p.clean, p.calendar))
    found = {r.Ticker: r for r in screening.screen_candidates(p.outside_universe, stock_bars, p.calendar).collect()}
    for ticker in outside:
        joined = Pipeline(replace(smaller, universe=tables.universe.filter(~F.col("ticker").isin([t for t in outside if t != ticker]))))
        want, = joined.metrics.filter(F.col("Ticker") == PORTFOLIO_TICKER).collect()
        row = found[ticker]
        assert (row.SharpeWith, row.VolatilityWith) == pytest.approx((want.SharpeRatio, want.AnnualizedVolatility))
        own = joined.stock_returns.groupBy("Date").agg(
            F.avg(F.when(F.col("Ticker") != ticker, F.col("DailyReturn"))), F.max(F.when(F.col("Ticker") == ticker, F.col("DailyReturn")))).collect()
        without, alone = np.array([r[1] for r in own]), np.array([r[2] for r in own])
        assert row.ReturnDates == len(own) and row.VolatilityWithout == pytest.approx(without.std(ddof=1) * 252 ** 0.5)
        assert row.CorrelationWithPortfolio == pytest.approx(np.corrcoef(without, alone)[0, 1])
    assert found[outside[0]].ReturnDates < found[outside[1]].ReturnDates


def test_market_values_weigh_the_next_return(spark):
    matrix = market(30, 4)
    returns = returns_with_benchmark(spark, matrix)
    dates = spark.createDataFrame([(day(i),) for i in range(-1, 30)], "Date date")
    worth = np.random.default_rng(3).uniform(1, 9, (31, 3))
    values = spark.createDataFrame([(f"S{j:03d}", day(i - 1), float(worth[i, j])) for i in range(31) for j in range(3)],
                                   "Ticker string, Date date, MarketValue double")
    found = {r.Date: r.r for r in portfolio.market_value_returns(calendar.stock_returns(returns), values, dates).collect()}
    assert found == {day(i): pytest.approx(np.average(matrix[i, :3], weights=worth[i])) for i in range(30)}
    equal = values.withColumn("MarketValue", F.lit(7.0))
    rows = {r.Ticker: r for r in portfolio.market_value_portfolio(returns, equal, dates).collect()}
    assert tuple(rows[MARKET_VALUE_TICKER])[1:] == pytest.approx(tuple(rows[PORTFOLIO_TICKER])[1:])
    with pytest.raises(Exception, match="no returns"):
        portfolio.market_value_portfolio(calendar.stock_returns(returns), values, dates).collect()


def test_metric_changes_join_the_two_reports(spark):
    folder = data_dir("odd")
    tables = read_tables(spark, folder)
    middle, end = jobs.mid_history(tables.price_bars), tables.price_bars.agg(F.max("loaded_at")).scalar()
    changes = {(r.Ticker, r.Metric): r for r in jobs.metric_changes(tables, middle, end).collect()}
    for column, report in (("OldValue", queries.metrics_as_of_load_time(spark, folder)), ("NewValue", Pipeline(tables).metrics)):
        want = {(r.Ticker, name): r[name] for r in report.collect() for name in METRIC_COLUMNS}
        assert {key: r[column] for key, r in changes.items() if r[column] is not None} == {
            key: pytest.approx(value) for key, value in want.items() if value is not None}
    same = jobs.metric_changes(tables, end, end).collect()
    assert same and all(r.OldValue == pytest.approx(r.CorrectedValue) == pytest.approx(r.NewValue) or r.OldValue is None for r in same)


def test_metric_changes_carry_only_adjusted_closes(spark, monkeypatch):
    bars = spark.createDataFrame([(1, "AAA.csv", 1, "AAA", D0, 1.0, 2.0, 3.0, 4.0, 5.0, 6, datetime(2024, 2, 1))], PRICE_BARS_SCHEMA)
    seen = []

    def landed_by(tables, cutoff):
        seen.extend(tables.price_bars.collect())
        raise InterruptedError

    monkeypatch.setattr(jobs, "landed_by", landed_by)
    with pytest.raises(InterruptedError):
        jobs.metric_changes(Tables(bars, bars, bars, bars), None, None)
    assert [(r.open, r.high, r.low, r.close, r.adj_close, r.volume) for r in seen] == [(None, None, None, None, 5.0, None)]
