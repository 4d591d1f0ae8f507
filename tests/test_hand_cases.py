"""Small hand-worked cases for returns, drawdowns, VaR and degenerate inputs."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from riskloom.config import BENCHMARK, PORTFOLIO_TICKER
from riskloom.operators.breakdowns import sector_monthly_rotation
from riskloom.operators.drawdown import drawdown_recoveries
from riskloom.operators.metrics import series_metrics
from riskloom.operators.calendar import align_calendar, daily_returns
from riskloom.operators.portfolio import portfolio_daily_change
from riskloom.operators.reports import beats_portfolio, sector_risk_budget

D0 = date(2024, 1, 2)


def _returns(spark, values, key="S"):
    rows = [(key, D0 + timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "Ticker string, Date date, r double")


def _metrics(spark, values, bench=None):
    b = None
    if bench is not None:
        b = spark.createDataFrame([(D0 + timedelta(days=i), v) for i, v in enumerate(bench)], "Date date, m double")
    return series_metrics(_returns(spark, values), ["Ticker"], b).collect()[0]


def test_prices_to_returns_and_drawdown(spark):
    clean = spark.createDataFrame(
        [(D0 + timedelta(days=i), t, p) for t in ("S", "^BMK1") for i, p in enumerate([100.0, 110.0, 99.0])],
        "Date date, Ticker string, AdjClose double")
    rets = daily_returns(clean, align_calendar(clean)).filter("Ticker = 'S'").orderBy("Date").collect()
    assert [round(r.DailyReturn, 12) for r in rets] == [0.1, -0.1]
    m = _metrics(spark, [r.DailyReturn for r in rets])
    assert m.MaxDrawdown == pytest.approx(-0.1)
    assert m.MaxDrawdownDurationDays == 1


def test_first_day_loss_is_not_a_drawdown(spark):
    m = _metrics(spark, [-0.5, 0.1])
    assert m.MaxDrawdown == 0.0
    assert m.MaxDrawdownDurationDays == 0


def test_value_at_risk_interpolates(spark):
    m = _metrics(spark, [-0.04, -0.02, 0.0, 0.01, 0.03])
    assert m.VaR_95_Daily == pytest.approx(0.036)
    assert m.VaR_99_Daily == pytest.approx(0.0392)
    assert m.CVaR_95_Daily == pytest.approx(0.04)
    assert m.CVaR_95_Daily >= m.VaR_95_Daily


def test_flat_benchmark_gives_no_beta(spark):
    m = _metrics(spark, [0.01, -0.02, 0.03], bench=[0.0, 0.0, 0.0])
    assert m.Beta is None and m.Alpha is None


def test_total_loss_has_no_annualized_return(spark):
    m = _metrics(spark, [0.1, -1.0, 0.2])
    assert m.AnnualizedReturn is None


def test_constant_series_has_no_sharpe(spark):
    m = _metrics(spark, [0.01, 0.01, 0.01])
    assert m.SharpeRatio is None


def test_benchmark_beta_is_one(spark):
    vals = [0.01, -0.02, 0.015, 0.003, -0.007]
    m = _metrics(spark, vals, bench=vals)
    assert m.Beta == pytest.approx(1.0)
    assert m.Alpha == pytest.approx(0.0, abs=1e-12)


def test_longest_spell_need_not_be_deepest(spark):
    # two spells: a deep one-day dip, then a shallow three-day one
    m = _metrics(spark, [0.0, -0.3, 0.5, -0.01, -0.01, -0.01, 0.2])
    assert m.MaxDrawdownDurationDays == 3
    assert m.MaxDrawdown == pytest.approx(-0.3)
    assert not math.isnan(m.AnnualizedVolatility)


def test_alignment_drops_dates_and_spans_gaps(spark):
    rows = [(D0 + timedelta(days=i), "A", 10.0 + i) for i in range(4)]
    rows += [(D0 + timedelta(days=i), "^BMK1", 100.0 + i) for i in (0, 1, 3)]
    clean = spark.createDataFrame(rows, "Date date, Ticker string, AdjClose double")
    cal = [r.Date for r in align_calendar(clean).orderBy("Date").collect()]
    assert cal == [D0, D0 + timedelta(days=1), D0 + timedelta(days=3)]
    rets = daily_returns(clean, align_calendar(clean)).filter("Ticker = 'A'").orderBy("Date").collect()
    assert rets[-1].DailyReturn == pytest.approx(13.0 / 11.0 - 1)


def test_drawdown_recoveries(spark):
    # growth: 1.0 peak, dip twice (trough 0.8), back to 1.0, new high, open dip
    growth = [1.0, 0.9, 0.8, 0.95, 1.0, 1.2, 1.2, 1.1, None, 1.15]
    rows = []
    peak = None
    for i, g in enumerate(growth):
        if g is not None:
            peak = g if peak is None else max(peak, g)
        dd = None if g is None else g / peak - 1
        rows.append(("S", D0 + timedelta(days=i), dd))
    # a second stock that never goes under water
    rows += [("T", D0 + timedelta(days=i), 0.0) for i in range(3)]
    series = spark.createDataFrame(rows, "Ticker string, Date date, Drawdown double")
    out = drawdown_recoveries(series).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.Ticker, r.PeakDate, r.TroughDate, r.RecoveryDate) == (
        "S", D0, D0 + timedelta(days=2), D0 + timedelta(days=4))
    assert r.Depth == pytest.approx(-0.2)
    assert (r.TradingDaysToTrough, r.TradingDaysToRecover, r.CalendarDaysToRecover) == (2, 2, 2)


def test_sector_monthly_rotation_ranks_and_ties(spark):
    jan, feb = date(2024, 1, 30), date(2024, 2, 1)
    returns = spark.createDataFrame([
        ("A1", jan, 0.10), ("A1", jan + timedelta(days=1), 0.10), ("A2", jan, 0.30),
        ("B1", jan, 0.05), ("B1", jan + timedelta(days=1), 0.0),
        ("C1", jan, None), ("C1", feb, 0.02),
        ("A1", feb, 0.01), ("B1", feb, 0.01),
        (BENCHMARK, jan, 0.5),
    ], "Ticker string, Date date, DailyReturn double")
    universe = spark.createDataFrame(
        [("A1", "Alpha"), ("A2", "Alpha"), ("B1", "Beta"), ("C1", "Gamma"), ("OTHER", "Delta")],
        "ticker string, sector string")
    out = {(r.Month, r.Sector): r for r in sector_monthly_rotation(returns, universe).collect()}
    m1, m2 = date(2024, 1, 1), date(2024, 2, 1)
    # Alpha: day one averages 0.10 and 0.30, day two 0.10 alone
    assert out[(m1, "Alpha")].MonthlyReturn == pytest.approx(1.2 * 1.1 - 1)
    assert (out[(m1, "Alpha")].NumDays, out[(m1, "Alpha")].AvgStocks) == (2, 1.5)
    assert out[(m1, "Beta")].MonthlyReturn == pytest.approx(0.05)
    assert (out[(m1, "Alpha")].SectorRank, out[(m1, "Beta")].SectorRank) == (1, 2)
    # a null return is no day; the benchmark and stocks outside the universe have no sector
    assert (m1, "Gamma") not in out and not any(k[1] == "Delta" for k in out)
    assert out[(m2, "Gamma")].SectorRank == 1
    assert out[(m2, "Alpha")].SectorRank == out[(m2, "Beta")].SectorRank == 2


def test_ordered_row_number_over_ranges_matches_one_window(spark):
    from riskloom.functions.frames import ordered_row_number
    from pyspark.sql import functions as F

    rows = [(f"T{i:03d}", None if i % 7 == 0 else float((i * 37) % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "Ticker string, v double").repartition(5)
    order = [F.col("v").desc_nulls_last(), F.col("Ticker")]
    one = {r.Ticker: r.Pos for r in ordered_row_number(df, order, "Pos").collect()}
    # keep several ranges, so the per-range offsets are exercised
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        ranged = ordered_row_number(df, order, "Pos", rows_bound=300, single_task_rows=10)
        many = {r.Ticker: r.Pos for r in ranged.collect()}
    finally:
        spark.conf.unset(key)
    assert ranged.columns == ["Ticker", "v", "Pos"]
    assert many == one
    assert sorted(one.values()) == list(range(1, 301))
    # brute force: sort on the driver
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert [one[t] for t, _ in want] == list(range(1, 301))


def test_portfolio_change_beats_and_risk_budget(spark):
    growth = spark.createDataFrame([(D0, 1.0, 1.0), (D0 + timedelta(days=1), 1.1, 0.5), (D0 + timedelta(days=2), 0.99, 0.75)],
                                   "Date date, PortfolioCumReturn double, BenchmarkCumReturn double")
    assert [r.PortfolioDailyPctChange for r in portfolio_daily_change(growth).orderBy("Date").collect()] == [None, 10.0, -10.0]
    rows = [("A", "Tech", 0.1, 0.2, 1.5, -0.1), ("B", "Tech", 0.3, 0.3, 0.5, -0.1), ("C", "Food", 0.1, 0.5, 1.0, -0.1),
            ("D", "Food", None, None, None, -0.5), (PORTFOLIO_TICKER, None, 0.1, 0.1, 1.0, -0.2)]
    metrics = spark.createDataFrame(rows, "Ticker string, Sector string, AnnualizedReturn double, AnnualizedVolatility double, "
                                          "SharpeRatio double, MaxDrawdown double")
    assert [r.Ticker for r in beats_portfolio(metrics).collect()] == ["A"]  # a tie does not beat it
    budget = {r.Sector: (r.NumStocks, r.PctOfTotalVolatility) for r in sector_risk_budget(metrics).collect()}
    assert budget == {"Tech": (2, 50.0), "Food": (2, 50.0)}
