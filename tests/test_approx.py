"""Approximate aggregates stay inside their stated error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd

from riskloom.operators.approx import approx_sector_return_quantiles, approx_series_per_date, approx_var_quantiles
from riskloom.plans.pipeline import Pipeline
from riskloom.sources.tables import read_raw_price_bars

from .conftest import data_dir


def _rank_ok(values: np.ndarray, x: float, p: float) -> bool:
    """x is a member whose 1-based rank lies within 0.01 n of p n (clamped to [1, n])."""
    v = np.sort(values)
    n = len(v)
    target = min(max(p * n, 1), n)
    lo = np.searchsorted(v, x, side="left") + 1
    hi = np.searchsorted(v, x, side="right")
    return x in set(v) and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_approx_var_ranks(spark):
    p = Pipeline.from_dir(spark, data_dir("sf0.01"))
    rets = p.stock_returns.toPandas()
    got = approx_var_quantiles(p.stock_returns).toPandas().set_index("Ticker")
    for t, g in rets.groupby("Ticker"):
        r = g["DailyReturn"].to_numpy()
        assert _rank_ok(r, -got.loc[t, "ApproxVaR_95"], 0.05)
        assert _rank_ok(r, -got.loc[t, "ApproxVaR_99"], 0.01)


def test_approx_sector_quartiles(spark):
    p = Pipeline.from_dir(spark, data_dir("sf0.01"))
    uni = p.tables.universe.toPandas().rename(columns={"ticker": "Ticker", "sector": "Sector"})
    pooled = p.stock_returns.toPandas().merge(uni, on="Ticker")
    got = approx_sector_return_quantiles(p.stock_returns, p.tables.universe).toPandas().set_index("Sector")
    for sector, g in pooled.groupby("Sector"):
        r = g["DailyReturn"].to_numpy()
        row = got.loc[sector]
        assert row.P25 <= row.P50 <= row.P75
        for col, q in (("P25", 0.25), ("P50", 0.5), ("P75", 0.75)):
            assert _rank_ok(r, row[col], q)


def test_approx_distinct_tickers_per_date(spark):
    bars = read_raw_price_bars(spark, data_dir("sf0.1"))
    got = approx_series_per_date(bars).toPandas().set_index("Date")["ApproxTickers"]
    pdf = bars.select("ticker", "trade_date").toPandas().dropna(subset=["trade_date"])
    exact = pdf.groupby("trade_date")["ticker"].nunique()
    rel = (got.reindex(exact.index) - exact).abs() / exact
    assert rel.max() <= 0.10
    assert (rel <= 0.05).mean() >= 0.95
    assert isinstance(got.index[0], (pd.Timestamp, object))
