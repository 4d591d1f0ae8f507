"""Approximate aggregates for very large histories and universes.

They trade a bounded rank or count error for constant-size, mergeable
per-group state (Greenwald-Khanna quantile summaries, HyperLogLog++ sketches),
so no group's values are ever held in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank accuracy of percentile_approx: error <= n / accuracy.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_var_quantiles(stock_returns: DataFrame) -> DataFrame:
    """VaR 95/99 per stock from approximate quantiles (rank error <= 0.1% of n)."""
    q = F.percentile_approx("DailyReturn", [0.05, 0.01], QUANTILE_ACCURACY)
    per = stock_returns.groupBy("Ticker").agg(q.alias("q"))
    return per.select("Ticker", (-F.col("q")[0]).alias("ApproxVaR_95"), (-F.col("q")[1]).alias("ApproxVaR_99"))


def approx_series_per_date(price_bars: DataFrame) -> DataFrame:
    """Estimated distinct tickers landed per trade date (HyperLogLog++, 1% RSD)."""
    return price_bars.filter(F.col("trade_date").isNotNull()).groupBy(F.col("trade_date").alias("Date")).agg(
        F.approx_count_distinct("ticker", DISTINCT_RSD).cast("long").alias("ApproxTickers"))


def approx_sector_return_quantiles(stock_returns: DataFrame, universe: DataFrame) -> DataFrame:
    """Approximate quartiles of pooled stock returns per sector."""
    sec = universe.select(F.col("ticker").alias("Ticker"), F.col("sector").alias("Sector"))
    pooled = stock_returns.join(sec, "Ticker")
    q = F.percentile_approx("DailyReturn", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per = pooled.groupBy("Sector").agg(q.alias("q"))
    return per.select("Sector", F.col("q")[0].alias("P25"), F.col("q")[1].alias("P50"), F.col("q")[2].alias("P75"))
