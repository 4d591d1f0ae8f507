"""What each stock adds to the equal-weight portfolio: its risk, and its return year by year.

Everything follows from each date's portfolio return and number of stocks, one
row per date, which is broadcast to the stock returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SETTINGS, MetricSettings
from riskloom.functions.metrics import annualized_volatility


def _beside_portfolio(stock_returns: DataFrame) -> DataFrame:
    """Stock returns with the date's portfolio return p and number of stocks n."""
    dates = stock_returns.groupBy("Date").agg(F.avg("DailyReturn").alias("p"), F.count("DailyReturn").alias("n"))
    return stock_returns.join(F.broadcast(dates), "Date")


def _with_sector(df: DataFrame, universe: DataFrame) -> DataFrame:
    return df.join(universe.select(F.col("ticker").alias("Ticker"), F.col("sector").alias("Sector")), "Ticker")


def portfolio_risk_contributions(stock_returns: DataFrame, universe: DataFrame,
                                 settings: MetricSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each stock's share of the portfolio's variance, and the portfolio's volatility without it.

    The return of the portfolio without a stock is (n * p - r) / (n - 1), so no
    portfolio is built anew. Shares add up to 1; a negative one lowers the risk.
    """
    r, p, n = F.col("DailyReturn"), F.col("p"), F.col("n")
    others = F.when(n > 1, (n * p - r) / F.nullif(n - 1, F.lit(0)))
    per_stock = _beside_portfolio(stock_returns).groupBy("Ticker").agg(
        F.when(F.max(p) > F.min(p), F.try_divide(F.covar_samp(r, p), F.max(n) * F.var_samp(p))).alias("RiskShare"),
        annualized_volatility(others, settings).alias("VolatilityWithout"))
    return _with_sector(per_stock, universe).select("Ticker", "Sector", "RiskShare", "VolatilityWithout")


def portfolio_return_contributions(stock_returns: DataFrame, universe: DataFrame) -> DataFrame:
    """The part of the portfolio's return in each calendar year that each stock earned or lost.

    A stock's part of a date is r / n of the portfolio's value at that date's
    start; the parts of a year add up to the portfolio's compounded return.
    """
    dates = stock_returns.groupBy("Date").agg(F.avg("DailyReturn").alias("p"), F.count("DailyReturn").alias("n")).withColumn("Year", F.year("Date").cast("long"))
    earlier = Window.partitionBy("Year").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    worth = dates.select("Date", "Year", "n", F.coalesce(F.product(1 + F.col("p")).over(earlier), F.lit(1.0)).alias("value"))
    parts = stock_returns.join(F.broadcast(worth), "Date").groupBy("Year", "Ticker").agg(
        F.sum(F.col("value") * F.col("DailyReturn") / F.col("n")).alias("Contribution"))
    return _with_sector(parts, universe).select("Year", "Ticker", "Sector", "Contribution")
