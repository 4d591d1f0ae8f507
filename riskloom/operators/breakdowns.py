"""Metrics of derived series: sector portfolios and stock calendar years.

Both reuse ``series_metrics`` with a different series key, so they inherit
its single-shuffle plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.frames import lookup_join
from riskloom.operators.calendar import benchmark_returns, stock_returns
from riskloom.operators.metrics import METRIC_COLUMNS, series_metrics


def sector_portfolio_metrics(returns: DataFrame, universe: DataFrame) -> DataFrame:
    """Ten metrics of an equal-weight, daily-rebalanced portfolio per sector."""
    sec = universe.select(F.col("ticker").alias("Ticker"), F.col("sector").alias("Sector"))
    stocks = stock_returns(returns).join(sec, "Ticker")
    series = stocks.groupBy("Sector", "Date").agg(
        F.avg("DailyReturn").alias("r"), F.count(F.lit(1)).alias("k"))
    counts = stocks.groupBy("Sector").agg(F.countDistinct("Ticker").cast("long").alias("NumStocks"))
    metrics = series_metrics(series, ["Sector"], benchmark_returns(returns))
    return metrics.join(counts, "Sector").select("Sector", "NumStocks", *METRIC_COLUMNS)


def calendar_year_metrics(returns: DataFrame) -> DataFrame:
    """Return count, annualised return and volatility, Sharpe and drawdown per stock-year.

    Growth restarts at each year's first return because the year is part of
    the series key.
    """
    yearly = stock_returns(returns).select(
        "Ticker", F.year("Date").cast("long").alias("Year"), "Date", F.col("DailyReturn").alias("r"))
    metrics = series_metrics(yearly, ["Ticker", "Year"], None)
    return metrics.select("Ticker", "Year", "NumReturns", "AnnualizedReturn", "AnnualizedVolatility",
                          "SharpeRatio", "MaxDrawdown")


def monthly_returns(returns: DataFrame) -> DataFrame:
    """Compounded return per stock and calendar month, with the number of returns.

    Month is the first day of the month. The product is a partial aggregate,
    so each (stock, month) group is combined map-side before the shuffle.
    """
    stocks = stock_returns(returns)
    return stocks.groupBy("Ticker", F.trunc("Date", "month").alias("Month")).agg(
        F.count("DailyReturn").cast("long").alias("NumReturns"),
        (F.product(1 + F.col("DailyReturn")) - 1).alias("MonthlyReturn"))


def sector_monthly_rotation(returns: DataFrame, universe: DataFrame) -> DataFrame:
    """Sectors ranked per calendar month by their equal-weight portfolio's return.

    A sector's daily return is the mean of its stocks' returns that day
    (rebalanced daily, as in ``sector_portfolio_metrics``); the month's
    return compounds those days. Rank 1 is the best sector of the month;
    ties share a rank and sectors with no return that month are left out.
    Both aggregations combine map-side, so a sector holding most of the
    stocks still shuffles one partial row per task and date; the ranking
    window holds one row per sector of a month.
    """
    sec = universe.select(F.col("ticker").alias("Ticker"), F.col("sector").alias("Sector"))
    stocks = lookup_join(stock_returns(returns).filter(F.col("DailyReturn").isNotNull()),
                         sec, "Ticker", salt_of=["Ticker", "Date"])
    daily = stocks.groupBy("Sector", "Date").agg(
        F.avg("DailyReturn").alias("r"), F.count(F.lit(1)).alias("n"))
    monthly = daily.groupBy("Sector", F.trunc("Date", "month").alias("Month")).agg(
        F.count(F.lit(1)).cast("long").alias("NumDays"),
        F.round(F.avg("n"), 4).alias("AvgStocks"),
        (F.product(1 + F.col("r")) - 1).alias("MonthlyReturn"))
    by_month = Window.partitionBy("Month").orderBy(F.col("MonthlyReturn").desc())
    return monthly.select("Month", "Sector", "NumDays", "AvgStocks", "MonthlyReturn",
                          F.rank().over(by_month).cast("long").alias("SectorRank"))
