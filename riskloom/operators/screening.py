"""How the equal-weight portfolio would change if one more stock joined it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SETTINGS, MetricSettings
from riskloom.functions.frames import lookup_join
from riskloom.functions.metrics import annualized_volatility, correlation, sharpe_ratio


def basket_returns(stock_bars: DataFrame, steps: DataFrame) -> DataFrame:
    """Mean return w and number n of the stocks for each step (From, Date) between two dates.

    ``stock_bars`` (Ticker, Date, AdjClose) has every stock on every date of a step.
    """
    begun = lookup_join(stock_bars.select("Ticker", F.col("Date").alias("From"), F.col("AdjClose").alias("start")),
                        steps, "From", salt_of=["Ticker"])
    ended = begun.join(stock_bars.select("Ticker", "Date", "AdjClose"), ["Ticker", "Date"])
    return ended.groupBy("From", "Date").agg(F.avg(F.col("AdjClose") / F.col("start") - 1).alias("w"), F.count(F.lit(1)).alias("n"))


def screen_candidates(candidate_bars: DataFrame, stock_bars: DataFrame, calendar: DataFrame,
                      settings: MetricSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sharpe ratio and volatility of the portfolio with and without each candidate, each judged on its own.

    ``stock_bars`` are the portfolio's clean bars on the dates of ``calendar``. A
    date that a candidate lacks drops out for every stock, so its neighbours
    form a longer step. Candidates share steps: the portfolio's return is
    computed once for each distinct one. A candidate without two common dates
    gets a row without values.
    """
    before = Window.partitionBy("Ticker").orderBy("Date")
    on_calendar = candidate_bars.select("Ticker", "Date", "AdjClose").join(F.broadcast(calendar.select("Date")), "Date", "left_semi")
    moves = on_calendar.select("Ticker", "Date", F.lag("Date").over(before).alias("From"),
                               (F.col("AdjClose") / F.lag("AdjClose").over(before) - 1).alias("x")).filter(F.col("From").isNotNull())
    basket = basket_returns(stock_bars, moves.select("From", "Date").distinct())
    x, w, n = F.col("x"), F.col("w"), F.coalesce("n", F.lit(0))
    joined = lookup_join(moves, basket, ["From", "Date"], "left", salt_of=["Ticker"]).withColumn(
        "both", (n * F.coalesce(w, F.lit(0.0)) + x) / (n + 1))
    judged = joined.groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("ReturnDates"),
        sharpe_ratio(F.col("both"), settings).alias("SharpeWith"), sharpe_ratio(w, settings).alias("SharpeWithout"),
        annualized_volatility(F.col("both"), settings).alias("VolatilityWith"),
        annualized_volatility(w, settings).alias("VolatilityWithout"),
        correlation(x, w).alias("CorrelationWithPortfolio"))
    return candidate_bars.select("Ticker").distinct().join(judged, "Ticker", "left").withColumn(
        "ReturnDates", F.coalesce("ReturnDates", F.lit(0)).cast("long"))
