"""What every series lost while the benchmark fell the furthest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import BENCHMARK
from riskloom.operators.calendar import benchmark_returns
from riskloom.operators.drawdown import drawdown_episodes, drawdown_series
from riskloom.operators.portfolio import stock_and_portfolio_returns


def deepest_falls(series: DataFrame, falls: int) -> DataFrame:
    """The deepest under-water spells of one series, from their first date to their trough, ranked from 1.

    ``series`` is ``drawdown_series`` output with one ticker: one row per date, so one task ranks its spells.
    """
    order = Window.orderBy("Depth", "StartDate")
    return (drawdown_episodes(series).withColumn("StressRank", F.row_number().over(order).cast("long"))
            .filter(F.col("StressRank") <= falls).select("StressRank", "StartDate", "TroughDate"))


def benchmark_stress_losses(returns: DataFrame, falls: int = 5) -> DataFrame:
    """The return of every stock, the portfolio and the benchmark in each of the benchmark's deepest falls.

    Falls do not overlap, so a date belongs to one at most: the dates in falls are a
    date-bounded lookup that picks the returns to compound. Without a fall there are no rows.
    """
    bench = returns.filter(F.col("Ticker") == F.lit(BENCHMARK))
    worst = deepest_falls(drawdown_series(bench), falls)
    dates = benchmark_returns(returns).select("Date").join(
        F.broadcast(worst), F.col("Date").between(F.col("StartDate"), F.col("TroughDate")))
    series = stock_and_portfolio_returns(returns).unionByName(bench.select("Ticker", "Date", F.col("DailyReturn").alias("r")))
    return (series.join(F.broadcast(dates), "Date").groupBy("StressRank", "Ticker", "StartDate", "TroughDate")
            .agg((F.product(1 + F.col("r")) - 1).alias("PeriodReturn"))
            .select("StressRank", "Ticker", "StartDate", "TroughDate", "PeriodReturn"))
