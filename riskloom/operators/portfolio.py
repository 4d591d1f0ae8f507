"""Equal-weight portfolio series and the full metrics table.

The portfolio return of a date is the plain mean of that date's stock
returns (rebalanced daily); it is one row per calendar date, so ordered
windows over it run on a single, date-bounded partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.config import BENCHMARK, DEFAULT_SETTINGS, MARKET_VALUE_TICKER, PORTFOLIO_SECTOR, PORTFOLIO_TICKER, MetricSettings
from riskloom.operators.calendar import benchmark_returns, stock_returns
from riskloom.operators.metrics import metric_columns, series_metrics


def portfolio_returns(returns: DataFrame) -> DataFrame:
    """Mean stock return per date (benchmark excluded), partially aggregated."""
    return stock_returns(returns).groupBy("Date").agg(F.avg("DailyReturn").alias("PortfolioReturn"))


def portfolio_vs_benchmark(returns: DataFrame) -> DataFrame:
    """Growth of one unit in the portfolio and in the benchmark, per portfolio date."""
    port = portfolio_returns(returns)
    bench = benchmark_returns(returns)
    upto = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = port.join(bench, "Date", "left")
    return both.select(
        "Date",
        F.product(1 + F.col("PortfolioReturn")).over(upto).alias("PortfolioCumReturn"),
        F.product(1 + F.col("m")).over(upto).alias("BenchmarkCumReturn"),
    )


def portfolio_daily_change(growth: DataFrame) -> DataFrame:
    """Day-over-day percent change of portfolio growth beside both growth levels."""
    w = Window.orderBy("Date")
    prev = F.lag("PortfolioCumReturn").over(w)
    change = (F.col("PortfolioCumReturn") - prev) / prev * 100
    return growth.select(
        "Date",
        F.round("PortfolioCumReturn", 4).alias("PortfolioCumReturn"),
        F.round("BenchmarkCumReturn", 4).alias("BenchmarkCumReturn"),
        F.round(change, 3).alias("PortfolioDailyPctChange"),
    )


def series_arrays(series: DataFrame) -> DataFrame:
    """(Ticker, r) with one row per series: its returns in date order, as many as the calendar has dates at most."""
    dated = F.sort_array(F.collect_list(F.struct("Date", "r")))
    return series.groupBy("Ticker").agg(dated.alias("dated")).select("Ticker", F.col("dated.r").alias("r"))


def require_rows(df: DataFrame, witness: DataFrame, message: str) -> DataFrame:
    """``df`` that fails at execution time when ``witness`` has no rows.

    The check is a one-row branch of the same plan (a global count of the
    witness) that raises only when the count is zero, so it fires even when
    ``df`` itself is empty and shares the witness' shuffles with ``df``.
    """
    count = witness.agg(F.count(F.lit(1)).alias("n"))
    first, *rest = df.schema.fields
    guard = count.filter(F.col("n") == 0).select(
        F.raise_error(F.lit(message)).cast(first.dataType).alias(first.name),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rest])
    return df.unionByName(guard)


def sector_of(universe: DataFrame) -> DataFrame:
    """(Ticker, Sector) of every stock plus the portfolio row's label."""
    spark = universe.sparkSession
    port = spark.createDataFrame(
        [(PORTFOLIO_TICKER, PORTFOLIO_SECTOR)],
        T.StructType([T.StructField("Ticker", T.StringType()), T.StructField("Sector", T.StringType())]))
    return universe.select(F.col("ticker").alias("Ticker"), F.col("sector").alias("Sector")).unionByName(port)


def stock_and_portfolio_returns(returns: DataFrame) -> DataFrame:
    """(Ticker, Date, r) of every stock and of the equal-weight portfolio."""
    stocks = stock_returns(returns).select("Ticker", "Date", F.col("DailyReturn").alias("r"))
    return stocks.unionByName(portfolio_returns(returns).select(
        F.lit(PORTFOLIO_TICKER).alias("Ticker"), "Date", F.col("PortfolioReturn").alias("r")))


def risk_metrics(returns: DataFrame, universe: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Ten metrics for every stock with returns and for the equal-weight portfolio.

    The result fails at run time when the benchmark has no returns.
    """
    return require_benchmark(metrics_if_any(returns, universe, settings), returns)


def metrics_if_any(returns: DataFrame, universe: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``risk_metrics``, but empty without returns. Stocks and portfolio go through one ``series_metrics`` pass."""
    metrics = series_metrics(stock_and_portfolio_returns(returns), ["Ticker"], benchmark_returns(returns), settings=settings)
    return metrics.join(sector_of(universe), "Ticker").select("Ticker", "Sector", *metric_columns(settings))


def require_benchmark(df: DataFrame, returns: DataFrame) -> DataFrame:
    """``df`` that fails at run time when the benchmark has no returns."""
    return require_rows(df, benchmark_returns(returns), f"benchmark {BENCHMARK} has no returns")


def market_value_returns(stock_returns: DataFrame, market_values: DataFrame, calendar: DataFrame) -> DataFrame:
    """(Date, r): the mean stock return of each date, weighted by the market values of the calendar date before.

    ``market_values`` (Ticker, Date, MarketValue) may hold more dates than the
    calendar. A stock without a positive value on the date before has no weight.
    """
    steps = calendar.select("Date", F.lag("Date").over(Window.orderBy("Date")).alias("Before"))
    held = market_values.filter(F.col("MarketValue") > 0).select("Ticker", F.col("Date").alias("Before"), F.col("MarketValue").alias("v"))
    weighted = stock_returns.join(F.broadcast(steps), "Date").join(held, ["Ticker", "Before"])
    return weighted.groupBy("Date").agg((F.sum(F.col("v") * F.col("DailyReturn")) / F.sum("v")).alias("r"))


def market_value_portfolio(returns: DataFrame, market_values: DataFrame, calendar: DataFrame,
                           settings: MetricSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The ten metrics of the portfolio weighted by market value, beside those of the equal-weight one.

    Fails at run time when the benchmark has no returns.
    """
    series = market_value_returns(stock_returns(returns), market_values, calendar).withColumn("Ticker", F.lit(MARKET_VALUE_TICKER)).unionByName(
        portfolio_returns(returns).select("Date", F.col("PortfolioReturn").alias("r"), F.lit(PORTFOLIO_TICKER).alias("Ticker")))
    metrics = series_metrics(series, ["Ticker"], benchmark_returns(returns), settings=settings)
    return require_benchmark(metrics.select("Ticker", *metric_columns(settings)), returns)


# Reference statement of the portfolio series and the ten metrics in plain
# SQL; it extends CLEAN_BARS_CTE and CALENDAR_CTE with these CTEs.
RISK_METRICS_CTE = """
stock_r AS (SELECT Ticker, Date, DailyReturn AS r FROM returns WHERE Ticker <> '^BMK1'),
bench AS (SELECT Date, DailyReturn AS m FROM returns WHERE Ticker = '^BMK1'),
portfolio_r AS (SELECT Date, avg(r) AS PortfolioReturn FROM stock_r GROUP BY Date),
growth AS (
    SELECT p.Date,
           product(1 + p.PortfolioReturn) OVER (ORDER BY p.Date) AS PortfolioCumReturn,
           product(1 + b.m) OVER (ORDER BY p.Date) AS BenchmarkCumReturn
    FROM portfolio_r p LEFT JOIN bench b USING (Date)
),
all_series AS (
    SELECT Ticker, Date, r FROM stock_r
    UNION ALL SELECT 'EQUAL_WEIGHT_PORTFOLIO', Date, PortfolioReturn FROM portfolio_r
),
with_m AS (SELECT s.Ticker, s.Date, s.r, b.m FROM all_series s LEFT JOIN bench b USING (Date)),
grown AS (
    SELECT *, product(1 + r) OVER (PARTITION BY Ticker ORDER BY Date) AS Growth,
           row_number() OVER (PARTITION BY Ticker ORDER BY Date) AS rn
    FROM with_m
),
peaked AS (
    SELECT *, max(Growth) OVER (PARTITION BY Ticker ORDER BY Date) AS Peak FROM grown
),
drawn AS (SELECT *, Growth / Peak - 1 AS Drawdown FROM peaked),
spelled AS (
    SELECT *, rn - coalesce(max(CASE WHEN Drawdown >= 0 THEN rn END)
                            OVER (PARTITION BY Ticker ORDER BY Date), 0) AS spell
    FROM drawn
),
tails AS (
    SELECT Ticker, quantile_cont(r, 0.05) AS q05, quantile_cont(r, 0.01) AS q01
    FROM all_series GROUP BY Ticker
),
sums AS (
    SELECT s.Ticker, count(s.r) AS n,
           product(1 + s.r) AS g,
           stddev_samp(s.r) AS sd,
           avg(s.r - (pow(1.045, 1.0 / 252) - 1)) AS ex_mean,
           stddev_samp(s.r - (pow(1.045, 1.0 / 252) - 1)) AS ex_sd,
           count(s.m) AS n_pairs,
           covar_samp(s.r, s.m) AS cov_rm,
           var_samp(s.m) AS var_m,
           product(1 + s.r) FILTER (WHERE s.m IS NOT NULL) AS g_paired,
           product(1 + s.m) AS g_m,
           min(s.Drawdown) AS mdd, max(s.spell) AS longest,
           any_value(t.q05) AS q05, any_value(t.q01) AS q01,
           avg(s.r) FILTER (WHERE s.r <= t.q05) AS tail_mean
    FROM spelled s JOIN tails t USING (Ticker) GROUP BY s.Ticker
),
metric_rows AS (
    SELECT Ticker,
           CASE WHEN n > 0 AND g > 0 THEN pow(g, 252.0 / n) - 1 END AS AnnualizedReturn,
           sd * sqrt(252) AS AnnualizedVolatility,
           CASE WHEN ex_sd > 0 THEN ex_mean / ex_sd * sqrt(252) END AS SharpeRatio,
           CASE WHEN n_pairs >= 2 AND var_m > 0 THEN cov_rm / var_m END AS Beta,
           CASE WHEN n_pairs > 0 AND g_paired > 0 THEN pow(g_paired, 252.0 / n_pairs) - 1 END AS ann_p,
           CASE WHEN n_pairs > 0 AND g_m > 0 THEN pow(g_m, 252.0 / n_pairs) - 1 END AS ann_m,
           -q05 AS VaR_95_Daily, -q01 AS VaR_99_Daily,
           coalesce(-tail_mean, -q05) AS CVaR_95_Daily,
           coalesce(mdd, 0) AS MaxDrawdown, coalesce(longest, 0)::BIGINT AS MaxDrawdownDurationDays
    FROM sums
),
sector_of AS (
    SELECT ticker AS Ticker, sector AS Sector FROM universe
    UNION ALL SELECT 'EQUAL_WEIGHT_PORTFOLIO', 'Portfolio'
),
metrics AS (
    SELECT m.Ticker, s.Sector, AnnualizedReturn, AnnualizedVolatility, SharpeRatio, Beta,
           ann_p - (0.045 + Beta * (ann_m - 0.045)) AS Alpha,
           VaR_95_Daily, VaR_99_Daily, CVaR_95_Daily, MaxDrawdown, MaxDrawdownDurationDays
    FROM metric_rows m JOIN sector_of s USING (Ticker)
),
stock_metrics AS (SELECT * FROM metrics WHERE Ticker <> 'EQUAL_WEIGHT_PORTFOLIO')"""
