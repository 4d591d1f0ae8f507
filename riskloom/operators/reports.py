"""Leaderboards, sector summaries and dashboard measures over the metrics table.

These read the metrics table (one row per stock plus the portfolio row), a
table bounded by the number of instruments. Rankings use window functions;
single-row references (the portfolio row, totals) are scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import PORTFOLIO_TICKER
from riskloom.functions.frames import SINGLE_TASK_ROWS, attach_one_row, number_in_group, ordered_row_number, rank_in_group


def _stocks(metrics: DataFrame) -> DataFrame:
    return metrics.filter(F.col("Ticker") != F.lit(PORTFOLIO_TICKER))


def _in_sectors(df: DataFrame, sectors: Iterable[str] | None) -> DataFrame:
    return df if sectors is None else df.filter(F.col("Sector").isin(list(sectors)))


def sector_sharpe_rank(metrics: DataFrame, rows_bound: int | None = None, single_task_rows: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Rank within sector by unrounded Sharpe, descending; ties share a rank, nulls last.

    With more rows than one task should rank, ranges of a sector are ranked apart.
    """
    stocks = _stocks(metrics).select("Ticker", "Sector", "AnnualizedReturn", "SharpeRatio")
    return rank_in_group(stocks, "Sector", "SharpeRatio", "Ticker", "SectorSharpeRank", rows_bound, single_task_rows).select(
        "Ticker", "Sector",
        F.round("AnnualizedReturn", 4).alias("AnnualizedReturn"),
        F.round("SharpeRatio", 4).alias("SharpeRatio"),
        "SectorSharpeRank",
    )


def _over_sectors(c: F.Column) -> F.Column:
    """An aggregate over a table of one row per sector, on every row."""
    return c.over(Window.partitionBy())


def sector_risk_budget(metrics: DataFrame) -> DataFrame:
    """Per sector: count, mean return/volatility/Sharpe and share of summed volatility."""
    per_sector = _stocks(metrics).groupBy("Sector").agg(
        F.count(F.lit(1)).cast("long").alias("NumStocks"),
        F.round(F.avg("AnnualizedReturn"), 4).alias("AvgAnnualizedReturn"),
        F.round(F.avg("AnnualizedVolatility"), 4).alias("AvgAnnualizedVolatility"),
        F.round(F.avg("SharpeRatio"), 4).alias("AvgSharpeRatio"),
        F.sum("AnnualizedVolatility").alias("vol"),
    )
    share = F.try_divide(100 * F.col("vol"), _over_sectors(F.sum("vol")))
    return per_sector.withColumn("PctOfTotalVolatility", F.round(share, 2)).drop("vol")


def beats_portfolio(metrics: DataFrame) -> DataFrame:
    """Stocks with strictly higher Sharpe and shallower drawdown than the portfolio."""
    portfolio = metrics.filter(F.col("Ticker") == F.lit(PORTFOLIO_TICKER)).agg(
        F.max("SharpeRatio").alias("p_sharpe"), F.max("MaxDrawdown").alias("p_dd"))
    winners = attach_one_row(_stocks(metrics), portfolio).filter(
        (F.col("SharpeRatio") > F.col("p_sharpe")) & (F.col("MaxDrawdown") > F.col("p_dd")))
    return winners.select(
        "Ticker", "Sector",
        F.round("SharpeRatio", 4).alias("StockSharpe"),
        F.round("p_sharpe", 4).alias("PortfolioSharpe"),
        F.round("MaxDrawdown", 4).alias("StockMaxDrawdown"),
        F.round("p_dd", 4).alias("PortfolioMaxDrawdown"),
    )


def dim_stock(universe: DataFrame, company_names: DataFrame) -> DataFrame:
    """Every universe stock with its sector and display name (the ticker if none)."""
    names = company_names.select(F.col("ticker").alias("Ticker"), F.col("company_name").alias("name"))
    return (universe.select(F.col("ticker").alias("Ticker"), F.col("sector").alias("Sector"))
            .join(names, "Ticker", "left")
            .select("Ticker", "Sector", F.coalesce("name", "Ticker").alias("CompanyName")))


def stock_detail(dim: DataFrame, metrics: DataFrame) -> DataFrame:
    """Name and sector beside return, beta and VaR 95 for stocks with metrics."""
    joined = dim.join(metrics.select("Ticker", "AnnualizedReturn", "Beta", "VaR_95_Daily"), "Ticker")
    return joined.select(
        "Ticker", "CompanyName", "Sector",
        F.round("AnnualizedReturn", 4).alias("AnnualizedReturn"),
        F.round("Beta", 3).alias("Beta"),
        F.round("VaR_95_Daily", 4).alias("VaR_95_Daily"),
    )


def sector_summary(metrics: DataFrame) -> DataFrame:
    """Mean stock metrics per sector (half-to-even, 4 dp) and stock count."""
    stocks = _stocks(metrics)
    means = {
        "AvgAnnualizedReturn": "AnnualizedReturn",
        "AvgAnnualizedVolatility": "AnnualizedVolatility",
        "AvgSharpeRatio": "SharpeRatio",
        "AvgBeta": "Beta",
        "AvgMaxDrawdown": "MaxDrawdown",
    }
    return stocks.groupBy("Sector").agg(
        *[F.bround(F.avg(src), 4).alias(name) for name, src in means.items()],
        F.count(F.lit(1)).cast("long").alias("NumStocks"),
    )


def sector_volatility_distribution(metrics: DataFrame, rows_bound: int | None = None,
                                   single_task_rows: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Box-plot figures of stock volatility per sector, sectors ordered by median.

    Quartiles are read off at their positions in the sector's order, so every
    step but the numbering combines before the shuffle.
    """
    vol = _stocks(metrics).filter(F.col("AnnualizedVolatility").isNotNull()).select(
        "Sector", "Ticker", F.col("AnnualizedVolatility").alias("v"))
    placed = number_in_group(vol, "Sector", [F.col("v"), F.col("Ticker")], "place", rows_bound, single_task_rows)
    # one row per sector
    counts = F.broadcast(vol.groupBy("Sector").agg(F.count(F.lit(1)).alias("n")))

    def quartile(share: float) -> F.Column:
        at = (F.col("n") - 1) * share
        low, high = (F.max(F.when(F.col("place") == edge + 1, F.col("v"))) for edge in (F.floor(at), F.ceil(at)))
        return low + F.max(at - F.floor(at)) * (high - low)

    boxes = F.broadcast(placed.join(counts, "Sector").groupBy("Sector").agg(
        *(quartile(share).alias(name) for name, share in (("Q1", 0.25), ("Median", 0.5), ("Q3", 0.75)))))
    v, spread = F.col("v"), 1.5 * (F.col("Q3") - F.col("Q1"))
    lo, hi = F.col("Q1") - spread, F.col("Q3") + spread
    counted = vol.join(boxes, "Sector").groupBy("Sector").agg(
        F.count(F.lit(1)).cast("long").alias("NumStocks"),
        F.first("Q1").alias("Q1"), F.first("Median").alias("Median"), F.first("Q3").alias("Q3"),
        F.min(F.when(v >= lo, v)).alias("LowerWhisker"), F.max(F.when(v <= hi, v)).alias("UpperWhisker"),
        F.count_if((v < lo) | (v > hi)).alias("out"))
    order = Window.orderBy("Median", "Sector")
    return counted.select(
        "Sector", "NumStocks", "Q1", "Median", "Q3", "LowerWhisker", "UpperWhisker",
        F.coalesce("out", F.lit(0)).cast("long").alias("Outliers"),
        F.row_number().over(order).cast("long").alias("MedianOrder"),
    )


def portfolio_kpis(metrics: DataFrame) -> DataFrame:
    """The portfolio's return, volatility, Sharpe and drawdown; null unless one value."""
    port = metrics.filter(F.col("Ticker") == F.lit(PORTFOLIO_TICKER))

    def single(c: str) -> F.Column:
        return F.when(F.count_distinct(c) == 1, F.max(c))

    return port.agg(
        single("AnnualizedReturn").alias("PortfolioReturn"),
        single("AnnualizedVolatility").alias("PortfolioVolatility"),
        single("SharpeRatio").alias("PortfolioSharpe"),
        single("MaxDrawdown").alias("PortfolioMaxDrawdown"),
    )


def avg_stock_sharpe(metrics: DataFrame, sectors: Iterable[str] | None = None) -> DataFrame:
    """Mean non-null stock Sharpe ratio, optionally for chosen sectors."""
    stocks = _in_sectors(_stocks(metrics), sectors)
    return stocks.agg(F.avg("SharpeRatio").alias("AvgStockSharpe"),
                      F.count("SharpeRatio").cast("long").alias("NumStocks"))


def sector_allocation(universe: DataFrame) -> DataFrame:
    """Universe ticker count and share per sector."""
    per = universe.groupBy(F.col("sector").alias("Sector")).agg(
        F.count(F.lit(1)).cast("long").alias("NumTickers"))
    return per.select("Sector", "NumTickers",
                      (F.col("NumTickers") / _over_sectors(F.sum("NumTickers"))).alias("Share"))


def risk_return_table(metrics: DataFrame, sectors: Iterable[str] | None = None) -> DataFrame:
    """Risk versus return per stock, unrounded, optionally for chosen sectors."""
    return _in_sectors(_stocks(metrics), sectors).select(
        "Ticker", "Sector", "AnnualizedReturn", "AnnualizedVolatility", "SharpeRatio", "Beta", "Alpha")


def var_ranking(metrics: DataFrame, rows_bound: int | None = None) -> DataFrame:
    """VaR 95 and 99 for every row, ranked by VaR 99 descending (ties by ticker).

    ``rows_bound`` bounds the row count (one row per series); see
    ``ordered_row_number`` for how the ranking scales past one task.
    """
    return ordered_row_number(
        metrics.select("Ticker", "VaR_95_Daily", "VaR_99_Daily"),
        [F.col("VaR_99_Daily").desc_nulls_last(), F.col("Ticker")], "VaRRank", rows_bound)


def drawdown_ranking(metrics: DataFrame, rows_bound: int | None = None) -> DataFrame:
    """Deepest drawdown first, with its longest spell and expected shortfall."""
    return ordered_row_number(
        metrics.select("Ticker", "MaxDrawdown", "MaxDrawdownDurationDays", "CVaR_95_Daily"),
        [F.col("MaxDrawdown").asc_nulls_last(), F.col("Ticker")], "DrawdownRank", rows_bound)
