"""Growth, drawdown and underwater spells per stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.metrics import drawdown_columns


def cumulative_growth(stock_returns: DataFrame) -> DataFrame:
    """Growth of one unit per stock and return date (1-based)."""
    staged = drawdown_columns(stock_returns.select("Ticker", "Date", F.col("DailyReturn").alias("r")), ["Ticker"])
    return staged.select("Ticker", "Date", "Growth")


def drawdown_series(stock_returns: DataFrame) -> DataFrame:
    """Growth, running peak (starting at the first growth) and drawdown."""
    staged = drawdown_columns(stock_returns.select("Ticker", "Date", F.col("DailyReturn").alias("r")), ["Ticker"])
    return staged.select("Ticker", "Date", "Growth", "Peak", "Drawdown")


def drawdown_episodes(series: DataFrame) -> DataFrame:
    """Every maximal run of rows under water, with its trough, depth and recovery.

    A row's episode id is the number of dry rows (drawdown >= 0) before it;
    under-water rows sharing an id form one episode. An episode recovered
    when the stock has a dry row after it.
    """
    w = Window.partitionBy("Ticker").orderBy("Date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dry = F.col("Drawdown") >= 0
    staged = series.select("Ticker", "Date", "Drawdown").withColumns({
        "episode": F.count_if(dry).over(upto),
        "last_dry": F.max(F.when(dry, F.col("Date"))).over(Window.partitionBy("Ticker")),
    })
    wet = staged.filter(F.col("Drawdown") < 0)
    return wet.groupBy("Ticker", "episode").agg(
        F.min("Date").alias("StartDate"),
        F.min_by("Date", F.struct("Drawdown", "Date")).alias("TroughDate"),
        F.max("Date").alias("EndDate"),
        F.count(F.lit(1)).cast("long").alias("Length"),
        F.min("Drawdown").alias("Depth"),
        (F.max("last_dry") > F.max("Date")).alias("Recovered"),
    ).select("Ticker", "StartDate", "TroughDate", "EndDate", "Length", "Depth",
             F.coalesce("Recovered", F.lit(False)).alias("Recovered"))


def drawdown_recoveries(series: DataFrame) -> DataFrame:
    """Recovered under-water spells: the peak before, the trough, and the way back.

    ``series`` is ``drawdown_series`` output. For each maximal run of rows
    under water that a later row ends (growth back at its running peak),
    PeakDate is the last dry row before the run, RecoveryDate the first dry
    row after it. TradingDaysToTrough and TradingDaysToRecover count return
    rows (peak to trough, trough to recovery); CalendarDaysToRecover counts
    calendar days from trough to recovery. Still-open spells are left out.

    Numbering rows by the count of dry rows so far puts each dry row in the
    same group as the spell that follows it, so one grouping yields the peak
    and the spell, and the next group's peak is the recovery. The windows,
    the grouping and the per-stock lead all share the ticker partitioning
    (one shuffle), and only running frames are used (linear per stock).
    """
    w = Window.partitionBy("Ticker").orderBy("Date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dry = F.col("Drawdown") >= 0
    staged = (series.select("Ticker", "Date", "Drawdown").withColumn("pos", F.row_number().over(w))
              .withColumn("episode", F.count_if(dry).over(upto)))
    groups = staged.groupBy("Ticker", "episode").agg(
        F.max_by(F.struct("Date", "pos"), F.when(dry, F.col("pos"))).alias("peak"),
        F.min_by(F.struct("Date", "pos"), F.when(F.col("Drawdown") < 0, F.struct("Drawdown", "Date")))
        .alias("trough"),
        F.min(F.when(F.col("Drawdown") < 0, F.col("Drawdown"))).alias("Depth"),
    )
    spells = groups.withColumn(
        "recovery", F.lead("peak").over(Window.partitionBy("Ticker").orderBy("episode")))
    recovered = spells.filter(F.col("Depth").isNotNull() & F.col("recovery").isNotNull())
    return recovered.select(
        "Ticker",
        F.col("peak.Date").alias("PeakDate"),
        F.col("trough.Date").alias("TroughDate"),
        F.col("recovery.Date").alias("RecoveryDate"),
        "Depth",
        (F.col("trough.pos") - F.col("peak.pos")).cast("long").alias("TradingDaysToTrough"),
        (F.col("recovery.pos") - F.col("trough.pos")).cast("long").alias("TradingDaysToRecover"),
        F.datediff(F.col("recovery.Date"), F.col("trough.Date")).cast("long").alias("CalendarDaysToRecover"),
    )
