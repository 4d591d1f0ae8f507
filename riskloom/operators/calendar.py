"""The common calendar and simple daily returns over it.

A date is on the calendar when every constraining series (the benchmark and
every stock with at least one clean bar) has a clean bar that day. The
calendar has one row per date, so it is bounded by the length of the history
(about 252 rows a year) however many series there are; that bound is what
makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import BENCHMARK
from riskloom.functions.frames import attach_one_row, distinct_names


def constraining_count(clean: DataFrame) -> DataFrame:
    """One row, column ``needed``: stocks with a clean bar, plus the benchmark."""
    has_bench = F.max(F.when(F.col("Ticker") == F.lit(BENCHMARK), 1).otherwise(0))
    return clean.agg((F.countDistinct("Ticker") + F.lit(1) - has_bench).cast("long").alias("needed"))


def align_calendar(clean: DataFrame) -> DataFrame:
    """Dates on which every constraining series has a clean bar, with their count."""
    per_date = clean.groupBy("Date").agg(F.count(F.lit(1)).alias("present"))
    counted = attach_one_row(per_date, constraining_count(clean))
    return counted.filter(F.col("present") == F.col("needed")).select(
        "Date", F.col("needed").alias("NumSeries"))


def alignment_report(clean: DataFrame) -> DataFrame:
    """How much each constraining series shrinks the common calendar.

    A date with exactly one series missing has that series as its sole
    missing one, so a series' sole-missing count is the number of such dates
    minus those among them on which it has a clean bar.
    """
    per_date = attach_one_row(clean.groupBy("Date").agg(F.count(F.lit(1)).alias("present")),
                              constraining_count(clean))
    one_short = per_date.filter(F.col("present") == F.col("needed") - 1)
    totals = per_date.agg(
        F.count(F.lit(1)).cast("long").alias("all_dates"),
        F.count_if(F.col("present") == F.col("needed") - 1).cast("long").alias("one_short_dates"))
    flagged = clean.select("Ticker", "Date").join(
        one_short.select("Date", F.lit(1).alias("one_short")), "Date", "left")
    per_series = flagged.groupBy("Ticker").agg(
        F.count(F.lit(1)).cast("long").alias("CleanDates"),
        F.count("one_short").cast("long").alias("present_one_short"),
    )
    if_bench_absent = clean.sparkSession.range(1).select(
        F.lit(BENCHMARK).alias("Ticker"), F.lit(0).cast("long").alias("CleanDates"),
        F.lit(0).cast("long").alias("present_one_short"))
    series = per_series.unionByName(
        if_bench_absent.join(per_series.select("Ticker"), "Ticker", "left_anti"))
    return attach_one_row(series, totals).select(
        "Ticker", "CleanDates",
        (F.col("all_dates") - F.col("CleanDates")).alias("MissingDates"),
        (F.col("one_short_dates") - F.col("present_one_short")).alias("SoleMissingDates"),
    )


def aligned_bars(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Clean bars on calendar dates (the calendar is date-bounded, so broadcast)."""
    return clean.join(F.broadcast(calendar.select("Date")), "Date", "left_semi")


def daily_returns(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """AdjClose over the previous aligned AdjClose, minus one; first date dropped.

    Dates removed by alignment are skipped, so a return may span several
    trading days. One window per series, ordered by date.
    """
    return returns_of_aligned(aligned_bars(clean, calendar))


def returns_of_aligned(aligned: DataFrame) -> DataFrame:
    """Returns of bars already restricted to calendar dates (Ticker, Date, AdjClose)."""
    w = Window.partitionBy("Ticker").orderBy("Date")
    prev = F.lag("AdjClose").over(w)
    rets = aligned.select("Ticker", "Date", "AdjClose").withColumn("prev", prev).filter(
        F.col("prev").isNotNull())
    return rets.select("Ticker", "Date", (F.col("AdjClose") / F.col("prev") - 1).alias("DailyReturn"))


def stock_returns(returns: DataFrame) -> DataFrame:
    return returns.filter(F.col("Ticker") != F.lit(BENCHMARK))


def benchmark_returns(returns: DataFrame) -> DataFrame:
    """The benchmark's returns as (Date, m): one row per calendar date."""
    return returns.filter(F.col("Ticker") == F.lit(BENCHMARK)).select(
        "Date", F.col("DailyReturn").alias("m"))


def pivot_by_ticker(long: DataFrame, value: str) -> DataFrame:
    """Long (Ticker, Date, value) to one row per Date and one column per ticker.

    For export only. The columns are named by the tickers, sorted; naming
    them outright lifts Spark's limit on the values it would look up itself.
    A date's rows are brought together first: half-filled wide rows would each
    take the width of the whole table in memory and in the shuffle.
    """
    return long.repartition("Date").groupBy("Date").pivot("Ticker", distinct_names(long, "Ticker")).agg(F.first(value))


# Reference statement of calendar and returns in plain SQL; it extends the
# cleaning chain's CTEs (CLEAN_BARS_CTE) with these.
CALENDAR_CTE = """
constraining AS (
    SELECT count(DISTINCT Ticker) FILTER (WHERE Ticker <> '^BMK1') + 1 AS n FROM clean
),
calendar AS (
    SELECT Date, (SELECT n FROM constraining) AS NumSeries FROM clean
    GROUP BY Date HAVING count(*) = (SELECT n FROM constraining)
),
returns AS (
    SELECT Ticker, Date, AdjClose / prev - 1 AS DailyReturn FROM (
        SELECT Ticker, Date, AdjClose,
               lag(AdjClose) OVER (PARTITION BY Ticker ORDER BY Date) AS prev
        FROM clean WHERE Date IN (SELECT Date FROM calendar))
    WHERE prev IS NOT NULL
)"""


def unpivot_by_ticker(wide: DataFrame, value: str, tickers: list[str] | None = None) -> DataFrame:
    """Wide (Date, one column per ticker) back to long (Date, Ticker, value).

    ``tickers`` picks the columns to melt (default: every column but Date and
    the benchmark's). An empty cell gives a row without a value.
    """
    cols = tickers if tickers is not None else [c for c in wide.columns if c not in ("Date", BENCHMARK)]
    # columns are renamed by place, as tickers may hold dots or differ only in case
    place = {c: f"c{i}" for i, c in enumerate(wide.columns)}
    cells = F.array(*(F.struct(F.lit(c).alias("Ticker"), F.col(place[c]).alias(value)) for c in cols))
    return wide.toDF(*place.values()).select(F.col(place["Date"]).alias("Date"), F.inline(cells))
