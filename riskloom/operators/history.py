"""The landed lines over time: every version of every bar, and the stretches that never landed well."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import BENCHMARK
from riskloom.functions.frames import attach_one_row
from riskloom.operators.cleaning import BAR_COLUMNS


def bar_version_history(lines: DataFrame) -> DataFrame:
    """Each (Ticker, Date)'s bars with the time they were valid: from ValidFrom until before ValidTo.

    At any moment the valid bar is the newest delivery by then, first in file
    order. Repeated deliveries of equal values continue a version; a return to
    earlier values begins a new one. ValidTo is null for the latest version.
    Later loads only ever end the latest version and add new ones.
    """
    loads = lines.groupBy("Ticker", "Date", "LoadedAt").agg(
        F.max_by(F.struct(*BAR_COLUMNS), F.struct("RunId", -F.col("LineNo"))).alias("bar"))
    in_time = Window.partitionBy("Ticker", "Date").orderBy("LoadedAt")
    changes = loads.withColumn("before", F.lag("bar").over(in_time)).where(~F.col("bar").eqNullSafe(F.col("before")))
    return changes.select("Ticker", "Date", F.col("LoadedAt").alias("ValidFrom"),
                          F.lead("LoadedAt").over(in_time).alias("ValidTo"), "bar.*")


def bars_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The bars as they stood at a moment, at most one per (Ticker, Date)."""
    return history.where((F.col("ValidFrom") <= moment) & (F.col("ValidTo").isNull() | (F.col("ValidTo") > moment))).select(
        "Ticker", "Date", *BAR_COLUMNS)


def redownload_plan(marked: DataFrame, universe: DataFrame) -> DataFrame:
    """Runs of trading days on which a universe stock has no clean bar, as ranges to request again.

    ``marked`` is (Ticker, Date, Clean), one row per chosen bar. Trading days
    are the benchmark's clean dates, numbered and broadcast. A run is a gap
    between the numbers of a stock's successive clean bars; one mark before the
    first trading day and one after the last make every gap, even that of a
    stock that never landed, one between two rows. Complete stocks thus need no
    row per missing day.
    """
    days = marked.where((F.col("Ticker") == F.lit(BENCHMARK)) & F.col("Clean")).select(
        "Date", F.row_number().over(Window.orderBy("Date")).alias("day"))
    stocks = universe.select(F.col("ticker").alias("Ticker"))
    ends = attach_one_row(stocks, days.agg(F.count(F.lit(1)).cast("int").alias("n_days"))).select(
        "Ticker", F.explode(F.array(F.lit(0), F.col("n_days") + 1)).alias("day"), F.lit(True).alias("Clean"))
    bars = marked.join(F.broadcast(days), "Date").join(stocks, "Ticker", "left_semi").select("Ticker", "day", "Clean")
    in_time = Window.partitionBy("Ticker").orderBy("day")
    counted = bars.unionByName(ends).withColumn("bad", F.count_if(~F.col("Clean")).over(in_time))
    gaps = counted.where("Clean").select(
        "Ticker", (F.lag("day").over(in_time) + 1).alias("first"), (F.col("day") - 1).alias("last"),
        (F.col("bad") - F.lag("bad").over(in_time)).alias("BadPriceDays")).where("last >= first")
    first, last = (F.broadcast(days.select(F.col("day").alias(name), F.col("Date").alias(f"{name}_date"))) for name in ("first", "last"))
    return gaps.join(first, "first").join(last, "last").select(
        "Ticker", F.col("first_date").alias("RangeStart"), F.date_add("last_date", 1).alias("RangeEnd"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("MissingDays"), F.col("BadPriceDays").cast("long").alias("BadPriceDays"))
