"""Results of the streaming jobs, computed from their durable state.

Each view equals the corresponding batch job over all lines landed so far,
whatever the batch boundaries, arrival order or number of restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.config import BENCHMARK
from riskloom.functions.frames import lookup_join
from riskloom.operators import calendar, cleaning, portfolio
from riskloom.plans.incremental import CuratedTable
from riskloom.streaming.landing import StreamState, read_batches

FILE_STATS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("ticker", T.StringType()), T.StructField("loaded_at", T.TimestampType()),
    T.StructField("lines", T.ArrayType(T.LongType())), T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType())])
DATE_LINES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()), T.StructField("trade_date", T.DateType()),
    T.StructField("lines", T.ArrayType(T.LongType()))])
LANDED_COUNTS_SCHEMA = T.StructType([
    T.StructField("Ticker", T.StringType()), T.StructField("rows", T.LongType())])
# Named on reading: before any date is aligned, the table has no file to take a schema from.
RETURNS_SCHEMA = T.StructType([
    T.StructField("Ticker", T.StringType()), T.StructField("Date", T.DateType()),
    T.StructField("DailyReturn", T.DoubleType()), T.StructField("year", T.IntegerType())])


def _all_lines() -> F.Column:
    """How many lines the line sets of a group hold together."""
    return F.size(F.array_distinct(F.flatten(F.collect_list("lines")))).cast("long")


def curated_bars(spark: SparkSession, state: StreamState) -> DataFrame:
    return CuratedTable(spark, state.path("curated")).read()


def _universe_curated(spark: SparkSession, state: StreamState, universe: DataFrame) -> DataFrame:
    rows = CuratedTable(spark, state.path("curated")).read()
    return cleaning.of_priced_series(rows, universe)


def ingest_summary(spark: SparkSession, state: StreamState, download_runs: DataFrame) -> DataFrame:
    """Per run and requested ticker; lines that land again count once."""
    stats = read_batches(spark, state.path("file_stats"), FILE_STATS_SCHEMA).groupBy("run_id", "file_name", "ticker").agg(
        _all_lines().alias("lines"), F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
    per = stats.groupBy(F.col("run_id").alias("RunId"), F.col("ticker").alias("Ticker")).agg(
        F.sum("lines").alias("n"), F.min("start_date").alias("StartDate"), F.max("end_date").alias("EndDate"))
    requested = download_runs.select(F.col("run_id").alias("RunId"),
                                     F.explode(F.array_distinct("requested")).alias("Ticker"))
    rows = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return requested.join(per, ["RunId", "Ticker"], "left").select(
        "RunId", "Ticker", rows.alias("Rows"), "StartDate", "EndDate",
        F.when(rows > 0, F.lit("OK")).otherwise(F.lit("FAILED")).alias("Status"))


def cleaning_counts(spark: SparkSession, state: StreamState, universe: DataFrame) -> DataFrame:
    """The per-ticker cleaning audit from landed counts and the curated choice."""
    landed = read_batches(spark, state.path("landed_counts"), LANDED_COUNTS_SCHEMA)
    before = landed.groupBy("Ticker").agg(F.sum("rows").alias("RowsBefore"))
    chosen = _universe_curated(spark, state, universe)
    good = cleaning.good_price(F.col("AdjClose"))
    after = chosen.groupBy("Ticker").agg(
        F.count_if(good).alias("RowsAfter"), F.count_if(~good).alias("DroppedBadPrice"),
        F.min(F.when(good, F.col("Date"))).alias("DateMin"),
        F.max(F.when(good, F.col("Date"))).alias("DateMax"))
    return before.join(after, "Ticker", "left").select(
        "Ticker", F.col("RowsBefore").cast("long").alias("RowsBefore"),
        F.coalesce("RowsAfter", F.lit(0)).cast("long").alias("RowsAfter"),
        F.coalesce("DroppedBadPrice", F.lit(0)).cast("long").alias("DroppedBadPrice"),
        F.lit(0).cast("long").alias("MaxConsecutiveGap"), "DateMin", "DateMax")


def late_bars(spark: SparkSession, state: StreamState, lag_days: int = 5) -> DataFrame:
    """Per run: distinct lines, and those dated before the watermark of earlier landings.

    The watermark of a landing time is the greatest trade date landed strictly
    before it, minus ``lag_days``. It is the larger of two running maxima: over
    earlier landing days (one ordered window over days, bounded by the length
    of the history) and over earlier landings of the same day (a window per
    day). Lines are counted by (file, date) groups.
    """
    hist = read_batches(spark, state.path("date_lines"), DATE_LINES_SCHEMA).groupBy(
        "run_id", "file_name", "loaded_at", "trade_date").agg(_all_lines().alias("lines"))
    per_load = hist.groupBy("loaded_at").agg(F.max("trade_date").alias("max_date")).withColumn(
        "day", F.to_date("loaded_at"))
    per_day = per_load.groupBy("day").agg(F.max("max_date").alias("day_max"))
    before_day = per_day.select(
        "day", F.max("day_max").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
        .alias("before_day"))
    same_day = per_load.select(
        "loaded_at", "day",
        F.max("max_date").over(Window.partitionBy("day").orderBy("loaded_at")
                               .rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_today"))
    marks = same_day.join(before_day, "day").select(
        "loaded_at", F.date_sub(F.greatest("before_day", "earlier_today"), lag_days).alias("w"))
    flagged = hist.join(marks, "loaded_at").withColumn(
        "late", F.coalesce(F.col("trade_date") < F.col("w"), F.lit(False)))
    return flagged.groupBy(F.col("run_id").alias("RunId")).agg(
        F.sum("lines").cast("long").alias("Lines"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("lines"))), F.lit(0)).cast("long").alias("LateLines"))


def latest_close(spark: SparkSession, state: StreamState, universe: DataFrame) -> DataFrame:
    chosen = _universe_curated(spark, state, universe)
    return cleaning.latest_clean_close(cleaning.clean_bars(chosen, universe))


def daily_returns(spark: SparkSession, state: StreamState, universe: DataFrame) -> DataFrame:
    clean = cleaning.clean_bars(_universe_curated(spark, state, universe), universe)
    return calendar.daily_returns(clean, calendar.align_calendar(clean))


def _clean_since(spark: SparkSession, state: StreamState, universe: DataFrame, since) -> DataFrame:
    """Clean bars dated on or after ``since``, reading only those years' partitions."""
    rows = CuratedTable(spark, state.path("curated")).read_internal().filter(
        (F.col("year") >= since.year) & (F.col("Date") >= F.lit(since)))
    return cleaning.clean_bars(cleaning.of_priced_series(rows, universe), universe)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as exc:  # a folder not written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def _series_from_touched(spark: SparkSession, state: StreamState, universe: DataFrame,
                         touched_tickers: DataFrame) -> DataFrame:
    """The series set after a micro-batch: the stored set, re-derived for touched tickers.

    A ticker's membership (it has a clean bar) changes only when its bars
    change, so only the touched tickers' curated rows (their hash buckets)
    are read. Checkpointed: the result is written over the stored set.
    """
    stored = spark.read.parquet(state.path("constraining"))
    touched = touched_tickers.select("Ticker").distinct()
    rows = CuratedTable(spark, state.path("curated")).read_tickers(touched)
    priced = cleaning.clean_bars(cleaning.of_priced_series(rows, universe), universe).select("Ticker").distinct()
    untouched = lookup_join(stored, touched, "Ticker", "left_anti")
    return untouched.unionByName(priced).checkpoint(eager=True)


def publish_returns(spark: SparkSession, state: StreamState, universe: DataFrame,
                    touched_from=None, touched_tickers: DataFrame | None = None) -> None:
    """Bring the returns and growth tables up to date with the curated bars.

    ``touched_from`` is the earliest bar date the last micro-batch changed.
    A date's alignment depends only on that date's bars and on the set of
    constraining series, so while that set is unchanged only dates from the
    last aligned date before ``touched_from`` onward are recomputed and only
    the affected years of the returns table are rewritten. When the set
    changes (or there is no state yet), everything is recomputed.
    ``touched_tickers`` (the tickers the micro-batch landed) lets the set of
    series be updated from those tickers' rows alone.
    """
    # one row per series, read by every check below: computed once
    if touched_tickers is not None and _exists(spark, state.path("constraining")):
        series_now = _series_from_touched(spark, state, universe, touched_tickers).persist()
    else:
        series_now = cleaning.clean_bars(_universe_curated(spark, state, universe), universe).select(
            "Ticker").distinct().persist()
    try:
        _publish(spark, state, universe, series_now, touched_from)
    finally:
        series_now.unpersist()


def _publish(spark: SparkSession, state: StreamState, universe: DataFrame, series_now: DataFrame,
             touched_from) -> None:
    cal_path, series_path = state.path("calendar"), state.path("constraining")
    returns_path = state.path("returns")
    incremental = touched_from is not None and _exists(spark, series_path) and _exists(spark, returns_path)
    if incremental:
        stored = spark.read.parquet(series_path)
        incremental = (series_now.exceptAll(stored).isEmpty() and stored.exceptAll(series_now).isEmpty())
    if incremental:
        incremental = _publish_incremental(spark, state, universe, series_now, touched_from)
    if not incremental:
        clean = cleaning.clean_bars(_universe_curated(spark, state, universe), universe)
        cal = calendar.align_calendar(clean)
        cal.write.mode("overwrite").parquet(cal_path)
        returns = calendar.daily_returns(clean, spark.read.parquet(cal_path))
        (returns.withColumn("year", F.year("Date")).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("year").parquet(returns_path))
    series_now.write.mode("overwrite").parquet(series_path)
    returns = spark.read.schema(RETURNS_SCHEMA).parquet(returns_path).drop("year")
    portfolio.portfolio_vs_benchmark(returns).write.mode("overwrite").parquet(state.path("growth"))


def _publish_incremental(spark: SparkSession, state: StreamState, universe: DataFrame,
                         series_now: DataFrame, touched_from) -> bool:
    """Recompute calendar and returns from the last aligned date before ``touched_from``.

    Returns False, having written nothing, when a year partition would be
    left stale (a later year losing all its returns); the caller then
    recomputes everything.
    """
    cal_path, returns_path = state.path("calendar"), state.path("returns")
    sizes = series_now.agg(F.count(F.lit(1)).alias("n"),
                           F.max(F.col("Ticker") == F.lit(BENCHMARK)).alias("has_benchmark")).first()
    needed = sizes["n"] + (0 if sizes["has_benchmark"] else 1)
    old_cal = spark.read.parquet(cal_path).checkpoint(eager=True)
    prev = old_cal.filter(F.col("Date") < F.lit(touched_from)).agg(F.max("Date")).first()[0]
    start = prev or touched_from
    recent = _clean_since(spark, state, universe, start).persist()
    try:
        per_date = recent.filter(F.col("Date") >= F.lit(touched_from)).groupBy("Date").agg(
            F.count(F.lit(1)).alias("present"))
        new_dates = per_date.filter(F.col("present") == F.lit(needed)).select(
            "Date", F.lit(needed).cast("long").alias("NumSeries"))
        cal = old_cal.filter(F.col("Date") < F.lit(touched_from)).unionByName(new_dates).checkpoint(eager=True)
        window_dates = cal.filter(F.col("Date") >= F.lit(start)).select("Date")
        fresh = calendar.returns_of_aligned(recent.join(F.broadcast(window_dates), "Date", "left_semi"))
        fresh = fresh.filter(F.col("Date") >= F.lit(touched_from))
        first_year = touched_from.year
        existing = spark.read.parquet(returns_path).filter(F.col("year") >= first_year)
        kept = existing.filter(F.col("Date") < F.lit(touched_from)).drop("year")
        rewritten = kept.unionByName(fresh).withColumn("year", F.year("Date")).checkpoint(eager=True)
        # years are few (one per calendar year): compare them on the driver
        old_years = {r["year"] for r in existing.select("year").distinct().collect()}
        new_years = {r["year"] for r in rewritten.select("year").distinct().collect()}
        if not old_years <= new_years:
            return False
        cal.write.mode("overwrite").parquet(cal_path)
        (rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year").parquet(returns_path))
        return True
    finally:
        recent.unpersist()


def has_returns(spark: SparkSession, state: StreamState) -> bool:
    return _exists(spark, state.path("returns"))


def published_returns(spark: SparkSession, state: StreamState) -> DataFrame:
    return spark.read.schema(RETURNS_SCHEMA).parquet(state.path("returns")).select("Ticker", "Date", "DailyReturn")
