"""From landed bar lines to clean bars.

Landed lines are selected by universe and requested range, duplicates are
collapsed, one line per (ticker, date) is chosen (newest delivery, first in
file order) and bad prices are dropped. Every step groups on (ticker, date)
or ticker, so the benchmark's heavy share of lines is spread over many
(ticker, date) keys and pre-aggregated map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import BENCHMARK, BENCHMARK_SECTOR
from riskloom.functions.frames import lookup_join

LANDED_COLUMNS = ("RunId", "FileName", "LineNo", "Ticker", "Date", "Open", "High",
                  "Low", "Close", "AdjClose", "Volume", "LoadedAt")
BAR_COLUMNS = ("Open", "High", "Low", "Close", "AdjClose", "Volume")


def series_lookup(universe: DataFrame) -> DataFrame:
    """Every priced series with its sector: universe stocks plus the benchmark.

    The universe is a configuration table (one row per stock); the benchmark
    row is appended so a single lookup serves both.
    """
    bench = universe.sparkSession.range(1).select(
        F.lit(BENCHMARK).alias("Ticker"), F.lit(BENCHMARK_SECTOR).alias("Sector"))
    stocks = universe.select(F.col("ticker").alias("Ticker"), F.col("sector").alias("Sector"))
    return stocks.unionByName(bench)


LINE_COLUMNS = {
    "RunId": "run_id", "FileName": "file_name", "LineNo": "line_no", "Ticker": "ticker",
    "Date": "trade_date", "Open": "open", "High": "high", "Low": "low", "Close": "close",
    "AdjClose": "adj_close", "Volume": "volume", "LoadedAt": "loaded_at",
}


def in_range_lines(price_bars: DataFrame, download_runs: DataFrame) -> DataFrame:
    """Lines of any ticker dated inside their run's requested range.

    Runs are a lookup (one row per run) joined through ``lookup_join``: a
    backfill run can hold a large share of all lines, so it must never
    become one shuffle partition.
    """
    runs = download_runs.select("run_id", "range_start", "range_end")
    dated = price_bars.filter(F.col("trade_date").isNotNull())
    lines = lookup_join(dated, runs, "run_id", salt_of=["file_name", "line_no"]).filter(
        (F.col("trade_date") >= F.col("range_start")) & (F.col("trade_date") < F.col("range_end")))
    return lines.select(*[F.col(src).alias(dst) for dst, src in LINE_COLUMNS.items()])


def of_priced_series(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows whose Ticker is a universe stock or the benchmark (exact match)."""
    tickers = series_lookup(universe).select("Ticker")
    return lookup_join(df, tickers, "Ticker", "left_semi")


def of_other_series(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows whose Ticker is neither a universe stock nor the benchmark."""
    return lookup_join(df, series_lookup(universe).select("Ticker"), "Ticker", "left_anti")


def landed_lines(price_bars: DataFrame, download_runs: DataFrame, universe: DataFrame) -> DataFrame:
    """Lines of universe stocks and the benchmark dated inside their run's range.

    Repeats and replays stay; prices keep the NaN-to-null conversion of the
    reader. The universe match is exact and case-sensitive.
    """
    return of_priced_series(in_range_lines(price_bars, download_runs), universe)


def dedup_exact(lines: DataFrame) -> DataFrame:
    """Distinct bars over the bar's own columns; nulls compare equal."""
    return lines.select("Ticker", "Date", *BAR_COLUMNS).distinct()


def newest_first_key() -> F.Column:
    """Ordering key of deliveries: latest load, then largest run, then earliest line."""
    return F.struct(F.col("LoadedAt"), F.col("RunId"), -F.col("LineNo"))


def keep_first(lines: DataFrame, extra: tuple[str, ...] = (), partition: tuple[str, ...] = ()) -> DataFrame:
    """One line per (Ticker, Date): the newest delivery, first in file order.

    ``max_by`` is a partial aggregate, so replays and repeats collapse on the
    map side; no sort of all lines is needed. ``partition`` names columns that
    follow from Ticker and Date: they are kept, and lines already distributed
    by them are not shuffled again.
    """
    payload = (*BAR_COLUMNS, "RunId", "LineNo", "LoadedAt", *extra)
    chosen = lines.groupBy(*partition, "Ticker", "Date").agg(
        F.max_by(F.struct(*payload), newest_first_key()).alias("b"))
    return chosen.select(*partition, "Ticker", "Date", *[F.col(f"b.{c}").alias(c) for c in payload])


def first_in_file(lines: DataFrame) -> DataFrame:
    """One line per (Ticker, Date): the first in file order, by ``Seq``. Lines without a date are left out."""
    chosen = lines.filter(F.col("Date").isNotNull()).groupBy("Ticker", "Date").agg(F.min_by(F.struct(*BAR_COLUMNS), "Seq").alias("b"))
    return chosen.select("Ticker", "Date", "b.*")


def dedup_keep_first(lines: DataFrame) -> DataFrame:
    """The chosen line per (Ticker, Date) with its run and line number."""
    return keep_first(lines).select("Ticker", "Date", *BAR_COLUMNS, "RunId", "LineNo")


def good_price(c: F.Column) -> F.Column:
    """An adjusted close is usable when present and positive (NaN is already null)."""
    return F.coalesce(c > 0, F.lit(False))


def filter_bad_prices(chosen: DataFrame) -> DataFrame:
    """Chosen bars with a usable adjusted close; a bad chosen line loses its date."""
    return chosen.filter(good_price(F.col("AdjClose"))).select(
        "Ticker", "Date", "Close", "AdjClose", "Volume")


def clean_bars(chosen: DataFrame, universe: DataFrame) -> DataFrame:
    """Clean bars tagged with their sector ('Benchmark' for the benchmark)."""
    good = chosen.filter(good_price(F.col("AdjClose")))
    tagged = lookup_join(good, series_lookup(universe), "Ticker")
    return tagged.select("Date", "Ticker", "Sector", *BAR_COLUMNS)


def max_missing_gap(chosen: DataFrame) -> DataFrame:
    """Longest run of consecutive chosen rows without an adjusted close, per ticker.

    One window over each ticker's rows in date order: a row's running gap is
    its row number minus the row number of the last row that had a price.
    A ticker's rows are bounded by its number of trading days.
    """
    w = Window.partitionBy("Ticker").orderBy("Date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    missing = F.col("AdjClose").isNull()
    rn = F.row_number().over(w)
    with_rn = chosen.select("Ticker", "Date", "AdjClose").withColumn("rn", rn)
    last_present = F.max(F.when(~missing, F.col("rn"))).over(upto)
    gaps = with_rn.withColumn("gap", F.when(missing, F.col("rn") - F.coalesce(last_present, F.lit(0))).otherwise(0))
    return gaps.groupBy("Ticker").agg(F.max("gap").cast("long").alias("MaxConsecutiveGap"))


def cleaning_summary(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per-ticker audit: landed rows, clean rows, bad chosen rows and clean span.

    ``lines`` may hold every ticker's in-range lines: counting is partial
    (map-side), and only tickers present in ``chosen`` are reported. The gap
    figure is measured after bad prices are gone, so it is always 0.
    """
    before = lines.groupBy("Ticker").agg(F.count(F.lit(1)).alias("RowsBefore"))
    good = good_price(F.col("AdjClose"))
    after = chosen.groupBy("Ticker").agg(
        F.count_if(good).alias("RowsAfter"),
        F.count_if(~good).alias("DroppedBadPrice"),
        F.min(F.when(good, F.col("Date"))).alias("DateMin"),
        F.max(F.when(good, F.col("Date"))).alias("DateMax"),
    )
    return before.join(after, "Ticker").select(
        "Ticker",
        F.col("RowsBefore").cast("long").alias("RowsBefore"),
        F.coalesce(F.col("RowsAfter"), F.lit(0)).cast("long").alias("RowsAfter"),
        F.coalesce(F.col("DroppedBadPrice"), F.lit(0)).cast("long").alias("DroppedBadPrice"),
        F.lit(0).cast("long").alias("MaxConsecutiveGap"),
        "DateMin", "DateMax",
    )


def missing_universe_tickers(lines: DataFrame, universe: DataFrame) -> DataFrame:
    """Universe stocks without a single landed line."""
    return (universe.select(F.col("ticker").alias("Ticker"), F.col("sector").alias("Sector"))
            .join(lines.select("Ticker").distinct(), "Ticker", "left_anti"))


def latest_clean_close(clean: DataFrame) -> DataFrame:
    """Each series' most recent clean bar: date, close and adjusted close."""
    last = clean.groupBy("Ticker").agg(
        F.max_by(F.struct("Date", "Close", "AdjClose"), F.col("Date")).alias("b"))
    return last.select("Ticker", F.col("b.Date").alias("LastDate"),
                       F.col("b.Close").alias("Close"), F.col("b.AdjClose").alias("AdjClose"))


# Reference statement of the cleaning chain in plain SQL, over views named
# price_bars, download_runs and universe. Tests run it on DuckDB and compare.
CLEAN_BARS_CTE = """
series AS (
    SELECT ticker, sector FROM universe
    UNION ALL SELECT '^BMK1', 'Benchmark'
),
landed AS (
    SELECT b.run_id AS RunId, b.file_name AS FileName, b.line_no AS LineNo,
           b.ticker AS Ticker, b.trade_date AS Date,
           CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS Open,
           CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS High,
           CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS Low,
           CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS Close,
           CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END AS AdjClose,
           b.volume AS Volume, b.loaded_at AS LoadedAt
    FROM price_bars b JOIN download_runs r ON b.run_id = r.run_id
    WHERE b.trade_date IS NOT NULL
      AND b.trade_date >= r.range_start AND b.trade_date < r.range_end
      AND b.ticker IN (SELECT ticker FROM series)
),
chosen AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY Ticker, Date
                                     ORDER BY LoadedAt DESC, RunId DESC, LineNo ASC) AS rk
        FROM landed) WHERE rk = 1
),
clean AS (
    SELECT c.Date, c.Ticker, s.sector AS Sector, c.Open, c.High, c.Low, c.Close,
           c.AdjClose, c.Volume
    FROM chosen c JOIN series s ON c.Ticker = s.ticker
    WHERE c.AdjClose > 0
)"""

CLEAN_PRICES_SQL = f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean"

KEEP_FIRST_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT Ticker, Date, Open, High, Low, Close, AdjClose, Volume, RunId, LineNo FROM chosen"""

EXACT_DEDUP_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT DISTINCT Ticker, Date, Open, High, Low, Close, AdjClose, Volume FROM landed"""

GOOD_PRICES_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT Ticker, Date, Close, AdjClose, Volume FROM chosen WHERE AdjClose > 0"""

CLEANING_SUMMARY_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT l.Ticker, l.RowsBefore, c.RowsAfter, c.DroppedBadPrice, 0::BIGINT AS MaxConsecutiveGap,
       c.DateMin, c.DateMax
FROM (SELECT Ticker, count(*) AS RowsBefore FROM landed GROUP BY Ticker) l
JOIN (SELECT Ticker,
             count(*) FILTER (WHERE AdjClose > 0) AS RowsAfter,
             count(*) FILTER (WHERE AdjClose IS NULL OR AdjClose <= 0) AS DroppedBadPrice,
             min(Date) FILTER (WHERE AdjClose > 0) AS DateMin,
             max(Date) FILTER (WHERE AdjClose > 0) AS DateMax
      FROM chosen GROUP BY Ticker) c USING (Ticker)"""

MAX_MISSING_GAP_SQL = f"""WITH {CLEAN_BARS_CTE},
numbered AS (
    SELECT Ticker, Date, AdjClose IS NULL AS miss,
           row_number() OVER (PARTITION BY Ticker ORDER BY Date) AS rn FROM chosen
),
runs AS (
    SELECT Ticker, miss, rn - row_number() OVER (PARTITION BY Ticker, miss ORDER BY Date) AS grp
    FROM numbered
)
SELECT Ticker, coalesce(max(CASE WHEN miss THEN n END), 0)::BIGINT AS MaxConsecutiveGap
FROM (SELECT Ticker, miss, grp, count(*) AS n FROM runs GROUP BY ALL) GROUP BY Ticker"""

LATEST_CLEAN_CLOSE_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT Ticker, Date AS LastDate, Close, AdjClose FROM clean
QUALIFY row_number() OVER (PARTITION BY Ticker ORDER BY Date DESC) = 1"""
