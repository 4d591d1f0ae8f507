"""The file-producing refresh chain: round trips, reruns and the benchmark guard."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom.operators import reports
from riskloom.plans import refresh as R
from riskloom.plans.pipeline import Pipeline
from riskloom.sources import files
from riskloom.sources.tables import Tables, read_tables

from .conftest import assert_rows_match, data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_twice_gives_identical_outputs(spark):
    tables = read_tables(spark, data_dir("sf0.001"))
    layout = R.Layout(tempfile.mkdtemp(prefix="refresh-"))
    first = _rows(R.refresh(spark, tables, layout))
    metrics_first = _rows(files.read_table(spark, layout.path("metrics")))
    second = _rows(R.refresh(spark, tables, layout))
    assert sorted(first) == sorted(second)
    assert sorted(metrics_first) == sorted(_rows(files.read_table(spark, layout.path("metrics"))))
    want = reports.sector_sharpe_rank(Pipeline(tables).metrics)
    assert_rows_match(first, _rows(want), sort_cols=[0])
    status = {r.QueryName: r.Status for r in R.analysis_stage(spark, layout).collect()}
    assert len(status) == 8 and set(status.values()) == {"OK"}


def test_rerun_drops_tickers_that_are_no_longer_delivered(spark):
    tables = read_tables(spark, data_dir("sf0.001"))
    layout = R.Layout(tempfile.mkdtemp(prefix="rerun-"))
    R.ingest_stage(tables, layout)
    gone = files.read_landed(spark, layout.landing).agg(F.min("Ticker")).first()[0]
    fewer = Tables(tables.price_bars.filter(F.col("ticker") != gone), tables.download_runs, tables.universe,
                   tables.company_names)
    R.ingest_stage(fewer, layout)
    left = files.read_landed(spark, layout.landing)
    assert left.count() > 0 and left.filter(F.col("Ticker") == gone).count() == 0


def test_wide_tables_hold_more_tickers_than_the_pivot_limit(spark):
    tables = read_tables(spark, data_dir("sf0.001"))
    layout = R.Layout(tempfile.mkdtemp(prefix="wide-"))
    limit = spark.conf.get("spark.sql.pivotMaxValues")
    spark.conf.set("spark.sql.pivotMaxValues", "2")
    try:
        R.ingest_stage(tables, layout)
        R.clean_stage(spark, tables.universe, layout)
        R.wide_stage(spark, layout)
    finally:
        spark.conf.set("spark.sql.pivotMaxValues", limit)
    tickers = {r.Ticker for r in files.read_table(spark, layout.path("clean_prices")).select("Ticker").distinct().collect()}
    assert len(tickers) > 2
    assert set(files.read_table(spark, layout.path("prices_wide")).columns) == {"Date"} | tickers


def test_missing_benchmark_stops_the_metrics(spark):
    tables = read_tables(spark, data_dir("sf0.001"))
    no_bench = Tables(tables.price_bars.filter(F.col("ticker") != "^BMK1"), tables.download_runs,
                      tables.universe, tables.company_names)
    with pytest.raises(Exception, match="has no returns"):
        Pipeline(no_bench).metrics.collect()


def test_csv_landing_round_trip_and_missing_ticker(spark):
    p = Pipeline.from_dir(spark, data_dir("sf0.001"))
    path = tempfile.mkdtemp(prefix="csv-landing-") + "/landing"
    files.write_by_ticker(p.lines, path, fmt="csv")
    tickers = [r.Ticker for r in p.lines.select("Ticker").distinct().collect()]
    back = files.scan_price_csv(spark, path, tickers)
    assert sorted(_rows(back)) == sorted(_rows(p.lines.select(*back.columns)))
    with pytest.raises(Exception):
        files.scan_price_csv(spark, path, ["NO_SUCH_TICKER"]).count()


def test_unpivot_inverts_pivot(spark):
    from riskloom.operators import calendar

    p = Pipeline.from_dir(spark, data_dir("odd"))
    wide = calendar.pivot_by_ticker(p.returns, "DailyReturn")
    long = calendar.unpivot_by_ticker(wide, "DailyReturn")
    assert sorted(_rows(long.select("Ticker", "Date", "DailyReturn"))) == sorted(_rows(p.stock_returns))


def test_unpivot_keeps_empty_cells_and_odd_names(spark):
    from riskloom.operators import calendar

    wide = spark.createDataFrame([(1, 0.5, 1.5, None, 9.0), (2, None, 2.5, 3.5, 9.0)], "Date int, `a.b` double, ab double, AB double, `^BMK1` double")
    assert sorted(_rows(calendar.unpivot_by_ticker(wide, "r")), key=str) == sorted(
        [(1, "a.b", 0.5), (1, "ab", 1.5), (1, "AB", None), (2, "a.b", None), (2, "ab", 2.5), (2, "AB", 3.5)], key=str)


def test_metrics_from_ticker_files_however_they_are_split(spark):
    from riskloom.plans.jobs import metrics_from_ticker_files

    p = Pipeline.from_dir(spark, data_dir("sf0.001"))
    folder = tempfile.mkdtemp(prefix="vendor-") + "/csv"
    files.write_ticker_files(p.lines, folder)
    tickers = p.lines.select("Ticker").distinct()
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # several tasks read each file
    try:
        got = _rows(metrics_from_ticker_files(spark, folder, tickers, p.tables.universe))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert_rows_match(got, _rows(p.metrics), rel=1e-9, sort_cols=[0])
    more = tickers.unionByName(spark.createDataFrame([("NO.SUCH",)], "Ticker string"))
    with pytest.raises(FileNotFoundError, match="NO.SUCH"):
        metrics_from_ticker_files(spark, folder, more, p.tables.universe)


def test_metrics_for_a_range(spark):
    from riskloom.plans.jobs import metrics_for_range

    folder = data_dir("sf0.001")
    whole = Pipeline.from_dir(spark, folder).metrics
    assert_rows_match(_rows(metrics_for_range(spark, folder, "1900-01-01", "2100-01-01")), _rows(whole), sort_cols=[0])
    part = metrics_for_range(spark, folder, "2026-03-01", "2026-06-01")
    assert 0 < part.count() <= whole.count()
    with pytest.raises(Exception, match="has no returns"):
        metrics_for_range(spark, folder, "1900-01-01", "1900-02-01").collect()


def test_a_query_answers_from_the_tables_as_they_are_now(spark):
    import shutil

    from riskloom.plans import queries as Q

    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("price_bars", "download_runs", "universe", "company_names"):
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", f"{folder}/{name}.parquet")
    before = Q.sharpe_leaderboard(spark, folder).count()
    stocks = spark.read.parquet(f"{data_dir('sf0.001')}/universe.parquet").toPandas()
    kept = stocks[stocks.ticker != Q.sharpe_leaderboard(spark, folder).first().Ticker]
    kept.to_parquet(f"{folder}/universe.parquet")
    spark.catalog.refreshByPath(folder)
    assert Q.sharpe_leaderboard(spark, folder).count() == before - 1
