"""Curated upserts and stream jobs give the batch answers, whatever the batching."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import cleaning
from riskloom.plans.incremental import MOST_MERGES, CuratedTable, in_range_lines, merge_runs, metrics_from_curated, resume_refresh, read_published
from riskloom.plans.pipeline import Pipeline
from riskloom.sources.tables import DOWNLOAD_RUNS_SCHEMA, PRICE_BARS_SCHEMA, UNIVERSE_SCHEMA, Tables, read_raw_price_bars, read_tables
from riskloom.streaming import jobs, views
from riskloom.streaming.landing import StreamState, run_landing_stream

from .conftest import assert_rows_match, data_dir

FOLDER = "sf0.001"


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def _batch_curated(spark, tables):
    lines = in_range_lines(tables.price_bars, tables.download_runs)
    return cleaning.keep_first(lines).select("Ticker", "Date", "Open", "High", "Low", "Close", "AdjClose",
                                             "Volume", "RunId", "LoadedAt")


def test_merge_order_and_repeats_do_not_matter(spark):
    tables = read_tables(spark, data_dir(FOLDER))
    want = _rows(_batch_curated(spark, tables), _batch_curated(spark, tables).columns)
    lines = in_range_lines(tables.price_bars, tables.download_runs)
    runs = tables.download_runs.select(F.col("run_id").alias("RunId"))
    # newest runs first, in two halves, then one half again
    cut = runs.agg(F.percentile_approx("RunId", 0.5).alias("c")).first()["c"]
    late, early = runs.filter(F.col("RunId") > cut), runs.filter(F.col("RunId") <= cut)
    table = CuratedTable(spark, tempfile.mkdtemp(prefix="curated-"), buckets=4)
    for part, name in ((late, "late"), (early, "early"), (late, "late-again")):
        table.merge(lines.join(part, "RunId", "left_semi"), part, name)
    got = _rows(table.read(), table.read().columns)
    assert_rows_match(got, want, sort_cols=[0, 1])


def test_resume_after_stop_equals_full_rebuild(spark):
    tables = read_tables(spark, data_dir(FOLDER))
    state = tempfile.mkdtemp(prefix="resume-")
    assert resume_refresh(spark, tables, state, max_batches=1) is False
    assert resume_refresh(spark, tables, state, max_batches=1) is False
    while not resume_refresh(spark, tables, state):
        pass
    got = read_published(spark, state)
    want = Pipeline(tables).metrics
    assert_rows_match(_rows(got, want.columns), _rows(want, want.columns), rel=1e-9, sort_cols=[0])


def test_stop_between_writing_and_publishing(spark, monkeypatch):
    tables = read_tables(spark, data_dir(FOLDER))
    state = tempfile.mkdtemp(prefix="stopped-")
    assert resume_refresh(spark, tables, state, max_batches=1) is False
    before = CuratedTable(spark, f"{state}/curated").read().count()
    with monkeypatch.context() as stopped:
        stopped.setattr(CuratedTable, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            resume_refresh(spark, tables, state)
    assert CuratedTable(spark, f"{state}/curated").read().count() == before
    assert resume_refresh(spark, tables, state)
    want = _rows(Pipeline(tables).metrics, ["Ticker", "SharpeRatio", "Beta"])
    first = read_published(spark, state)
    assert_rows_match(_rows(first, ["Ticker", "SharpeRatio", "Beta"]), want, sort_cols=[0])
    # a second publication leaves the folder that readers of the first one use
    assert resume_refresh(spark, tables, state)
    assert read_published(spark, state).inputFiles() != first.inputFiles()
    assert_rows_match(_rows(first, ["Ticker", "SharpeRatio", "Beta"]), want, sort_cols=[0])


def _land(spark, folder, landing, keep):
    # in several files per load, so that micro-batches cut through landed files
    bars = read_raw_price_bars(spark, folder).filter(keep).repartition(3)
    (bars.withColumn("landed", F.date_format("loaded_at", "yyyyMMddHHmmss"))
     .write.mode("append").partitionBy("landed").parquet(landing))


@pytest.fixture(scope="module")
def streamed(spark):
    """Stream the odd-row copy in two deliveries with a restart between them."""
    folder = data_dir("odd")
    tables = read_tables(spark, folder)
    landing = tempfile.mkdtemp(prefix="landing-")
    state = StreamState(tempfile.mkdtemp(prefix="stream-"))
    mid = tables.price_bars.agg(F.percentile_approx(F.unix_timestamp("loaded_at"), 0.5)).first()[0]
    # second delivery holds later loads: arrival order is not load order in general,
    # so land the later half first to exercise out-of-order arrival
    _land(spark, folder, landing, F.unix_timestamp("loaded_at") > mid)
    run_landing_stream(spark, landing, state, tables.download_runs, tables.universe, files_per_trigger=170)
    _land(spark, folder, landing, F.unix_timestamp("loaded_at") <= mid)
    run_landing_stream(spark, landing, state, tables.download_runs, tables.universe, files_per_trigger=170)
    return tables, state


def test_stream_curated_equals_batch(spark, streamed):
    tables, state = streamed
    got = views.curated_bars(spark, state)
    want = _batch_curated(spark, tables)
    assert_rows_match(_rows(got, want.columns), _rows(want, want.columns), sort_cols=[0, 1])


def test_stream_cleaning_counts_equal_batch(spark, streamed):
    tables, state = streamed
    got = views.cleaning_counts(spark, state, tables.universe)
    p = Pipeline(tables)
    want = cleaning.cleaning_summary(p.lines, p.chosen)
    assert_rows_match(_rows(got, want.columns), _rows(want, want.columns), sort_cols=[0])


def test_stream_returns_and_latest_close_equal_batch(spark, streamed):
    tables, state = streamed
    p = Pipeline(tables)
    got = views.daily_returns(spark, state, tables.universe)
    assert_rows_match(_rows(got, p.returns.columns), _rows(p.returns, p.returns.columns), sort_cols=[0, 1])
    got = views.latest_close(spark, state, tables.universe)
    want = cleaning.latest_clean_close(p.clean)
    assert_rows_match(_rows(got, want.columns), _rows(want, want.columns), sort_cols=[0])


def test_stream_late_bars_brute_force(spark, streamed):
    _, state = streamed
    got = {r.RunId: (r.Lines, r.LateLines) for r in views.late_bars(spark, state).collect()}
    pdf = read_raw_price_bars(spark, data_dir("odd")).select(
        "run_id", "file_name", "line_no", "trade_date", "loaded_at").toPandas()
    pdf = pdf.drop_duplicates(["run_id", "file_name", "line_no"])
    dates = pd.to_datetime(pdf["trade_date"])
    per_load = dates.groupby(pdf["loaded_at"]).max().sort_index()
    # watermark of a load time: greatest date landed strictly earlier, minus five days
    marks = per_load.cummax().shift(1) - pd.Timedelta(days=5)
    w = pdf["loaded_at"].map(marks)
    pdf["late"] = (dates < w).fillna(False)
    want = {run: (len(g), int(g["late"].sum())) for run, g in pdf.groupby("run_id")}
    assert got == want


def test_stream_job_entry_points(spark):
    tables = read_tables(spark, data_dir(FOLDER))
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(spark, data_dir(FOLDER), landing, F.lit(True))
    got = jobs.stream_portfolio_growth(spark, landing, tempfile.mkdtemp(prefix="s-"), tables.download_runs,
                                       tables.universe)
    want = Pipeline(tables).growth
    assert_rows_match(_rows(got, want.columns), _rows(want, want.columns), rel=1e-9, sort_cols=[0])


def test_incremental_returns_publishing_matches_batch(spark):
    folder = data_dir("odd")
    tables = read_tables(spark, folder)
    landing = tempfile.mkdtemp(prefix="landing-")
    state = StreamState(tempfile.mkdtemp(prefix="stream-returns-"))
    publish = jobs.returns_publisher(spark, state, tables.download_runs, tables.universe)
    mid = tables.price_bars.agg(F.percentile_approx(F.unix_timestamp("loaded_at"), 0.3)).first()[0]
    _land(spark, folder, landing, F.unix_timestamp("loaded_at") <= mid)
    run_landing_stream(spark, landing, state, tables.download_runs, tables.universe, keep_stats=False,
                       files_per_trigger=360, after_batch=publish)
    # later loads arrive in a second delivery, processed after a restart
    _land(spark, folder, landing, F.unix_timestamp("loaded_at") > mid)
    run_landing_stream(spark, landing, state, tables.download_runs, tables.universe, keep_stats=False,
                       files_per_trigger=360, after_batch=publish)
    p = Pipeline(tables)
    got = views.published_returns(spark, state)
    assert_rows_match(_rows(got, p.returns.columns), _rows(p.returns, p.returns.columns), sort_cols=[0, 1])
    growth = spark.read.parquet(state.path("growth"))
    assert_rows_match(_rows(growth, p.growth.columns), _rows(p.growth, p.growth.columns), rel=1e-9,
                      sort_cols=[0])


def _bars(spark, lines):
    """Made-up bars: (run, ticker, line, day, price)."""
    rows = [(run, f"{ticker.strip('^')}.csv", line, ticker, date(2024, 1, day), *[price] * 5, 1, datetime(2024, 2, run))
            for run, ticker, line, day, price in lines]
    return spark.createDataFrame(rows, PRICE_BARS_SCHEMA)


def _small_tables(spark, runs):
    requested = [(run, "daily", datetime(2024, 2, run), date(2024, 1, 1), date(2024, 2, 1), ["AAA", "^BMK1"]) for run in runs]
    return spark.createDataFrame(requested, DOWNLOAD_RUNS_SCHEMA), spark.createDataFrame([("AAA", "Tech")], UNIVERSE_SCHEMA)


def test_returns_when_the_first_files_have_no_common_date(spark):
    runs, universe = _small_tables(spark, [1, 2])
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    _bars(spark, [(1, "AAA", 1, 2, 10.0), (1, "AAA", 2, 3, 11.0)]).write.mode("append").parquet(landing)
    assert jobs.stream_daily_returns(spark, landing, state, runs, universe).count() == 0
    _bars(spark, [(2, "^BMK1", 1, 2, 100.0), (2, "^BMK1", 2, 3, 105.0)]).write.mode("append").parquet(landing)
    got = _rows(jobs.stream_daily_returns(spark, landing, state, runs, universe), ["Ticker", "Date", "DailyReturn"])
    assert_rows_match(got, [("AAA", date(2024, 1, 3), 0.1), ("^BMK1", date(2024, 1, 3), 0.05)], sort_cols=[0])


def test_many_small_files_share_a_micro_batch(spark):
    runs, universe = _small_tables(spark, [1])
    landing, seen = tempfile.mkdtemp(prefix="landing-"), []
    _bars(spark, [(1, "AAA", 1, 2, 10.0)]).write.parquet(f"{landing}/0")
    for number in range(1, 250):
        shutil.copytree(f"{landing}/0", f"{landing}/{number}")
    run_landing_stream(spark, landing, StreamState(tempfile.mkdtemp(prefix="stream-")), runs, universe, keep_stats=False,
                       keep_curated=False, after_batch=lambda batch, _: seen.append(batch.count()))
    assert seen == [250]


def test_long_backlog_takes_few_merges(spark):
    runs, universe = _small_tables(spark, range(1, 15))
    bars = _bars(spark, [(run, "AAA", 1, 2 + run % 2, float(run)) for run in range(1, 15)]).withColumn(
        "loaded_at", F.add_months(F.lit("2024-02-01"), F.col("run_id").cast("int")).cast("timestamp"))
    curated = CuratedTable(spark, tempfile.mkdtemp(prefix="curated-"), buckets=2)
    assert merge_runs(curated, Tables(bars, runs, universe, universe))
    logged = curated.merged_runs().collect()
    assert sorted(row.run_id for row in logged) == list(range(1, 15))
    assert len({row.batch for row in logged}) <= MOST_MERGES
    assert sorted(_rows(curated.read(), ["Date", "Close"])) == [(date(2024, 1, 2), 14.0), (date(2024, 1, 3), 13.0)]


@pytest.mark.parametrize("job, kept", [("stream_ingest_summary", "file_stats"), ("stream_late_bars", "date_lines")])
def test_a_job_keeps_only_the_statistics_it_reads(spark, job, kept):
    runs, universe = _small_tables(spark, [1])
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    _bars(spark, [(1, "AAA", 1, 2, 10.0)]).write.mode("append").parquet(landing)
    assert getattr(jobs, job)(spark, landing, state, runs, universe).count() > 0
    assert {name for name in os.listdir(state) if not name.startswith("_")} == {kept}


def test_a_merge_shuffles_its_lines_once(spark, monkeypatch):
    """The partitions by year and ticker bucket also bring a bar's lines together."""
    plans = []
    keep = cleaning.keep_first
    monkeypatch.setattr(cleaning, "keep_first", lambda *args, **named: plans.append(keep(*args, **named)) or plans[-1])
    # made-up bars: each delivered twice, the later one counts
    rows = [(run, "a.csv", 1, ticker, date(2020 + year, 1, 2), *[float(run)] * 5, run, datetime(2024, 1, run))
            for run in (1, 2) for ticker in "AB" for year in range(3)]
    lines = in_range_lines(spark.createDataFrame(rows, PRICE_BARS_SCHEMA), spark.createDataFrame(
        [(run, "full", datetime(2024, 1, run), date(2000, 1, 1), date(2030, 1, 1), ["A", "B"]) for run in (1, 2)], DOWNLOAD_RUNS_SCHEMA))
    table = CuratedTable(spark, tempfile.mkdtemp(prefix="curated-"), buckets=2)
    for run in (2, 1):
        table.merge(lines.where(F.col("RunId") == run), spark.createDataFrame([(run,)], "RunId long"), f"run {run}")
    assert sorted((r.Ticker, r.Date.year, r.RunId) for r in table.read().collect()) == [(t, 2020 + y, 2) for t in "AB" for y in range(3)]
    assert [plan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for plan in plans] == [1, 1]


def test_first_returns_come_from_the_curated_bars(spark):
    """Before any returns are published, it does not matter which dates a micro-batch touched."""
    tables = read_tables(spark, data_dir(FOLDER))
    state = StreamState(tempfile.mkdtemp(prefix="stream-"))
    runs = tables.download_runs.select(F.col("run_id").alias("RunId"))
    CuratedTable(spark, state.path("curated"), buckets=2).merge(in_range_lines(tables.price_bars, tables.download_runs), runs, "all")
    jobs.returns_publisher(spark, state, tables.download_runs, tables.universe)(None, 0)
    assert views.published_returns(spark, state).count() == Pipeline(tables).returns.count() > 0


def test_metrics_read_written_returns(spark):
    """The branches of the metrics do not derive the returns from the bars again."""
    tables = read_tables(spark, data_dir(FOLDER))
    found = metrics_from_curated(_batch_curated(spark, tables), tables.universe)
    assert not [name for name in found.inputFiles() if "price_bars" in name]
    want = Pipeline(tables).metrics
    assert_rows_match(_rows(found, want.columns), _rows(want, want.columns), sort_cols=[0])
