"""Streaming jobs over a landing folder; each returns its result view once caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.streaming import views
from riskloom.streaming.landing import StreamState, run_landing_stream, touched_series


def stream_curated_bars(spark: SparkSession, landing_dir: str, state_dir: str,
                        download_runs: DataFrame, universe: DataFrame) -> DataFrame:
    state = StreamState(state_dir)
    run_landing_stream(spark, landing_dir, state, download_runs, universe, keep_stats=False)
    return views.curated_bars(spark, state)


def stream_ingest_summary(spark: SparkSession, landing_dir: str, state_dir: str,
                          download_runs: DataFrame, universe: DataFrame) -> DataFrame:
    state = StreamState(state_dir)
    run_landing_stream(spark, landing_dir, state, download_runs, universe, keep_stats=("file_stats",), keep_curated=False)
    return views.ingest_summary(spark, state, download_runs)


def stream_cleaning_counts(spark: SparkSession, landing_dir: str, state_dir: str,
                           download_runs: DataFrame, universe: DataFrame) -> DataFrame:
    state = StreamState(state_dir)
    run_landing_stream(spark, landing_dir, state, download_runs, universe, keep_stats=("landed_counts",))
    return views.cleaning_counts(spark, state, universe)


def stream_late_bars(spark: SparkSession, landing_dir: str, state_dir: str,
                     download_runs: DataFrame, universe: DataFrame) -> DataFrame:
    state = StreamState(state_dir)
    run_landing_stream(spark, landing_dir, state, download_runs, universe, keep_stats=("date_lines",), keep_curated=False)
    return views.late_bars(spark, state)


def stream_latest_close(spark: SparkSession, landing_dir: str, state_dir: str,
                        download_runs: DataFrame, universe: DataFrame) -> DataFrame:
    state = StreamState(state_dir)
    run_landing_stream(spark, landing_dir, state, download_runs, universe, keep_stats=False)
    return views.latest_close(spark, state, universe)


def returns_publisher(spark: SparkSession, state: StreamState, download_runs: DataFrame,
                      universe: DataFrame):
    """Micro-batch callback that brings returns and growth up to date from the touched date on."""
    def publish(batch: DataFrame, _batch_id: int) -> None:
        if not views.has_returns(spark, state):
            views.publish_returns(spark, state, universe)  # of all bars, whichever the micro-batch touched
            return
        lines = touched_series(batch, download_runs, universe)
        touched = lines.agg(F.min("Date")).first()[0]
        if touched is not None:
            views.publish_returns(spark, state, universe, touched, lines.select("Ticker"))
    return publish


def stream_daily_returns(spark: SparkSession, landing_dir: str, state_dir: str,
                         download_runs: DataFrame, universe: DataFrame) -> DataFrame:
    state = StreamState(state_dir)
    run_landing_stream(spark, landing_dir, state, download_runs, universe, keep_stats=False,
                       after_batch=returns_publisher(spark, state, download_runs, universe))
    return views.published_returns(spark, state)


def stream_portfolio_growth(spark: SparkSession, landing_dir: str, state_dir: str,
                            download_runs: DataFrame, universe: DataFrame) -> DataFrame:
    state = StreamState(state_dir)
    run_landing_stream(spark, landing_dir, state, download_runs, universe, keep_stats=False,
                       after_batch=returns_publisher(spark, state, download_runs, universe))
    return spark.read.parquet(state.path("growth"))
