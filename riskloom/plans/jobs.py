"""File-producing jobs: each runs the refresh chain up to its stage in a fresh folder.

The folder is created under the session's checkpoint location (a shared
path on a cluster), and the job returns its main output read back from the
written files.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SETTINGS, PORTFOLIO_TICKER, MetricSettings
from riskloom.functions.frames import attach_one_row
from riskloom.operators import audits, calendar, cleaning, history, portfolio
from riskloom.operators.metrics import METRIC_COLUMNS, series_metrics
from riskloom.operators.weights import minimum_variance_weights
from riskloom.plans import refresh as R
from riskloom.plans.incremental import CuratedTable, merge_runs, read_published, resume_refresh
from riskloom.plans.pipeline import Pipeline
from riskloom.session import scratch_dir
from riskloom.sources import files
from riskloom.sources.tables import Tables, read_raw_price_bars, read_tables


def _layout(spark: SparkSession, name: str) -> R.Layout:
    return R.Layout(scratch_dir(spark, name))


def ingest_price_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land lines per ticker folder and the per-run summary; return the landed lines."""
    layout = _layout(spark, "ingest")
    R.ingest_stage(read_tables(spark, base_dir), layout)
    return files.read_landed(spark, layout.landing)


def clean_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest then clean; return the long clean price table as written."""
    tables = read_tables(spark, base_dir)
    layout = _layout(spark, "clean")
    R.ingest_stage(tables, layout)
    R.clean_stage(spark, tables.universe, layout)
    R.wide_stage(spark, layout)
    return files.read_table(spark, layout.path("clean_prices")).select(
        "Date", "Ticker", "Sector", "Open", "High", "Low", "Close", "AdjClose", "Volume")


def _through_metrics(spark: SparkSession, base_dir: str, name: str):
    tables = read_tables(spark, base_dir)
    layout = _layout(spark, name)
    R.ingest_stage(tables, layout)
    R.clean_stage(spark, tables.universe, layout)
    R.metrics_stage(spark, tables.universe, layout)
    return tables, layout


def compute_risk_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Through the metrics stage; return the stock and portfolio metrics as written."""
    _, layout = _through_metrics(spark, base_dir, "metrics")
    return files.read_table(spark, layout.path("metrics"))


def build_eda_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Through the exploratory stage; return the sector summary as written."""
    _, layout = _through_metrics(spark, base_dir, "eda")
    R.eda_stage(spark, layout)
    return files.read_table(spark, layout.path("sector_summary"))


def export_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    tables, layout = _through_metrics(spark, base_dir, "export")
    R.eda_stage(spark, layout)
    return R.export_stage(spark, tables, layout)


def load_star_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    tables, layout = _through_metrics(spark, base_dir, "load")
    R.eda_stage(spark, layout)
    R.export_stage(spark, tables, layout)
    return R.load_stage(spark, layout)


def run_analysis_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    tables, layout = _through_metrics(spark, base_dir, "analysis")
    R.eda_stage(spark, layout)
    R.export_stage(spark, tables, layout)
    R.load_stage(spark, layout)
    return R.analysis_stage(spark, layout)


def refresh_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole chain; returns the stored sector Sharpe leaderboard."""
    return R.refresh(spark, read_tables(spark, base_dir), _layout(spark, "refresh"))


def validate_and_quarantine_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write quarantined lines and the valid (landed) lines; return the quarantine."""
    tables = read_tables(spark, base_dir)
    layout = _layout(spark, "quarantine")
    raw = read_raw_price_bars(spark, base_dir)
    files.write_table(audits.validate_and_quarantine(raw, tables.download_runs, tables.universe),
                      layout.path("quarantine"))
    R.ingest_stage(tables, layout)
    return files.read_table(spark, layout.path("quarantine"))


def upsert_curated_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every run, month by month of landing, into a fresh curated table."""
    curated = CuratedTable(spark, scratch_dir(spark, "curated"))
    merge_runs(curated, read_tables(spark, base_dir))
    return curated.read()


def resume_interrupted_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop after two batches, restart to completion, and return the published metrics."""
    tables = read_tables(spark, base_dir)
    state = scratch_dir(spark, "resume")
    done = resume_refresh(spark, tables, state, max_batches=2)
    while not done:
        done = resume_refresh(spark, tables, state)
    return read_published(spark, state)


def landed_by(tables: Tables, cutoff) -> Pipeline:
    """The analysis of only the lines landed at or before ``cutoff`` (timestamp or Column)."""
    k = cutoff if isinstance(cutoff, F.Column) else F.lit(cutoff).cast("timestamp")
    return Pipeline(replace(tables, price_bars=tables.price_bars.filter(F.col("loaded_at") <= k)))


def metrics_as_of(spark: SparkSession, base_dir: str, cutoff) -> DataFrame:
    """Metrics from only the lines landed at or before ``cutoff`` (timestamp or Column)."""
    return landed_by(read_tables(spark, base_dir), cutoff).metrics


def mid_history(bars: DataFrame) -> F.Column:
    """The moment halfway between the first and the last landing."""
    return bars.agg(F.timestamp_seconds(
        (F.unix_timestamp(F.min("loaded_at")) + F.unix_timestamp(F.max("loaded_at"))) / 2
    ).alias("k")).scalar()


def metrics_at_mid_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics as they stood halfway between the first and the last landing."""
    return metrics_as_of(spark, base_dir, mid_history(read_tables(spark, base_dir).price_bars))


def metric_changes(tables: Tables, earlier, later) -> DataFrame:
    """Why the metrics moved between two load times: restated and late prices, or new trading days.

    One row per series and metric. From OldValue to CorrectedValue only the
    lines loaded since have changed, for dates up to the last one the earlier
    report could see; from CorrectedValue to NewValue the later dates are added.
    """
    # the metrics read adjusted closes only: the other values need not be shuffled and written three times
    unused = {c: F.lit(None).cast(tables.price_bars.schema[c].dataType) for c in ("open", "high", "low", "close", "volume")}
    tables = replace(tables, price_bars=tables.price_bars.withColumns(unused))
    old, new = landed_by(tables, earlier), landed_by(tables, later)
    # one row: the last date that the earlier report could see
    last_seen = old.lines.agg(F.max("Date").alias("last_seen"))
    seen = attach_one_row(new.tables.price_bars, last_seen).filter(F.col("trade_date") <= F.col("last_seen")).drop("last_seen")
    corrected = Pipeline(replace(tables, price_bars=seen))
    reports = {"OldValue": old, "CorrectedValue": corrected, "NewValue": new}
    cells = F.array(*(F.struct(F.lit(name).alias("Metric"), F.col(name).cast("double").alias("value")) for name in METRIC_COLUMNS))
    values = [portfolio.metrics_if_any(report.returns, tables.universe).select("Ticker", F.lit(column).alias("report"), F.inline(cells))
              for column, report in reports.items()]
    return reduce(DataFrame.unionByName, values).groupBy("Ticker", "Metric").agg(
        *(F.max(F.when(F.col("report") == column, F.col("value"))).alias(column) for column in reports))


def metric_changes_since_mid_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why the metrics moved between the middle of the landing history and its end."""
    tables = read_tables(spark, base_dir)
    return metric_changes(tables, mid_history(tables.price_bars), tables.price_bars.agg(F.max("loaded_at")).scalar())


def metrics_for_range(spark: SparkSession, base_dir: str, start: str, end: str, settings: MetricSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Metrics from only the bars dated from ``start`` to before ``end``, under the given settings.

    The range applies before cleaning and alignment: a stock without a clean
    bar in it constrains no date.
    """
    t = read_tables(spark, base_dir)
    dated = t.price_bars.filter((F.col("trade_date") >= F.lit(start).cast("date")) & (F.col("trade_date") < F.lit(end).cast("date")))
    return Pipeline(Tables(dated, t.download_runs, t.universe, t.company_names), settings).metrics


def recent_risk_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics from 2021 to mid-July 2026 with the standard rate, periods and levels."""
    return metrics_for_range(spark, base_dir, "2021-01-01", "2026-07-18", MetricSettings(0.045, 252, (0.95, 0.99)))


def bar_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every version of every bar with the time it was valid; return the history as written."""
    path = f"{scratch_dir(spark, 'bar-history')}/history"
    files.write_table(history.bar_version_history(Pipeline.from_dir(spark, base_dir).lines), path)
    return files.read_table(spark, path)


def minimum_variance_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """The least variable long-only weights; writes them, and the portfolio's metrics beside the equal-weight one's."""
    p, layout = Pipeline.from_dir(spark, base_dir), _layout(spark, "minimum-variance")
    sectors = p.tables.universe.select(F.col("ticker").alias("Ticker"), F.col("sector").alias("Sector"))
    files.write_table(minimum_variance_weights(p.stock_returns).join(sectors, "Ticker").select("Ticker", "Sector", "Weight"),
                      layout.path("weights"))
    weights = files.read_table(spark, layout.path("weights"))
    weighted = p.stock_returns.join(weights, "Ticker").groupBy("Date").agg(F.sum(F.col("Weight") * F.col("DailyReturn")).alias("r"))
    series = weighted.withColumn("Ticker", F.lit("MINIMUM_VARIANCE_PORTFOLIO")).unionByName(p.portfolio_returns.select(
        "Date", F.col("PortfolioReturn").alias("r"), F.lit(PORTFOLIO_TICKER).alias("Ticker")))
    files.write_table(series_metrics(series, ["Ticker"], p.benchmark).select("Ticker", *METRIC_COLUMNS), layout.path("metrics"))
    return weights


def metrics_from_ticker_files(spark: SparkSession, path: str, tickers: DataFrame, universe: DataFrame) -> DataFrame:
    """The risk metrics from a folder of per-ticker CSV files; also writes the cleaning summary.

    ``tickers`` (column Ticker) are the files that must be there.
    """
    layout = _layout(spark, "from-files")
    lines = files.scan_ticker_files(spark, path, tickers)
    files.write_table(cleaning.first_in_file(lines), layout.path("chosen"))
    chosen = files.read_table(spark, layout.path("chosen"))
    files.write_table(cleaning.cleaning_summary(lines, chosen), layout.path("cleaning_summary"))
    files.write_table(cleaning.clean_bars(chosen, universe), layout.path("clean_prices"))
    clean = files.read_table(spark, layout.path("clean_prices"))
    files.write_table(calendar.daily_returns(clean, calendar.align_calendar(clean)), layout.path("daily_returns"))
    return portfolio.risk_metrics(files.read_table(spark, layout.path("daily_returns")), universe)
