"""The refresh chain as file-to-file stages.

ingest -> clean -> metrics -> exploratory tables -> star export -> load ->
analysis queries. Each stage reads what the previous one wrote, which also
cuts lineage at every stage boundary: a lost executor only recomputes the
current stage. All outputs are overwritten, never appended.
"""

from __future__ import annotations

from dataclasses import dataclass

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import PORTFOLIO_TICKER
from riskloom.operators import audits, calendar, cleaning, correlation, portfolio, reports, rolling, star
from riskloom.sources import files
from riskloom.sources.tables import Tables


@dataclass(frozen=True)
class Layout:
    """Folder layout of one refresh under ``root``."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landing(self) -> str:
        return self.path("landing")


def ingest_stage(tables: Tables, layout: Layout) -> None:
    """Land universe and benchmark lines per ticker; write the per-run summary."""
    lines = cleaning.landed_lines(tables.price_bars, tables.download_runs, tables.universe)
    files.write_by_ticker(lines, layout.landing, replace_all=True)
    files.write_table(audits.ingest_summary(tables.price_bars, tables.download_runs),
                      layout.path("ingest_summary"))


def clean_stage(spark: SparkSession, universe: DataFrame, layout: Layout) -> None:
    """Clean bars, their audit and the universe tickers without lines."""
    lines = files.read_landed(spark, layout.landing)
    chosen = cleaning.keep_first(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files.write_table(cleaning.clean_bars(chosen, universe), layout.path("clean_prices"))
        files.write_table(cleaning.cleaning_summary(lines, chosen), layout.path("cleaning_summary"))
    finally:
        chosen.unpersist()
    files.write_table(cleaning.missing_universe_tickers(lines, universe),
                      layout.path("missing_universe_tickers"))


def wide_stage(spark: SparkSession, layout: Layout) -> None:
    """Wide tables of aligned prices and returns, a column per ticker."""
    clean = files.read_table(spark, layout.path("clean_prices"))
    aligned = calendar.aligned_bars(clean, calendar.align_calendar(clean)).select(
        "Ticker", "Date", "AdjClose").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files.write_table(calendar.pivot_by_ticker(aligned, "AdjClose"), layout.path("prices_wide"))
        files.write_table(calendar.pivot_by_ticker(calendar.returns_of_aligned(aligned), "DailyReturn"),
                          layout.path("returns_wide"))
    finally:
        aligned.unpersist()


def metrics_stage(spark: SparkSession, universe: DataFrame, layout: Layout) -> None:
    """Returns, the ten metrics, the portfolio row and both growth series.

    Fails with an error when the benchmark has no returns.
    """
    clean = files.read_table(spark, layout.path("clean_prices"))
    files.write_table(calendar.daily_returns(clean, calendar.align_calendar(clean)),
                      layout.path("daily_returns"))
    returns = files.read_table(spark, layout.path("daily_returns"))
    files.write_table(portfolio.risk_metrics(returns, universe), layout.path("metrics"))
    metrics = files.read_table(spark, layout.path("metrics"))
    files.write_table(metrics.filter(F.col("Ticker") != F.lit(PORTFOLIO_TICKER)),
                      layout.path("stock_metrics"))
    files.write_table(metrics.filter(F.col("Ticker") == F.lit(PORTFOLIO_TICKER)),
                      layout.path("portfolio_metrics"))
    files.write_table(portfolio.portfolio_vs_benchmark(returns), layout.path("portfolio_growth"))


def eda_stage(spark: SparkSession, layout: Layout) -> None:
    """The stock correlation matrix and the per-sector summary of stock metrics."""
    returns = files.read_table(spark, layout.path("daily_returns"))
    files.write_table(correlation.fact_correlation(calendar.stock_returns(returns)),
                      layout.path("correlation_matrix"))
    pairs = files.read_table(spark, layout.path("correlation_matrix"))
    files.write_table(correlation.correlation_matrix(pairs), layout.path("correlation_matrix_wide"))
    metrics = files.read_table(spark, layout.path("metrics"))
    files.write_table(reports.sector_summary(metrics), layout.path("sector_summary"))


def star_tables(spark: SparkSession, tables: Tables, layout: Layout) -> dict[str, DataFrame]:
    clean = files.read_table(spark, layout.path("clean_prices"))
    returns = files.read_table(spark, layout.path("daily_returns"))
    return {
        "dim_stock": reports.dim_stock(tables.universe, tables.company_names),
        "fact_prices": star.fact_prices(clean, returns),
        "fact_metrics": files.read_table(spark, layout.path("metrics")),
        "fact_portfolio": files.read_table(spark, layout.path("portfolio_growth")),
        "fact_correlation": files.read_table(spark, layout.path("correlation_matrix")),
    }


def _counts(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def export_stage(spark: SparkSession, tables: Tables, layout: Layout) -> DataFrame:
    """Write the five star tables as CSV with headers; report rows and columns read back."""
    out = []
    for name, df in star_tables(spark, tables, layout).items():
        path = layout.path("export", name)
        files.write_csv(df.select(*star.STAR_SCHEMAS[name].names), path)
        back = files.read_csv(spark, path, star.STAR_SCHEMAS[name])
        out.append((name, back.count(), len(back.columns)))
    return _counts(spark, out, "TableName string, Rows long, NumColumns long")


def load_stage(spark: SparkSession, layout: Layout) -> DataFrame:
    """Replace the five queryable tables from the export and register them for SQL."""
    out = []
    for name, schema in star.STAR_SCHEMAS.items():
        exported = files.read_csv(spark, layout.path("export", name), schema)
        files.write_table(exported, layout.path("warehouse", name))
        loaded = files.read_table(spark, layout.path("warehouse", name))
        loaded.createOrReplaceTempView(name)
        out.append((name, loaded.count()))
    return _counts(spark, out, "TableName string, Rows long")


def analysis_queries(spark: SparkSession) -> dict[str, Callable[[], DataFrame]]:
    """The eight analysis queries over the registered star tables, each built when it is called."""
    def table(name: str) -> DataFrame:
        return spark.table(f"fact_{name}")

    def first_ticker_variance() -> DataFrame:
        first = table("prices").agg(F.min("Ticker").alias("t")).scalar()
        return rolling.rolling_variance(table("prices").filter(F.col("Ticker") == first))

    return {
        "sector_sharpe_rank": lambda: reports.sector_sharpe_rank(table("metrics")),
        "sector_risk_budget": lambda: reports.sector_risk_budget(table("metrics")),
        "beats_portfolio": lambda: reports.beats_portfolio(table("metrics")),
        "rolling_variance": first_ticker_variance,
        "most_correlated_pairs": lambda: correlation.most_correlated_pairs(table("correlation")),
        "least_correlated_pairs": lambda: correlation.least_correlated_pairs(table("correlation")),
        "portfolio_daily_change": lambda: portfolio.portfolio_daily_change(table("portfolio")),
        "stock_detail": lambda: reports.stock_detail(spark.table("dim_stock"), table("metrics")),
    }


def analysis_stage(spark: SparkSession, layout: Layout) -> DataFrame:
    """Run and store all eight queries; a failing one is reported, not fatal."""
    out = []
    for name, query in analysis_queries(spark).items():
        path = layout.path("results", name)
        try:
            files.write_table(query(), path)
            out.append((name, files.read_table(spark, path).count(), "OK"))
        except Exception as exc:  # each query's failure is reported in its row
            out.append((name, 0, str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__))
    return _counts(spark, out, "QueryName string, Rows long, Status string")


def refresh(spark: SparkSession, tables: Tables, layout: Layout) -> DataFrame:
    """Run the whole chain and return the stored sector Sharpe leaderboard."""
    ingest_stage(tables, layout)
    clean_stage(spark, tables.universe, layout)
    wide_stage(spark, layout)
    metrics_stage(spark, tables.universe, layout)
    eda_stage(spark, layout)
    export_stage(spark, tables, layout)
    load_stage(spark, layout)
    analysis_stage(spark, layout)
    return files.read_table(spark, layout.path("results", "sector_sharpe_rank"))

