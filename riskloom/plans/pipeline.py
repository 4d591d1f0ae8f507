"""The lazily assembled chain from landed bars to metrics.

``Pipeline`` names each stage once; every query reuses these DataFrames, so
the plan Spark optimises is the same whichever output is asked for.

The calendar, the benchmark, the portfolio and the guards all branch from the
clean bars and their returns. These two panels are therefore written once, to a
fresh folder of the session's checkpoint location, and read back: landed lines
are cleaned once, however many branches a query has, and a lost executor does
not clean them again. Each ``Pipeline`` writes its own, so no query answers from
tables that have changed since it was asked.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SETTINGS, PORTFOLIO_TICKER, MetricSettings
from riskloom.operators import calendar, cleaning, portfolio
from riskloom.session import scratch_dir
from riskloom.sources.tables import Tables, read_tables


class Pipeline:
    """Stages of the analysis over one set of input tables."""

    def __init__(self, tables: Tables, settings: MetricSettings = DEFAULT_SETTINGS):
        self.tables = tables
        self.settings = settings

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> Pipeline:
        return cls(read_tables(spark, base_dir))

    @property
    def spark(self) -> SparkSession:
        return self.tables.price_bars.sparkSession

    @cached_property
    def universe_size(self) -> int:
        """Stocks in the universe: a bound on the stocks with returns (small table)."""
        return self.tables.universe.count()

    @property
    def metric_rows_bound(self) -> int:
        """At most one metrics row per universe stock, plus the benchmark and the portfolio."""
        return self.universe_size + 2

    @cached_property
    def in_range(self) -> DataFrame:
        """In-range lines of every ticker; universe filtering happens after keep-first."""
        return cleaning.in_range_lines(self.tables.price_bars, self.tables.download_runs)

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.of_priced_series(self.in_range, self.tables.universe)

    @cached_property
    def chosen(self) -> DataFrame:
        """Keep-first per (Ticker, Date), then only universe stocks and the benchmark.

        Choosing first keeps the shuffle keyed on (Ticker, Date), which spreads a
        heavy ticker over its dates; the filter then meets one row per date.
        """
        return cleaning.of_priced_series(cleaning.keep_first(self.in_range), self.tables.universe)

    @cached_property
    def marked(self) -> DataFrame:
        """(Ticker, Date, Clean) of every chosen bar, written and read back."""
        return self._written(self.chosen.select("Ticker", "Date", cleaning.good_price(F.col("AdjClose")).alias("Clean")), "marked-bars")

    @property
    def clean_once(self) -> DataFrame:
        """Clean bars as a lazy plan, for results that need a single pass over them."""
        return cleaning.clean_bars(self.chosen, self.tables.universe)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean bars, written and read back."""
        return self._written(self.clean_once, "clean-bars")

    @cached_property
    def outside_universe(self) -> DataFrame:
        """Clean bars of landed tickers that are not analysed, written and read back."""
        others = cleaning.keep_first(cleaning.of_other_series(self.in_range, self.tables.universe))
        return self._written(cleaning.filter_bad_prices(others), "other-bars")

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{scratch_dir(self.spark, name)}/panel"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar.align_calendar(self.clean)

    @cached_property
    def returns(self) -> DataFrame:
        """Daily returns of stocks and benchmark, written and read back."""
        return self._written(calendar.daily_returns(self.clean, self.calendar), "returns")

    @cached_property
    def stock_returns(self) -> DataFrame:
        return calendar.stock_returns(self.returns)

    @cached_property
    def benchmark(self) -> DataFrame:
        return calendar.benchmark_returns(self.returns)

    @cached_property
    def portfolio_returns(self) -> DataFrame:
        return portfolio.portfolio_returns(self.returns)

    @cached_property
    def return_arrays(self) -> DataFrame:
        """Returns in date order, one row per stock and one for the portfolio."""
        return portfolio.series_arrays(portfolio.stock_and_portfolio_returns(self.returns))

    @cached_property
    def growth(self) -> DataFrame:
        return portfolio.portfolio_vs_benchmark(self.returns)

    @cached_property
    def metrics(self) -> DataFrame:
        return portfolio.risk_metrics(self.returns, self.tables.universe, self.settings)

    @cached_property
    def stock_metrics(self) -> DataFrame:
        return self.metrics.filter(F.col("Ticker") != F.lit(PORTFOLIO_TICKER))
