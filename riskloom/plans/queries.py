"""Named analysis jobs: each takes a session and a folder of input tables.

Every function reads the four Parquet tables of ``base_dir`` (price_bars,
download_runs, universe, company_names) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import PORTFOLIO_TICKER
from riskloom.operators import (
    approx,
    breakdowns,
    calendar,
    cleaning,
    contributions,
    drawdown,
    factors,
    history,
    portfolio,
    reports,
    screening,
    stress,
)
from riskloom.plans.jobs import metrics_at_mid_history
from riskloom.plans.pipeline import Pipeline
from riskloom.sources.tables import read_download_runs, read_raw_price_bars


def _p(spark: SparkSession, base_dir: str) -> Pipeline:
    return Pipeline.from_dir(spark, base_dir)


# Cleaning and calendar ------------------------------------------------------

def exact_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.dedup_exact(_p(spark, base_dir).lines)


def keep_first_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.dedup_keep_first(_p(spark, base_dir).lines)


def good_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.filter_bad_prices(_p(spark, base_dir).chosen)


def missing_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.max_missing_gap(_p(spark, base_dir).chosen)


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _p(spark, base_dir)
    return cleaning.cleaning_summary(p.lines, p.chosen)


def clean_price_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return _p(spark, base_dir).clean_once


def common_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return _p(spark, base_dir).calendar


def calendar_shrinkage(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.alignment_report(_p(spark, base_dir).clean)


def latest_close(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.latest_clean_close(_p(spark, base_dir).clean_once)


def aligned_price_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _p(spark, base_dir)
    return calendar.pivot_by_ticker(calendar.aligned_bars(p.clean, p.calendar), "AdjClose")


def return_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.pivot_by_ticker(_p(spark, base_dir).returns, "DailyReturn")


# Returns, portfolio and metrics --------------------------------------------

def simple_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _p(spark, base_dir).returns


def equal_weight_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _p(spark, base_dir).portfolio_returns


def growth_vs_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return _p(spark, base_dir).growth


def daily_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return portfolio.portfolio_daily_change(_p(spark, base_dir).growth)


def risk_metric_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return _p(spark, base_dir).metrics


def portfolio_metric_row(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _p(spark, base_dir).metrics
    return m.filter(F.col("Ticker") == F.lit(PORTFOLIO_TICKER)).drop("Sector")


# Reports on the metrics table ---------------------------------------------

def sharpe_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _p(spark, base_dir)
    return reports.sector_sharpe_rank(p.metrics, p.metric_rows_bound)


def risk_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sector_risk_budget(_p(spark, base_dir).metrics)


def portfolio_beaters(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.beats_portfolio(_p(spark, base_dir).metrics)


def stock_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _p(spark, base_dir).tables
    return reports.dim_stock(t.universe, t.company_names)


def stock_detail_page(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _p(spark, base_dir)
    return reports.stock_detail(reports.dim_stock(p.tables.universe, p.tables.company_names), p.metrics)


def sector_metric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sector_summary(_p(spark, base_dir).metrics)


def volatility_boxplot(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _p(spark, base_dir)
    return reports.sector_volatility_distribution(p.metrics, p.metric_rows_bound)


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.portfolio_kpis(_p(spark, base_dir).metrics)


def mean_stock_sharpe(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.avg_stock_sharpe(_p(spark, base_dir).metrics)


def universe_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sector_allocation(_p(spark, base_dir).tables.universe)


def risk_vs_return(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.risk_return_table(_p(spark, base_dir).metrics)


def value_at_risk_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _p(spark, base_dir)
    return reports.var_ranking(p.metrics, p.metric_rows_bound)


def deepest_drawdowns(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _p(spark, base_dir)
    return reports.drawdown_ranking(p.metrics, p.metric_rows_bound)


# Derived series, correlation and rolling statistics --------------------------


def growth_of_one(spark: SparkSession, base_dir: str) -> DataFrame:
    return drawdown.cumulative_growth(_p(spark, base_dir).stock_returns)


def stock_drawdowns(spark: SparkSession, base_dir: str) -> DataFrame:
    return drawdown.drawdown_series(_p(spark, base_dir).stock_returns)


def underwater_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return drawdown.drawdown_episodes(drawdown.drawdown_series(_p(spark, base_dir).stock_returns))


def recovered_drawdowns(spark: SparkSession, base_dir: str) -> DataFrame:
    return drawdown.drawdown_recoveries(drawdown.drawdown_series(_p(spark, base_dir).stock_returns))


def sector_rotation(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _p(spark, base_dir)
    return breakdowns.sector_monthly_rotation(p.returns, p.tables.universe)


def sector_portfolios(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _p(spark, base_dir)
    return breakdowns.sector_portfolio_metrics(p.returns, p.tables.universe)


def yearly_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return breakdowns.calendar_year_metrics(_p(spark, base_dir).returns)


# Backtests and contributions ---------------------------------------------------


def risk_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _p(spark, base_dir)
    return contributions.portfolio_risk_contributions(p.stock_returns, p.tables.universe)


def return_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _p(spark, base_dir)
    return contributions.portfolio_return_contributions(p.stock_returns, p.tables.universe)


def stress_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each series lost in the benchmark's five deepest falls."""
    return stress.benchmark_stress_losses(_p(spark, base_dir).returns)


def risk_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stock's risk by market, sector and the stock alone."""
    p = _p(spark, base_dir)
    return factors.market_sector_specific_risk(p.returns, p.tables.universe)


def candidate_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    """The portfolio with and without each landed ticker outside the universe."""
    p = _p(spark, base_dir)
    stock_bars = calendar.stock_returns(calendar.aligned_bars(p.clean, p.calendar))
    return screening.screen_candidates(p.outside_universe, stock_bars, p.calendar)


def missing_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date ranges to download again, per universe stock."""
    p = _p(spark, base_dir)
    return history.redownload_plan(p.marked, p.tables.universe)


# Approximate aggregates -------------------------------------------------------

def approx_tail_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_var_quantiles(_p(spark, base_dir).stock_returns)


def approx_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_series_per_date(_p(spark, base_dir).tables.price_bars)


def approx_sector_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _p(spark, base_dir)
    return approx.approx_sector_return_quantiles(p.stock_returns, p.tables.universe)


# Landing audits -----------------------------------------------------------------


def metrics_as_of_load_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics as they stood halfway between the first and the last landing."""
    return metrics_at_mid_history(spark, base_dir)


def stock_monthly_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return breakdowns.monthly_returns(_p(spark, base_dir).returns)
