"""Analysis constants shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

# Ticker of the market benchmark series; it is priced and aligned like a stock
# but never counted as one.
BENCHMARK = "^BMK1"
# Sector label given to the benchmark in the clean price table.
BENCHMARK_SECTOR = "Benchmark"
# Ticker and sector of the equal-weight portfolio row in the metrics table.
PORTFOLIO_TICKER = "EQUAL_WEIGHT_PORTFOLIO"
PORTFOLIO_SECTOR = "Portfolio"
# Ticker of the portfolio weighted by market value.
MARKET_VALUE_TICKER = "MARKET_CAP_PORTFOLIO"
# Annual risk-free rate and trading periods per year.
RISK_FREE_RATE = 0.045
PERIODS_PER_YEAR = 252
# Confidence levels of historical value at risk; expected shortfall uses the first.
VAR_LEVELS = (0.95, 0.99)
# Trailing calendar-day span of the rolling variance report.
ROLLING_VARIANCE_DAYS = 28


@dataclass(frozen=True)
class MetricSettings:
    """What a risk report assumes: annual risk-free rate, periods a year and value-at-risk levels."""

    risk_free_rate: float = RISK_FREE_RATE
    periods_per_year: int = PERIODS_PER_YEAR
    var_levels: tuple[float, ...] = VAR_LEVELS

    @property
    def risk_free_per_period(self) -> float:
        """The rate that compounds to the annual one."""
        return (1.0 + self.risk_free_rate) ** (1.0 / self.periods_per_year) - 1.0

    def tail(self, level: float) -> float:
        """The probability of a loss beyond value at risk, free of rounding noise."""
        return round(1.0 - level, 12)


def tail_column(measure: str, level: float) -> str:
    """Column name of a daily tail measure: VaR_95_Daily, VaR_97_5_Daily."""
    return f"{measure}_{f'{100 * level:.10g}'.replace('.', '_')}_Daily"


DEFAULT_SETTINGS = MetricSettings()
