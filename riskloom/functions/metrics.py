"""Column expressions for return and risk metrics.

Each function returns a Column built from Spark built-ins, so metrics are
evaluated inside the JVM with partial aggregation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SETTINGS, MetricSettings


def annualize_growth(growth: Column, n: Column, settings: MetricSettings = DEFAULT_SETTINGS) -> Column:
    """growth^(N/n) - 1; null when there are no periods or growth is not positive."""
    return F.when((n > 0) & (growth > 0), F.pow(growth, F.lit(float(settings.periods_per_year)) / n) - 1)


def annualized_volatility(r: Column, settings: MetricSettings = DEFAULT_SETTINGS) -> Column:
    """Sample standard deviation scaled by sqrt(N)."""
    return F.stddev_samp(r) * F.lit(settings.periods_per_year ** 0.5)


def sharpe_ratio(r: Column, settings: MetricSettings = DEFAULT_SETTINGS) -> Column:
    """Mean excess return over its sample deviation, times sqrt(N); null if deviation is 0."""
    excess = r - F.lit(settings.risk_free_per_period)
    sd = F.stddev_samp(excess)
    return F.when(sd > 0, F.avg(excess) / sd * F.lit(settings.periods_per_year ** 0.5))


def capm_beta(r: Column, m: Column) -> Column:
    """Sample cov(r, m) / sample var(m) over rows where both exist."""
    both = r.isNotNull() & m.isNotNull()
    var_m = F.var_samp(F.when(both, m))
    pairs = F.count_if(both)
    return F.when((pairs >= 2) & (var_m > 0), F.covar_samp(r, m) / var_m)


def capm_alpha(ann_r: Column, ann_m: Column, beta: Column, settings: MetricSettings = DEFAULT_SETTINGS) -> Column:
    """Jensen's alpha from annualised returns: ann(r) - (rf + beta (ann(m) - rf))."""
    rf = F.lit(settings.risk_free_rate)
    return ann_r - (rf + beta * (ann_m - rf))


def correlation(x: Column, y: Column) -> Column:
    """Sample Pearson correlation; null for fewer than 2 pairs or zero variance."""
    both = x.isNotNull() & y.isNotNull()
    sx = F.stddev_samp(F.when(both, x))
    sy = F.stddev_samp(F.when(both, y))
    return F.when((F.count_if(both) >= 2) & (sx > 0) & (sy > 0), F.corr(x, y))
