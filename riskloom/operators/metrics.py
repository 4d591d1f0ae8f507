"""The ten risk and return metrics of any set of return series.

``series_metrics`` takes long returns keyed by arbitrary columns (a stock, a
portfolio, a sector portfolio, a stock-year) and computes every metric with
one window pass per series (growth, peak, drawdown spell, VaR threshold)
followed by one aggregation on the same key. Both stages share the series'
hash partitioning, so the whole computation costs a single shuffle of the
returns. A series holds at most one row per calendar date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SETTINGS, MetricSettings, tail_column
from riskloom.functions.metrics import (
    annualize_growth,
    annualized_volatility,
    capm_alpha,
    capm_beta,
    sharpe_ratio,
)



def metric_columns(settings: MetricSettings = DEFAULT_SETTINGS) -> tuple[str, ...]:
    """The metrics' column names: ten with two value-at-risk levels."""
    return ("AnnualizedReturn", "AnnualizedVolatility", "SharpeRatio", "Beta", "Alpha",
            *(tail_column("VaR", level) for level in settings.var_levels),
            tail_column("CVaR", settings.var_levels[0]), "MaxDrawdown", "MaxDrawdownDurationDays")


METRIC_COLUMNS = metric_columns()


def drawdown_columns(returns: DataFrame, keys: Sequence[str], r: str = "r") -> DataFrame:
    """Adds Growth, Peak, Drawdown and the running underwater spell per series.

    Growth is the ordered running product of 1 + r (growth of one unit); the
    peak starts at the first growth, not at 1. ``spell`` counts rows since the
    last row that was not under water.
    """
    w = Window.partitionBy(*keys).orderBy("Date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = returns.withColumns({
        "Growth": F.product(1 + F.col(r)).over(upto),
        "_rn": F.row_number().over(w),
    })
    staged = staged.withColumn("Peak", F.max("Growth").over(upto))
    staged = staged.withColumn("Drawdown", F.col("Growth") / F.col("Peak") - 1)
    last_dry = F.max(F.when(F.col("Drawdown") >= 0, F.col("_rn"))).over(upto)
    return staged.withColumn("spell", F.col("_rn") - F.coalesce(last_dry, F.lit(0))).drop("_rn")


def series_metrics(returns: DataFrame, keys: Sequence[str], benchmark: DataFrame | None,
                   r: str = "r", settings: MetricSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Ten metrics per series of ``returns`` (keys..., Date, r).

    ``benchmark`` is (Date, m), one row per calendar date, so it is broadcast
    to the returns. Without it, Beta and Alpha are null.
    """
    keys = list(keys)
    var_columns = [tail_column("VaR", level) for level in settings.var_levels]
    data = returns.select(*keys, "Date", F.col(r).alias("r"))
    if benchmark is not None:
        data = data.join(F.broadcast(benchmark.select("Date", "m")), "Date", "left")
    else:
        data = data.withColumn("m", F.lit(None).cast("double"))
    paired = F.col("m").isNotNull() & F.col("r").isNotNull()
    w = Window.partitionBy(*keys).orderBy("Date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    staged = drawdown_columns(data, keys).withColumns({
        "tail_start": F.percentile(F.col("r"), settings.tail(settings.var_levels[0])).over(whole),
        "growth_paired": F.product(F.when(paired, 1 + F.col("r"))).over(upto),
        "growth_m": F.product(F.when(paired, 1 + F.col("m"))).over(upto),
    })
    agg = staged.groupBy(*keys).agg(
        F.count("r").alias("n"),
        F.count_if(paired).alias("n_paired"),
        F.max_by("Growth", "Date").alias("growth_end"),
        F.max_by("growth_paired", "Date").alias("growth_paired_end"),
        F.max_by("growth_m", "Date").alias("growth_m_end"),
        annualized_volatility(F.col("r"), settings).alias("AnnualizedVolatility"),
        sharpe_ratio(F.col("r"), settings).alias("SharpeRatio"),
        capm_beta(F.col("r"), F.col("m")).alias("Beta"),
        (-F.first("tail_start")).alias(var_columns[0]),
        *((-F.percentile(F.col("r"), settings.tail(level))).alias(name)
          for level, name in zip(settings.var_levels[1:], var_columns[1:])),
        (-F.avg(F.when(F.col("r") <= F.col("tail_start"), F.col("r")))).alias("tail_mean"),
        F.coalesce(F.min("Drawdown"), F.lit(0.0)).alias("MaxDrawdown"),
        F.coalesce(F.max("spell"), F.lit(0)).cast("long").alias("MaxDrawdownDurationDays"),
    )
    ann_paired = annualize_growth(F.col("growth_paired_end"), F.col("n_paired"), settings)
    ann_m = annualize_growth(F.col("growth_m_end"), F.col("n_paired"), settings)
    return agg.select(
        *keys,
        F.col("n").cast("long").alias("NumReturns"),
        annualize_growth(F.col("growth_end"), F.col("n"), settings).alias("AnnualizedReturn"),
        "AnnualizedVolatility", "SharpeRatio", "Beta",
        F.when(F.col("Beta").isNotNull(), capm_alpha(ann_paired, ann_m, F.col("Beta"), settings)).alias("Alpha"),
        *var_columns,
        F.coalesce(F.col("tail_mean"), F.col(var_columns[0])).alias(tail_column("CVaR", settings.var_levels[0])),
        "MaxDrawdown", "MaxDrawdownDurationDays",
    )
