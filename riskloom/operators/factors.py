"""Each stock's risk, split into what comes from the market, from its sector and from the stock alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SETTINGS, MetricSettings
from riskloom.functions.frames import lookup_join
from riskloom.operators.calendar import benchmark_returns, stock_returns

# Return dates that a fit on two series needs to leave something over.
LEAST_DATES = 4
# A sector that moves less than this beyond the market, by variance and as a share of its own, only shows rounding.
ROUNDING_VARIANCE = 1e-24
ROUNDING_SHARE = 1e-12


def market_sector_specific_risk(returns: DataFrame, universe: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Shares of a stock's variance explained by the benchmark, by its sector beyond the benchmark, and by neither.

    The sector is the mean return of its other stocks: (sum - own) / (n - 1), from
    one sum per sector and date. Its part beyond the market is uncorrelated with
    the market, so both slopes and all shares follow from the variances and
    covariances of three series, which one aggregation per stock gathers.

    With no other stock in the sector, or one that only follows the market, the
    sector explains nothing and has no slope. With fewer than four dates or a
    benchmark that never moves, nothing is known; a stock that never moves has no shares.
    """
    sectors = universe.select(F.col("ticker").alias("Ticker"), F.col("sector").alias("Sector"))
    own = lookup_join(stock_returns(returns), sectors, "Ticker", salt_of=["Date"])
    totals = own.groupBy("Sector", "Date").agg(F.sum("DailyReturn").alias("total"), F.count("DailyReturn").alias("n"))
    r, m, s = F.col("DailyReturn"), F.col("m"), F.col("s")
    beside = lookup_join(own, totals, ["Sector", "Date"], salt_of=["Ticker"]).join(F.broadcast(benchmark_returns(returns)), "Date").withColumn(
        "s", F.when(F.col("n") > 1, (F.col("total") - r) / F.nullif(F.col("n") - 1, F.lit(0))))
    sums = beside.groupBy("Ticker", "Sector").agg(
        F.count(r).alias("n"), (F.max(m) > F.min(m)).alias("market_moves"), (F.max(r) > F.min(r)).alias("stock_moves"),
        F.var_samp(r).alias("rr"), F.var_samp(m).alias("mm"), F.var_samp(s).alias("ss"),
        F.covar_samp(r, m).alias("rm"), F.covar_samp(r, s).alias("rs"), F.covar_samp(s, m).alias("sm"))
    known = sums.withColumn("known", (F.col("n") >= LEAST_DATES) & F.col("market_moves"))
    slopes = known.withColumns({
        "uu": F.col("ss") - F.try_divide(F.col("sm") * F.col("sm"), F.col("mm")),
        "ru": F.col("rs") - F.try_divide(F.col("sm") * F.col("rm"), F.col("mm")),
        "by_market": F.try_divide(F.col("rm") * F.col("rm"), F.col("mm")),
    }).withColumn("SectorBeta", F.when(
        F.col("known") & (F.col("uu") > ROUNDING_VARIANCE) & (F.col("uu") > ROUNDING_SHARE * F.col("ss")), F.try_divide("ru", "uu")))
    parts = slopes.withColumn("by_sector", F.coalesce(F.col("SectorBeta") * F.col("ru"), F.lit(0.0))).withColumn(
        "rest", F.greatest(F.col("rr") - F.col("by_market") - F.col("by_sector"), F.lit(0.0)))

    def share(part: str) -> F.Column:
        return F.when(F.col("known") & F.col("stock_moves"), F.try_divide(part, "rr"))

    return parts.select(
        "Ticker", "Sector", "SectorBeta", share("by_market").alias("MarketShare"), share("by_sector").alias("SectorShare"),
        share("rest").alias("SpecificShare"),
        F.when(F.col("known"), F.sqrt("rest") * F.sqrt(F.lit(float(settings.periods_per_year)))).alias("SpecificVolatility"))
