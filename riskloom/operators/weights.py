"""Portfolio weights by optimisation: the long-only mix of stocks with the least variance.

No matrix of all stock pairs is ever built. A round takes the current
portfolio's returns (one number per date) to the stocks, which are worked
through in blocks of a few hundred. Each block answers with the mix of its own
stocks that, joined to the current portfolio, lowers the variance most. The
driver then finds the best combination of all answers so far, which takes one
number per date and answer. Each stock's covariance with the current portfolio
shows how far from the optimum it can be at most; rounds end when that is
within ``TOLERANCE``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.portfolio import series_arrays
from riskloom.session import scratch_dir, ship_by_value

ship_by_value(__name__)

BLOCK_STOCKS = 512
# Share of the least variance that a result may lie above it.
TOLERANCE = 0.0005
MOST_STEPS = 20_000

ANSWER_DDL = "block string, tickers array<string>, shares array<double>, series array<double>, least double"


def _onto_simplex(v: np.ndarray) -> np.ndarray:
    """The nearest weights that are not negative and add up to one."""
    falling = np.sort(v)[::-1]
    excess = (np.cumsum(falling) - 1) / np.arange(1, len(v) + 1)
    return np.maximum(v - excess[np.flatnonzero(falling > excess)[-1]], 0)


def least_variance_mix(centred: np.ndarray, tolerance: float = TOLERANCE / 10) -> np.ndarray:
    """Weights of the columns (returns less their mean) whose mix varies least, by accelerated projected gradients."""
    products = centred.T @ centred
    n = len(products)
    weights = np.full(n, 1 / n)
    steepest = np.linalg.eigvalsh(products)[-1]
    if n == 1 or not steepest > 0:
        return weights
    ahead, pace, before = weights, 1.0, np.inf
    for step in range(MOST_STEPS):
        moved = _onto_simplex(ahead - products @ ahead / steepest)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, weights, pace = moved + (pace - 1) / faster * (moved - weights), moved, faster
        if step % 10 == 0:
            slope = products @ weights
            variance = weights @ slope
            if 2 * (variance - slope.min()) <= tolerance * variance:
                break
            if variance > before:  # overshot: start accelerating anew
                ahead, pace = weights, 1.0
            before = variance
    return weights


def _answer(batches: Iterator[pa.RecordBatch], current: np.ndarray, block_stocks: int) -> Iterator[pa.RecordBatch]:
    """The best additions to the current portfolio from each block of stocks, and the least covariance with it."""
    for batch in batches:
        for start in range(0, batch.num_rows, block_stocks):
            block = batch.slice(start, block_stocks)
            tickers = block.column(0).to_pylist()
            returns = np.stack([np.asarray(row.values) for row in block.column(1)], axis=1)
            centred = returns - returns.mean(0)
            own = least_variance_mix(np.column_stack([current, centred]))[1:]
            kept = np.flatnonzero(own > 1e-9)
            shares = own[kept] / own[kept].sum() if len(kept) else own[kept]
            yield pa.RecordBatch.from_pydict({
                "block": [tickers[0]], "tickers": [[tickers[i] for i in kept]], "shares": [shares.tolist()],
                "series": [(centred[:, kept] @ shares).tolist() if len(kept) else []], "least": [float((current @ centred).min())]},
                schema=pa.schema([("block", pa.string()), ("tickers", pa.list_(pa.string())), ("shares", pa.list_(pa.float64())),
                                  ("series", pa.list_(pa.float64())), ("least", pa.float64())]))


def minimum_variance_weights(stock_returns: DataFrame, block_stocks: int = BLOCK_STOCKS) -> DataFrame:
    """(Ticker, Weight) of every stock: not negative, adding up to 1, with the least sample variance.

    Every stock must have a return on every date, as the common calendar
    ensures. With fewer than two dates there are no rows.
    """
    spark = stock_returns.sparkSession
    folder = scratch_dir(spark, "least-variance")
    series_arrays(stock_returns.select("Ticker", "Date", F.col("DailyReturn").alias("r"))).where(F.size("r") >= 2).write.parquet(f"{folder}/stocks")
    stocks = spark.read.parquet(f"{folder}/stocks")
    equal = [row.r for row in stock_returns.groupBy("Date").agg(F.avg("DailyReturn").alias("r")).orderBy("Date").collect()]
    n_stocks = stocks.count()
    if not n_stocks:
        return stocks.select("Ticker", F.lit(0.0).alias("Weight"))
    current = np.array(equal) - np.mean(equal)
    mixes, used = [current], [("", "", 1.0)]  # candidate portfolios, and the round, block and share of each
    variance, asked = current @ current, 0
    while True:
        now = current
        stocks.mapInArrow(lambda batches: _answer(batches, now, block_stocks), ANSWER_DDL).write.parquet(f"{folder}/round={asked}")
        answers = spark.read.parquet(f"{folder}/round={asked}").select("block", "series", "least").collect()
        if 2 * (variance - min(answer.least for answer in answers)) <= TOLERANCE * variance:
            break
        mixes += [np.array(answer.series) for answer in answers if answer.series]
        used += [(str(asked), answer.block, 0.0) for answer in answers if answer.series]
        shares = least_variance_mix(np.column_stack(mixes))
        kept = np.flatnonzero(shares > 1e-12)
        mixes, used = [mixes[i] for i in kept], [(*used[i][:2], float(shares[i])) for i in kept]
        current = np.column_stack(mixes) @ shares[kept]
        asked += 1
        if current @ current >= variance * (1 - 1e-12):
            break
        variance = current @ current
    chosen = F.broadcast(spark.createDataFrame(used, "round string, block string, part double"))
    answers = spark.read.parquet(folder + "/round=*").withColumn("round", F.regexp_extract(F.input_file_name(), "round=([0-9]+)", 1))
    parts = answers.join(chosen, ["round", "block"]).select("part", F.explode(F.arrays_zip("tickers", "shares")).alias("s")).select(
        F.col("s.tickers").alias("Ticker"), (F.col("part") * F.col("s.shares")).alias("Weight"))
    equal_part = sum(part for round_, _, part in used if not round_) / n_stocks
    return stocks.select("Ticker", F.lit(equal_part).alias("Weight")).unionByName(parts).groupBy("Ticker").agg(F.sum("Weight").alias("Weight"))
