"""Incremental maintenance: a curated bar table merged run by run.

The curated table holds one row per (Ticker, Date): the newest delivery
(latest load, then largest run, then earliest line), bad prices included.
It is Parquet partitioned by the bar's year and a ticker hash bucket; a
merge rewrites only the (year, bucket) partitions its lines touch, so a daily
run rewrites part of the current year, not the history. Merging is idempotent
and order-independent because "newest wins" is a total order.

Nothing is ever written over. A merge writes its partitions to a folder of its
own, then a new state: the list of folders that hold the current partitions,
and of the merges behind them. Readers follow the latest state whose write has
committed. A job stopped at any point leaves the last state as it was; restarted,
it merges the runs again that this state does not know. Partitions that no
state in use refers to can be deleted at any time.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.frames import lookup_join
from riskloom.operators import calendar, cleaning, portfolio
from riskloom.operators.cleaning import in_range_lines
from riskloom.session import ensure_checkpoint_dir, scratch_dir
from riskloom.sources.files import finished_writes, written_partitions
from riskloom.sources.tables import Tables

CURATED_COLUMNS = ("Ticker", "Date", "Open", "High", "Low", "Close", "AdjClose", "Volume",
                   "RunId", "LoadedAt")
DEFAULT_BUCKETS = 16
# A backlog is caught up in at most so many merges: each reads the landed lines and writes the years it touches again.
MOST_MERGES = 6
LOG_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()),
                           T.StructField("batch", T.StringType())])
STATE_COLUMNS = {"merge": pa.string(), "year": pa.int32(), "bucket": pa.int32()}
STORED_SCHEMA = T.StructType([
    T.StructField("Ticker", T.StringType()), T.StructField("Date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in ("Open", "High", "Low", "Close", "AdjClose")],
    T.StructField("Volume", T.LongType()), T.StructField("RunId", T.LongType()), T.StructField("LoadedAt", T.TimestampType()),
    T.StructField("LineNo", T.LongType()), T.StructField("year", T.IntegerType()), T.StructField("bucket", T.IntegerType())])


def numbered_folder(number: int) -> str:
    """A new folder name that sorts by its number."""
    return f"{number:09d}-{os.urandom(4).hex()}"


class CuratedTable:
    """A persistent (Ticker, Date)-keyed bar table with a merged-runs log."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _state(self) -> tuple[int, list[Row]]:
        """The latest state's number and rows: (merge, year, bucket) for each partition, (merge, null, null) for each merge.

        At most one row per partition and per merge, a few thousand after years of daily merges.
        """
        states = finished_writes(self.spark, f"{self.root}/states")
        return (int(states[-1].split("-")[0]), self.spark.read.parquet(f"{self.root}/states/{states[-1]}").collect()) if states else (0, [])

    def _partitions(self, rows: list[Row]) -> DataFrame:
        """Stored rows of some of a state's partitions, with their line number and partition columns."""
        paths = [f"{self.root}/data/merge={row.merge}/year={row.year}/bucket={row.bucket}" for row in rows if row.year is not None]
        if not paths:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return self.spark.read.option("basePath", f"{self.root}/data").schema(STORED_SCHEMA).parquet(*paths)

    def merged_runs(self) -> DataFrame:
        merges = [(row.merge,) for row in self._state()[1] if row.year is None]
        if not merges:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        known = F.broadcast(self.spark.createDataFrame(merges, "merge string"))
        return self.spark.read.parquet(f"{self.root}/merged_runs").join(known, "merge", "left_semi").select(*LOG_SCHEMA.names)

    def read_internal(self) -> DataFrame:
        """Stored rows with their line number and partition columns."""
        return self._partitions(self._state()[1])

    def read(self) -> DataFrame:
        return self.read_internal().select(*CURATED_COLUMNS)

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("Ticker"), F.lit(self.buckets)).cast("int")

    def read_tickers(self, tickers: DataFrame) -> DataFrame:
        """Stored rows of the given tickers, reading only their hash buckets."""
        keys = tickers.select("Ticker").distinct()
        # at most ``buckets`` values
        buckets = {r["bucket"] for r in keys.select(self._bucket().alias("bucket")).distinct().collect()}
        rows = self._partitions([row for row in self._state()[1] if row.bucket in buckets]).select(*CURATED_COLUMNS)
        return lookup_join(rows, keys, "Ticker", "left_semi")

    def merge(self, lines: DataFrame, runs: DataFrame, batch: str) -> None:
        """Upsert in-range lines (columns of ``in_range_lines``) of ``runs`` and log the runs.

        ``runs`` has one column, RunId; runs without in-range lines are logged too.
        """
        number, state = self._state()
        merge = numbered_folder(number + 1)
        path = f"{self.root}/data/merge={merge}"
        columns = (*CURATED_COLUMNS, "LineNo")
        incoming = lines.select(*columns, F.year("Date").alias("year"), self._bucket().alias("bucket"))
        if any(row.year is not None for row in state):
            # at most years x buckets rows
            touched = {(r["year"], r["bucket"]) for r in incoming.select("year", "bucket").distinct().collect()}
            current = self._partitions([row for row in state if (row.year, row.bucket) in touched])
            incoming = current.select(*incoming.columns).unionByName(incoming)
        # All lines of a bar belong to one partition, so a single shuffle and sort serve both the choice and the write.
        chosen = cleaning.keep_first(incoming.repartition("year", "bucket"), partition=("year", "bucket"))
        chosen.select(*columns, "year", "bucket").write.partitionBy("year", "bucket").parquet(path)
        touched = written_partitions(self.spark, path, "year", "bucket")
        runs.select(F.col("RunId").alias("run_id"), F.lit(batch).alias("batch"), F.lit(merge).alias("merge")).write.mode(
            "append").parquet(f"{self.root}/merged_runs")
        kept = [tuple(row) for row in state if (row.year, row.bucket) not in touched]
        self._commit(merge, [*kept, (merge, None, None), *((merge, *key) for key in sorted(touched))])

    def _commit(self, merge: str, state: list[tuple]) -> None:
        """Make a merge visible by writing the new state."""
        columns = zip(*state, strict=True)  # handed over as Arrow columns, without starting Python workers
        rows = pa.table({name: pa.array(column, kind) for (name, kind), column in zip(STATE_COLUMNS.items(), columns, strict=True)})
        self.spark.createDataFrame(rows).coalesce(1).write.parquet(f"{self.root}/states/{merge}")


def run_batches(price_bars: DataFrame) -> DataFrame:
    """Runs grouped into merge batches by the month their lines landed, with their first and last load."""
    loads = price_bars.groupBy("run_id").agg(F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load"))
    return loads.withColumn("batch", F.date_format("first_load", "yyyy-MM"))


def merge_runs(curated: CuratedTable, tables: Tables, max_batches: int | None = None) -> bool:
    """Merge not-yet-logged runs batch by batch, oldest first; returns whether none is left.

    A batch is a month of landing, or several in a row when more than
    ``MOST_MERGES`` are pending. Only months and their load times reach the
    driver. Each batch reads the lines landed between its first and last load.
    """
    merged = curated.merged_runs().select("run_id").distinct()
    pending = run_batches(tables.price_bars).join(merged, "run_id", "left_anti").checkpoint()
    months = pending.groupBy("batch").agg(F.min("first_load").alias("first"), F.max("last_load").alias("last")).where(
        "batch IS NOT NULL").orderBy("batch").collect()
    together = max(1, -(-len(months) // MOST_MERGES))
    batches = [months[at:at + together] for at in range(0, len(months), together)]
    for batch in batches[:max_batches]:
        first, last = batch[0].batch, batch[-1].batch
        runs = pending.filter(F.col("batch").between(first, last)).select(F.col("run_id").alias("RunId"))
        landed = tables.price_bars.filter(F.col("loaded_at").between(min(m.first for m in batch), max(m.last for m in batch)))
        lines = in_range_lines(landed, tables.download_runs)
        curated.merge(lookup_join(lines, runs, "RunId", "left_semi", salt_of=["FileName", "LineNo"]), runs,
                      first if first == last else f"{first}..{last}")
    return max_batches is None or len(batches) <= max_batches


def metrics_from_curated(curated_rows: DataFrame, universe: DataFrame) -> DataFrame:
    """The ten metrics from curated bars: universe and benchmark only, then clean.

    The returns are written first: every branch of the metrics reads them
    instead of deriving them from the bars again.
    """
    ours = cleaning.of_priced_series(curated_rows, universe)
    clean = cleaning.clean_bars(ours, universe)
    returns = calendar.daily_returns(clean, calendar.align_calendar(clean))
    spark = curated_rows.sparkSession
    path = f"{scratch_dir(spark, 'returns')}/panel"
    returns.write.parquet(path)
    return portfolio.risk_metrics(spark.read.schema(returns.schema).parquet(path), universe)


def resume_refresh(spark: SparkSession, tables: Tables, state_root: str,
                   max_batches: int | None = None) -> bool:
    """Merge pending runs (at most ``max_batches`` batches), then publish metrics.

    Returns True when every run is merged and the metrics are published. Each
    publication is a new folder, which readers find once its write has
    committed; earlier ones stay as they are.
    """
    curated = CuratedTable(spark, f"{state_root.rstrip('/')}/curated")
    if not merge_runs(curated, tables, max_batches):
        return False
    published = f"{state_root.rstrip('/')}/published"
    earlier = finished_writes(spark, published)
    number = int(earlier[-1].split("-")[0]) + 1 if earlier else 1
    metrics_from_curated(curated.read(), tables.universe).write.parquet(f"{published}/{numbered_folder(number)}")
    return True


def read_published(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest metrics published by ``resume_refresh``."""
    published = f"{state_root.rstrip('/')}/published"
    return spark.read.parquet(f"{published}/{finished_writes(spark, published)[-1]}")
