"""Stream of landed price files and the idempotent state each micro-batch updates.

Every job reads the landing folder with ``readStream`` (explicit schema,
bounded bytes per trigger) and a checkpoint, so a restart resumes at the
first unfinished micro-batch. A micro-batch costs a dozen small jobs whatever
it holds, so it is bounded by size: thousands of small files go together.
Each micro-batch then:

* upserts its in-range lines into the curated bar table (newest delivery
  wins, so re-applying a batch changes nothing), and
* overwrites its own ``batch=<id>`` partition of the small per-file
  statistics that the job's view reads, so a batch re-run after a failure
  replaces, never adds to, its counts.

The published views are computed from that state, never from the stream's
arrival order, so late, replayed and out-of-order files give the same
result as the batch jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators import cleaning
from riskloom.plans.incremental import CuratedTable, in_range_lines
from riskloom.sources.tables import PRICE_BARS_SCHEMA, PRICE_COLUMNS, nan_to_null

BYTES_PER_TRIGGER = 1 << 30
# Statistics kept per micro-batch, by the name of their folder.
STATS = ("file_stats", "date_lines", "landed_counts")


def read_landing_stream(spark: SparkSession, landing_dir: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Landed price lines as a stream; NaN prices become nulls (the raw value is kept too).

    A micro-batch takes up to ``BYTES_PER_TRIGGER`` of files, or ``files_per_trigger`` files if given.
    """
    limit = ("maxBytesPerTrigger", BYTES_PER_TRIGGER) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    stream = (spark.readStream.schema(PRICE_BARS_SCHEMA)
              .option(*limit)
              .option("recursiveFileLookup", "true")
              .parquet(landing_dir))
    return stream.withColumn("adj_close_raw", F.col("adj_close")).withColumns(
        {c: nan_to_null(F.col(c)) for c in PRICE_COLUMNS})


@dataclass(frozen=True)
class StreamState:
    """Folders of one streaming job's durable state."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_stream_checkpoint")


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def record_file_stats(batch: DataFrame, state: StreamState, batch_id: int) -> None:
    """Line set and date span per file of one micro-batch.

    Sets of line numbers add up to the same lines however a file is split over
    micro-batches or replayed. A set is bounded by the length of one file.
    """
    per_file = batch.groupBy("run_id", "file_name", "ticker", "loaded_at").agg(
        F.collect_set("line_no").alias("lines"),
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"))
    _write_batch_partition(per_file, state.path("file_stats"), batch_id)


def record_date_lines(batch: DataFrame, state: StreamState, batch_id: int) -> None:
    """Line set per file and trade date of one micro-batch."""
    per_date = batch.groupBy("run_id", "file_name", "loaded_at", "trade_date").agg(
        F.collect_set("line_no").alias("lines"))
    _write_batch_partition(per_date, state.path("date_lines"), batch_id)


def record_landed_counts(batch: DataFrame, runs: DataFrame, universe: DataFrame,
                         state: StreamState, batch_id: int) -> None:
    """Landed (universe, benchmark, in-range) line counts per ticker, repeats included."""
    landed = cleaning.landed_lines(batch, runs, universe)
    counts = landed.groupBy("Ticker").agg(F.count(F.lit(1)).alias("rows"))
    _write_batch_partition(counts, state.path("landed_counts"), batch_id)


def merge_into_curated(batch: DataFrame, runs: DataFrame, curated: CuratedTable, batch_id: int) -> None:
    lines = in_range_lines(batch, runs)
    batch_runs = batch.select(F.col("run_id").alias("RunId")).distinct()
    curated.merge(lines, batch_runs, f"stream-{batch_id:09d}")


def run_landing_stream(spark: SparkSession, landing_dir: str, state: StreamState,
                       download_runs: DataFrame, universe: DataFrame,
                       keep_stats: tuple[str, ...] | bool = True, keep_curated: bool = True,
                       files_per_trigger: int | None = None,
                       after_batch=None) -> None:
    """Process every file currently in ``landing_dir`` and stop (available-now trigger).

    Run it again later, or with a continuous trigger, to pick up new files;
    the checkpoint makes each file count exactly once. ``keep_stats`` names the
    statistics that the caller's view reads (True: all of ``STATS``). ``after_batch``
    is called with each micro-batch and its id after the merge.
    """
    curated = CuratedTable(spark, state.path("curated"))
    stats = STATS if keep_stats is True else keep_stats or ()

    def handle(batch: DataFrame, batch_id: int) -> None:
        if keep_curated:
            # reads the files a few times, which costs less than keeping all columns in memory
            merge_into_curated(batch, download_runs, curated, batch_id)
        if len(stats) > 1 or after_batch is not None:
            batch = batch.persist()
        try:
            if "file_stats" in stats:
                record_file_stats(batch, state, batch_id)
            if "date_lines" in stats:
                record_date_lines(batch, state, batch_id)
            if "landed_counts" in stats:
                record_landed_counts(batch, download_runs, universe, state, batch_id)
            if after_batch is not None:
                after_batch(batch, batch_id)
        finally:
            batch.unpersist()

    query = (read_landing_stream(spark, landing_dir, files_per_trigger).writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", state.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All committed batch partitions of a per-batch statistics table."""
    try:
        return spark.read.parquet(path).drop("batch")
    except Exception as exc:  # no batch written yet reads as empty
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def touched_series(batch: DataFrame, runs: DataFrame, universe: DataFrame) -> DataFrame:
    """In-range lines of universe stocks or the benchmark in a micro-batch (Ticker, Date)."""
    return cleaning.of_priced_series(in_range_lines(batch, runs), universe).select("Ticker", "Date")
