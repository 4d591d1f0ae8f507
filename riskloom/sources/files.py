"""Writers and readers for the files the refresh chain produces.

Every output is written with overwrite semantics, so a rerun replaces what
an earlier run left. Landed lines are written as one folder per ticker
(dynamic partition overwrite replaces only the tickers being written).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.cleaning import LANDED_COLUMNS

FILE_TICKER = "file_ticker"

# CSV options that keep text exactly as it is: no trimming of leading or
# trailing spaces, UTF-8, and nulls written as \N; empty strings are written
# quoted (Spark's default), so they read back as empty strings, not nulls.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "quoteAll": "false",
    "escapeQuotes": "true",
    "dateFormat": "yyyy-MM-dd",
}


def write_by_ticker(lines: DataFrame, path: str, fmt: str = "parquet", replace_all: bool = False) -> None:
    """One folder per ticker, named by the ticker with '^' removed.

    ``fmt`` is "parquet" (typed, the default) or "csv" (header row, text
    kept exactly). Rerunning replaces only the tickers being written, or with
    ``replace_all`` every ticker, so that those no longer delivered go.
    """
    # rebalance lets adaptive execution split a heavy ticker's folder over
    # several writers and merge small ones, unlike repartition by ticker
    if set(LANDED_COLUMNS) <= set(lines.columns):
        lines = lines.select(*LANDED_COLUMNS)
    writer = (lines.withColumn(FILE_TICKER, F.translate("Ticker", "^", "")).hint("rebalance", FILE_TICKER)
              .write.mode("overwrite").option("partitionOverwriteMode", "static" if replace_all else "dynamic")
              .partitionBy(FILE_TICKER))
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)


LANDED_SCHEMA = T.StructType([
    T.StructField("RunId", T.LongType()), T.StructField("FileName", T.StringType()),
    T.StructField("LineNo", T.LongType()), T.StructField("Ticker", T.StringType()),
    T.StructField("Date", T.DateType()), T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()), T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()), T.StructField("AdjClose", T.DoubleType()),
    T.StructField("Volume", T.LongType()), T.StructField("LoadedAt", T.TimestampType()),
])


def scan_price_csv(spark: SparkSession, path: str, tickers: list[str]) -> DataFrame:
    """Read the per-ticker CSV folders of ``tickers``; a missing folder is an error.

    Paths are listed explicitly, so Spark fails on a ticker that never landed
    instead of silently returning fewer series; the schema is fixed.
    """
    folders = [f"{path.rstrip('/')}/{FILE_TICKER}={t.replace('^', '')}" for t in tickers]
    return (spark.read.schema(LANDED_SCHEMA).options(**CSV_OPTIONS)
            .option("mode", "FAILFAST").csv(folders))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines written by ``write_by_ticker``, in their original columns."""
    return spark.read.parquet(path).select(*LANDED_COLUMNS)


# Vendor files: one CSV per ticker, lines in the order in which they count.
VENDOR_COLUMNS = {"Date": "Date", "Open": "Open", "High": "High", "Low": "Low", "Close": "Close",
                  "AdjClose": "Adj Close", "Volume": "Volume", "Ticker": "Ticker"}
VENDOR_SCHEMA = T.StructType([
    T.StructField(VENDOR_COLUMNS[f.name], f.dataType) for name in VENDOR_COLUMNS for f in LANDED_SCHEMA.fields if f.name == name])
VENDOR_OPTIONS = {**CSV_OPTIONS, "nullValue": ""}


def _file_of(ticker: F.Column) -> F.Column:
    return F.concat(F.translate(ticker, "^", ""), F.lit(".csv"))


def write_ticker_files(lines: DataFrame, path: str) -> None:
    """One CSV file with a header per ticker, named by the ticker without '^', newest delivery first.

    A ticker's lines are written by one task, as a single file needs. Spark
    names files itself, so each is renamed afterwards: one metadata operation a
    ticker.
    """
    spark = lines.sparkSession
    named = lines.select(*(F.col(own).alias(name) for own, name in VENDOR_COLUMNS.items()), "LoadedAt", "RunId", "LineNo",
                         _file_of(F.col("Ticker")).alias(FILE_TICKER))
    ordered = named.repartition(FILE_TICKER).sortWithinPartitions(
        FILE_TICKER, F.desc("LoadedAt"), F.desc("RunId"), "LineNo").drop("LoadedAt", "RunId", "LineNo")
    parts = f"{path.rstrip('/')}/_parts"  # hidden from readers
    ordered.write.partitionBy(FILE_TICKER).options(**VENDOR_OPTIONS).csv(parts)
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    system = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for part in system.globStatus(hadoop(f"{parts}/{FILE_TICKER}=*/part-*")):
        file_name = part.getPath().getParent().getName().split("=", 1)[1]
        system.rename(part.getPath(), hadoop(f"{path.rstrip('/')}/{file_name}"))


def scan_ticker_files(spark: SparkSession, path: str, tickers: DataFrame) -> DataFrame:
    """Lines of the files of ``tickers`` (column Ticker) with ``Seq``, their order within a file.

    A missing file is an error that names its ticker. A line's place is that of
    its block in the file and its number among the lines Spark reads from that
    block, so it holds however files are split and in whatever order they are read.
    """
    landed = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).select(
        F.col("_metadata.file_name").alias("file"))
    missing = tickers.select("Ticker", _file_of(F.col("Ticker")).alias("file")).join(landed, "file", "left_anti")
    first = missing.agg(F.min("Ticker")).first()[0]
    if first is not None:
        raise FileNotFoundError(f"no price file for {first}")
    lines = (spark.read.schema(VENDOR_SCHEMA).options(**VENDOR_OPTIONS).option("mode", "FAILFAST")
             .option("pathGlobFilter", "*.csv").csv(path))
    placed = lines.select(*(F.col(f"`{name}`").alias(own) for own, name in VENDOR_COLUMNS.items()), F.struct(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("Seq"))
    return placed.join(tickers.select("Ticker"), "Ticker", "left_semi")


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def finished_writes(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` whose write has committed, sorted. None if there is no such folder yet."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    found = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(hadoop(f"{path.rstrip('/')}/*/_SUCCESS"))
    return sorted(marker.getPath().getParent().getName() for marker in found or [])


def written_partitions(spark: SparkSession, path: str, *columns: str) -> set[tuple[int, ...]]:
    """The values of the number ``columns`` by which a table was partitioned, one tuple per folder."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    folders = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        hadoop("/".join([path.rstrip("/"), *(f"{column}=*" for column in columns)])))
    names = [folder.getPath().toString().split("/")[-len(columns):] for folder in folders or []]
    return {tuple(int(part.split("=", 1)[1]) for part in name) for name in names}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
