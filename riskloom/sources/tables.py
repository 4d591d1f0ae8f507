"""Explicit schemas and readers for the four input tables.

Every reader names its schema, so a file whose types drift fails loudly
instead of being silently re-inferred, and Parquet pruning/pushdown still
applies to the columns a job actually uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_BARS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DOWNLOAD_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_kind", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("range_start", T.DateType()),
    T.StructField("range_end", T.DateType()),
    T.StructField("requested", T.ArrayType(T.StringType())),
])

UNIVERSE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("sector", T.StringType()),
])

COMPANY_NAMES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
])

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")


def nan_to_null(c: Column) -> Column:
    """NaN means 'no value' in landed files; Spark sorts NaN above every number."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


@dataclass(frozen=True)
class Tables:
    """The four input tables of one data folder, read lazily."""

    price_bars: DataFrame
    download_runs: DataFrame
    universe: DataFrame
    company_names: DataFrame


def _read(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed bar lines with NaN prices turned into nulls on read."""
    raw = _read(spark, base_dir, "price_bars", PRICE_BARS_SCHEMA)
    return raw.withColumns({c: nan_to_null(F.col(c)) for c in PRICE_COLUMNS})


def read_raw_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed bar lines exactly as stored, NaN kept (for audits that count NaN)."""
    return _read(spark, base_dir, "price_bars", PRICE_BARS_SCHEMA)


def read_download_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "download_runs", DOWNLOAD_RUNS_SCHEMA)


def read_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "universe", UNIVERSE_SCHEMA)


def read_company_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "company_names", COMPANY_NAMES_SCHEMA)


def read_tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(
        price_bars=read_price_bars(spark, base_dir),
        download_runs=read_download_runs(spark, base_dir),
        universe=read_universe(spark, base_dir),
        company_names=read_company_names(spark, base_dir),
    )
