"""Readers for the stored raw inputs of the study.

Every reader takes the folder holding the Parquet tables; nothing here
names a particular data location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RELEASE_PAGES = "release_pages"
PRICE_FILES = "price_files"
ETF_PRICE_FILES = "etf_price_files"
OVERNIGHT_RATES = "overnight_rates"
INDEX_BENCHMARKS = "index_benchmarks"
PORTFOLIO_CONFIGS = "portfolio_configs"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def release_pages(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, RELEASE_PAGES)


def price_files(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, PRICE_FILES)


def etf_price_files(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, ETF_PRICE_FILES)


def overnight_rates(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, OVERNIGHT_RATES)


def index_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, INDEX_BENCHMARKS)


def portfolio_configs(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, PORTFOLIO_CONFIGS)


def spread(df: DataFrame, key: str) -> DataFrame:
    """A stored table whose rows are costly to work on, dealt out to all cores
    if it lies in fewer files than there are cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if len(df.inputFiles()) < cores else df
