"""Reading a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import use_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the dataset folder ``root``."""
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
