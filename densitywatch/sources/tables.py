"""Read the input tables of a folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from densitywatch.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
