"""Result tables: partitioned Parquet sinks that replace whole partitions atomically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Dynamic partition overwrite stages the output and moves each partition
    into place when the job commits, so readers never see a half-written
    partition and rewriting a partition replaces it instead of adding to it.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a whole Parquet table at ``path`` (replacing it)."""
    df.write.mode("overwrite").parquet(path)
