"""Readers of the corpus tables and small helpers that the text jobs share."""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space that separates words: the space and the control characters tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``pages``, ``benchmark``) of ``tables_dir``, with the columns its file has."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def text_or_empty(column: str) -> Column:
    """The text column with nulls read as empty texts."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name


# Rows that a worker turns into Python objects at a time; Arrow batches can hold many long texts.
SLICE = 500


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | T.StructType) -> DataFrame:
    """Apply ``function`` to slices of at most ``SLICE`` rows; it returns any number of rows with ``schema``."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                yield function(batch.slice(start, SLICE))

    return df.mapInArrow(run, schema)
