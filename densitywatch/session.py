"""Session-level helpers: where jobs keep durable intermediate tables, and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a table may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000

def work_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate tables and streaming progress.

    This is the cluster's ``spark.checkpoint.dir``. When it is unset and Spark
    runs in local mode, a fresh folder under the system temporary directory is
    created and registered as the checkpoint folder; on a cluster an unset
    setting is an error, because a machine-local folder would not survive the
    loss of that machine.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    local_dir = tempfile.mkdtemp(prefix="densitywatch-")
    spark.sparkContext.setCheckpointDir(local_dir)
    spark.conf.set("spark.checkpoint.dir", local_dir)
    return spark.conf.get("spark.checkpoint.dir").rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that its path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work root for one run of a job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def bounded_collect(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> list:
    """Rows of a result whose size is bounded by the request, never row-level data; more than ``limit`` fails.

    The bound holds by construction (one row per group, cut or candidate), so
    a plain collect is used; a limit would make Spark scan partitions in
    several incremental jobs.
    """
    rows = df.collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows in a per-group result, got more")
    return rows


def small_table(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Compute a small per-group result once and keep it as a local table.

    Used for results whose size is bounded by the request (one row per run,
    per cut or per candidate threshold), never for row-level data: more than
    ``limit`` rows is an error. Later plans read the local copy instead of
    re-deriving it, which keeps them shallow.
    """
    rows = bounded_collect(df, limit)
    local = df.sparkSession.createDataFrame(rows, df.schema)
    local._bounded_rows = rows
    return local


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read it back.

    This cuts the lineage: later passes neither recompute the work before it
    nor depend on shuffle files of executors that may be lost. Unlike
    ``DataFrame.checkpoint``, which runs its input twice (once for the action,
    once to write), this is a single job, and later reads are columnar scans
    with column pruning and filter pushdown.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def attach(df: DataFrame, small, keys, columns=None) -> DataFrame:
    """Add the columns of a small per-group table to the rows of their group (inner-join semantics).

    ``small`` is a DataFrame or ``(schema, rows)`` with one row per value of
    ``keys``, at most ``BROADCAST_ROW_LIMIT`` rows. With no keys the single
    row is embedded in the plan as literal values, so no join runs; with keys
    the table is broadcast to a hash join, its size checked beforehand.
    """
    keys = list(keys)
    if isinstance(small, DataFrame):
        schema = small.schema
        rows = getattr(small, "_bounded_rows", None)
        if rows is None:
            rows = bounded_collect(small)
    else:
        schema, rows = small
        if len(rows) > BROADCAST_ROW_LIMIT:
            raise ValueError(f"expected at most {BROADCAST_ROW_LIMIT} rows in a per-group table")
    cols = [c for c in (columns or schema.names) if c not in keys]
    types = {f.name: f.dataType for f in schema.fields}
    if keys:
        rows = [tuple(r[n] for n in schema.names) if isinstance(r, dict) else r for r in rows]
        table = df.sparkSession.createDataFrame(rows, schema).select(*keys, *cols)
        return df.join(F.broadcast(table), keys)
    if not rows:
        return df.filter(F.lit(False)).select("*", *[F.lit(None).cast(types[c]).alias(c) for c in cols])
    r = rows[0]
    if not isinstance(r, dict):
        r = r.asDict() if hasattr(r, "asDict") else dict(zip(schema.names, r))
    return df.select("*", *[F.lit(r[c]).cast(types[c]).alias(c) for c in cols])
