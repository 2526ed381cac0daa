"""Keys for rows that have none of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered_copies(rows: DataFrame, text: str, key: str) -> DataFrame:
    """Replace ``text`` by ``key``: the text, a colon, and a number among the rows with that text, from 1.

    Rows with equal text must be equal in all columns. They are counted in each input partition, and the
    partitions' counts are numbered on, so a very common text is one row for each partition until it is
    expanded, in as many tasks.
    """
    counts = rows.withColumn("_part", F.spark_partition_id()).groupBy(*rows.columns, "_part").agg(F.count(F.lit(1)).alias("_n"))
    placed = counts.withColumn("_upto", F.sum("_n").over(Window.partitionBy(text).orderBy("_part"))).repartition(text, "_part")
    numbered = placed.withColumn("_number", F.explode(F.sequence(F.col("_upto") - F.col("_n") + 1, "_upto")))
    return numbered.withColumn(key, F.concat_ws(":", text, "_number")).drop("_part", "_n", "_upto", "_number", *([] if text == key else [text]))
