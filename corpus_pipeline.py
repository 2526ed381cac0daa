"""Turn raw documents into training tokens, stage by stage.

Every stage takes the documents that the one before kept, works on all of them, and is written down
as a Parquet table before the next one starts, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from densitywatch.llm import bpe, decontaminate, quality, secrets, similar
from densitywatch.llm.corpus import read_corpus, unused_name
from densitywatch.session import checkpointed


def packed(docs: DataFrame) -> tuple[DataFrame, list]:
    """The texts with all other columns in one, so that new columns replace none of them; and the columns to restore."""
    other = [c for c in docs.columns if c != "text"]
    return docs.select(F.struct(*other).alias("packed"), "text"), [F.col("text" if c == "text" else f"packed.`{c}`") for c in docs.columns]


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the quality rules or are unlike their language and source. Rows alike in all columns are judged alike."""
    row, key = F.xxhash64("doc_id", "text", "lang", "source"), unused_name(docs, "row_key")
    judged = quality.judge(docs.select(row.alias(key), "text", "lang", "source"))
    rejected = judged.where(~F.col("kept")).select(key)
    return docs.withColumn(key, row).join(rejected, key, "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group. Rows count one by one, also where ids repeat or are missing."""
    key = unused_name(docs, "row_key")
    rows = checkpointed(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    classes = similar.near_duplicates(rows, key).join(rows.select(key, "doc_id"), key)
    first = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", key)).alias("first")).select(f"first.{key}")
    return rows.join(first, key, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    texts, columns = packed(docs)
    judged = decontaminate.judge(texts, read_corpus(spark, tables_dir, "benchmark"))
    return judged.where(~F.col("contaminated")).select(*columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    texts, columns = packed(docs)
    masked = secrets.mask_secrets(secrets.find_secrets(texts)).select(*columns)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them again."""
    coded = bpe.encode_texts(docs, bpe.load_vocabulary(spark), decoded="text")
    return coded.select("doc_id", "lang", "source", "text", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
