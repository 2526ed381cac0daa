"""A content-addressed store of web records in WARC form.

Payload bytes are kept once under their SHA-256 digest and checked against it when they are read;
the exact header of every record is kept beside them. Joining both gives the records back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from densitywatch.llm.corpus import read_corpus
from densitywatch.session import new_work_dir

# Shorter payloads are not worth a reference: each such record is a full response.
LEAST_REVISIT_BYTES = 100
END = "\r\n"


def header_field(name: str) -> Column:
    """The value of a field in column ``header``, null if the header lacks it."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", body: str = "html", date: str | None = None) -> None:
    """Write one record for each page below ``path``: tables ``headers`` and ``payloads``.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes, the one with the
    smallest id is the response and the others are revisits that refer to it. A null body is an
    empty payload, a null URL an empty field; rows that repeat the smallest id are responses too.
    ``date`` (UTC, ``2026-03-01T00:00:00Z``) defaults to the present.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    bodies = pages.select(
        F.col(page_id).alias("id"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(body).cast("binary"), F.lit(b"")).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    bodies.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{path}/payloads")

    records = bodies.select("id", "url", "digest", F.octet_length("payload").alias("size"))
    firsts = records.groupBy("digest").agg(F.min("id").alias("first"))
    records = records.join(firsts, "digest")
    again = (F.col("size") >= LEAST_REVISIT_BYTES) & F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(END))
    header = F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.when(again, line("WARC-Refers-To", F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.when(again, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.lit("sha256:"), F.col("digest")),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(again, 0).otherwise(F.col("size")).cast("string")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")),
        F.lit(END),
    )
    records.select("id", "digest", header.alias("header")).write.option("compression", "zstd").parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ``id``, ``header``, ``digest`` and the full ``payload``, revisits included.

    Reading fails if a payload no longer has the digest it is stored under.
    """
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload: "), F.col("digest"))).cast("binary")
    )
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", intact.alias("payload"))
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest")


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write records as plain WARC files, a revisit without its payload."""
    block = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    # Each WARC record ends with two line ends, which the writer adds.
    record = F.concat(F.col("header").cast("binary"), block).cast("string")
    records.select(record.alias("value")).write.option("lineSep", END * 2).text(path)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archive back and describe each record."""
    pages = read_corpus(spark, tables_dir, "pages")
    path = new_work_dir(spark, "warc")
    write_archive(pages, path)
    refers_to = F.regexp_extract(header_field("WARC-Refers-To"), "<urn:page:(.*)>", 1)
    return read_archive(spark, path).select(
        F.col("id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.regexp_replace(header_field("WARC-Payload-Digest"), "^sha256:", "").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        refers_to.cast(pages.schema["page_id"].dataType).alias("refers_to"),
    )
