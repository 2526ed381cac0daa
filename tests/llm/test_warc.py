"""Archives must give every record back exactly, and store each payload once."""

import glob
import hashlib

import pytest

from densitywatch.llm import warc

LONG = "<p>é</p>" * 30
# Pages made up for the test.
PAGES = [
    (5, "http://a/5", LONG), (2, "http://a/2", LONG), (9, None, LONG), (1, "http://a/1", "short"), (3, "u\r\nWARC-Type: x", "short"),
    (4, "", None), (6, "http://a/6", ""), (7, "http://a/7", LONG + "\r\n\r\n!"), (8, "http://a/8", "x" * 100), (10, "http://a/10", "x" * 100), (11, "", "y" * 99), (12, "", "y" * 99),
]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    warc.write_archive(pages, f"{tmp_path}/a")
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == len({h or "" for _, _, h in PAGES})
    records = warc.read_archive(spark, f"{tmp_path}/a").withColumn("kind", warc.header_field("WARC-Type"))
    found = {r.id: r for r in records.withColumn("refers", warc.header_field("WARC-Refers-To")).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        same = min(i for i, _, h in PAGES if (h or "").encode() == payload)
        again = len(payload) >= 100 and same != page_id
        row = found[page_id]
        assert bytes(row.payload) == payload and row.digest == hashlib.sha256(payload).hexdigest()
        assert (row.kind, row.refers) == (("revisit", f"<urn:page:{same}>") if again else ("response", None))

    warc.write_warc_files(records, f"{tmp_path}/files")
    rest, seen = b"".join(open(f, "rb").read() for f in glob.glob(f"{tmp_path}/files/part-*")), 0
    while rest:
        header, _, rest = rest.partition(b"\r\n\r\n")
        size = int(header.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert header.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
        rest, seen = rest[size + 4 :], seen + 1
    assert seen == len(PAGES)


def test_repeated_ids_nulls_and_no_pages(spark, tmp_path):
    rows = [(1, "u", LONG), (1, "u", LONG), (None, "u", LONG), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/b")
    kinds = warc.read_archive(spark, f"{tmp_path}/b").select(warc.header_field("WARC-Type").alias("k")).collect()
    assert sorted(r.k for r in kinds) == ["response", "response", "response", "revisit"]
    warc.write_archive(pages.limit(0), f"{tmp_path}/c")
    assert warc.read_archive(spark, f"{tmp_path}/c").count() == 0


def test_damage_is_noticed(spark, tmp_path):
    damaged = spark.createDataFrame([("00", b"x")], "digest string, payload binary")
    damaged.write.parquet(f"{tmp_path}/d/payloads")
    spark.createDataFrame([(1, "00", "h")], "id long, digest string, header string").write.parquet(f"{tmp_path}/d/headers")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, f"{tmp_path}/d").collect()
