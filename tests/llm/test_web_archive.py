"""An archive gives back every page."""

import base64
import hashlib

import pytest

from depotflow.llm.web_archive import read_records, rebuild_records, write_archive

PAGES = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "b", None), (4, "c\r\nWARC-Type: x", ""), (5, "d", "x" * 300_000), (9, "e", "<p>é</p>"), (9, "e", "<p>é</p>")]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, sha256 string")
    write_archive(pages.repartition(3), f"{tmp_path}/a")
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == 3
    html = {i: (h or "").encode() for i, _, h in PAGES}
    first = {1: 9, 2: 9, 3: 4}
    rows = read_records(spark, f"{tmp_path}/a").collect()
    assert sorted(r["page_id"] for r in rows) == sorted(p[0] for p in PAGES)
    for row in rows:
        payload = html[row["page_id"]]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), digest)
        assert (row["record_type"], row["refers_to"]) == (("revisit", first[row["page_id"]]) if row["page_id"] in first else ("response", None))
    for row in rebuild_records(spark, f"{tmp_path}/a").collect():
        header, _, rest = bytes(row["record"]).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: ")
        assert rest == (b"" if row["page_id"] in first else html[row["page_id"]]) + b"\r\n\r\n"
        assert bytes(row["payload"]) == html[row["page_id"]]


def test_damage_is_found(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_archive(pages, f"{tmp_path}/a")
    stored = spark.read.parquet(f"{tmp_path}/a/payloads")
    stored.selectExpr("sha256", "concat(payload, cast('!' as binary)) as payload").write.parquet(f"{tmp_path}/b/payloads")
    spark.read.parquet(f"{tmp_path}/a/records").write.parquet(f"{tmp_path}/b/records")
    with pytest.raises(Exception, match="damaged"):
        read_records(spark, f"{tmp_path}/b").collect()


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/a")
    assert read_records(spark, f"{tmp_path}/a").collect() == []


def test_pages_without_an_id_revisit_those_with_one(spark, tmp_path):
    pages = [(None, "a", "same"), (4, "b", "same"), (None, "c", "other"), (None, "d", "other")]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/a")
    rows = {r["url"]: (r["record_type"], r["refers_to"]) for r in read_records(spark, f"{tmp_path}/a").collect()}
    assert rows == {"a": ("revisit", 4), "b": ("response", None), "c": ("response", None), "d": ("response", None)}
