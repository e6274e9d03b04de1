"""Archives of web pages that store equal payloads once.

An archive is a folder of two tables. `payloads` holds the bytes of each distinct payload under their
SHA-256 digest; `records` holds the exact WARC header of every record and the digest of its payload.
Joining the two gives back the records as a WARC file has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n"
_DATE = "1970-01-01T00:00:00Z"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in base 32: each five hexadecimal digits are four characters."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, first, 5), 16, 32), 4, "0") for first in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.format_string("<urn:page:%s>", page_id.cast("string"))


def write_archive(pages: DataFrame, folder: str, date: str = _DATE) -> None:
    """Write a record for every page to an archive in the new `folder`.

    The payload is the html in UTF-8; null counts as empty. Of pages with equal payloads, the one with the
    largest page_id is a response, and the others, those without a page_id too, are revisits that refer to it.
    Rows repeated with that page_id are all responses, as are all rows if none has a page_id. Pages without url have no WARC-Target-URI. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    rows.groupBy("sha256").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{folder}/payloads")

    described = rows.select("page_id", "url", "sha256", F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    responses = described.groupBy("sha256").agg(F.max("page_id").alias("response"))
    revisits = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_END))
    header = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.coalesce(F.col("page_id").cast("string"), F.lit("none")))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisits, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", _record_id(F.col("response"))))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisits, 0).otherwise(F.col("bytes")).cast("string")),
        F.lit(_END))
    described.join(responses, "sha256").select("page_id", "url", header.alias("header"), "sha256").write.option(
        "compression", "zstd").parquet(f"{folder}/records")


def rebuild_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: page_id, url, record, payload.

    `record` has the bytes of header, payload and end as they stand in a WARC file. A revisit has no payload of its
    own there; `payload` is then that of the response it refers to. The reading fails if a payload is missing or
    differs from its SHA-256 digest.
    """
    stored = spark.read.parquet(f"{folder}/payloads").select("sha256", F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(
        F.raise_error(F.format_string("payload %s is damaged", "sha256")).cast("binary")).alias("payload"))
    found = spark.read.parquet(f"{folder}/records").join(stored, "sha256", "left").withColumn("payload", F.coalesce(
        "payload", F.raise_error(F.format_string("payload %s is missing", "sha256")).cast("binary")))
    own = F.when(F.col("header").contains(f"{_END}WARC-Type: revisit{_END}"), F.lit(b"")).otherwise(F.col("payload"))
    return found.select("page_id", "url", F.concat(F.col("header").cast("binary"), own, F.lit(_END * 2).cast("binary")).alias("record"), "payload")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """What the rebuilt records of an archive say: page_id, url, payload_bytes, payload_digest, record_type, refers_to.

    Length and digest are those of the full payload, also for revisits.
    """
    records = rebuild_records(spark, folder).withColumn("header", F.concat(F.substring_index(F.col("record").cast("string"), _END * 2, 1), F.lit(_END)))
    field = lambda name: F.regexp_extract("header", rf"\r\n{name}: (.*)\r\n", 1)
    return records.select(
        "page_id", "url", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        F.nullif(F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1), F.lit("")).cast("long").alias("refers_to"))
