"""Content-addressed web archive (WARC 1.1).

Payload bytes are stored once for each SHA-256 digest.  Record headers are kept apart,
byte for byte, with the digest of their payload.  Joining the two gives the original
records back; every payload read is checked against its digest.
"""

from __future__ import annotations

import base64

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BREAK = "\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@F.pandas_udf(StringType())
def base32_of_hex(digest: pd.Series) -> pd.Series:
    """Upper-case base32, the form WARC files give digests in."""
    return digest.map(lambda x: base64.b32encode(bytes.fromhex(x)).decode())


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header(date: str) -> Column:
    """A record's header and, since its payload is stored apart, its HTTP head."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(BREAK))
    revisit = F.col("first_id").isNotNull()
    # A line break inside an address would end the header line.
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    length = F.lit(len(HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    return F.concat(
        F.lit(f"WARC/1.1{BREAK}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", address), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_of_hex(F.col("sha1")))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)),
                                 line("WARC-Refers-To", _record_id(F.col("first_id"))))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", length.cast("string")), F.lit(BREAK + HTTP_HEAD))


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0,
                  date: str = "2025-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) in a new ``folder``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest
    page_id becomes a response and the others revisit it; all smaller ones are responses.
    A null html is an empty payload, a null url leaves its header line out.  Repeated rows
    get records of their own.
    """
    spark = pages.sparkSession
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", body.alias("payload")).withColumns(
        {"sha256": F.sha2("payload", 256), "sha1": F.sha1("payload"),
         "payload_bytes": F.octet_length("payload").cast("long")})
    # Equal digests mean equal bytes, so any copy will do; copies meet on the map side.
    (hashed.groupBy("sha256").agg(F.first("payload").alias("payload"), F.min("page_id").alias("first_id"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))
    firsts = spark.read.parquet(f"{folder}/payloads").select("sha256", "first_id")
    again = (F.col("payload_bytes") >= min_bytes) & (F.col("page_id") != F.col("first_id"))
    (hashed.drop("payload").join(firsts, "sha256")
     .withColumn("first_id", F.when(again, F.col("first_id")))
     .select("sha256", _header(date).alias("header"))
     .write.option("compression", "zstd").parquet(f"{folder}/headers"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: its header, its ``payload`` (a revisit gets the one it refers to),
    the fields of its header, and ``record``, the bytes of the original WARC record.
    Fails if a payload no longer matches its digest."""
    payloads = spark.read.parquet(f"{folder}/payloads").select("sha256", F.when(
        F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256")))).alias("payload"))
    field = lambda name: F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))
    number = lambda name: F.regexp_extract(F.coalesce(field(name), F.lit("")), r"^<urn:page:(\d+)>$", 1)
    records = spark.read.parquet(f"{folder}/headers").join(payloads, "sha256")
    kind = field("WARC-Type")
    return records.select(
        F.nullif(number("WARC-Record-ID"), F.lit("")).cast("long").alias("page_id"), kind.alias("record_type"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        F.nullif(number("WARC-Refers-To"), F.lit("")).cast("long").alias("refers_to"),
        field("WARC-Target-URI").alias("url"), "header", "payload",
        F.concat(F.encode("header", "UTF-8"), F.when(kind == "response", F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8")),
                 F.encode(F.lit(BREAK * 2), "UTF-8")).alias("record"))
