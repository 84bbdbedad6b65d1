"""A WARC archive that stores each payload once and keeps the record headers apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.sources.workspace import Workspace, save

# A payload of fewer bytes is repeated in full instead of being referred to.
LEAST_SHARED = 100
RECORD_ID = "urn:web-page:"
# Stands before each page, so that readers find the HTTP message that they expect of a response.
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value) -> F.Column:
    """One header line; nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                  url_col: str = "url", payload_col: str = "html") -> None:
    """Write a record for each page to the new folder ``path``.

    ``path/payloads(digest, payload)`` holds the bytes of each distinct payload
    once, by SHA-256. ``path/headers(page_id, digest, header)`` holds each
    record's header block as it stands in a WARC file, for a response with the head of its HTTP message. Of equal payloads of at
    least ``LEAST_SHARED`` bytes the one with the smallest id becomes a response
    and the others revisit it. A null payload is empty; repeated rows get a record
    each; line breaks in a URL are percent-encoded.
    """
    work = Workspace(pages.sparkSession, "warc")
    body = F.coalesce(F.encode(F.col(payload_col), "UTF-8"), F.lit(b""))
    given = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), body.alias("payload"))
    facts = work.write("facts", given.select("page_id", "url", F.sha2("payload", 256).alias("digest"),
                                             F.octet_length("payload").cast("long").alias("bytes")))
    first = work.write("first", facts.groupBy("digest").agg(F.min("page_id").alias("first_id")))

    # The join runs on ids, which are spread evenly however often a payload repeats. Its keys are never null, so
    # that repeated rows can be dropped where the join leaves them, without moving the payloads again.
    owner = lambda id_: F.coalesce(F.col(id_).cast("string"), F.lit("")).alias("owner")
    save(given.select(owner("page_id"), F.sha2("payload", 256).alias("digest"), "payload")
         .join(first.select(owner("first_id"), "digest"), ["owner", "digest"])
         .dropDuplicates(["owner", "digest"]).select("digest", "payload"), f"{path}/payloads", compression="zstd")

    revisit = (F.col("bytes") >= LEAST_SHARED) & (F.col("page_id") > F.col("first_id"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.col("page_id"), F.lit(">"))),
        _line("WARC-Date", F.lit(captured)), _line("WARC-Target-URI", url),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Profile", F.when(revisit, PROFILE)),
        _line("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{RECORD_ID}"), F.col("first_id"), F.lit(">")))),
        _line("Content-Type", F.when(~revisit, "application/http; msgtype=response")),
        _line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes") + len(HTTP_HEAD)).cast("string")),
        F.lit("\r\n"), F.when(revisit, "").otherwise(HTTP_HEAD))
    save(facts.join(first, "digest").select("page_id", "digest", header.alias("header")), f"{path}/headers",
         compression="zstd")
    work.remove("facts")
    work.remove("first")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, header, payload, record`` of every record in an archive.

    ``record`` holds the bytes of the WARC record: its header, its block (none
    for a revisit) and the closing line breaks. ``payload`` is the full payload,
    which a revisit takes from the record that it refers to. Bytes that don't
    match their digest raise an error.
    """
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    headers = spark.read.schema("page_id long, digest string, header string").parquet(f"{path}/headers")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
    block = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return (headers.join(payloads.withColumn("payload", sound), "digest")
            .select("page_id", "header", "payload",
                    F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")).alias("record")))


def header_field(name: str) -> F.Column:
    """The value of a field in the column ``header``; null where the field is missing."""
    found = F.regexp_extract("header", rf"\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)
