"""Web archives without repeated payloads.

Of pages with equal payloads one is archived as a response, the others as revisit
records that refer to it. Only headers (page, digest and length) are shuffled to
find repeats. Archives are written and read by Spark, so they may lie in any
store. Each record is compressed on its own, as readers that jump to a record expect.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.session import ensure_checkpoint_dir, ship_package

_END = "\r\n"
_MEMBER_BYTES = 1 << 23
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Tables of more rows are joined instead of sent to every executor.
BROADCAST_ROWS = 100_000


def _record_id(page_id: Column, digest: Column) -> Column:
    key = F.md5(F.concat_ws(" ", F.coalesce(page_id.cast("string"), F.lit("none")), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _fields(**fields: Column | str) -> Column:
    """Header lines; those whose value is null are left out."""
    lines = []
    for name, value in fields.items():
        value = F.lit(value) if isinstance(value, str) else F.regexp_replace(value.cast("string"), r"[\r\n]+", "%0A")
        lines.append(F.concat(F.lit(name.replace("_", "-") + ": "), value, F.lit(_END)))
    return F.concat_ws("", *lines)


def find_repeats(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """The digests that several payloads of at least ``least_bytes`` share, with the largest page_id among them."""
    return (
        pages.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .select("digest", "original")
    )


def _members(records: pd.Series) -> pd.Series:
    """Each record as a gzip member without its last byte, which is 0 as long as a member holds less than 16 MB.

    A longer record takes several members, so that this holds for the last one.
    """
    return records.map(
        lambda record: b"".join(gzip.compress(record[k : k + _MEMBER_BYTES], 6, mtime=0) for k in range(0, len(record), _MEMBER_BYTES))[:-1]
    )


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, records_per_file: int = 50_000) -> None:
    """Write a WARC record for every row of ``pages`` (page_id, url, html) to gzipped archives in the new folder ``path``.

    Null pages have an empty payload, null ids and addresses leave out their header
    field. Rows that share the largest page_id of a payload are all responses.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    ship_package(pages.sparkSession)
    payload = F.coalesce(pages["html"], F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    repeats = find_repeats(hashed, least_bytes).checkpoint()
    if repeats.count() <= BROADCAST_ROWS:
        repeats = F.broadcast(repeats)
    known = hashed.join(repeats, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.col("original").isNotNull())
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}"),
        _fields(Content_Type="text/html; charset=utf-8", Content_Length=F.col("bytes")),
        F.lit(_END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    header = _fields(
        WARC_Type=F.when(revisit, "revisit").otherwise("response"),
        WARC_Record_ID=_record_id(F.col("page_id"), F.col("digest")),
        WARC_Date=F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        WARC_Target_URI=F.col("url"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
        WARC_Refers_To=F.when(revisit, _record_id(F.col("original"), F.col("digest"))),
        WARC_Profile=F.when(revisit, _PROFILE),
        Page_ID=F.col("page_id"),
        Content_Type="application/http; msgtype=response",
        Content_Length=F.octet_length(block),
    )
    record = F.concat(F.lit(f"WARC/1.1{_END}"), header, F.lit(_END), block, F.lit(_END * 2)).cast("binary")
    # The text writer copies bytes as they are; its line end is the last byte of each member.
    members = known.select(F.pandas_udf(_members, "binary")(record).cast("string"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path, compression="none")


def _records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive: header fields in lower case, and the block."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            continue
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, archive.read(int(fields.get("content-length", 0)))


def read_archives(spark: SparkSession, path: str, rows_at_once: int = 500) -> DataFrame:
    """Every record of the archives in ``path``: its headers and, of responses, the payload."""
    ship_package(spark)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["record_id", "record_type", "refers_to_record", "page_id", "url", "payload"]
        for batch in batches:
            for content in batch["content"]:
                stream = io.BytesIO(content)
                rows = []
                for fields, block in _records(gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream):
                    kind = fields.get("warc-type")
                    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                    page = fields.get("page-id")
                    row = (fields.get("warc-record-id"), kind, fields.get("warc-refers-to"), page, fields.get("warc-target-uri"), payload)
                    rows.append(row)
                    if len(rows) >= rows_at_once:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    schema = "record_id string, record_type string, refers_to_record string, page_id string, url string, payload binary"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(parse, schema).withColumn("page_id", F.col("page_id").cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each record with the length and SHA-1 of its full payload; revisits take them from the response they refer to."""
    measured = records.select(
        "record_id",
        "record_type",
        "refers_to_record",
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    ).checkpoint()
    revisits = measured.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    originals = measured.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
        F.max("payload_digest").alias("payload_digest"),
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = measured.where("record_type != 'revisit'").withColumn("refers_to", F.lit(None).cast("long"))
    return responses.select(columns).unionByName(revisits.join(originals, "refers_to_record", "left").select(columns))
