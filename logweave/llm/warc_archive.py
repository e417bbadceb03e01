"""Content-addressed web archive: each payload is stored once, record headers apart.

An archive is a folder with two Parquet tables.  ``headers`` has one row per
record with its exact WARC header block, the fields that readers ask for, and
the SHA-256 address of its payload;
``payloads`` has the bytes of each address once, compressed.  Reading joins the
two, checks every payload against its address and puts the original records
together again.

Of the records with one payload of at least ``REVISIT_BYTES`` bytes, the one
with the largest id is written as ``response`` and the others as ``revisit``
that refer to it.  A null payload is empty; a record without an id is never
referred to unless all copies lack one; repeated rows make repeated records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import text_slices
from logweave.session import fresh_folder
from logweave.sources.tables import read_table

REVISIT_BYTES = 1000
SLICE_BYTES = 8_000_000
LINE_END = "\r\n"
FIELDS = ("record_type", "url", "page_id", "refers_to")


def _addressed(pages: DataFrame, with_payload: bool) -> DataFrame:
    """(page_id, url, size, address[, packed]) of each page; ``packed`` is the compressed payload."""
    schema = "page_id long, url string, size long, address binary" + ", packed binary" * with_payload

    def address(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for part in text_slices(batches, "html", SLICE_BYTES):
            payloads = [t.encode() for t in part.column("html").to_pylist()]
            columns = [part.column("page_id"), part.column("url"), pa.array([*map(len, payloads)], pa.int64()),
                       pa.array([hashlib.sha256(p).digest() for p in payloads], pa.binary())]
            if with_payload:
                columns.append(pa.array([*map(packer.compress, payloads)], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, schema.replace(",", "").split()[::2])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(address, schema)


def _header_line(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line breaks in the value are escaped."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(LINE_END)), F.lit(""))


def _urn(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write the records of ``pages`` (page_id, url, html) as a new archive in ``folder``."""
    kept = _addressed(pages, True).groupBy("address").agg(F.first("packed").alias("packed"))
    kept.write.option("compression", "none").parquet(f"{folder}/payloads")

    records = _addressed(pages, False)
    holders = records.where(F.col("size") >= REVISIT_BYTES).groupBy("address").agg(F.max("page_id").alias("holder"))
    records = records.join(holders, "address", "left")
    revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    records = (records.withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
               .withColumn("refers_to", F.when(revisit, F.col("holder"))))
    header = F.concat(
        F.lit("WARC/1.1" + LINE_END),
        _header_line("WARC-Type", F.col("record_type")),
        _header_line("WARC-Record-ID", _urn("page_id")),
        _header_line("WARC-Refers-To", _urn("refers_to")),
        _header_line("WARC-Target-URI", F.col("url")),
        _header_line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header_line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.lower(F.hex("address")))),
        _header_line("Content-Type", F.lit("text/html; charset=utf-8")),
        _header_line("Content-Length", F.when(F.col("record_type") == "revisit", F.lit(0)).otherwise(F.col("size")).cast("string")))
    records.select("address", header.alias("header"), *FIELDS).write.option("compression", "zstd").parquet(f"{folder}/headers")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive with their payloads: header, payload, payload_digest (SHA-1), record_type, url, page_id and refers_to.

    Fails if a stored payload does not have the digest that it is filed under.
    """
    joined = spark.read.parquet(f"{folder}/headers").join(spark.read.parquet(f"{folder}/payloads"), "address")

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                payloads = [*map(reader.decompress, part.column("packed").to_pylist())]
                for payload, address in zip(payloads, part.column("address").to_pylist()):
                    if hashlib.sha256(payload).digest() != address:
                        raise ValueError(f"damaged payload {address.hex()}")
                yield pa.RecordBatch.from_arrays(
                    [part.column("header"), pa.array(payloads, pa.binary()), pa.array([hashlib.sha1(p).hexdigest() for p in payloads]),
                     *(part.column(c) for c in FIELDS)],
                    ["header", "payload", "payload_digest", *FIELDS])

    return joined.select("header", "packed", "address", *FIELDS).mapInArrow(
        unpack, "header string, payload binary, payload_digest string, record_type string, url string, page_id long, refers_to long")


def export_warc(records: DataFrame, path: str) -> None:
    """Write records as standard WARC files: header, empty line, payload (none for a revisit), two line ends."""
    block = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    records.select(F.concat("header", F.lit(LINE_END), block).alias("record")).write.option("lineSep", 2 * LINE_END).text(path)


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table in the shared folder, read it back and describe every record."""
    archive = fresh_folder(spark, "web-archive")
    write_archive(read_table(spark, folder, "pages"), archive)
    return read_records(spark, archive).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
