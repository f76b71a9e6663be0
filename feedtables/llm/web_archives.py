"""Web archives (WARC) of pages, normalised so that every record can be read by itself.

Writers that compress a whole file as one gzip stream leave archives in which nothing can be found
without inflating all before it.  The normaliser inflates each such stream once, writes every record
as a gzip member of its own, and leaves an index of the members' offsets beside the archive.

Archives of other writers can be normalised and indexed too, whatever their record ids and HTTP headers.

Archives are written with Spark's text writer and read as binary files, so they can lie in any
store that Spark reaches, and a lost task writes its file again.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.session import staging_path

#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT = 1000
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNK = 1 << 20
#: Compression of the members; higher levels save little on pages of a few kilobytes.
LEVEL = 4
INDEX = "file string, offset bigint, length bigint, record_id string, page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to_id string, refers_to bigint"
PAGE_ID = "<urn:page:"


def write_whole_files(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files that are each one gzip stream.

    Of equal payloads of ``LEAST_REVISIT`` bytes or more, that with the largest page_id is a response
    and the others are revisits of it, without a payload.  A null html is an empty payload; line ends
    in a url are dropped, and a null url leaves its header out.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    copies = pages.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    # Written first, so that Spark knows its size: few copies are sent to the pages, many are joined by shuffling.
    held = staging_path(pages.sparkSession, "copies")
    copies.where("n > 1").select("digest", "last").write.parquet(held)
    copies = pages.sparkSession.read.schema("digest string, last bigint").parquet(held)
    revisit = F.col("last").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("last"))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), "size"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "last", F.lit(">"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    records = pages.join(copies, "digest", "left").select(F.concat(head, F.lit(RECORD_END), block).alias("value"))
    records.write.option("compression", "gzip").option("lineSep", RECORD_END).text(path)


def _inflated(content) -> Iterator[tuple[bytes, int]]:
    """The bytes of a gzip file in pieces, and how much of the file is done when a member ends, else -1."""
    view, at = memoryview(content), 0
    while at < len(view):
        stream = zlib.decompressobj(31)
        while not stream.eof and at < len(view):
            piece = stream.decompress(view[at : at + CHUNK])
            at = min(at + CHUNK, len(view)) - len(stream.unused_data)
            yield piece, at if stream.eof else -1
        if not stream.eof:
            raise ValueError("the gzip stream ends within a member")


def records(content) -> Iterator[tuple[dict[str, str], bytes, bytes, int]]:
    """Each record of a compressed archive: its headers (names in lower case), its block, all its bytes, and the file's offset behind it if a member ends there."""
    held, end = bytearray(), -1
    for piece, end in _inflated(content):
        held += piece
        while (head := held.find(b"\r\n\r\n")) >= 0:
            lines = held[:head].decode(errors="replace").split("\r\n")
            named = (line.partition(":") for line in lines[1:] if ":" in line)
            fields = {name.strip().lower(): value.strip() for name, _, value in named}
            size = head + 4 + int(fields["content-length"])
            if len(held) < size + 4:
                break
            record = bytes(held[: size + 4])
            del held[: size + 4]
            yield fields, record[head + 4 : size], record, end if not held else -1
    if held.strip():
        raise ValueError("the archive ends within a record")


def _page(name: str | None) -> int | None:
    """The page that a record id names; ids of other writers name none."""
    number = (name or "").removeprefix(PAGE_ID).removesuffix(">")
    return int(number) if (name or "").startswith(PAGE_ID) and number else None


def _hex_digest(digest: str | None) -> str | None:
    """A SHA-1 digest header as bare hexadecimal text; many writers use base 32.  Other digests give None."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def describe(fields: dict[str, str], block: bytes) -> dict:
    """What the index says of a record, apart from its place.

    The payload of an HTTP response is what follows its header; of other records it is the whole block.  A revisit
    has none, so its size and digest are those that its headers give, or null.
    """
    revisit = fields["warc-type"] == "revisit"
    payload = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
    size = fields.get("x-payload-length")
    return {
        "record_id": fields.get("warc-record-id"), "page_id": _page(fields.get("warc-record-id")),
        "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
        "payload_bytes": (int(size) if size else None) if revisit else len(payload),
        "payload_digest": _hex_digest(fields.get("warc-payload-digest")) if revisit else hashlib.sha1(payload).hexdigest(),
        "refers_to_id": fields.get("warc-refers-to"), "refers_to": _page(fields.get("warc-refers-to")),
    }


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def normalise(spark: SparkSession, whole: str, path: str) -> None:
    """Rewrite the archives in folder ``whole`` into ``path``, each record as its own gzip member."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                members: list[bytes] = []
                for _, _, record, _ in records(content.as_buffer()):
                    packer = zlib.compressobj(LEVEL, wbits=31)
                    member = packer.compress(record) + packer.flush()
                    if member[-1]:  # 16 MB or more: an empty member makes the last byte 0
                        member += zlib.compress(b"", wbits=31)
                    members.append(member[:-1])
                    if len(members) == 500:
                        yield pa.record_batch({"value": pa.array(members, pa.binary())})
                        members = []
                yield pa.record_batch({"value": pa.array(members, pa.binary())})

    # A member ends with its size, whose last byte is 0 below 16 MB.  The writer ends every value with that byte.
    members = _files(spark, whole).mapInArrow(rewrite, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def index_members(spark: SparkSession, path: str) -> DataFrame:
    """Where each record of a normalised archive begins, and what it holds by its own bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, offset = [], 0
                for fields, block, _, end in records(content.as_buffer()):
                    rows.append({"file": file, "offset": offset, "length": end - offset, **describe(fields, block)})
                    offset = end
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(c, pa.int64() if kind == "bigint" else pa.string()) for c, kind in map(str.split, INDEX.split(", "))])
    return _files(spark, path).mapInArrow(read, INDEX)


def read_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record, from the bytes that its index entry points to."""
    fields, block, _, _ = next(records(content))
    return fields, block


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` as a normalised archive under ``path`` and return its index, which lies beside it.

    ``path`` gets three folders: ``whole`` (the files as first written), ``records`` and ``index``.  Every
    row has its record, repeated rows too; no pages give an empty index.  Other columns are not kept.
    """
    spark = pages.sparkSession
    write_whole_files(pages, f"{path}/whole")
    normalise(spark, f"{path}/whole", f"{path}/records")
    index_members(spark, f"{path}/records").write.parquet(f"{path}/index")
    return spark.read.schema(INDEX).parquet(f"{path}/index")


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every page, as read back from an archive of all pages: its payload and whether it repeats another's."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    index = archive_pages(pages, staging_path(spark, "archive"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file", "offset", "length")
