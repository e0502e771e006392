"""WARC archives: write pages as records, and normalise archives that were compressed as a whole.

Spark writes each part of the archive as one gzip stream, from which no single
record can be read.  The normaliser inflates each stream once, rewrites every
record as a gzip member of its own, and lists the members in an offset index,
so that readers can go straight to a record.

A payload that several pages share is stored once, by the page with the
smallest id; the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.llm.storage import file_system, new_folder, stored
from warpscore.sources.tables import read_table

_END = b"\r\n\r\n"
_READ = 1 << 20
_PAGE = "urn:page:"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary ``data`` in upper-case base32."""
    digest = F.sha1(data)

    def letters(group: Column) -> Column:
        # Five hex digits are 20 bits, four letters.
        bits = F.conv(F.substring(digest, group * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.concat(*[F.substring(F.lit(_BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)])

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), letters), "")


def record_texts(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", smallest_shared: int = 0) -> DataFrame:
    """One WARC record per row of ``page_id``, ``url`` and ``html``, as text in column ``value``.

    Payloads of at least ``smallest_shared`` bytes are stored once.  Rows that
    repeat the id of the page that stores a payload store it too.  A null html
    is an empty payload; line breaks in a url are escaped; ``date`` is written
    as the time of capture.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("bytes"), base32_sha1(payload.cast("binary")).alias("digest")
    )
    first = rows.where(F.col("bytes") >= smallest_shared).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    joined = rows.join(first, "digest", "left")
    again = F.coalesce(F.col("first_id") < F.col("page_id"), F.lit(False)) & (F.col("bytes") >= smallest_shared)
    status = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    block = F.when(again, status).otherwise(F.concat(status, "payload"))
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    field = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value.cast("string"))
    head = F.concat(
        F.lit("WARC/1.1"), field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        F.coalesce(field("WARC-Record-ID", F.concat(F.lit(f"<{_PAGE}"), F.col("page_id").cast("string"), F.lit(">"))), F.lit("")),
        field("WARC-Date", F.lit(date)), F.coalesce(field("WARC-Target-URI", address), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), field("WARC-Payload-Length", F.col("bytes")),
        F.when(again, F.concat(field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                               field("WARC-Refers-To", F.concat(F.lit(f"<{_PAGE}"), F.col("first_id").cast("string"), F.lit(">"))))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")), field("Content-Length", F.octet_length(block)),
    )
    return joined.select(F.concat(head, F.lit(_END.decode()), block).alias("value"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write record texts as WARC files, each one gzip stream."""
    records.write.option("lineSep", _END.decode()).option("compression", "gzip").text(folder)


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(header fields, whole record)`` from the inflated bytes of a WARC file; holds one record at a time."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            if (chunk := next(chunks, None)) is None:
                return False
            held.extend(chunk)
        return True

    while fill(1):
        at = 0
        while (end := held.find(_END, at)) < 0:
            at = max(0, len(held) - 3)
            if not fill(len(held) + 1):
                raise ValueError("the archive ends within a record's header")
        lines = held[:end].decode().split("\r\n")[1:]
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        size = end + 2 * len(_END) + int(fields["content-length"])
        if not fill(size):
            raise ValueError("the archive ends within a record")
        yield fields, bytes(held[:size])
        del held[:size]


def inflated(file) -> Iterator[bytes]:
    """The content of a gzip file, also one of several members, piece by piece."""
    stream = zlib.decompressobj(31)
    while data := file.read(_READ):
        while data:
            yield stream.decompress(data)
            data = stream.unused_data
            if data:
                stream = zlib.decompressobj(31)


def normalize_archives(spark: SparkSession, source: str, folder: str, level: int = 3) -> DataFrame:
    """Rewrite every archive in ``source`` record by record; returns the offset index.

    The index has a row per record: ``path``, ``offset`` and ``length`` of its
    gzip member, ``record_id`` and ``type``, and is written beside the archives.
    A retried task writes a file of another name; only indexed files count.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                reader, name = file_system(path)
                writer, root = file_system(folder)
                writer.create_dir(root, recursive=True)
                target, offset, rows = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with reader.open_input_file(name) as old, writer.open_output_stream(f"{root}/{target}", compression=None) as new:
                    for fields, record in split_records(inflated(old)):
                        member = gzip.compress(record, level, mtime=0)
                        new.write(member)
                        rows.append((f"{folder}/{target}", offset, len(member), fields.get("warc-record-id"), fields["warc-type"]))
                        offset += len(member)
                yield pd.DataFrame(rows, columns=["path", "offset", "length", "record_id", "type"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    spread = files.repartition(max(1, files.count()), "path")
    return stored(spread.mapInPandas(rewrite, "path string, offset long, length long, record_id string, type string"), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """What the indexed members hold, one row per record, with payloads checked against their digests."""

    def page(name: str | None) -> int | None:
        return int(name.strip("<>").removeprefix(_PAGE)) if name else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, members in batch.groupby("path"):
                system, name = file_system(path)
                with system.open_input_file(name) as file:
                    for offset, length in zip(members["offset"], members["length"]):
                        file.seek(offset)
                        (fields, record), = split_records(iter([gzip.decompress(file.read(length))]))
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        if fields["warc-type"] == "response":
                            payload = record[: -len(_END)].split(_END, 2)[2]
                            if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                                raise ValueError(f"the payload at {offset} of {path} does not match its digest")
                        rows.append((page(fields.get("warc-record-id")), int(fields["warc-payload-length"]), digest, fields["warc-type"], page(fields.get("warc-refers-to"))))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]).astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.select("path", "offset", "length").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, normalise the archives, and report each record as read back through the index."""
    whole = new_folder(spark, "warc-whole")
    write_archives(record_texts(read_table(spark, data_dir, "pages")), whole)
    return read_records(normalize_archives(spark, whole, new_folder(spark, "warc")))
