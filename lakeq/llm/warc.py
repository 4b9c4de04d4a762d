"""Publish web pages as WARC archives whose records can be read one by one.

An archive that is one long gzip stream must be inflated from its start to
reach any record.  ``normalise_archives`` inflates each such file once, in a
single pass with bounded memory, writes every record as a gzip member of its
own, and puts an index of offsets beside it.  ``read_records`` then seeks.

``write_archives`` stores a payload once: of pages with equal payloads, the one
with the largest id is the response and the others are revisits of it.

Defined results: a NULL page is an empty payload; pages that repeat the
largest id are all responses; a NULL id is written without a number and read
back as NULL, and is a response only where all ids of its payload are NULL;
further columns of the pages are ignored; an empty table gives archives
without records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from uuid import uuid4

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeq.llm.common import materialise, text_of
from lakeq.session import run_folder

END = b"\r\n\r\n"
CHUNK = 1 << 20
INDEX = "offset long, length long, type string, record_id string, archive string"
RECORDS = "record_id string, type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32: five hexadecimal digits make four base32 digits."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, i * 5 + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``html`` as archives, each one gzip stream, into a new folder."""
    payload = text_of("html")
    page = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "").alias("url"), payload.alias("payload"),
                        base32_sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    holders = materialise(page.where(F.col("size") >= least_revisit_bytes).groupBy(F.col("digest").alias("of"))
                          .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1"), "payload-holders")
    owned = page.join(holders, F.col("digest") == F.col("of"), "left")
    # NULL when no other page has the payload, or all that have it lack an id.
    revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("payload")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn("holder")), line(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"))
    # The text writer ends each record with the two line ends that the format asks for.
    (owned.select(head.alias("head"), http.alias("http"))
     .select(F.concat("head", F.lit("Content-Length: "), F.octet_length("http").cast("string"), F.lit("\r\n\r\n"), "http"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").text(folder))


class _Inflated:
    """Sequential reads from a gzip stream of one or many members."""

    def __init__(self, source: BinaryIO) -> None:
        self.source, self.held, self.inflate = source, b"", zlib.decompressobj(31)

    def _more(self) -> bool:
        data = self.inflate.unconsumed_tail or self.inflate.unused_data or self.source.read(CHUNK)
        if not data:
            return False
        if self.inflate.eof:
            self.inflate = zlib.decompressobj(31)
        self.held += self.inflate.decompress(data, CHUNK)
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Everything up to and with the next ``mark``, or None at the end."""
        while mark not in self.held:
            if not self._more():
                if self.held.strip():
                    raise ValueError("the archive ends within a record")
                return None
        head, _, self.held = self.held.partition(mark)
        return head + mark

    def take(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes, in pieces."""
        while n:
            if not self.held and not self._more():
                raise ValueError("the archive ends within a record")
            piece, self.held = self.held[:n], self.held[n:]
            n -= len(piece)
            yield piece


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:]) if k}


def split_members(source: BinaryIO, sink: BinaryIO) -> Iterator[dict]:
    """Copy each record of ``source`` to ``sink`` as a gzip member; yields its place and what it is."""
    stream, offset = _Inflated(source), 0
    while (head := stream.until(END)) is not None:
        fields = _headers(head)
        member, length = zlib.compressobj(6, zlib.DEFLATED, 31), 0
        for piece in chain([head], stream.take(int(fields["content-length"]) + len(END))):
            length += sink.write(member.compress(piece))
        length += sink.write(member.flush())
        yield {"offset": offset, "length": length, "type": fields.get("warc-type"), "record_id": fields.get("warc-record-id")}
        offset += length


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it (``file:/a`` as well as ``file:///a``)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri if ":" in uri else f"file://{uri}"))


def normalise_file(source: str, target: str) -> tuple[str, int]:
    """Rewrite one archive into the folder ``target``; returns its new name and its number of records."""
    store, place = _open(source)
    out, folder = _open(target)
    out.create_dir(folder, recursive=True)
    name = f"{folder}/{re.sub(r'([.]txt|[.]warc)?[.]gz$', '', place.rpartition('/')[2])}.warc.gz"
    partial = f"{name}.{uuid4().hex}.partial"  # no ending that readers of archives or indexes look for
    with (store.open_input_stream(place, compression=None) as a,
          out.open_output_stream(partial, compression=None) as b,
          out.open_output_stream(f"{partial}-index") as index):
        n = 0
        for n, record in enumerate(split_members(a, b), 1):
            index.write(json.dumps(record | {"archive": name}).encode() + b"\n")
    out.move(partial, name)
    out.move(f"{partial}-index", f"{name}.idx")
    return name, n


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every ``.gz`` archive of a folder with one member per record; returns the offset index.

    Each archive gets a neighbour with the ending ``.idx``, one JSON line per
    record.  Both appear under their final name only when complete, so a task
    that is repeated replaces its own files with the same content.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                yield pd.DataFrame([normalise_file(path, target)], columns=["archive", "records"])

    materialise(files.mapInPandas(run, "archive string, records long"), "archives")
    return read_index(spark, target)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index of normalised archives."""
    return spark.read.schema(INDEX).option("pathGlobFilter", "*.idx").json(folder)


def parse_record(data: bytes) -> dict:
    """Fields and payload of one inflated record."""
    head, _, body = data.partition(END)
    fields = _headers(head)
    http, _, payload = body[:int(fields["content-length"])].partition(END)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    size = int(_headers(http).get("content-length", len(payload)))
    if fields["warc-type"] == "response":
        size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest and found != digest:
            raise ValueError(f"payload of {fields.get('warc-record-id')} doesn't match its digest")
        digest = found
    return {"record_id": fields.get("warc-record-id"), "type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": size, "payload": payload}


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that the rows of an index point to, each by a seek into its archive."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = _open(folder)[0]
        for batch in batches:
            for archive, rows in batch.groupby("archive"):
                with store.open_input_file(archive) as source:
                    held: list[dict] = []
                    for row in rows.itertuples():
                        source.seek(row.offset)
                        held.append(parse_record(zlib.decompress(source.read(row.length), 31)))
                        if len(held) >= 200 or len(held[-1]["payload"]) > CHUNK:
                            yield pd.DataFrame(held)
                            held = []
                    if held:
                        yield pd.DataFrame(held)

    return index.mapInPandas(run, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives, make these seekable, and read every record back."""
    folder = run_folder(spark, "pages")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{folder}/streams")
    records = read_records(normalise_archives(spark, f"{folder}/streams", f"{folder}/archives"), folder)
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, '<urn:page:(.*)>', 1) AS BIGINT)")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))
