"""Web archives: writing pages as WARC records, and making archives readable at any record.

An archive that was compressed as one stream can only be read from its start. The
normaliser inflates such a stream once, rewrites every record as a gzip member of its
own, and writes an index of the members' places beside it. Archives lie in the folder
that the cluster shares. Each attempt at a task writes to names of its own, and only the
names that a finished task returns are used.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from factorpanel.llm.storage import shared_folder, stored

CHUNK = 1 << 20
GZIP = 16 + zlib.MAX_WBITS
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    path = re.sub(r"^file:/(?!//)", "file:///", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """A WARC record of a page: a response, or a revisit without payload if it refers to another page."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": captured, "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    block = HTTP % len(payload)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def fields_of(record: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields of a record, and its block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def inflated(source: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file, chunk by chunk, of whatever members it has."""
    inflate = zlib.decompressobj(GZIP)
    while data := source.read(CHUNK):
        while data:
            yield inflate.decompress(data, CHUNK)
            data = inflate.unconsumed_tail
            if inflate.eof:
                data, inflate = inflate.unused_data, zlib.decompressobj(GZIP)


def records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Cuts a stream of WARC records; only the record at hand is held."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while (head := held.find(b"\r\n\r\n")) >= 0:
            length = re.search(rb"\r\ncontent-length: *(\d+)", held[:head], re.IGNORECASE)
            end = head + 4 + int(length[1]) + 4
            if len(held) < end:
                break
            yield bytes(held[:end])
            del held[:end]
    if held:
        raise ValueError("the archive ends within a record")


def normalise(archive: str, target: str) -> str:
    """Rewrites an archive with a member per record. Returns the path of its index.

    The index has a JSON line per record: its offset and length in the target, and its id.
    """
    system, path = located(archive)
    _, out = located(target)
    with system.open_input_stream(path, compression=None) as source, \
            system.open_output_stream(out, compression=None) as members, \
            system.open_output_stream(out + ".index", compression=None) as index:
        offset = 0
        for content in records(inflated(source)):
            deflate = zlib.compressobj(6, zlib.DEFLATED, GZIP)
            member = deflate.compress(content) + deflate.flush()
            members.write(member)
            name = fields_of(content)[0]["WARC-Record-ID"]
            index.write(json.dumps({"offset": offset, "length": len(member), "id": name}).encode() + b"\n")
            offset += len(member)
    return target + ".index"


def indexed(index: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record of a normalised archive, found by its index."""
    system, path = located(index)
    with system.open_input_stream(path, compression=None) as lines:
        places = [json.loads(line) for line in lines.read().splitlines()]
    with system.open_input_file(path.removesuffix(".index")) as members:
        for place in places:
            members.seek(place["offset"])
            yield fields_of(zlib.decompress(members.read(place["length"]), GZIP))


def _write(folder: str, captured: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        system, path = located(archive)
        system.create_dir(path.rpartition("/")[0])
        deflate, count = zlib.compressobj(1, zlib.DEFLATED, GZIP), 0
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page, url, html, refers in zip(*batch.columns):
                    html = (html.as_py() or "").encode()
                    out.write(deflate.compress(record(page.as_py(), url.as_py(), html, refers.as_py(), captured)))
                    count += 1
            out.write(deflate.flush())
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([archive])], ["archive"])
    return write


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column(0).to_pylist():
            target = f"{archive.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.records.warc.gz"
            yield pa.RecordBatch.from_arrays([pa.array([normalise(archive, target)])], ["index"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    for batch in batches:
        for index in batch.column(0).to_pylist():
            rows = []
            for fields, block in indexed(index):
                page, other = (re.search(r"<urn:page:(\d+|-\d+)>", fields.get(f, "")) for f in ("WARC-Record-ID", "WARC-Refers-To"))
                length = re.search(rb"\r\nContent-Length: (\d+)", block)
                rows.append({
                    "page_id": int(page[1]) if page else None, "url": fields.get("WARC-Target-URI"),
                    "payload_bytes": int(length[1]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                    "record_type": fields["WARC-Type"], "refers_to": int(other[1]) if other else None})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                (n, pa.int64() if n in ("page_id", "payload_bytes", "refers_to") else pa.string()) for n in names]))


def write_archives(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) below ``folder`` as normalised archives.

    Returns the path of each archive's index. Of pages with equal payloads of at least
    ``least_bytes`` that with the smallest page_id is a response, and the others are
    revisits that refer to it. A null html is an empty payload. Rows with the same id and
    payload are all responses; so is a row with a null id if no equal one has an id.
    ``captured`` is the records' date. Further columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    copied = first.where("copies > 1").select("digest", "first_id")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")) & (F.octet_length("html") >= least_bytes), F.col("first_id"))
    rows = pages.join(copied, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))
    archives = stored(rows.mapInArrow(_write(folder, captured), "archive string"), "archives")
    count = max(archives.count(), 1)
    return stored(archives.repartition(count).mapInArrow(_normalise, "index string"), "indexes")


def read_archives(indexes: DataFrame) -> DataFrame:
    """A row per record of normalised archives: page_id, url, payload_bytes, payload_digest, record_type, refers_to."""
    return indexes.repartition(max(indexes.count(), 1)).mapInArrow(
        _read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived(pages: DataFrame) -> DataFrame:
    """Writes ``pages`` as archives to a new shared folder, and reads them back."""
    return read_archives(write_archives(pages, shared_folder(pages.sparkSession, "warc")))
