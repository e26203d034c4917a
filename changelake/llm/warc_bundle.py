"""Web archives (WARC 1.1) in seekable Zstandard bundles.

A bundle groups records into independent Zstandard frames of about ``FRAME_BYTES``
and ends with a seek table in a skippable frame, so plain Zstandard tools still
unpack it whole. An index maps each record to its bundle, frame and the offset
inside the unpacked frame; a reader unpacks only the frames it needs.

Records with equal payloads are stored once: the one with the largest id is a
``response``, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.llm.scratch import saved
from changelake.llm.shared_files import create, open_file
from changelake.session import work_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
#: Shorter payloads are stored in every record.
SHARED_BYTES = 1000
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_NAMES = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the URL name space of RFC 4122


def record_uri(record_id: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMES, f'page:{record_id}')}>"


def record_bytes(record_id: object, url: str | None, payload: bytes, sha1: str, refers_to: object, date: str) -> bytes:
    """One WARC record; with `refers_to`, a revisit without the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_uri(record_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    head.append(f"WARC-Payload-Digest: sha1:{sha1}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_uri(refers_to)}", f"X-Refers-To-Page: {refers_to}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of the record that begins at `at`."""
    fields = lambda raw: dict(line.split(": ", 1) for line in raw.decode().split("\r\n")[1:])
    end = data.index(b"\r\n\r\n", at)
    warc = fields(data[at:end])
    block = data[end + 4 : end + 4 + int(warc["Content-Length"])]
    head, _, payload = block.partition(b"\r\n\r\n")
    return warc, fields(head), payload


class _Bundle:
    """A bundle being written; memory holds one frame, or one record if that is longer."""

    def __init__(self, folder: str):
        self.path, self.file = create(folder, "bundle")
        self.frames: list[tuple[int, int]] = []
        self.parts: list[bytes] = []
        self.held = self.size = 0

    def add(self, record: bytes) -> tuple[int, int]:
        if self.held and self.held + len(record) > FRAME_BYTES:
            self.end_frame()
        place = len(self.frames), self.held
        self.parts.append(record)
        self.held += len(record)
        return place

    def end_frame(self) -> None:
        if self.held:
            data = zstandard.ZstdCompressor(level=3).compress(b"".join(self.parts))
            self.file.write(data)
            self.frames.append((len(data), self.held))
            self.size += len(data)
            self.parts, self.held = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()


def _seek_table(file) -> list[tuple[int, int]]:
    """(start, length) of every frame."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    file.seek(size - 9 - 8 * count)
    table, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        table.append((at, packed))
        at += packed
    return table


def _with_references(pages: DataFrame) -> DataFrame:
    digest = F.struct(F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("n"))
    marked = pages.withColumn("digest", digest)
    kept = marked.where(F.col("digest.n") >= SHARED_BYTES).groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("c")).where("c > 1").select("digest", "kept")
    joined = marked.join(kept, "digest", "left")
    # a page without an id cannot be told from the kept one, so it keeps its payload
    refers = F.when(F.col("id") != F.col("kept"), F.col("kept"))
    return joined.select("id", "url", "payload", F.col("digest.sha1").alias("sha1"), refers.alias("refers_to"))


def write_bundles(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page below `folder`; returns the index: id, path, frame, place.

    A null payload is stored as empty and a null URL leaves the field out. Pages that repeat an
    id get a record each. The tables hold no fetch time, so `date` stands in every record.
    Other columns of `pages` are not read.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    pages = _with_references(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            places = []
            for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "sha1", "refers_to")), strict=True):
                if bundle is None or bundle.size > BUNDLE_BYTES:
                    if bundle:
                        bundle.close()
                    bundle = _Bundle(folder)
                places.append((bundle.path, *bundle.add(record_bytes(*(x.as_py() for x in row), date))))
            if places:
                paths, frames, at = zip(*places, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(paths), pa.array(frames, pa.int64()), pa.array(at, pa.int64())], names=["id", "path", "frame", "place"])
        if bundle:
            bundle.close()

    fields = [("path", T.StringType()), ("frame", T.LongType()), ("place", T.LongType())]
    schema = T.StructType([T.StructField("id", pages.schema["id"].dataType), *(T.StructField(*f) for f in fields)])
    return saved(pages.mapInArrow(run, schema), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """The indexed records: page_id, url, record_type, refers_to, payload_digest, payload_bytes and payload.

    A revisit has no payload; its digest and size are those of the full one.
    """
    kind = index.schema["id"].dataType
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    kinds = [kind, T.StringType(), T.StringType(), T.StringType(), T.StringType(), T.LongType(), T.BinaryType()]
    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds, strict=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = frame = None
        for batch in batches:
            rows, held = [], 0
            for record, where, number, place in zip(*(batch.column(c).to_pylist() for c in ("id", "path", "frame", "place")), strict=True):
                if where != path:
                    path, frame, file = where, None, open_file(where)
                    table = _seek_table(file)
                if number != frame:
                    frame = number
                    file.seek(table[frame][0])
                    data = zstandard.ZstdDecompressor().decompress(file.read(table[frame][1]))
                warc, http, payload = parse_record(data, place)
                revisit = warc["WARC-Type"] == "revisit"
                sha1 = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                if not revisit and hashlib.sha1(payload).hexdigest() != sha1:
                    raise ValueError(f"record {warc['WARC-Record-ID']} of {path} is damaged")
                rows.append((record, warc.get("WARC-Target-URI"), warc["WARC-Type"], warc.get("X-Refers-To-Page"), sha1, int(http["Content-Length"]), None if revisit else payload))
                held += len(payload)
                if held > 1 << 23:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)), schema=arrow)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)), schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    # as many tasks as bundles: left to the size of the index, Spark would merge the reads of many bundles into one
    bundles = index.select("path").distinct().count()
    ordered = index.repartitionByRange(max(1, bundles), "path", "frame").sortWithinPartitions("path", "frame", "place")
    return ordered.mapInArrow(run, schema).withColumn("refers_to", F.col("refers_to").cast(kind))


def bundle_folder(spark) -> str:
    """A new folder for one run's bundles, in the store that the cluster shares."""
    return work_dir(spark, "warc-bundles")
