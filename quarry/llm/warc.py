"""Web archives (WARC 1.1) as a Spark data source, with revisit records for repeated payloads.

Each record is a gzip member of its own whose header states its compressed length (the ``sl`` extra
field), so a reader can inflate the record's headers alone and seek past a payload it does not need.
Members without that field, as other tools write them, are read through. ``.warc`` files without
compression are read by ``Content-Length``.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from quarry.session import new_run_dir
from quarry.sources.tables import read_table

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
          "payload_bytes long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20
BATCH_BYTES = 4 << 20
_GZIP = struct.Struct("<4sIBBH2sHII")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:", path) else (fs.LocalFileSystem(), path)


def encode_record(fields: dict[str, str | None], payload: bytes | None, size: int, date: str) -> bytes:
    """One record as a gzip member. A ``payload`` of None leaves only its HTTP headers (a revisit)."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if fields.get(column) is not None:
            value = re.sub(r"[%\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", fields[column])
            lines.append(f"{header}: <{value}>" if column in ("record_id", "refers_to") else f"{header}: {value}")
    if payload is None:
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    block = http + (payload or b"")
    lines += [f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    raw = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(raw) + deflate.flush()
    total = _GZIP.size + len(body) + 8
    head = _GZIP.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, total, len(raw) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(raw), len(raw) & 0xFFFFFFFF)


def parse_headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the escapes of control characters are undone."""
    fields = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.decode("utf-8", "replace").partition(":")
        value = value.strip()
        if name.lower() in ("warc-record-id", "warc-refers-to"):
            value = value.removeprefix("<").removesuffix(">")
        fields[name.lower()] = re.sub(r"%([01][0-9A-F]|25|7F)", lambda m: chr(int(m[1], 16)), value)
    return fields


class _Stream:
    """Bytes of the records of one file, inflated only as far as they are asked for."""

    def __init__(self, file, gzipped: bool):
        self.file, self.gzipped, self.held, self.inflate, self.next = file, gzipped, b"", None, None

    def start(self) -> bool:
        """Go to the next record; False at the end of the file."""
        if not self.gzipped:
            return bool(self.held) or self._more()
        if self.next is not None:
            self.file.seek(self.next)
            self.held = b""
        at = self.file.tell() - len(self.held)
        while len(self.held) < _GZIP.size and (got := self.file.read(1 << 16)):
            self.held += got
        if not self.held:
            return False
        head = _GZIP.unpack(self.held[:_GZIP.size]) if len(self.held) >= _GZIP.size else None
        self.next = at + head[7] if head and head[0][3] & 4 and head[5] == b"sl" else None
        self.inflate, self.packed, self.held = zlib.decompressobj(31), self.held, b""
        return True

    def _more(self) -> bool:
        if not self.gzipped:
            got = self.file.read(1 << 16)
        else:
            got = b""
            while not got and not self.inflate.eof:
                data = self.inflate.unconsumed_tail or self.packed or self.file.read(1 << 16)
                self.packed = b""
                if not data:
                    raise EOFError("the archive ends within a record")
                got = self.inflate.decompress(data, 1 << 14)
        self.held += got
        return bool(got)

    def until(self, mark: bytes) -> bytes:
        at = self.held.find(mark)
        while at < 0:
            seen = max(0, len(self.held) - len(mark))
            if not self._more():
                raise EOFError("the archive ends within a record's headers")
            at = self.held.find(mark, seen)
        out, self.held = self.held[:at], self.held[at + len(mark):]
        return out

    def take(self, n: int) -> bytes:
        parts, have = [self.held], len(self.held)
        while have < n:
            self.held = b""
            if not self._more():
                raise EOFError("the archive ends within a record")
            parts.append(self.held)
            have += len(self.held)
        whole = b"".join(parts)
        self.held = whole[n:]
        return whole[:n]

    def finish(self, unread: int) -> None:
        """Leave the record, of which ``unread`` bytes were not taken."""
        if not self.gzipped:
            if unread > len(self.held):
                self.file.seek(self.file.tell() + unread - len(self.held))
                self.held = b""
            else:
                self.held = self.held[unread:]
        elif self.next is None:
            while not self.inflate.eof:
                self.held = b""
                self._more()
            self.held = self.inflate.unused_data


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One partition for each archive file; filters on header columns are checked before any payload is read."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.wanted = path, payload, []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], type(f).__name__, f.value))
            else:
                yield f

    def partitions(self):
        store, path = _open(self.path)
        info = store.get_file_info(path)
        files = [info] if info.is_file else store.get_file_info(fs.FileSelector(path, recursive=True))
        prefix = self.path[:len(self.path) - len(path)] if self.path.endswith(path) else ""
        found = [ArchiveFile(prefix + f.path) for f in files
                 if f.is_file and re.search(r"\.warc(\.gz)?$", f.path) and "/_" not in f.path[len(path):]]
        return found or [ArchiveFile("")]

    def _fits(self, row: dict) -> bool:
        return all(row[column] is not None and
                   (row[column].startswith(value) if kind == "StringStartsWith" else
                    row[column] in value if kind == "In" else row[column] == value)
                   for column, kind, value in self.wanted)

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        schema = pa.schema([(c, pa.binary() if c == "payload" else pa.int64() if c == "payload_bytes" else pa.string())
                            for c in [*HEADERS, "payload_bytes", "payload"]])
        store, path = _open(partition.path)
        rows, held = [], 0
        with store.open_input_file(path) as file:
            stream = _Stream(file, path.endswith(".gz"))
            while stream.start():
                fields = parse_headers(stream.until(b"\r\n\r\n"))
                left = int(fields["content-length"])
                row = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
                if self._fits(row):
                    size = left
                    if fields.get("content-type", "").startswith("application/http") and left:
                        head = stream.until(b"\r\n\r\n")
                        left -= len(head) + 4
                        size = int(parse_headers(head).get("content-length", left))
                    row |= {"payload_bytes": size, "payload": None}
                    if self.payload and row["record_type"] != "revisit":
                        row["payload"], left = stream.take(left), 0
                    rows.append(row)
                    held += 500 + len(row["payload"] or b"")
                stream.finish(left + 4)
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files of its own below ``_attempts``; committing the job moves them into place."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        import uuid

        store, path = _open(self.path)
        store.create_dir(f"{path}/_attempts", recursive=True)
        files, out, size = [], None, 0
        try:
            for batch in iterator:
                for row in batch.to_pylist():
                    if out is None or size >= FILE_BYTES:
                        if out:
                            out.close()
                        files.append(f"part-{uuid.uuid4().hex}.warc.gz")
                        out, size = store.open_output_stream(f"{path}/_attempts/{files[-1]}", compression=None), 0
                    size += out.write(encode_record(row, row["payload"], row["payload_bytes"], self.date))
        finally:
            if out:
                out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = _open(self.path)
        store.create_dir(path, recursive=True)
        for name in (f for m in messages if m for f in m.files):
            store.move(f"{path}/_attempts/{name}", f"{path}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, path = _open(self.path)
        for name in (f for m in messages if m for f in m.files):
            store.delete_file(f"{path}/_attempts/{name}")


class WarcSource(DataSource):
    """``spark.read.format("warc")``: options ``path`` and ``payload`` (``false`` reads headers only)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], self.options.get("date", "2024-01-01T00:00:00Z"))


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives below ``path``; a revisit's ``payload`` is null, its size and digest are kept.

    Conditions on record type, id, URI, digest and ``refers_to`` are checked on the headers.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("path", path).option("payload", str(payload).lower()).load()


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Turn ``id, target_uri, payload`` into records; of equal payloads only one is kept.

    Of rows with equal payloads of ``min_bytes`` or more, that with the largest id becomes the response
    and the others revisit it. A null payload counts as empty. Equal ids with equal payloads are all responses.
    """
    sized = pages.select("id", "target_uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    sized = sized.withColumns({"payload_bytes": F.length("payload").cast("long"), "sha1": F.sha1("payload")})
    repeated = (sized.filter(F.col("payload_bytes") >= min_bytes).groupBy(F.col("sha1").alias("same"))
                .agg(F.max("id").alias("original"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"))
    # Small payloads get a key of their own each, so that they spread over all tasks.
    key = F.when(F.col("payload_bytes") >= min_bytes, F.col("sha1")).otherwise(F.col("id").cast("string"))
    joined = sized.withColumn("same", key).join(repeated, "same", "left")
    revisit = F.col("payload_bytes").__ge__(min_bytes) & (F.col("original") != F.col("id"))
    revisit = F.coalesce(revisit, F.lit(False))
    return joined.select(
        F.format_string("urn:page:%d", "id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.concat(F.lit("sha1:"), F.upper("sha1")).alias("payload_digest"),
        F.when(revisit, F.format_string("urn:page:%d", "original")).alias("refers_to"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as ``.warc.gz`` files of up to 256 MB into the new folder ``path``."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").option("path", path).mode("append").save()


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages``, read the archives back and report each page's record."""
    pages = read_table(spark, folder, "pages")
    path = new_run_dir(spark, "page-archives")
    write_archives(mark_revisits(pages.select(F.col("page_id").alias("id"), F.col("url").alias("target_uri"),
                                              F.encode("html", "UTF-8").alias("payload"))), path)
    records = read_archives(spark, path)
    full = F.col("payload").isNotNull()

    def page(column: str):
        return F.substring_index(column, ":", -1).cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.when(full, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(full, F.sha1("payload")).otherwise(F.lower(F.substring_index("payload_digest", ":", -1))).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
