"""A Spark data source for WARC archives.

``register(spark)`` makes ``spark.read.format("warc")`` and ``df.write.format("warc")``
available.  Every record is a gzip member of its own whose extra field ``sl`` holds
its compressed and full length.  The reader inflates the start of a member, looks at
the header, and seeks past records that the pushed-down filters rule out.
"""

from __future__ import annotations

import datetime
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    StringStartsWith, WriterCommitMessage)

from skyweave.llm.tables import stored
from skyweave.session import checkpoint_root

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEAD_BYTES = 4096
ROWS_AT_ONCE = 256
MANIFEST = "_files.json"
LEAST_REVISITED = 100


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let Spark hand filters to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _clean(value: str) -> str:
    """A header value on one line; characters that would break it are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record_bytes(row: dict, date: str) -> bytes:
    """One archive record as a gzip member."""
    payload = row["payload"] or b""
    fields = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{_clean(row['record_id'])}>"),
              ("WARC-Date", date), ("WARC-Target-URI", _clean(row["target_uri"] or "about:blank")),
              ("WARC-Payload-Digest", f"sha256:{row['payload_digest']}"),
              ("WARC-Payload-Length", row["payload_length"])]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if row["record_type"] == "revisit":
        fields += [("WARC-Refers-To", f"<{_clean(row['refers_to'])}>"), ("WARC-Profile", PROFILE)]
    else:
        block += payload
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    full = head.encode() + block + b"\r\n\r\n"
    press = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = press.compress(full) + press.flush()
    size = 24 + len(body) + 8
    lengths = struct.pack("<II", size, len(full)) if max(size, len(full)) < 1 << 32 else bytes(8)
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sH", 12, b"sl", 8) + lengths
            + body + struct.pack("<II", zlib.crc32(full), len(full) & 0xFFFFFFFF))


def parse_head(start: bytes) -> tuple[dict[str, str], int] | None:
    """(header fields by lower-case name, length of the header), or None if it isn't all there."""
    end = start.find(b"\r\n\r\n")
    if end < 0:
        return None
    lines = start[:end].decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, end + 4


def _member_length(start: bytes) -> int:
    """A member's length from its ``sl`` field; 0 if it has none."""
    if len(start) >= 24 and start[3] & 4 and start[12:14] == b"sl":
        return struct.unpack("<I", start[16:20])[0]
    return 0


def read_records(file, wanted, with_payload: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """(header fields, block) of the wanted records of a gzipped archive.

    The header decides before the block is inflated.  A member without a stated
    length is inflated to find its end, some of it at a time.
    """
    size, at = file.size(), 0
    while at < size:
        file.seek(at)
        start = file.read(HEAD_BYTES)
        length, inflate = _member_length(start), zlib.decompressobj(31)
        full = inflate.decompress(start, HEAD_BYTES)
        while (head := parse_head(full)) is None and not inflate.eof:
            more = inflate.unconsumed_tail or file.read(HEAD_BYTES)
            if not more:
                raise ValueError(f"the archive ends within a record at byte {at}")
            full += inflate.decompress(more, HEAD_BYTES)
        fields, begin = head or ({}, 0)
        use = wanted(fields)
        parts = [full[begin:]]
        if use and with_payload or not length:
            while not inflate.eof:
                more = inflate.unconsumed_tail or file.read(1 << 16)
                if not more:
                    raise ValueError(f"the archive ends within a record at byte {at}")
                part = inflate.decompress(more, 1 << 20)
                if use and with_payload:
                    parts.append(part)
            length = file.tell() - at - len(inflate.unused_data)
        if use and fields:
            yield fields, b"".join(parts)[:int(fields["content-length"])] if with_payload else None
        at += length


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str


class WarcReader(DataSourceReader):
    """Reads one archive file per partition."""

    def __init__(self, options):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.filters = []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and f.attribute[0] in HEADERS:
                self.filters.append((type(f).__name__, f.attribute[0], f.value))
            else:
                yield f

    def partitions(self):
        store, folder = fs.FileSystem.from_uri(self.path)
        with store.open_input_stream(f"{folder}/{MANIFEST}") as file:
            return [ArchiveFile(f"{folder}/{name}") for name in json.loads(file.read())] or [ArchiveFile("")]

    def _wanted(self, fields: dict[str, str]) -> bool:
        row = _columns(fields)
        tests = {"EqualTo": lambda a, b: a == b, "In": lambda a, b: a in b,
                 "StringStartsWith": lambda a, b: a is not None and a.startswith(b)}
        return all(tests[test](row[column], value) for test, column, value in self.filters)

    def read(self, partition):
        if not partition.path:
            return
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        store, _ = fs.FileSystem.from_uri(self.path)
        rows = []
        with store.open_input_file(partition.path) as file:
            for fields, block in read_records(file, self._wanted, self.with_payload):
                row = _columns(fields)
                length = fields.get("warc-payload-length")
                row["payload_length"] = int(length) if length else None
                row["payload"] = None
                if block is not None and row["record_type"] == "response":
                    row["payload"] = block.partition(b"\r\n\r\n")[2]
                rows.append(row)
                if len(rows) == ROWS_AT_ONCE:
                    yield _batch(rows, names, kinds)
                    rows = []
        yield _batch(rows, names, kinds)


def _columns(fields: dict[str, str]) -> dict:
    row = {column: fields.get(header) for column, header in HEADERS.items()}
    for column in ("record_id", "refers_to"):
        row[column] = row[column].strip("<>") if row[column] else None
    row["payload_digest"] = row["payload_digest"].partition(":")[2] if row["payload_digest"] else None
    return row


def _batch(rows: list[dict], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive per task; a list of the finished files makes them count."""

    def __init__(self, options):
        self.path = options["path"]
        self.date = options.get("date", datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))

    def write(self, iterator):
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        name = f"records-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/{name}", compression=None) as file:
            for batch in iterator:
                for row in batch.to_pylist():
                    file.write(record_bytes(row, self.date))
        return WrittenFile(name)

    def commit(self, messages):
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/{MANIFEST}") as file:
            file.write(json.dumps(sorted(m.name for m in messages if m)).encode())


class WarcSource(DataSource):
    """``path`` names the folder; ``payload=false`` reads headers only."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options)

    def writer(self, schema, overwrite):
        return WarcWriter(self.options)


def archive_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                    text_column: str = "html") -> DataFrame:
    """One archive record per page.

    Of pages with equal payloads of at least 100 bytes the one with the smallest
    id is a response and the others revisit it.  A null text is an empty payload.
    Ids don't repeat; other columns are ignored.
    """
    payload = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha2("payload", 256)).withColumn(
        "payload_length", F.octet_length("payload").cast("long"))
    # Stored, so that Spark can split the join when one payload has very many copies.
    firsts = stored(rows.where(F.col("payload_length") >= LEAST_REVISITED).groupBy("payload_digest")
                    .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"), "repeated-payloads")
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    again = F.col("first") < F.col("id")
    return rows.join(firsts, "payload_digest", "left").select(
        name("id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.when(again, name("first")).alias("refers_to"), "payload_digest", "payload_length",
        F.when(again, None).otherwise(F.col("payload")).alias("payload"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to a new archive in the shared checkpoint folder and read it back.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to).  A
    response's length and digest come from the payload read, a revisit's from its
    header, whose block isn't inflated.
    """
    spark = pages.sparkSession
    register(spark)
    root = checkpoint_root(spark)
    path = f"{root if ':' in root else f'file://{root}'}/archive-{uuid.uuid4().hex}"
    archive_records(pages).write.format("warc").mode("append").save(path)
    records = lambda kind, payload: (spark.read.format("warc").option("payload", payload).load(path)
                                     .where(F.col("record_type") == kind))
    number = lambda column: F.substring_index(column, ":", -1).cast("long")
    shape = lambda df, length, digest: df.select(
        number("record_id").alias("page_id"), length.cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))
    return shape(records("response", "true"), F.octet_length("payload"), F.sha2("payload", 256)).unionByName(
        shape(records("revisit", "false"), F.col("payload_length"), F.col("payload_digest")))
