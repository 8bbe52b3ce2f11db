"""Web archives (WARC): writing, splitting monolithic gzip files into one member per record, and reading by offset."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.llm.shared import fresh_folder, stored
from classpulse.sources.tables import read_table

_PIECE = 1 << 20
_INDEX = "path string, offset long, size long, record_id string"
#: Compression level of both steps.
LEVEL = 4


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder given as a path or address."""
    return fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")


class TaskFile:
    """A file that appears under its name only when its task has written it whole."""

    def __init__(self, folder: str, name: str):
        self.system, base = open_folder(folder)
        self.system.create_dir(base, recursive=True)
        self.path, self.draft = f"{base}/{name}", f"{base}/.{name}-{uuid.uuid4().hex}"

    def __enter__(self):
        self.stream = self.system.open_output_stream(self.draft, compression=None)
        return self.stream

    def __exit__(self, failed, *_):
        self.stream.close()
        if failed:
            self.system.delete_file(self.draft)
        else:
            self.system.move(self.draft, self.path)


def encode_record(kind: str, record_id: str, date: str, url: str, payload: bytes, headers: dict[str, str]) -> bytes:
    """One WARC record, ending in its two blank lines."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
            "WARC-Target-URI": re.sub(r"\s", "%20", url), **headers, "Content-Length": str(len(payload))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + payload + b"\r\n\r\n"


def read_record(stream) -> tuple[dict[str, str], bytes, bytes] | None:
    """Headers, payload and all bytes of the next record of a stream, or None at its end."""
    head = bytearray()
    while not head.endswith(b"\r\n\r\n"):
        line = stream.readline()
        if not line:
            if head.strip():
                raise ValueError("the archive ends within a record's headers")
            return None
        head += line
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)
    size = int(headers["Content-Length"])
    rest = stream.read(size + 4)
    if len(rest) != size + 4:
        raise ValueError("the archive ends within a record")
    return headers, rest[:size], bytes(head) + rest


class Inflated(io.RawIOBase):
    """The content of a gzip file of any number of members, inflated once from start to end."""

    def __init__(self, source):
        self.source, self.inflate, self.rest = source, zlib.decompressobj(31), b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while True:
            if self.inflate.eof:
                self.rest, self.inflate = self.inflate.unused_data, zlib.decompressobj(31)
            data = self.rest or self.source.read(_PIECE)
            if not data:
                return 0
            out = self.inflate.decompress(data, len(buffer))
            self.rest = self.inflate.unconsumed_tail
            if out:
                buffer[:len(out)] = out
                return len(out)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records into one monolithic gzip file per task; returns the files' names.

    ``records`` has record_id, url, payload (binary), payload_digest and
    refers_to. A record that refers to another is a revisit without payload;
    its header keeps the length of the payload.
    """

    def write(batches) -> Iterator[pa.RecordBatch]:
        name, n = f"part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with TaskFile(folder, name) as out:
            pack = zlib.compressobj(LEVEL, wbits=31)
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("record_id", "url", "payload", "payload_digest", "refers_to"))):
                    record, url, payload, digest, refers = (x.as_py() for x in row)
                    more = {"WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": str(len(payload))}
                    if refers is not None:
                        more |= {"WARC-Refers-To": f"<{refers}>",
                                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    out.write(pack.compress(encode_record("response" if refers is None else "revisit", record,
                                                          "2024-01-01T00:00:00Z", url, payload if refers is None else b"", more)))
                    n += 1
            out.write(pack.flush())
        yield pa.RecordBatch.from_pylist([{"name": name, "n": n}])

    return stored(records.mapInArrow(write, "name string, n long"), "archives")


def split_members(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite each archive with every record as a gzip member of its own; returns the index of all records.

    The same index is written beside each file as ``.idx`` (offset, size and
    record id in each line).
    """

    def split(batches) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(source)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found, at = [], 0
                with system.open_input_stream(f"{base}/{name}", compression=None) as raw, TaskFile(target, name) as out:
                    stream = io.BufferedReader(Inflated(raw), _PIECE)
                    while record := read_record(stream):
                        pack = zlib.compressobj(LEVEL, wbits=31)
                        member = pack.compress(record[2]) + pack.flush()
                        out.write(member)
                        found.append({"path": name, "offset": at, "size": len(member),
                                      "record_id": record[0]["WARC-Record-ID"][1:-1]})
                        at += len(member)
                with TaskFile(target, f"{name}.idx") as index:
                    index.write("".join(f"{r['offset']} {r['size']} {r['record_id']}\n" for r in found).encode())
                yield pa.RecordBatch.from_pylist(found, pa.schema([
                    ("path", pa.string()), ("offset", pa.int64()), ("size", pa.int64()), ("record_id", pa.string())]))

    tasks = max(1, archives.count())
    return stored(archives.select("name").repartitionByRange(tasks, "name").mapInArrow(split, _INDEX), "archive-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record of an index, read at its offset: its headers and payload."""
    fields = {"WARC-Record-ID": "record_id", "WARC-Type": "record_type", "WARC-Refers-To": "refers_to",
              "WARC-Target-URI": "url", "WARC-Payload-Digest": "payload_digest", "X-Payload-Length": "payload_bytes"}
    schema = pa.schema([(name, pa.string()) for name in fields.values()] + [("payload", pa.binary())])

    def read(batches) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for path, offset, size in zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "size"))):
                if path != name:
                    name, source = path, system.open_input_file(f"{base}/{path}")
                headers, payload, _ = read_record(io.BytesIO(zlib.decompress(source.read_at(size, offset), 31)))
                if headers["WARC-Type"] == "response" and \
                        headers["WARC-Payload-Digest"] != "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode():
                    raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not match its digest")
                rows.append({to: headers.get(of, "").strip("<>") or None for of, to in fields.items()} | {"payload": payload})
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartitionByRange(tasks, "path", "offset").mapInArrow(read, ", ".join(f"{name} string" for name in fields.values()) + ", payload binary")


def with_revisits(pages: DataFrame, key: str = "page_id", least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: of rows with equal payloads all but those with the largest key refer to that key.

    Payloads under ``least_bytes`` refer to nothing. Rows that repeat the
    largest key are all responses, as are rows whose payload has no key at all.
    """
    newest = pages.filter(F.length("payload") >= least_bytes).groupBy("payload_digest").agg(F.max(key).alias("newest"))
    return pages.join(newest, "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col(key).eqNullSafe(F.col("newest")), F.col("newest"))).drop("newest")


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: each 5 hex digits are 4 digits to base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archived_pages(spark, root: str) -> DataFrame:
    """Write all pages as web archives, one member per record, and report each record as read back.

    Null pages are empty ones. A page without an id gets a record without a
    number and comes back without an id.
    """
    urn = "urn:page:"
    pages = read_table(spark, root, "pages").select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                                                    F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    named = with_revisits(pages.withColumn("payload_digest", base32_sha1(F.col("payload")))).select(
        F.concat(F.lit(urn), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"), "url", "payload",
        "payload_digest", F.concat(F.lit(urn), F.col("refers_to").cast("string")).alias("refers_to"))
    whole, split = fresh_folder(spark, "archives-whole"), fresh_folder(spark, "archives-split")
    found = read_archives(split_members(write_archives(named, whole), whole, split), split)
    number = lambda name: F.substring(name, len(urn) + 1, 40).try_cast("long")
    return found.select(number("record_id").alias("page_id"), F.col("payload_bytes").cast("long").alias("payload_bytes"),
                        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
                        number("refers_to").alias("refers_to"))
