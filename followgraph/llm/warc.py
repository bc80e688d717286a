"""Web archives: WARC files written by Spark, and a Python data source that reads them.

:func:`write_archives` writes one ``response`` record per page, or a ``revisit`` record
where an earlier page holds the same payload. Spark's text writer stores the records, so
they go to any file system Spark can write and survive lost executors.

:class:`WarcSource` (``spark.read.format("warc")``) plans a partition per archive file.
It parses a record's headers first, tests the filters that Spark pushed down on them, and
seeks past the payload of every record it does not need.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualNullSafe, EqualTo, Filter, In, InputPartition, IsNotNull

from followgraph.session import materialize

END_OF_HEADERS = "\r\n\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END_OF_HEADERS
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

#: WARC header fields and the columns that hold them.
HEADERS = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "target_uri",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "payload_digest",
    "x-payload-length": "payload_length",
}
SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length long, payload binary"
_BATCH_BYTES = 8 << 20


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a binary column in base32: five hex digits make four characters."""
    digits = F.sha1(payload)

    def group(i: int) -> list[Column]:
        value = F.conv(F.substring(digits, 5 * i + 1, 5), 16, 10).cast("int")
        return [F.substring(F.lit(BASE32), F.shiftright(value, 15 - 5 * k).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for k in range(4)]

    return F.concat(*[c for i in range(8) for c in group(i)])


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def page_of_record(record_id: Column) -> Column:
    """The page id in a record id that :func:`write_archives` made; null for pages without one."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def write_archives(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", records_per_file: int = 50_000
) -> None:
    """Write ``pages(page_id, url, html)`` to new WARC files in the folder ``path``.

    The payload is ``html`` in UTF-8; null counts as empty. Among pages with equal
    payloads of ``min_revisit_bytes`` or more, the smallest ``page_id`` becomes a
    response and the others become revisits that name it (rows that repeat that very id
    are responses too). White space and control characters in a url are percent-encoded,
    and a null url has no header. No pages give an archive without records.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digested = pages.select("page_id", "url", html.alias("html")).withColumn("digest", payload_digest(F.col("html").cast("binary")))
    long_enough = digested.filter(F.octet_length("html") >= min_revisit_bytes)
    repeated = materialize(
        long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest", "first")
    )
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    url = F.col("url").cast("string")
    for code in (*range(33), 127):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    block = F.when(revisit, F.lit(HTTP_HEADER)).otherwise(F.concat(F.lit(HTTP_HEADER), "html"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), F.octet_length("html").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(END_OF_HEADERS), block)
    joined = digested.join(repeated, "digest", "left")
    joined.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(path)


@dataclass
class ArchiveFile(InputPartition):
    path: str


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path in it."""
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


class WarcSource(DataSource):
    """Records of WARC files, plain or gzip-compressed.

    Options: ``path``, a file or folder; ``payload``, "false" to leave all payloads out.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


class WarcReader(DataSourceReader):
    """Reads archive files one by one, with bounded batches in memory."""

    def __init__(self, path: str, with_payload: bool) -> None:
        self.path, self.with_payload = path, with_payload
        self.wanted: list[tuple[str, frozenset[object] | None]] = []  # None: any value but null

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality, membership and not-null tests of header columns; hand the rest back."""
        for test in filters:
            column = test.attribute[0] if len(getattr(test, "attribute", ())) == 1 else None
            if column not in HEADERS.values():
                yield test
            elif isinstance(test, (EqualTo, EqualNullSafe)):
                self.wanted.append((column, frozenset([test.value])))
            elif isinstance(test, In):
                self.wanted.append((column, frozenset(test.value) - {None}))
            elif isinstance(test, IsNotNull):
                self.wanted.append((column, None))
            else:
                yield test

    def partitions(self) -> list[ArchiveFile]:
        system, path = _file_system(self.path)
        if system.get_file_info(path).type == fs.FileType.File:
            return [ArchiveFile(self.path)]
        found = system.get_file_info(fs.FileSelector(path, recursive=True))
        names = sorted(x.path for x in found if x.type == fs.FileType.File and x.size and not x.base_name.startswith(("_", ".")))
        return [ArchiveFile(self.path.rstrip("/") + name.removeprefix(path.rstrip("/"))) for name in names]

    def _matches(self, record: dict[str, object]) -> bool:
        return all(record[c] is not None if values is None else record[c] in values for c, values in self.wanted)

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(c, pa.int64() if c == "payload_length" else pa.string()) for c in HEADERS.values()] + [("payload", pa.binary())]
        )
        if partition is None or not partition.path:
            return
        system, path = _file_system(partition.path)
        rows: list[dict[str, object]] = []
        held = 0
        with system.open_input_file(path) as raw:
            plain = io.BufferedReader(raw, 1 << 20)
            stream = gzip.GzipFile(fileobj=plain) if plain.peek(2)[:2] == b"\x1f\x8b" else plain
            for record in self.records(stream):
                rows.append(record)
                held += 500 + len(record["payload"] or b"")
                if held >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, stream: io.BufferedIOBase) -> Iterator[dict[str, object]]:
        """The records that match the pushed filters; payloads of others are skipped unread."""
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            record: dict[str, object] = dict.fromkeys(HEADERS.values())
            length = 0
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                if (name := name.strip().lower()) == "content-length":
                    length = int(value)
                elif name in HEADERS:
                    record[HEADERS[name]] = value.strip()
            if record["payload_digest"]:
                record["payload_digest"] = str(record["payload_digest"]).removeprefix("sha1:")
            if record["payload_length"] is not None:
                record["payload_length"] = int(str(record["payload_length"]))
            record["payload"] = None
            matches = self._matches(record)
            if matches and self.with_payload and record["record_type"] != "revisit":
                block = stream.read(length)
                record["payload"] = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
            else:
                stream.seek(length, io.SEEK_CUR)
            if matches:
                yield record


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records under ``path``, a file or folder that the executors can read."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(records: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for records of :func:`write_archives`.

    Length and digest are taken from the payload itself where the record has one, and
    from the headers of revisits.
    """
    return records.select(
        page_of_record(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(payload_digest(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type",
        page_of_record(F.col("refers_to")).alias("refers_to"),
    )
