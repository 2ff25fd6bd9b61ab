"""Write web pages to WARC files, the same files for the same pages, and read them back.

Pages stand in the order of their ids. The order is cut into ranges of about
equal size, and each range goes to files of its own, a new one whenever the last
is full. Files are written under temporary names. A manifest lists those of
finished tasks, so whatever a lost executor leaves behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.llm.common import read_table
from busflow.operators.scan import prefix_before
from busflow.session import materialize, run_dir, ship_to_workers

#: A file is closed once its compressed records reach this size.
FILE_BYTES = 1 << 30
#: Payload of one range; more than MOST_RANGES times this makes the ranges larger instead.
RANGE_BYTES, MOST_RANGES = 32 << 20, 8192
#: Pages carry no time of capture.
DATE = "1970-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_ID = (1 << 63) - 1

MANIFEST = "file string, temporary string, records long, bytes long"
RECORD = ("page_id long, record_id string, record_type string, target_uri string, payload_bytes long, payload_digest string, "
          "refers_to long, payload binary")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int, mark: int, copy: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{mark}:{copy}')}>"


def _uri(url: str | None) -> str:
    """The address in printable ASCII; without one, a record has the address ``about:blank``."""
    return quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else "about:blank"


def warc_record(kind: str, record_id: str, fields: dict[str, object], block: bytes, content_type: str) -> bytes:
    """One record as a gzip member of its own. Fields that are None are left out."""
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": DATE, **fields,
            "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": content_type, "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class _Files:
    """The files of one range: rolls by compressed size and notes what each holds."""

    def __init__(self, folder: str, number: int, file_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.number, self.file_bytes, self.stream = number, file_bytes, None
        self.done: list[tuple[str, str, int, int]] = []

    def add(self, record: bytes) -> None:
        if self.stream is None:
            self.name = f"pages-{self.number:05d}-{len(self.done):05d}.warc.gz"
            self.temporary = f"temporary/{self.name}.{uuid.uuid4().hex}"
            self.stream = self.store.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
            self.records, self.size = 0, 0
            self._write(warc_record("warcinfo", _record_id(self.number, len(self.done), -1), {"WARC-Filename": self.name},
                                    b"format: WARC File Format 1.1\r\n", "application/warc-fields"))
        self._write(record)
        self.records += 1
        if self.size >= self.file_bytes:
            self.close()

    def _write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.done.append((self.name, self.temporary, self.records, self.size))
            self.stream = None


def _write_ranges(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, least_bytes: int) -> Iterator[pa.RecordBatch]:
    """Write sorted rows; a row without a page says which earlier page the next one repeats."""
    files, same, copy, earlier = None, None, 0, None
    for batch in batches:
        for row in batch.to_pylist():
            key = (row["order_id"], row["mark"])
            if not row["is_page"]:
                earlier = (key, row["first_id"], row["first_mark"], row["first_url"])
                continue
            if files is None or files.number != row["range"]:
                if files:
                    files.close()
                    yield _noted(files)
                files = _Files(folder, row["range"], file_bytes)
            copy = copy + 1 if key == same else 0
            same = key
            payload = (row["html"] or "").encode()
            refers_to = earlier[1:] if earlier and earlier[0] == key else None
            if copy and not refers_to and len(payload) >= least_bytes:
                refers_to = (*key, row["url"])
            head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
            fields = {"WARC-Target-URI": _uri(row["url"]), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
                      "Page-ID": None if key[0] == NO_ID else key[0]}
            if refers_to:
                first_id, first_mark, first_url = refers_to
                fields |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": _record_id(first_id, first_mark, 0),
                           "WARC-Refers-To-Target-URI": _uri(first_url), "WARC-Refers-To-Date": DATE,
                           "Refers-To-Page-ID": None if first_id == NO_ID else first_id}
            files.add(warc_record("revisit" if refers_to else "response", _record_id(*key, copy), fields,
                                  head if refers_to else head + payload, "application/http; msgtype=response"))
    if files:
        files.close()
        yield _noted(files)


def _noted(files: _Files) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*files.done)], ["file", "temporary", "records", "bytes"])


def _publish(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Give finished files their names; a repeated attempt finds some already named."""
    store, path = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for name, temporary in zip(*(batch.column(c).to_pylist() for c in ("file", "temporary")), strict=True):
            if store.get_file_info(f"{path}/{temporary}").type != fs.FileType.NotFound:
                store.move(f"{path}/{temporary}", f"{path}/{name}")
        yield batch


def _range_of(order_id: Column, mark: Column, starts: list[tuple[int, int]]) -> Column:
    """The last range that starts at or before a page, by binary search."""
    ids, marks = (F.lit([s[k] for s in starts]).cast("array<bigint>") for k in (0, 1))
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, (len(starts) - 1).bit_length())))])

    def narrow(low: Column, step: Column) -> Column:
        at = low + step
        reached = (F.get(ids, at) < order_id) | ((F.get(ids, at) == order_id) & (F.get(marks, at) <= mark))
        return F.when(reached, at).otherwise(low)

    return F.aggregate(steps, F.lit(0), narrow)


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, range_bytes: int = RANGE_BYTES,
                   least_bytes: int = 0) -> None:
    """Write every row of ``page_id, url, html`` as a record in WARC files in the new folder ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id is a response, and the others are revisits that refer to it.
    Ties of ids are decided by a hash of the row; of equal rows the first is the
    response. A page without an id counts as the last. Null pages are empty.
    No rows give an empty manifest. Other columns are not written.

    Workers write through the file systems that pyarrow knows: local or mounted
    folders, HDFS with its native library, S3 and Google Cloud Storage.
    """
    ship_to_workers()
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{path}/temporary", recursive=True)
    rows = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID)).alias("order_id"),
                        F.xxhash64("url", "html").alias("mark"), "url", "html")
    payload = F.coalesce("html", F.lit(""))
    # Everything but the pages themselves is decided on short rows.
    short = materialize(rows.select("order_id", "mark", "url", F.unhex(F.sha1(payload.cast("binary"))).alias("digest"),
                                    F.octet_length(payload).cast("long").alias("size")), "page-digests")
    key = F.struct("order_id", "mark")
    before = materialize(prefix_before(short.select(key.alias("key"), "size"), "key", "size", "sum", out="before"), "page-places")
    total = before.agg(F.coalesce(F.sum("_here"), F.lit(0))).first()[0]
    width = max(range_bytes, -(-total // MOST_RANGES))
    starts = sorted(tuple(r.start) for r in before.groupBy(F.floor(F.col("before") / width)).agg(F.min("key").alias("start")).collect())

    first = (short.where(F.col("size") >= least_bytes).groupBy("digest")
             .agg(F.min(F.struct("order_id", "mark", "url")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    repeats = (short.where(F.col("size") >= least_bytes).join(first, "digest")
               .where((F.col("order_id") != F.col("first.order_id")) | (F.col("mark") != F.col("first.mark")))
               .select("order_id", "mark", F.lit(False).alias("is_page"), F.lit(None).cast("string").alias("url"),
                       F.lit(None).cast("string").alias("html"), F.col("first.order_id").alias("first_id"),
                       F.col("first.mark").alias("first_mark"), F.col("first.url").alias("first_url")))
    both = rows.withColumn("is_page", F.lit(True)).unionByName(repeats, allowMissingColumns=True)
    placed = (both.withColumn("range", _range_of(F.col("order_id"), F.col("mark"), starts or [(0, 0)]))
              .repartitionById(max(1, len(starts)), F.col("range")).sortWithinPartitions("order_id", "mark", "is_page"))
    finished = materialize(placed.mapInArrow(partial(_write_ranges, folder=folder, file_bytes=file_bytes, least_bytes=least_bytes),
                                             MANIFEST), "archive-files")
    (finished.mapInArrow(partial(_publish, folder=folder), MANIFEST).drop("temporary")
     .write.parquet(f"{folder}/temporary/manifest"))
    store.move(f"{path}/temporary/manifest", f"{path}/manifest")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and blocks of a WARC file's records; a damaged block is an error."""
    with gzip.GzipFile(fileobj=stream) as data:
        while version := data.readline():
            if version != b"WARC/1.1\r\n":
                raise ValueError(f"not the start of a record: {version[:50]!r}")
            fields = {}
            while (line := data.readline()) != b"\r\n":
                name, _, value = line.decode().partition(": ")
                fields[name] = value[:-2]
            block = data.read(int(fields["Content-Length"]))
            if fields["WARC-Block-Digest"] != f"sha1:{digest(block)}" or data.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
            yield fields, block


def _read_files(batches: Iterator[pa.RecordBatch], folder: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    names = [field.split(" ")[0] for field in RECORD.split(", ")]
    kinds = [pa.int64(), *[pa.string()] * 3, pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    for batch in batches:
        for name in batch.column("file").to_pylist():
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                rows, held = [], 0
                for fields, block in _records(stream):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    head, _, payload = block.partition(b"\r\n\r\n")
                    response = fields["WARC-Type"] == "response"
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    noted = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if response and (len(payload), digest(payload)) != (size, noted):
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
                    ids = [int(fields[f]) if f in fields else None for f in ("Page-ID", "Refers-To-Page-ID")]
                    rows.append((ids[0], fields["WARC-Record-ID"], fields["WARC-Type"], fields["WARC-Target-URI"], size, noted,
                                 ids[1], payload if response and payloads else None))
                    held += len(payload) if payloads else 0
                    if len(rows) == 10_000 or held > 16 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the files in the manifest, with digests checked.

    Columns: ``page_id, record_id, record_type, target_uri, payload_bytes,
    payload_digest, refers_to, payload``. The payload is null for revisits, and for
    all if ``payloads`` is false.
    """
    ship_to_workers()
    files = spark.read.schema("file string, records long, bytes long").parquet(f"{folder}/manifest")
    return (files.repartition(max(1, min(files.count(), 10_000)), "file")
            .mapInArrow(partial(_read_files, folder=folder, payloads=payloads), RECORD))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new folder, then read from the archives what became of each."""
    archives = run_dir(spark, "web-archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
