"""Write pages as WARC archives and read them back.

Records are sorted by page id into ranges, one task each. A task writes a
record per page, every one its own gzip member, and starts the next file once
the compressed size passes a limit. Headers and digests are made anew from the
payload. Files get a temporary name per attempt and their final one when
complete; the manifest, written last, lists the files that count. A task that
runs again therefore replaces its files with equal ones.

Equal payloads are stored once: the page with the largest id holds the
response, the others refer to it as revisits.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A file is closed once it has this many compressed bytes.
FILE_BYTES = 256 << 20
#: Files are read back in a task each, up to this number of tasks.
MOST_TASKS = 10_000

_DATE = "1970-01-01T00:00:00Z"
_MANIFEST = "file string, records long, bytes long, sha256 string"
_RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.arrow_udf(StringType())
def _digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([payload_digest((v.as_py() or "").encode()) for v in batch], pa.string())


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": str(len(payload)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        payload = b""
    headers["Content-Length"] = str(len(payload))
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


class _Shard:
    """The files of one range of pages."""

    def __init__(self, folder: str, part: int, attempt: int, limit: int):
        self.store, self.folder = pafs.FileSystem.from_uri(folder)
        self.store.create_dir(self.folder, recursive=True)
        self.part, self.attempt, self.limit = part, attempt, limit
        self.rolled, self.stream = 0, None

    def write(self, record: bytes) -> tuple | None:
        """Add a record; returns the manifest row of a file that this fills."""
        if self.stream is None:
            self.name = f"part-{self.part:05d}-{self.rolled:05d}.warc.gz"
            self.open_name = f"{self.folder}/_open-{self.name}-{self.attempt}"
            self.stream = self.store.open_output_stream(self.open_name, compression=None)
            self.records, self.size, self.sha = 0, 0, hashlib.sha256()
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(record) + packer.flush()
        self.stream.write(member)
        self.sha.update(member)
        self.records, self.size = self.records + 1, self.size + len(member)
        return self.close() if self.size >= self.limit else None

    def close(self) -> tuple | None:
        if self.stream is None:
            return None
        self.stream.close()
        self.store.move(self.open_name, f"{self.folder}/{self.name}")
        self.rolled, self.stream = self.rolled + 1, None
        return self.name, self.records, self.size, self.sha.hexdigest()


def write(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write all ``pages`` (``page_id, url, html``) below ``folder`` and return the manifest.

    ``folder`` is a URI on storage that all executors share. Payloads shorter
    than ``least_bytes`` are never stored as revisits. A null html is an empty
    payload. Rows that repeat a page id and its payload have the same role each.
    An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    digested = pages.select(F.col("page_id").cast("long"), _digest("html").alias("digest"), F.coalesce(F.octet_length("html"), F.lit(0)).alias("size"))
    holders = digested.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
    revisits = digested.join(holders.where("copies > 1"), "digest").where("page_id <> holder and size >= " + str(int(least_bytes)))
    # Roles travel to the pages in the sort that the writer needs anyway: they
    # come first among the rows of a page.
    rows = revisits.select("page_id", F.lit(0).alias("kind"), "digest", "holder", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html")).unionByName(
        pages.select(F.col("page_id").cast("long"), F.lit(1).alias("kind"), F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("holder"), "url", "html")
    )

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        shard = _Shard(folder, context.partitionId(), context.taskAttemptId(), file_bytes)
        made, page, roles = [], None, {}
        for batch in batches:
            ids, kinds, digests, holders, urls, htmls = batch.columns
            for k in range(batch.num_rows):
                at = ids[k].as_py()
                if at != page:
                    page, roles = at, {}
                if kinds[k].as_py() == 0:
                    roles[digests[k].as_py()] = holders[k].as_py()
                    continue
                payload = (htmls[k].as_py() or "").encode()
                digest = payload_digest(payload)
                made.append(shard.write(_record(at, urls[k].as_py(), payload, digest, roles.get(digest))))
        made = [m for m in (*made, shard.close()) if m]
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made, strict=True)], ["file", "records", "bytes", "sha256"])

    sorted_rows = rows.repartitionByRange("page_id").sortWithinPartitions("page_id", "kind", "url", "html")
    sorted_rows.mapInArrow(save, _MANIFEST).write.parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    unpacker, parts = zlib.decompressobj(31), []
    while chunk := stream.read(1 << 20):
        while chunk:
            parts.append(unpacker.decompress(chunk))
            chunk = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def _page(uri: str | None) -> int | None:
    return None if uri is None else int(uri.removeprefix("<urn:page:").removesuffix(">"))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archives that the manifest in ``folder`` lists.

    Columns: ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload`` (null for revisits). Fails if a response's payload
    doesn't match its digest.
    """

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = pafs.FileSystem.from_uri(folder)
        names = [f.split(" ")[0] for f in _RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for name in batch.column("file").to_pylist():
                out, held = [], 0
                with store.open_input_stream(f"{inner}/{name}", compression=None) as stream:
                    for record in _members(stream):
                        head, _, body = record.partition(b"\r\n\r\n")
                        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                        payload = body[: int(fields["Content-Length"])] if fields["WARC-Type"] == "response" else None
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if payload is not None and payload_digest(payload) != digest:
                            raise ValueError(f"{name}: wrong payload of {fields['WARC-Record-ID']}")
                        out.append((_page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], int(fields["X-Payload-Length"]), digest, fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), payload))
                        held += len(body)
                        if held > 4 << 20 or len(out) >= 4096:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)
                            out, held = [], 0
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)

    files = spark.read.parquet(f"{folder}/_manifest").select("file")
    # By number, as Spark would merge partitions of a table as small as the manifest.
    tasks = min(max(1, files.count()), MOST_TASKS)
    return files.repartition(tasks).mapInArrow(load, _RECORDS)


def new_folder(root: str) -> str:
    """A folder name below ``root`` that no other run uses."""
    return f"{root}/warc-{uuid.uuid4().hex}"
