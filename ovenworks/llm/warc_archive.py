"""Write web pages as a WARC archive in deterministic shards, and read it back.

Pages are sorted by id, then by a hash of their URL, and cut into ranges.  The cuts are pages picked by
hash, so they depend on the pages alone, not on the cluster, and no range is much larger than others
whatever the ids look like; only pages that share id and URL can't be parted.  Each range is written as
files that end once their compressed size reaches a limit.  Headers, record ids and digests are made anew
from the page, so the same pages give the same bytes.

A file is written under a temporary name and gets its own name once complete; the manifest, which
Spark commits last, names all files with their sizes.  Readers go by the manifest, so they never
see the remains of a lost task, and a task that runs twice leaves the same files.

The folder must be one that every executor can reach: a shared mount, or a store that
``pyarrow.fs`` opens by its URI.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenworks.llm.batches import slices

VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST_FIELDS = "file string, shard int, part int, records bigint, bytes bigint, sha256 string"
RECORD_FIELDS = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def header_value(text: str) -> str:
    """Text that fits one header line."""
    return "".join(c if c.isprintable() else "%" + c.encode().hex().upper() for c in text)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with the payload, or a revisit of the page ``refers_to``."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": header_value(url) if url else None,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to, digest),
        "WARC-Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return gzip.compress(f"{VERSION}\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path there; Spark's name for S3 is understood too."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1) if folder.startswith("s3a://") else folder)


class RollingFiles:
    """Writes the records of one shard after another to files of limited size."""

    def __init__(self, folder: str, roll_bytes: int):
        self.store, self.path = open_store(folder)
        self.roll_bytes, self.shard, self.part, self.out, self.done = roll_bytes, None, 0, None, []

    def write(self, shard: int, data: bytes) -> None:
        if shard != self.shard:
            self.close()
            self.shard, self.part = shard, 0
        if self.out is None:
            self.name = f"pages-{shard:06d}-{self.part:04d}.warc.gz"
            self.temporary = f"{self.path}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.records, self.size, self.hash = self.store.open_output_stream(self.temporary), 0, 0, hashlib.sha256()
        self.out.write(data)
        self.records, self.size = self.records + 1, self.size + len(data)
        self.hash.update(data)
        if self.size >= self.roll_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.store.move(self.temporary, f"{self.path}/{self.name}")
            self.done.append((self.name, self.shard, self.part, self.records, self.size, self.hash.hexdigest()))
            self.out, self.part = None, self.part + 1


def sort_key(id_column: str, url_column: str) -> list[Column]:
    """What pages are sorted and cut by: the id, null first, then a hash of the URL, which spreads the pages of
    one id over several shards where they are many."""
    first = F.lit(-(1 << 63))
    return [F.coalesce(F.col(id_column).cast("bigint"), first).alias("place"), F.xxhash64(url_column).alias("spread")]


def range_cuts(
    pages: DataFrame, id_column: str, url_column: str, shard_rows: int, finer: int = 16, most: int = 10_000
) -> list[tuple[int, int]]:
    """Sort keys at which shards of about ``shard_rows`` pages begin, picked by hash and then thinned out.  Shards
    grow with the table beyond ``most`` of them, so about ``finer * most`` keys are picked at most."""
    shard_rows = max(shard_rows, pages.count() // most)
    keys = pages.select(*sort_key(id_column, url_column))
    picked = keys.where(F.pmod(F.xxhash64("place", "spread"), F.lit(max(1, shard_rows // finer))) == 0).distinct()
    return sorted(tuple(r) for r in picked.collect())[finer - 1 :: finer]


def write_archive(
    pages: DataFrame,
    folder: str,
    shard_rows: int = 5_000,
    roll_bytes: int = 256 << 20,
    least_revisit_bytes: int = 0,
    date: str = "2024-01-01T00:00:00Z",
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write every page to a new archive in ``folder`` and return its manifest, one row per file.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the smallest id
    is a response and the others revisit it; smaller payloads are all responses.  The payload is the
    html in UTF-8, empty if null.  Pages with a null id come first and never revisit or are
    revisited; null URLs have no header.  Rows repeated with the same id are alike: all are
    responses or all are revisits.  ``folder`` must not hold an archive yet.
    """
    spark = pages.sparkSession
    store, path = open_store(folder)
    if store.get_file_info(f"{path}/manifest").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already holds an archive")
    store.create_dir(path, recursive=True)
    html = F.coalesce(F.col(html_column), F.lit(""))
    plain = pages.select(
        F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).alias("url"), html.alias("html"),
        F.sha1(html.cast("binary")).alias("sha1"), *sort_key(id_column, url_column),
    )

    # Payloads that occur again: written down first, so that Spark knows their size when it joins them.
    again = (
        plain.where(F.col("page_id").isNotNull() & (F.octet_length("html") >= least_revisit_bytes))
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where("first_id < last_id")
        .select("sha1", "first_id")
    )
    again.write.parquet(f"{folder}/payloads")
    cuts = range_cuts(pages, id_column, url_column, shard_rows)

    @F.pandas_udf("int")
    def shard_of(place: pd.Series, spread: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts, key) for key in zip(place.tolist(), spread.tolist())], dtype="int32")

    records = (
        plain.join(spark.read.parquet(f"{folder}/payloads"), "sha1", "left")
        .withColumn("refers_to", F.expr("CASE WHEN page_id > first_id THEN first_id END"))
        .withColumn("shard", shard_of("place", "spread"))
        .select("shard", "page_id", "spread", "url", "html", "sha1", "refers_to")
        # One shard to a task; by hash, several could meet in one.
        .repartitionById(len(cuts) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", "spread", "url", "sha1")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = RollingFiles(folder, roll_bytes)
        for batch in slices(batches, "html"):
            for row in batch.to_pylist():
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                files.write(row["shard"], record(row["page_id"], row["url"], row["html"].encode(), digest, row["refers_to"], date))
        files.close()
        if files.done:
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*files.done), kinds)], names=["file", "shard", "part", "records", "bytes", "sha256"]
            )

    records.mapInArrow(write, MANIFEST_FIELDS).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if line.strip().decode() != VERSION:
            raise ValueError(f"expected {VERSION}, found {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the files in the manifest: ``page_id``, ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest`` (base32 SHA-1) and ``refers_to``.

    Both payload columns describe the full payload, also for revisits, which don't repeat it.  A
    response whose payload doesn't match its digest raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64())
        names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to"]

        def number(text: str | None) -> int | None:
            return None if text is None else int(text)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        rows = []
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for headers, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        if headers["WARC-Type"] == "response" and (len(payload), base32_sha1(payload)) != (size, digest):
                            raise ValueError(f"{name}: damaged payload of {headers['WARC-Record-ID']}")
                        rows.append(
                            (
                                number(headers.get("WARC-Page-ID")),
                                headers.get("WARC-Target-URI"),
                                headers["WARC-Type"],
                                size,
                                digest,
                                number(headers.get("WARC-Refers-To-Page-ID")),
                            )
                        )
                        if len(rows) >= 10_000:
                            yield batch_of(rows)
                            rows = []
        if rows:
            yield batch_of(rows)

    # One file to a task mostly: with a number given, Spark doesn't merge the small partitions.
    tasks = min(4 * manifest.count(), 10_000) or 1
    return manifest.select("file").repartition(tasks, "file").mapInArrow(read, RECORD_FIELDS)
