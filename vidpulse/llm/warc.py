"""Write web pages as WARC archives, and read them back.

The same pages always give the same files, byte for byte. Pages are sorted by id and cut into ranges
that depend on nothing but the pages. One task writes each range under temporary names and begins a
new file whenever the current one is large enough. A second job gives the files their names and lists
them in a manifest, which Spark commits last. Readers only open files of the manifest, so leftovers of
tasks that failed or ran twice are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.common import file_system, stored

#: Compressed bytes after which a file is closed.
FILE_BYTES = 1_000_000_000
#: Payload bytes of a range, about, and the most ranges; above that, ranges grow.
RANGE_BYTES, MOST_RANGES = 32_000_000, 10_000
#: Sampled ids per range from which the borders are taken.
SAMPLES = 100
#: Payload bytes that the reader passes on at once, about.
BATCH_BYTES = 8_000_000

#: Capture time in the records where the caller gives none. A fixed one keeps files equal.
UNDATED = "1970-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "name string, n_records long, n_bytes long, sha256 string"


def sha1(data: bytes) -> str:
    """A digest as archives write it: SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_name(page_id: object, digest: str) -> str:
    """The record id of a page. It names the payload too, since ids may repeat."""
    return f"<urn:{'unnamed' if page_id is None else 'page:' + quote(str(page_id), safe='')}:{digest}>"


def page_of(name: str) -> str | None:
    """The page id in a record id."""
    return unquote(name.strip("<>").split(":")[2]) if name.startswith("<urn:page:") else None


def record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One compressed record; headers without a value are left out."""
    headers |= {"WARC-Block-Digest": f"sha1:{sha1(block)}", "Content-Length": str(len(block))}
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items() if value is not None), "", ""]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(lines).encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def page_record(page_id: object, url: str | None, payload: bytes, first: object | None, date: str) -> bytes:
    """The record of one page: a response, or a revisit if the page ``first`` holds the payload."""
    digest, revisit = sha1(payload), first is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_name(page_id, digest),
        "WARC-Date": date,
        # Spaces and control characters would break the header.
        "WARC-Target-URI": url and "".join(quote(c) if c <= " " or c == "\x7f" else c for c in url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": record_name(first, digest) if revisit else None,
        "WARC-Profile": IDENTICAL if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return record(headers, http if revisit else http + payload)


class ArchiveFile:
    """A file being written under a temporary name."""

    def __init__(self, system: fs.FileSystem, folder: str, name: str, date: str):
        self.name, self.temporary = name, f"{uuid.uuid4().hex}-{name}"
        self.out = system.open_output_stream(f"{folder}/{self.temporary}", compression=None)
        self.n_records, self.n_bytes, self.sha256 = -1, 0, hashlib.sha256()
        about = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:archive:{name}>", "WARC-Date": date, "WARC-Filename": name, "Content-Type": "application/warc-fields"}
        self.add(record(about, b"format: WARC File Format 1.1\r\n"))

    def add(self, data: bytes) -> None:
        self.out.write(data)
        self.sha256.update(data)
        self.n_records, self.n_bytes = self.n_records + 1, self.n_bytes + len(data)

    def close(self) -> dict:
        self.out.close()
        return {"name": self.name, "n_records": self.n_records, "n_bytes": self.n_bytes, "sha256": self.sha256.hexdigest(), "temporary": self.temporary}


def borders(pages: DataFrame) -> np.ndarray:
    """The first id of each range but the lowest, for ``pages(page_id, size)``.

    They come from ids chosen by their hash, so equal pages always get equal ranges.
    """
    total, rows = pages.agg(F.sum("size"), F.count("page_id")).first()
    ranges = min(int((total or 0) // RANGE_BYTES) + 1, MOST_RANGES)
    every = max(1, rows // (SAMPLES * ranges))
    # At most about SAMPLES ids for each range come to the driver.
    sample = pages.where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)) if ranges > 1 else pages.limit(0)
    sample = sample.select("page_id", "size").toArrow().sort_by([("page_id", "ascending"), ("size", "ascending")])
    ids, ends = sample["page_id"].to_numpy(), np.cumsum(sample["size"].to_numpy())
    return np.unique(ids[np.searchsorted(ends, ends[-1] * np.arange(1, ranges) / ranges)]) if len(ids) else ids


def write_archives(pages: DataFrame, root: str, prefix: str = "pages", date: str = UNDATED, least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write a record for each row of ``pages(page_id, url, html)`` into a new archive folder.

    The payload is the page's text in UTF-8, empty if null. Of pages with equal payloads of at least
    ``least_bytes``, the one with the smallest id is a response and the others revisit it; rows that
    share that id are all responses. Null ids come last. Without rows, the manifest is empty. ``root``
    must not hold archives yet, and every executor must reach it.
    """
    spark, kind = pages.sparkSession, pages.schema["page_id"].dataType.simpleString()
    system, folder = file_system(root)
    if system.get_file_info(f"{folder}/manifest").type != fs.FileType.NotFound:
        raise FileExistsError(f"{root} already holds archives")
    temporary = f"temporary-{uuid.uuid4().hex}"
    system.create_dir(f"{folder}/{temporary}", recursive=True)

    html = F.coalesce("html", F.lit(""))
    keys = stored(pages.select("page_id", F.octet_length(html).cast("long").alias("size"), F.unhex(F.sha2(html, 256)).alias("digest")), "page-digests")
    firsts = keys.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1 and first is not null")
    revisits = keys.join(firsts, "digest").where("page_id is null or page_id != first").select("page_id", "digest", "first").distinct()
    edges = borders(keys)

    @F.pandas_udf("int")
    def range_of(ids):
        known = ids.notna().to_numpy()
        at = np.full(len(ids), len(edges))
        at[known] = np.searchsorted(edges, ids[known].to_numpy().astype(edges.dtype), side="right") if len(edges) else 0
        return type(ids)(at)

    # A page's revisit row, if it has one, comes just before the page.
    rows = pages.select("page_id", "url", html.alias("html")).unionByName(revisits, allowMissingColumns=True)
    rows = rows.withColumn("range", range_of("page_id")).repartitionById(len(edges) + 1, F.col("range"))
    rows = rows.sortWithinPartitions("range", F.asc_nulls_last("page_id"), F.asc_nulls_first("html"), "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = file_system(root)
        file, at, part = None, None, 0
        page, known = None, {}
        closed = []
        for batch in batches:
            payloads = batch.column("html").cast(pa.binary())
            columns = (batch.column(name) for name in ("range", "page_id", "url", "digest", "first"))
            for (number, page_id, url, digest, first), payload in zip(zip(*columns, strict=True), payloads, strict=True):
                number, page_id, payload = number.as_py(), page_id.as_py(), payload.as_py()
                if page_id != page:
                    page, known = page_id, {}
                if payload is None:
                    known[digest.as_py()] = first.as_py()
                    continue
                if file and (number != at or file.n_bytes >= file_bytes):
                    closed.append(file.close())
                    file, part = None, part + 1 if number == at else 0
                if not file:
                    file, at = ArchiveFile(system, f"{folder}/{temporary}", f"{prefix}-{number:05}-{part:05}.warc.gz", date), number
                original = known.get(hashlib.sha256(payload).digest()) if known else None
                file.add(page_record(page_id, url.as_py(), payload, original, date))
        closed += [file.close()] if file else []
        yield pa.RecordBatch.from_pylist(closed, pa.schema([("name", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64()), ("sha256", pa.string()), ("temporary", pa.string())]))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = file_system(root)
        for batch in batches:
            for row in batch.to_pylist():
                own, final = f"{folder}/{temporary}/{row['temporary']}", f"{folder}/{row['name']}"
                # A task that ran before this one may have named the file already.
                if system.get_file_info(own).type != fs.FileType.NotFound:
                    system.move(own, final)
                elif system.get_file_info(final).size != row["n_bytes"]:
                    raise FileNotFoundError(final)
            yield batch.drop_columns(["temporary"])

    written = stored(rows.mapInArrow(write, f"{MANIFEST}, temporary string"), "archive-files")
    written.mapInArrow(name, MANIFEST).write.parquet(f"{root}/manifest")
    system.delete_dir(f"{folder}/{temporary}")


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive; a damaged block is an error."""
    while first := stream.readline():
        if first != b"WARC/1.1\r\n":
            raise ValueError(f"expected a record, found {first[:40]!r}")
        headers = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
        block = stream.read(int(headers["Content-Length"]))
        if f"sha1:{sha1(block)}" != headers["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        stream.read(4)
        yield headers, block


def read_archives(spark: SparkSession, root: str, kind: str = "long", with_html: bool = True) -> DataFrame:
    """The page records of an archive folder, one file at a time in each task.

    Returns ``page_id`` (of type ``kind``), ``url, payload_bytes, payload_digest, record_type``,
    ``refers_to`` (the page whose payload a revisit shares) and ``html``, which is null for revisits.
    """
    files = spark.read.schema(MANIFEST).parquet(f"{root}/manifest")
    schema = pa.schema([(name, pa.int64() if name == "payload_bytes" else pa.string()) for name in ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = file_system(root)
        for name in (name for batch in batches for name in batch.column("name").to_pylist()):
            rows, held = [], 0
            with system.open_input_stream(f"{folder}/{name}", compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw)) as stream:
                for headers, block in records(stream):
                    if headers["WARC-Type"] == "warcinfo":
                        continue
                    http, payload = block.split(b"\r\n\r\n", 1)
                    size = int(http.rsplit(b"Content-Length: ", 1)[1])
                    response = headers["WARC-Type"] == "response"
                    rows.append({
                        "page_id": page_of(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"), "payload_bytes": size,
                        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": headers["WARC-Type"],
                        "refers_to": None if response else page_of(headers["WARC-Refers-To"]), "html": payload.decode() if response and with_html else None,
                    })
                    held += len(block)
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    found = files.select("name").repartition(max(1, min(files.count(), MOST_RANGES))).mapInArrow(read, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, html string")
    return found.withColumns({"page_id": F.col("page_id").cast(kind), "refers_to": F.col("refers_to").cast(kind)})
