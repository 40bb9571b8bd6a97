"""Web pages in ZIP-packaged WARC archives, written and read back by ranges.

An archive is a ZIP file with two members, stored as they are: the WARC
records, each compressed on its own, and an index of their sizes. A reader
takes the ZIP directory from the file's end, finds where the members begin and
reads any run of records straight from the archive, without unpacking it. So
one archive can be read by many tasks.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from zipfile import ZIP_STORED, ZipFile, ZipInfo

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.llm.stages import Stages
from hierforecast.operators.joins import broadcast_if_small

RECORDS, INDEX = "archive/data.warc.gz", "indexes/data.idx"
ARCHIVE_BYTES = 1 << 27
RANGE_BYTES = 1 << 22
# Equal payloads from this size are stored once.
MIN_REVISIT_BYTES = 100


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """A compressed record: a response with its payload, or a revisit of page `first` without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if first is not None else http + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = [f"WARC/1.1\r\nWARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Payload-Digest: sha256:{digest}"]
    head += [f"WARC-Refers-To: {name(first)}"] if first is not None else []
    head += ["WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A")] if url is not None else []
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join([*head, f"Content-Length: {len(body)}\r\n\r\n"]).encode() + body + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """The page of a record; a response's digest and size are those of the payload it holds."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    size = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "response" and (sha256(payload).hexdigest(), len(payload)) != (digest, size):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} isn't what was written")
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To")), "payload": payload if fields["WARC-Type"] == "response" else None}


@dataclass
class Member:
    """A member of a ZIP file: where its bytes stand, and whether they are stored as they are."""

    start: int
    size: int
    stored: bool


def read_directory(file) -> dict[str, Member]:
    """The members of a ZIP file, large (ZIP64) ones included, from its central directory."""
    total = file.seek(0, 2) if not hasattr(file, "size") else file.size()

    def read(at: int, size: int) -> bytes:
        file.seek(at)
        return file.read(size)

    tail = read(base := max(0, total - 65_557), total - base)  # the end record and the longest comment
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    size, start = struct.unpack("<II", tail[end + 12:end + 20])
    if tail[max(0, end - 20):end].startswith(b"PK\x06\x07"):
        large = read(struct.unpack("<Q", tail[end - 12:end - 4])[0], 56)
        size, start = struct.unpack("<QQ", large[40:56])
    directory, at, members = read(start, size), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, names, extras, comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        offset, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + names].decode()
        extra = directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:
            kind, length = struct.unpack("<HH", extra[:4])
            if kind == 1:  # the 8-byte values of what is too large for the fields above, in this order
                values = iter(struct.unpack(f"<{length // 8}Q", extra[4:4 + length // 8 * 8]))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                offset = next(values) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + length:]
        # The data follow the member's own header, whose extra fields may have another length.
        own = struct.unpack("<HH", read(offset + 26, 4))
        members[name] = Member(offset + 30 + sum(own), packed, method == 0)
        at += 46 + names + extras + comment
    return members


def _write(path: str, pages: Iterator[tuple]) -> Iterator[tuple[str, int]]:
    """Write pages (id, url, html, digest, first) to archives below `path`: (archive, its records)."""
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)
    page = next(pages, None)
    while page is not None:
        # A task that is tried again writes to another name; only archives of finished tasks are listed.
        name = f"{uuid.uuid4().hex}.wacz"
        sizes, written = [], 0
        with store.open_output_stream(f"{folder}/{name}") as out, ZipFile(out, "w", ZIP_STORED) as archive:
            with archive.open(ZipInfo(RECORDS), "w", force_zip64=True) as records:
                while page is not None and written < ARCHIVE_BYTES:
                    page_id, url, html, digest, first = page
                    records.write(record := warc_record(page_id, url, (html or "").encode(), digest, first))
                    sizes.append(len(record))
                    written += len(record)
                    page = next(pages, None)
            archive.writestr(ZipInfo(INDEX), "\n".join(map(str, sizes)))
        yield f"{path}/{name}", len(sizes)


def write_archives(pages: DataFrame, path: str, stages: Stages) -> DataFrame:
    """Write a record for every row of `pages` (page_id, url, html): archive, records.

    Of rows with equal payloads of at least MIN_REVISIT_BYTES, the one with the
    smallest page_id holds the payload and the others refer to it. Rows without
    an id, and rows that share the smallest one, hold their own. A null html is
    an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    groups = stages.keep(pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
                         .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first <> last").select("digest", "first"))
    rows = (pages.join(broadcast_if_small(groups, 200_000), "digest", "left")
            .select("page_id", "url", "html", "digest", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (tuple(v.as_py() for v in row) for batch in batches for row in zip(*batch.columns, strict=True))
        for archive, n in _write(path, each):
            yield pa.RecordBatch.from_pydict({"archive": [archive], "records": [n]})

    return stages.keep(rows.mapInArrow(write, "archive string, records long"))


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The pages in `archives` (archive), one row for each record; revisits have no payload of their own."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                store, name = fs.FileSystem.from_uri(archive)
                with store.open_input_file(name) as file:
                    members = read_directory(file)
                    if not (members[RECORDS].stored and members[INDEX].stored):
                        raise ValueError(f"{archive}: records can only be read in place if they are stored")
                    sizes = list(map(int, file.read_at(members[INDEX].size, members[INDEX].start).split()))
                out, at = [], members[RECORDS].start
                for size in sizes:
                    if not out or at - out[-1][1] >= RANGE_BYTES:
                        out.append((archive, at, []))
                    out[-1][2].append(size)
                    at += size
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.string()), pa.array([r[1] for r in out], pa.int64()),
                                                  pa.array([r[2] for r in out], pa.list_(pa.int64()))], ["archive", "start", "sizes"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, start, sizes in zip(*(batch[c].to_pylist() for c in ("archive", "start", "sizes")), strict=True):
                store, name = fs.FileSystem.from_uri(archive)
                with store.open_input_file(name) as file:
                    data = file.read_at(sum(sizes), start)
                rows, at = [], 0
                for size in sizes:
                    rows.append(parse_record(data[at:at + size]))
                    at += size
                if not with_payload:
                    rows = [row | {"payload": None} for row in rows]
                yield pa.RecordBatch.from_pylist(rows, _PAGE)

    parts = archives.select("archive").mapInArrow(ranges, "archive string, start long, sizes array<long>")
    return parts.repartition(F.col("archive"), F.col("start")).mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


_PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list what the archives hold: payload size and digest, and which pages revisit another."""
    stages = Stages(spark, "web-archive")
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), f"{stages.path}/archives", stages)
    return read_archives(archives, with_payload=False).drop("payload")
