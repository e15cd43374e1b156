"""Web pages as WARC archives: written with repeats as revisit records, and read back one record at a time.

Archives hold one gzip member for each record. The reader decompresses step by step and follows the length
headers, so it holds one record in memory, and it checks every digest that it passes.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.common import checkpointed, shared_dir, whole_text

#: A new archive is begun when one has so many bytes.
ARCHIVE_BYTES = 64 << 20
#: Compressed bytes read at once.
READ_BYTES = 1 << 18
#: Payloads from this size on are stored once and revisited.
REVISIT_BYTES = 1000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


def plan_records(pages: DataFrame) -> DataFrame:
    """page_id, url, html and refers_to: the largest page_id with the same html of REVISIT_BYTES or more, if another.

    Pages are grouped by digest alone; equal digests are pre-aggregated in each task.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), whole_text(F.col("html")).alias("html"))
    digests = checkpointed(
        rows.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.unhex(F.sha2("html", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
    groups = checkpointed(groups.where(F.col("pages") > 1).drop("pages"))
    repeats = digests.join(groups, "digest").where(F.col("page_id") != F.col("refers_to"))
    return rows.join(repeats.select("page_id", "refers_to").distinct(), "page_id", "left")


def _record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the page's HTTP header, which tells the payload's length, without the payload."""
    payload = html.encode("utf-8", "surrogatepass")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        header["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    if refers_to is None:
        block += payload
    else:
        header |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>", "WARC-Profile": IDENTICAL}
    header |= {"WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def open_address(address: str) -> tuple[FileSystem, str]:
    """The file system and path of an address as Spark writes it; S3 goes by other names there (s3a, s3n)."""
    scheme, sign, rest = address.partition("://")
    return FileSystem.from_uri(f"s3://{rest}" if sign and scheme in ("s3a", "s3n") else address)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the records that plan_records gives to gzipped archives in folder; return archive and records of each.

    Each task writes archives of its own under fresh names. The result lists those of tasks that ended well, so
    what a lost task left behind is never read.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_address(folder)
        files.create_dir(root)
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        out, name, count = None, "", 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                member = zlib.compressobj(wbits=31)
                out.write(member.compress(_record(*row, date)) + member.flush())
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    done.append((name, count))
                    out = None
        if out is not None:
            out.close()
            done.append((name, count))
        names = [f"{folder.rstrip('/')}/{name}" for name, _ in done]
        yield pa.RecordBatch.from_pydict(
            {"archive": pa.array(names, pa.string()), "records": pa.array([n for _, n in done], pa.int64())}
        )

    columns = records.select("page_id", "url", "html", "refers_to")
    return checkpointed(columns.mapInArrow(written, "archive string, records long"))


def _members(archive: str) -> Iterator[bytes]:
    """The decompressed gzip members of an archive, one after another."""
    files, path = open_address(archive)
    with files.open_input_stream(path, compression=None) as stream:
        waiting = stream.read(READ_BYTES)
        while waiting:
            member, found = zlib.decompressobj(wbits=31), []
            while not member.eof:
                if not waiting and not (waiting := stream.read(READ_BYTES)):
                    raise ValueError(f"{archive} ends within a record")
                found.append(member.decompress(waiting))
                waiting = member.unused_data
            yield b"".join(found)
            waiting = waiting or stream.read(READ_BYTES)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def parse_record(record: bytes) -> dict:
    """The contents of one record; a ValueError if its length or a digest is wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields["content-length"])
    block = rest[:size]
    if rest[size:] != b"\r\n\r\n" or fields["warc-block-digest"] != f"sha1:{hashlib.sha1(block).hexdigest()}":
        raise ValueError(f"record {fields.get('warc-record-id')} is damaged")
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    length = int(_fields(http)["content-length"])
    whole = fields["warc-type"] == "response"
    if whole and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"payload of record {fields.get('warc-record-id')} is damaged")
    return {
        "page_id": _page(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _page(fields.get("warc-refers-to")),
        "payload_bytes": length,
        "payload_digest": digest,
        "html": payload.decode("utf-8", "surrogatepass") if whole else None,
    }


def read_archives(archives: DataFrame, with_html: bool = True) -> DataFrame:
    """One row for each record of the archives named in column archive; html is null for revisits.

    A damaged record ends the job with an error that names it. with_html=False leaves out the column html.
    """
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        + [("html", pa.string())] * with_html
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                rows, held = [], 0
                for record in _members(archive):
                    rows.append(parse_record(record))
                    held += len(record)
                    if len(rows) == 1000 or held > READ_BYTES * 32:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    return archives.select("archive").mapInArrow(read, columns + ", html string" * with_html)


def archive_pages(pages: DataFrame, with_html: bool = True) -> DataFrame:
    """Write the pages to archives in the shared folder and read these back; see read_archives for the columns.

    Only page_id, url and html are read; other columns may have any name. Null html is empty. A null url is left
    out; control characters and spaces in one are written as %XX. A page without page_id is never referred to.
    Rows that repeat page_id and html each have a record of the same type. An empty table gives no records.
    """
    folder = f"{shared_dir(pages.sparkSession).rstrip('/')}/archives-{uuid.uuid4().hex}"
    return read_archives(write_archives(plan_records(pages), folder), with_html)
