"""WARC archives of crawled pages in seekable Zstandard bundles."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm.seekable_zstd import FrameReader, FrameWriter
from finpanel.llm.storage import file_system, new_folder, spread, stored

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, crawled_at: str) -> bytes:
    """A response record with the payload, or a revisit record that names the record which has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": crawled_at,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>"}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """(fields, block, end) of the record that begins at `at`."""
    top = data.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in data[at:top].decode().split("\r\n")[1:])
    end = top + 4 + int(fields["Content-Length"])
    return fields, data[top + 4 : end], end + 4


def page_number(reference: str | None) -> int | None:
    number = (reference or "").removeprefix(f"<{RECORD_ID}").removesuffix(">")
    return int(number) if number else None


INDEX = "page_id long, path string, frame long, offset long, length long"


def write_bundles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", revisit_bytes: int = 1_000, frame_bytes: int = 1 << 20, crawled_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages and return the index: page_id, path, frame, offset in the frame, length.

    Of pages with the same payload of at least `revisit_bytes` bytes the one with the
    largest id is a response and the others are revisits that refer to it. Null html is an
    empty payload. A page without an id refers to an equal page with one; rows that repeat
    the largest id are responses each. Every task writes one file; only files of attempts
    that succeeded are in the index.
    """
    folder = new_folder(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        system, root = file_system(folder)
        system.create_dir(root)
        name, index, waiting, size = f"part-{context.partitionId():06d}-{context.taskAttemptId()}.warc.zst", [], [], 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            frames = FrameWriter(out)
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(c for c in batch.columns), strict=True):
                    page_id, data = page_id.as_py(), record(page_id.as_py(), url.as_py(), html.as_py() or b"", refers_to.as_py(), crawled_at)
                    index.append({"page_id": page_id, "path": f"{folder}/{name}", "frame": len(frames.sizes), "offset": size, "length": len(data)})
                    waiting.append(data)
                    size += len(data)
                    if size >= frame_bytes:
                        frames.frame(b"".join(waiting))
                        waiting, size = [], 0
            if waiting:
                frames.frame(b"".join(waiting))
            frames.close()
        yield from pa.Table.from_pylist(index, pa.schema([("page_id", pa.int64()), ("path", pa.string()), *((c, pa.int64()) for c in ("frame", "offset", "length"))])).to_batches()

    html = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html")).withColumn("digest", F.sha1("html"))
    shared = rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Read from a table, the join's two sides are plain exchanges: Spark can then split the pages of a frequent payload.
    shared = stored(shared, "shared-payloads")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("response")), F.col("response"))
    return stored(rows.join(shared, "digest", "left").select("id", "url", "html", refers_to.alias("refers_to")).mapInArrow(write, INDEX), "warc-index")


def read_record(path: str, frame: int, offset: int, length: int) -> bytes:
    """One record by its place in the index, decompressing its frame only."""
    system, name = file_system(path)
    with system.open_input_file(name) as file:
        return FrameReader(file).frame(frame)[offset : offset + length]


def read_bundles(index: DataFrame) -> DataFrame:
    """What the archives in `index` hold: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A response's size and digest are taken from its payload; a revisit tells those of the
    payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, frame in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, name = file_system(path)
                with system.open_input_file(name) as file:
                    data = FrameReader(file).frame(frame)
                at, rows = 0, []
                while at < len(data):
                    fields, block, at = parse_record(data, at)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    response = fields["WARC-Type"] == "response"
                    said = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    rows.append(
                        {
                            "page_id": page_number(fields["WARC-Record-ID"]),
                            "payload_bytes": len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
                            "payload_digest": hashlib.sha1(payload).hexdigest() if response else said,
                            "record_type": fields["WARC-Type"],
                            "refers_to": page_number(fields.get("WARC-Refers-To")),
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))

    frames = spread(index.select("path", "frame").distinct(), "path", "frame")
    return frames.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
