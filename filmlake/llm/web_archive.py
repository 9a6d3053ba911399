"""WARC archives of web pages with a two-level capture index.

Tasks write one archive each, every record a gzip member of its own, so that a record can be read by
its byte range. The index sorts captures by reversed-host URL key into compressed blocks. Each index
file ends with a sparse directory of its blocks, and one row per index file says which keys it holds.
A look-up searches the files, then the directory, by bisection, and reads one range of each.

Files are reached through ``pyarrow.fs``, so the root may be in any store that it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.shared import stored, whole_text

BLOCK_CAPTURES = 2000
_PAGE_URN = "urn:page:"
_CAPTURE = "url_key string, page_id long, archive string, offset long, length long"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def _open_store(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


@lru_cache(maxsize=64)
def _reader(uri: str):
    store, path = _open_store(uri)
    return store.open_input_file(path)


def read_range(uri: str, offset: int, length: int) -> bytes:
    return _reader(uri).read_at(length, offset)


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts reversed, then path and query; '' for NULL."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not a URL, so it is its own key
        return url or ""
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}" if host else (url or "")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, captured_at: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to an earlier response."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if first_id is not None else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if first_id is None else 'revisit'}",
        f"WARC-Record-ID: <{_PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {captured_at}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append("WARC-Target-URI: " + json.dumps(url, ensure_ascii=False)[1:-1])
    if first_id is not None:
        headers += [f"WARC-Refers-To: <{_PAGE_URN}{first_id}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The page of a record, in the columns of ``read_archives``. A revisit has no payload of its own."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"]

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").removeprefix(_PAGE_URN)
        return int(number) if number else None

    url = fields.get("WARC-Target-URI")
    return {"page_id": page("WARC-Record-ID"), "url": None if url is None else json.loads(f'"{url}"'),
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload_bytes": int(size),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def _write_records(pages: DataFrame, root: str, captured_at: str) -> DataFrame:
    """Writes one archive per task; the rows that come back say where each capture is.

    An attempt that is repeated writes a file of its own, and only the rows of the one that ended well count.
    """
    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, out, offset = f"{root}/archives/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, first in zip(batch["page_id"].array, batch["url"], batch["html"],
                                                 batch["first_id"].array, strict=True):
                if out is None:
                    store, path = _open_store(archive)
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                page_id, first = (None if pd.isna(x) else int(x) for x in (page_id, first))
                member = gzip.compress(build_record(page_id, url, html.encode("utf-8", "replace"), first, captured_at),
                                       compresslevel=4, mtime=0)
                out.write(member)
                rows.append((url_key(url), page_id, archive, offset, len(member)))
                offset += len(member)
            yield pd.DataFrame(rows, columns=["url_key", "page_id", "archive", "offset", "length"]).astype(
                {"page_id": "Int64"})
        if out is not None:
            out.close()

    return pages.mapInPandas(write, _CAPTURE)


def _write_index(captures: DataFrame, root: str) -> DataFrame:
    """Writes sorted captures as index files; a row for each: index_file, first_key, last_key, its directory's range."""
    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out, offset = f"{root}/index/{uuid.uuid4().hex}.idx", None, 0
        waiting: list = []
        directory: list[tuple[str, str, int, int]] = []

        def flush() -> None:
            nonlocal offset
            block = zlib.compress(json.dumps(waiting).encode(), 6)
            out.write(block)
            directory.append((waiting[0][0], waiting[-1][0], offset, len(block)))
            offset += len(block)
            waiting.clear()

        for batch in batches:
            for key, page_id, archive, at, length in zip(batch["url_key"], batch["page_id"].array, batch["archive"],
                                                         batch["offset"], batch["length"], strict=True):
                if out is None:
                    store, path = _open_store(name)
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                waiting.append((key, None if pd.isna(page_id) else int(page_id), archive, at, length))
                if len(waiting) == BLOCK_CAPTURES:
                    flush()
        if out is not None:
            if waiting:
                flush()
            packed = zlib.compress(json.dumps(directory).encode(), 6)
            out.write(packed)
            out.close()
            yield pd.DataFrame([(name, directory[0][0], directory[-1][1], offset, len(packed))],
                               columns=["index_file", "first_key", "last_key", "offset", "length"])

    return captures.mapInPandas(write, "index_file string, first_key string, last_key string, offset long, length long")


def write_archives(pages: DataFrame, root: str, min_revisit_bytes: int = 0, captured_at: str | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as WARC archives with their capture index under the new folder ``root``.

    The payload is the html in UTF-8, a NULL one empty. Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes, the smallest page_id is a response and the others revisit it. Pages
    without an id are revisits where a numbered page has the payload, else responses; rows that repeat
    the smallest id are all responses. An empty table gives an index without files.
    """
    captured_at = captured_at or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = whole_text("html")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.sha1(html).alias("sha1"), F.octet_length(html).alias("n_bytes"))
    repeated = stored(rows.where(F.col("n_bytes") >= min_revisit_bytes).groupBy("sha1", "n_bytes")
                      .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"))
    first = F.when(F.col("page_id").eqNullSafe(F.col("first_id")), None).otherwise(F.col("first_id"))
    rows = rows.join(repeated, ["sha1", "n_bytes"], "left").select("page_id", "url", "html", first.alias("first_id"))
    captures = stored(_write_records(rows, root, captured_at))
    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    _write_index(ordered, root).write.parquet(f"{root}/index-files")


def _directory(index_file: str, offset: int, length: int) -> list:
    return json.loads(zlib.decompress(read_range(index_file, offset, length)))


def _block(index_file: str, offset: int, length: int) -> list:
    return json.loads(zlib.decompress(read_range(index_file, offset, length)))


def look_up(spark: SparkSession, root: str, url: str) -> list[dict]:
    """Every record of one URL, read by its range. Only a row for each index file reaches Spark's driver."""
    key = url_key(url)
    files = sorted(spark.read.parquet(f"{root}/index-files").collect(), key=lambda f: (f["first_key"], f["last_key"]))
    found = []
    for f in files[bisect_left([f["last_key"] for f in files], key):bisect_right([f["first_key"] for f in files], key)]:
        blocks = _directory(f["index_file"], f["offset"], f["length"])
        for _, _, offset, length in blocks[bisect_left([b[1] for b in blocks], key):
                                           bisect_right([b[0] for b in blocks], key)]:
            captures = _block(f["index_file"], offset, length)
            keys = [c[0] for c in captures]
            found += captures[bisect_left(keys, key):bisect_right(keys, key)]
    return [parse_record(gzip.decompress(read_range(archive, offset, length))) for _, _, archive, offset, length in found]


def read_captures(spark: SparkSession, root: str) -> DataFrame:
    """All index entries: url_key, page_id, archive, offset, length."""
    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for f in batch.itertuples():
                for _, _, offset, length in _directory(f.index_file, f.offset, f.length):
                    yield pd.DataFrame(_block(f.index_file, offset, length),
                                       columns=["url_key", "page_id", "archive", "offset", "length"]).astype(
                                           {"page_id": "Int64"})

    files = spark.read.parquet(f"{root}/index-files")
    return files.repartition("index_file").mapInPandas(read, _CAPTURE)


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the archives by way of the index: page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload (NULL for revisits). Ranges are read in the order they are stored in."""
    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [parse_record(gzip.decompress(read_range(c.archive, c.offset, c.length))) for c in batch.itertuples()]
            if rows:
                yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})

    stretch = F.floor(F.col("offset") / (64 << 20))
    captures = (read_captures(spark, root).repartition("archive", stretch)
                .sortWithinPartitions("archive", "offset"))
    return captures.mapInPandas(read, _RECORD)
