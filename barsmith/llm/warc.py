"""WARC archives with an index that is written first and read first.

Pages are written as one gzip member for each record.  The index keeps file,
offset, length, URL and payload digest of every record, so any selection of
records is read by sorted byte ranges, neighbouring ranges in one request.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import stored, texts, with_group_value
from barsmith.session import fresh_dir
from barsmith.sources.tables import read_table

INDEX = (
    "page_id long, url string, file string, offset long, length long, "
    "payload_digest string, record_type string, refers_to long"
)
RECORDS = (
    "page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, payload string"
)
FILE_BYTES = 1 << 30
"""Size at which a task starts another archive file."""
GAP_BYTES = 64 << 10
"""Unselected bytes that are read along rather than starting another request."""
REQUEST_BYTES = 8 << 20
"""Size at which a request is not extended any more."""
READ_BYTES = 64 << 20
"""Archive bytes that one task reads."""

NAME = "urn:page:"


def file_system(path: str):
    """File system of ``path`` (file, hdfs, s3, gs ...) and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record of an HTTP response, without its payload if it refers to another."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{NAME}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", "%20", url) if url is not None else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{NAME}{refers_to}>"
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse(raw: bytes) -> tuple:
    """The ``RECORDS`` columns of one record; a response's payload is checked
    against its digest."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = fields["WARC-Record-ID"][len(NAME) + 1 : -1]
    refers_to = fields.get("WARC-Refers-To")
    sha = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if refers_to is None and (len(payload) != size or digest(payload) != sha):
        raise ValueError(f"record {number}: the payload doesn't match its digest")
    return (
        int(number) if number else None,
        fields.get("WARC-Target-URI"),
        size,
        sha,
        fields["WARC-Type"],
        None if refers_to is None else int(refers_to[len(NAME) + 1 : -1]),
        payload.decode() if refers_to is None else None,
    )


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) as WARC files; returns the index.

    Of pages with equal payloads of at least ``min_bytes`` the one with the
    largest ``page_id`` is a response and the others are revisits that refer to
    it; rows that repeat that ``page_id`` are responses too, as are pages without
    ``page_id`` among themselves.  NULL html is an empty payload.  Only the files
    that the index names count: a task that is run again writes new ones.
    """
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    sha = F.sha1(F.col("html").cast("binary"))
    keyed = own.withColumn(
        "sha",
        F.when(F.octet_length("html") >= min_bytes, sha).otherwise(
            F.concat(sha, F.lit("-"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
        ),
    ).withColumn("first", F.coalesce("page_id", F.lit(-(2**63))))
    grouped = with_group_value(keyed, "sha", F.max("first"), "first")
    missing = F.coalesce("page_id", F.lit(-(2**63))) == F.col("first")
    ready = grouped.select(
        "page_id", "url", "html", F.when(~missing, F.col("first")).alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = file_system(folder)
        store.create_dir(root)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            pages = zip(
                whole(batch["page_id"]), batch["url"], texts(batch["html"]),
                whole(batch["refers_to"]), strict=True,
            )
            for page_id, url, html, refers_to in pages:
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = html.encode()
                member = gzip.compress(record(page_id, url, payload, refers_to), 1, mtime=0)
                out.write(member)
                kind = "response" if refers_to is None else "revisit"
                rows.append(
                    (page_id, url, name, offset, len(member), digest(payload), kind, refers_to)
                )
                offset += len(member)
            yield frame(rows, INDEX)
        if out is not None:
            out.close()

    return stored(ready.mapInPandas(write, INDEX), "warc-index")


def whole(column: pd.Series) -> list[int | None]:
    """Integers of a column that pandas may hold as floats or objects for its NULLs."""
    return [None if pd.isna(x) else int(x) for x in column]


def frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    """Rows as a frame whose integer columns keep their NULLs and all 64 bits."""
    kinds = dict(x.split() for x in schema.split(","))
    made = pd.DataFrame(rows, columns=list(kinds))
    return made.astype({name: "Int64" for name, kind in kinds.items() if kind == "long"})


def ranges(places: Iterable[tuple[str, int, int]]) -> Iterator[tuple[str, int, list]]:
    """Joins sorted ``(file, offset, length)`` into requests of neighbouring records."""
    file, start, end, inside = None, 0, 0, []
    for name, offset, length in places:
        near = name == file and offset <= end + GAP_BYTES and offset + length - start <= REQUEST_BYTES
        if not near:
            if inside:
                yield file, start, inside
            file, start, inside = name, offset, []
        inside.append((offset, length))
        end = offset + length
    if inside:
        yield file, start, inside


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Reads the records that ``index`` names; select rows of the index to read few.

    A revisit has the payload's size and digest but no payload.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, math.ceil(size / READ_BYTES), min(64, math.ceil(size / (2 << 20))))
    places = (
        index.select("file", "offset", "length")
        .repartitionByRange(tasks, "file", "offset")
        .sortWithinPartitions("file", "offset")
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = file_system(folder)
        for batch in batches:
            for file, start, inside in ranges(batch.itertuples(index=False, name=None)):
                with store.open_input_file(f"{root}/{file}") as archive:
                    archive.seek(start)
                    data = archive.read(inside[-1][0] + inside[-1][1] - start)
                found = (
                    parse(gzip.decompress(data[at - start : at - start + length]))
                    for at, length in inside
                )
                yield frame(list(found), RECORDS)

    return places.mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every stored page and returns what the archives say about it."""
    folder = fresh_dir(spark, "warc")
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_records(index, folder).drop("payload", "url")
