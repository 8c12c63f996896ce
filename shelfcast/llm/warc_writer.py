"""Write web pages to WARC archives with payload deduplication."""

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha1, struct, unhex

from shelfcast.errors import ShelfcastError
from shelfcast.llm.documents import text_or_empty
from shelfcast.llm.warc_records import Record
from shelfcast.llm.workers import (
    Batches,
    create_file,
    split_batches_by_size,
    map_batches,
    new_file_name,
    iter_rows,
)
from shelfcast.sources.storage import exists, resolve_uri, join_path, materialize

MANIFEST = "_manifest"
FILE_BYTES = 1 << 30

_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    file_bytes: int = FILE_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive directory.

    The payload is the UTF-8 encoded HTML. Among identical payloads of at least ``min_revisit_bytes``, the page
    with the largest id is the ``response`` and the rest are ``revisit`` records. Each record is a separate gzip
    member, or uncompressed if ``gzip_level`` is None, and stores its page id in a ``Page-ID`` field. Files roll
    over once they reach ``file_bytes``. A Parquet ``_manifest``, committed last, lists the files from successful
    task attempts, so files left by a lost executor are never read.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``; spaces and control characters in
    URLs are percent-encoded. Null ids rank lowest, and ties on id go to the largest URL. Duplicate rows are
    written as identical records. Extra columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    if exists(spark, join_path(path, MANIFEST)):
        raise ShelfcastError(f"{path} already holds archives")
    url = coalesce("url", lit("about:blank")).alias("url")
    payload = text_or_empty("html").cast("binary")
    hashed = pages.select(
        struct(col("page_id").cast("long").alias("page_id"), url).alias("page"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    by_digest = hashed.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.max("page").alias("original"), count("*").alias("copies")
    ).filter("copies > 1")
    records = hashed.join(materialize(duplicates), "digest", "left").select(
        "page", "payload", "digest", "original"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files,
        folder=resolve_uri(spark, path),
        gzip_level=gzip_level,
        file_bytes=file_bytes,
        date=date,
    )
    map_batches(records, write_partition, "name string, length long").write.parquet(
        join_path(path, MANIFEST)
    )


def _write_files(
    batches: Batches, folder: str, gzip_level: int | None, file_bytes: int, date: str
) -> Batches:
    rows = iter_rows(split_batches_by_size(batches, "payload", _BATCH_BYTES))
    records: Iterator[bytes] = (
        _build_record(*row, date).to_bytes(gzip_level) for row in rows
    )
    for first_record in records:
        file_name = new_file_name(".warc" if gzip_level is None else ".warc.gz")
        with create_file(join_path(folder, file_name)) as file:
            for record in chain([first_record], records):
                file.write(record)
                if (length := file.tell()) >= file_bytes:
                    break
        yield pa.record_batch({"name": [file_name], "length": [length]})


def _build_record(
    page: dict, payload: bytes, digest: bytes, original: dict | None, date: str
) -> Record:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = str(page["page_id"])
    http_header = _HTTP_HEAD.format(len(payload)).encode()
    if original in (None, page):
        return Record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return Record(fields | revisit_fields, http_header)


def _target_uri(page: dict) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: f"%{ord(match[0]):02X}", page["url"])


def _record_id(page: dict, digest: bytes) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    name = f"{page['url']} {page['page_id']} {digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
