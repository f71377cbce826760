"""Write pages as WARC files and read them back, tolerating corrupt data.

Tasks stream the files through PyArrow, so executors need direct access to the storage.
"""

import io
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rentyield.functions.expressions import aliased_columns
from rentyield.llm.corpus import null_safe_join
from rentyield.llm.warc_records import (
    CorruptRange,
    WarcRecord,
    encode_record,
    scan_records,
    sha1_digest,
)
from rentyield.sources.filesystem import count_files, make_folder, open_storage
from rentyield.sources.workspace import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
BUFFER_BYTES = 2**20
ENTRY = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**27,
    date: datetime = EPOCH,
) -> DataFrame:
    """Write one gzip member per row of ``pages`` (``page_id``, ``url``, ``html``) to an empty ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` becomes the
    response record and the others become revisit records. Null HTML is written as empty, a null URL as
    ``about:blank``, and duplicate rows as identical records. Returns each ``file`` with its ``records`` and ``bytes``.

    Files are moved to their final names only once complete, and task retries are idempotent.
    """
    spark = pages.sparkSession
    location = make_folder(spark, output_dir)
    if count_files(spark, output_dir):
        raise FileExistsError(f"{output_dir} already holds files")
    timestamp = date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_storage(location)
        chunks = (
            batch.slice(start, 64).to_pylist()
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        members = (
            zlib.compress(_encode_page_record(page, timestamp), 3, wbits=31)
            for page in chain.from_iterable(chunks)
        )
        for file_index, first_member in enumerate(members):
            filename = (
                f"pages-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
            )
            temp_path = f"{root}/.{filename}.{uuid.uuid4().hex}"
            num_records = num_bytes = 0
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=BUFFER_BYTES
            ) as stream:
                for member in chain([first_member], members):
                    num_records, num_bytes = num_records + 1, num_bytes + stream.write(
                        member
                    )
                    if num_bytes >= file_bytes:
                        break
            filesystem.move(temp_path, f"{root}/{filename}")
            yield pa.record_batch(
                {
                    "file": [f"{location}/{filename}"],
                    "records": [num_records],
                    "bytes": [num_bytes],
                }
            )

    sorted_pages = _plan_revisits(pages, min_revisit_bytes).sortWithinPartitions(
        "page", "digest"
    )
    return materialize(
        sorted_pages.mapInArrow(
            write_partition, "file string, records long, bytes long"
        )
    )


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read the WARC files in ``input_dir``, returning one row per intact record or quarantined corrupt range.

    ``file``, ``start`` and ``end`` locate the bytes. Corrupt ranges otherwise populate only ``damage``, which names
    the failed check. ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the bytes read.
    Files may be uncompressed, gzipped per file or per record, or a mix; each is streamed by one task. A record inside
    a corrupt range comes from a corrupt gzip member: its block passed the digest check, but its header is unverified.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_uri in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            filesystem, path = open_storage(file_uri)
            with io.BufferedReader(
                filesystem.open_input_file(path), BUFFER_BYTES
            ) as stream:
                for entry in scan_records(stream, with_payloads):
                    rows.append(_entry_to_row(file_uri, entry))
                    buffered_bytes += 2**10 + len(rows[-1].get("payload") or b"")
                    if buffered_bytes >= 4 * BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ENTRY)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, ENTRY)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    entries = (
        reader.load(input_dir)
        .selectExpr("_metadata.file_path AS file")
        .mapInArrow(read_partition, from_arrow_schema(ENTRY))
    )
    return entries.withColumn("page_id", entries["page_id"].try_cast("long"))


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return each corrupt byte range and the reason it could not be read."""
    return entries.where("damage IS NOT NULL").select("file", "start", "end", "damage")


def resolve_revisits(entries: DataFrame) -> DataFrame:
    """Return responses and revisits, joining each revisit to its response's payload and page ID (``refers_to``).

    Those columns are null if the response is missing. ``entries`` is scanned more than once, so materialize it first.
    """
    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    join_keys = ["refers_to_record"]
    responses, revisits = (
        entries.where(f"record_type = '{record_type}'")
        for record_type in ("response", "revisit")
    )
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
    )
    referenced = originals.join(
        revisits.select(join_keys).distinct(), join_keys, "left_semi"
    )
    resolved = null_safe_join(
        revisits.drop(*payload_cols),
        referenced.dropDuplicates(join_keys),
        join_keys,
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("damage")


def _plan_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload`` and, for duplicate payloads, the canonical page in ``original``.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    hashed = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    ).selectExpr(
        "struct(page_id, url) AS page", "payload", "unhex(sha2(payload, 256)) AS digest"
    )
    eligible = hashed.where(f"length(payload) >= {min_revisit_bytes}")
    duplicates = (
        eligible.groupBy("digest")
        .agg(*aliased_columns(original="max(page)", pages="count(*)"))
        .where("pages > 1")
    )
    return hashed.join(materialize(duplicates.drop("pages")), "digest", "left")


def _encode_page_record(row: dict, timestamp: str) -> bytes:
    def build_record_id(page: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], row['digest']))).urn}>"

    page, payload = row["page"], row["payload"]
    is_revisit = row["original"] not in (None, page)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(page["url"] or "about:blank", URL_PUNCTUATION),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(row["original"]) if is_revisit else None,
        "WARC-Payload-Digest": sha1_digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        headers,
        HTTP_HEAD.format(len(payload)).encode() + (b"" if is_revisit else payload),
    )


def _entry_to_row(file_uri: str, entry: WarcRecord | CorruptRange) -> dict:
    location = {"file": file_uri, "start": entry.start, "end": entry.end}
    if isinstance(entry, CorruptRange):
        return location | {"damage": entry.reason}
    return location | {
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "refers_to_record": entry.fields.get("warc-refers-to"),
        "page_id": entry.fields.get("page-id"),
        "url": entry.fields.get("warc-target-uri"),
        "date": entry.fields["warc-date"],
        "payload_bytes": entry.payload_bytes,
        "payload_digest": b32encode(entry.payload_sha1).decode(),
        "payload": entry.payload,
    }
