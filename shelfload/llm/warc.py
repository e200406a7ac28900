"""Write web pages to Zstandard-compressed WARC archives with a shared dictionary, and read them back.

The layout follows "Zstandard Compression for WARC Files 1.0": a skippable frame containing the dictionary,
then one frame per record, which allows random access by offset. Pages are small and similar, so the
shared dictionary avoids repeating common markup and headers in every frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfload.concurrency import map_concurrently
from shelfload.llm.corpus import bounded_sample, to_utf8_bytes
from shelfload.llm.tasks import SLICE_BYTES, iter_batch_rows, ship_library
from shelfload.operators.joins import lookup
from shelfload.sources.filesystem import FileSystem, literal_path
from shelfload.sources.scratch import materialize, materialize_and_count

SUFFIX = ".warc.zst"
# A skippable frame starts with a magic number and its length. The last of the 16 magic numbers marks the dictionary.
FRAME_HEADER = struct.Struct("<II")
FIRST_SKIPPABLE = 0x184D2A50
DICTIONARY_FRAME = 0x184D2A5D
# Spark's text writer appends a line separator to each value. Use an empty skippable frame so readers ignore it.
EMPTY_FRAME = FRAME_HEADER.pack(FIRST_SKIPPABLE, 0).decode("ascii")

DICTIONARY_BYTES = 110 << 10
# Number of leading bytes of each sampled payload used to train the dictionary.
SAMPLED_BYTES = 16 << 10
ARCHIVE_BYTES = 32 << 20
# A frame does not store its compressed length, so it is decompressed in chunks until it ends.
READ_CHUNK_BYTES = 16 << 10

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:invalid"
# Non-alphanumeric characters allowed unescaped in a URI.
URI_SAFE_CHARS = "!#$%&'()*+,-./:;=?@[]_~"

RECORD_INPUT_COLUMNS = ("page_id", "url", "payload", "refers_to")
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, "
    "payload_digest string, record_id string, archive string, offset bigint, length bigint"
)


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(page_id: int | None, payload_digest: str, date: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {payload_digest} {date}').urn}>"
    )


def _serialize_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    digest = _sha1_digest(payload)
    block = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or PLACEHOLDER_URL, safe=URI_SAFE_CHARS),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, digest, date)
        fields["Refers-To-Page-ID"] = refers_to
    fields["WARC-Block-Digest"] = _sha1_digest(block)
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    return _serialize_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _with_revisits(pages: DataFrame, min_bytes: int) -> tuple[DataFrame, int]:
    """Return the pages with ``refers_to`` set for duplicate payloads, and the total page count."""
    page_id = F.col("page_id")
    # Deduplicate on SHA-256 because SHA-1 collision attacks are practical.
    hashed = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    payload_hashes, n_pages = materialize_and_count(
        hashed.select(page_id, "content", F.length("payload").alias("size"))
    )
    by_hash = payload_hashes.where(F.col("size") >= min_bytes).groupBy("content")
    originals = by_hash.agg(
        F.max(page_id).alias("original"), F.count("*").alias("n")
    ).where(F.col("n") > 1)
    joined = lookup(
        hashed, materialize(originals.drop("n")), "content", like=payload_hashes
    )
    return (
        joined.withColumn(
            "refers_to",
            F.when(~page_id.eqNullSafe(F.col("original")), F.col("original")),
        ),
        n_pages,
    )


def _build_dictionary(
    pages: DataFrame, n_pages: int, max_records: int, date: str
) -> bytes:
    truncated_pages = pages.withColumn(
        "payload", F.substring("payload", 1, SAMPLED_BYTES)
    )
    sample = bounded_sample(
        truncated_pages, F.struct("page_id", "url"), n_pages, max_records
    ).collect()
    records = sorted(
        _serialize_record(page_id, url, bytes(payload), None, date)
        for page_id, url, payload in sample
    )
    dictionary_size = min(DICTIONARY_BYTES, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(
            dictionary_size, records, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few records. The format allows archives without a dictionary.
        return b""


def _build_archives(
    batches: Iterable[pa.RecordBatch],
    dictionary: bytes,
    date: str,
    level: int,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Compress a partition's pages into archives, yielding one row per archive."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)
    dictionary_payload = zstandard.compress(dictionary, level)
    dictionary_frame = (
        FRAME_HEADER.pack(DICTIONARY_FRAME, len(dictionary_payload))
        + dictionary_payload
        if dictionary
        else b""
    )
    frames = bytearray()
    for batch in batches:
        for page in iter_batch_rows(batch, *RECORD_INPUT_COLUMNS):
            frames += compressor.compress(_serialize_record(*page, date))
            if len(frames) >= archive_bytes:
                yield pa.record_batch({"archive": [dictionary_frame + frames]})
                frames.clear()
    if frames:
        yield pa.record_batch({"archive": [dictionary_frame + frames]})


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    dictionary_records: int = 2000,
    level: int = 6,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per (page_id, url, html) row to archives of about ``archive_bytes`` in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page_id gets a response
    record, and its duplicates get revisit records that refer to it. All other pages are responses.
    The dictionary is trained on a hash-based sample of at most ``dictionary_records`` records. Files go
    through Spark's output committer, so task retries leave no duplicate files on any file system.

    Null html is written as an empty payload, and a null or empty url as about:invalid. Characters not
    allowed in a URI are percent-encoded. A null page_id sorts lowest. Duplicate rows each produce an
    identical record. Other columns are ignored. Empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    ship_library(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        to_utf8_bytes("html").alias("payload"),
    )
    pages_with_revisits, n_pages = _with_revisits(pages, min_revisit_bytes)
    dictionary = _build_dictionary(pages, n_pages, dictionary_records, date)
    compress_partition = partial(
        _build_archives,
        dictionary=dictionary,
        date=date,
        level=level,
        archive_bytes=archive_bytes,
    )
    archives = pages_with_revisits.select(*RECORD_INPUT_COLUMNS).mapInArrow(
        compress_partition, "archive binary"
    )
    # The cast preserves the raw bytes, and the text writer appends only the line separator.
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(folder, compression="none", lineSep=EMPTY_FRAME)

    fs = FileSystem(spark, folder)
    part_files = [
        entry.path
        for entry in fs.entries(folder)
        if entry.name.endswith(".txt") and entry.size
    ]
    map_concurrently(
        spark,
        lambda path: fs.move(path, path.removesuffix(".txt") + SUFFIX),
        part_files,
    )


def _iter_frames(archive: memoryview) -> Iterator[tuple[bytes, int, int]]:
    """Yield (decompressed content, offset, compressed length) for each record frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, length = FRAME_HEADER.unpack_from(archive, offset)
        if FIRST_SKIPPABLE <= magic <= DICTIONARY_FRAME:
            offset += FRAME_HEADER.size + length
            if magic == DICTIONARY_FRAME:
                dictionary = bytes(archive[offset - length : offset])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        end = offset
        while not frame_decoder.eof:
            if not (chunk := archive[end : end + READ_CHUNK_BYTES]):
                raise ValueError(
                    f"the archive ends within the record at offset {offset}"
                )
            parts.append(frame_decoder.decompress(chunk))
            end += len(chunk)
        end -= len(frame_decoder.unused_data)
        yield b"".join(parts), offset, end - offset
        offset = end


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    lines = [
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    ]
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit record, returning None for other record types.

    Payload size and digest are recomputed for responses and read from the headers for revisits.
    """
    fields, body = _parse_headers(record)
    if (record_type := fields["warc-type"]) not in ("response", "revisit"):
        return None
    http_headers, payload = _parse_headers(body[: int(fields["content-length"])])
    page_id = fields.get("page-id")
    refers_to = fields.get("refers-to-page-id")
    size = http_headers.get("content-length")
    if record_type == "response":
        digest = hashlib.sha1(payload).hexdigest()
        payload_fields = {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    else:
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        digest = base64.b32decode(digest).hex() if algorithm == "sha1" else None
        payload_fields = {"payload_bytes": size and int(size), "payload_digest": digest}
    return payload_fields | {
        "page_id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "record_type": record_type,
        "refers_to": refers_to and int(refers_to),
        "record_id": fields["warc-record-id"],
    }


def _read_record_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record, offset, length in _iter_frames(memoryview(content.as_buffer())):
                if parsed := _parse_record(record):
                    rows.append(
                        parsed | {"archive": path, "offset": offset, "length": length}
                    )
                if (n_bytes := n_bytes + len(record)) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records in a folder's ``*.warc.zst`` files using ``RECORD_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload, even for revisits,
    whose ``payload`` is null. (archive, offset, length) locates the record's frame.
    Each task holds one archive in memory at a time. A corrupt archive fails the job.
    """
    ship_library(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(literal_path(folder))
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    return files.select("path", "content").mapInArrow(
        partial(_read_record_batches, schema=schema), RECORD_SCHEMA
    )
