"""Read and write WARC 1.1 archives compressed with a Zstandard dictionary.

The format follows the IIPC proposal "Zstandard Compression for WARC Files". Each file starts with a skippable
frame containing its dictionary, followed by one frame per record. This allows random access to records, while
shared markup and headers are stored only once.
"""

from __future__ import annotations

import hashlib
import math
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timezone
from itertools import batched, cycle, islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shiftledger.functions.sql import with_columns, named_columns
from shiftledger.operators.lookup import join_lookup
from shiftledger.scratch import materialize, working_tables
from shiftledger.sources.files import glob, write_files

DICTIONARY_MAGIC = 0x184D2A5D

_SUFFIX = ".warc.zst"
_FRAME_HEADER, _FRAME_HEADER_BYTES = "<II", 8
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAYLOAD_TYPE = "text/html; charset=utf-8"
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_SAMPLE_PER_DICTIONARY_BYTE = 32
_MIN_SAMPLES = 16
_READ_BYTES = 1 << 13
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 16 << 20,
    dictionary_bytes: int = 64 << 10,
    level: int = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row. Files are written by the executors.

    Payloads are deduplicated across all archives: the page with the lowest id is written as a response and the rest
    as revisits. Duplicate detection shuffles digests, not payloads, and pages are hash-partitioned into archives.

    Args:
        output_dir: Destination directory. Must not already contain archives.
        min_revisit_bytes: Payloads below this size are always written as responses.
        archive_bytes: Approximate HTML size per file, all of which one task holds in memory.
        dictionary_bytes: Size of the dictionary trained on each file's records.
        level: Zstandard compression level.
        captured_at: Capture timestamp of the records. Defaults to the current time.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and invalid URI characters are
    percent-encoded. Null ids sort last, and ties are broken by the lowest URL. Duplicate rows produce one record.
    Pages are never truncated, empty input produces an empty directory, and other columns are ignored.
    """
    spark = pages.sparkSession
    if glob(spark, f"{output_dir}/*{_SUFFIX}"):
        raise FileExistsError(f"{output_dir} already holds archives.")
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(url, 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr("*", "xxhash64(page_id, url, payload) AS row_hash")

    def build_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            rows = pa.Table.from_batches(non_empty_batches)
            content = compress_archive(
                list(_build_records(rows, warc_date)), dictionary_bytes, level
            )
            yield pa.record_batch(
                {
                    "name": [f"pages-{rows['archive'][0].as_py():08d}{_SUFFIX}"],
                    "content": [content],
                }
            )

    with working_tables(spark) as persist:
        digests = with_columns(
            captures, digest="sha2(payload, 256)", size="length(payload)"
        ).drop("payload")
        digests = persist(digests.groupBy(digests.columns).count())
        total_bytes, has_duplicates = digests.selectExpr(
            "coalesce(sum(size + length(url)), 0)", "max(count) > 1"
        ).first()
        if has_duplicates:
            captures = captures.distinct()
        n_archives = total_bytes // archive_bytes + 1
        archive_expr = f"int(pmod(row_hash, {n_archives}))"
        originals = _find_original_responses(
            with_columns(
                digests.where(f"size >= {min_revisit_bytes}"), archive=archive_expr
            )
        )
        rows = with_columns(captures, archive=archive_expr).unionByName(
            originals, allowMissingColumns=True
        )
        partitioned = rows.repartitionById(n_archives, "archive")
        write_files(
            partitioned.mapInArrow(build_archive, "name STRING, content BINARY"),
            output_dir,
        )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archives in `input_dir`, returning one row per response or revisit record.

    The columns are `archive`, `offset`, `record_type`, `record_id`, `refers_to_record`, `page_id`, `url`,
    `payload_digest` and `payload` (null for revisits). A corrupt record fails the job.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = (
                    _parse_record(record) | {"offset": offset}
                    for offset, record in split_archive(content.as_buffer())
                )
                captures = (
                    row | {"archive": path}
                    for row in rows
                    if row["record_type"] in ("response", "revisit")
                )
                yield from (
                    pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)
                    for chunk in batched(captures, 512)
                )

    files = (
        spark.read.format("binaryFile")
        .load(input_dir, pathGlobFilter=f"*{_SUFFIX}")
        .select("path", "content")
    )
    return files.mapInArrow(parse_archives, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each `read_warc` record's payload size and SHA-256, resolving a revisit to the page it `refers_to`."""
    metadata = materialize(
        with_columns(
            records, size="bigint(length(payload))", sha="sha2(payload, 256)"
        ).drop("payload")
    )
    responses = metadata.where("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "size", "sha"
    )
    revisits = join_lookup(
        metadata.where("record_type = 'revisit'").drop("size", "sha"),
        targets,
        ["refers_to_record"],
    )
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "size AS payload_bytes",
        "sha AS payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def compress_archive(
    records: Sequence[bytes], dictionary_bytes: int, level: int
) -> bytes:
    """Compress records into an archive: a dictionary trained on evenly spaced samples, then one frame per record."""
    step = math.ceil(
        sum(map(len, records)) / (_SAMPLE_PER_DICTIONARY_BYTE * dictionary_bytes)
    )
    samples = [record[:dictionary_bytes] for record in records[::step]]
    samples = list(islice(cycle(samples), max(len(samples), _MIN_SAMPLES)))
    dictionary = zstandard.train_dictionary(
        dictionary_bytes, samples, k=256, d=8, level=level
    )
    dict_data = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    header = struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(dict_data))
    return b"".join([header, dict_data, *map(compressor.compress, records)])


def split_archive(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed bytes of each record in an archive, with or without a dictionary."""
    content = memoryview(content)
    position = 0
    dictionary = None
    magic, size = struct.unpack_from(_FRAME_HEADER, content)
    if magic == DICTIONARY_MAGIC:
        position = _FRAME_HEADER_BYTES + size
        dict_data = bytes(content[_FRAME_HEADER_BYTES:position])
        is_compressed = dict_data.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(dict_data) if is_compressed else dict_data
        )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while position < len(content):
        frame = decompressor.decompressobj()
        offset = position
        parts = []
        while not frame.eof:
            if not (chunk := content[position : position + _READ_BYTES]):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}."
                )
            parts.append(frame.decompress(chunk))
            position += len(chunk) - len(frame.unused_data)
        yield offset, b"".join(parts)


def _find_original_responses(digests: DataFrame) -> DataFrame:
    """Return the original response's `page_id` and `url` for each duplicated `digest` and archive containing it."""
    original_expr = "min(struct(isnull(page_id), page_id, url))"
    duplicates = (
        digests.groupBy("digest")
        .agg(*named_columns(first=original_expr, n_pages="count(*)"))
        .where("n_pages > 1")
    )
    originals = join_lookup(
        digests.select("archive", "digest").distinct(), duplicates, ["digest"], "inner"
    )
    return originals.select("archive", "digest", "first.page_id", "first.url")


def _build_records(rows: pa.Table, warc_date: str) -> Iterator[bytes]:
    """Yield an archive's WARC records from its page rows and `_find_original_responses` rows.

    The output is deterministic regardless of input row order, so task retries produce identical records.
    """
    pages = rows.filter(rows["digest"].is_null())
    originals = rows.filter(rows["digest"].is_valid())
    original_by_digest = {
        row["digest"]: (row["page_id"], row["url"], row["digest"])
        for row in originals.to_pylist()
    }
    sorted_pages = pages.sort_by(
        [(name, "ascending") for name in ("page_id", "url", "payload")]
    )
    for page_id, url, payload in zip(
        *(sorted_pages[name].to_pylist() for name in ("page_id", "url", "payload"))
    ):
        digest = hashlib.sha256(payload).hexdigest()
        capture = (page_id, url, digest)
        original = original_by_digest.get(digest, capture)
        headers = {
            "WARC-Type": "response" if capture == original else "revisit",
            "WARC-Record-ID": _record_id(capture),
            "WARC-Date": warc_date,
            "WARC-Target-URI": quote(url, _URI_CHARACTERS),
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Page-ID": page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        block = _format_header_block(
            "HTTP/1.1 200 OK",
            {"Content-Type": _PAYLOAD_TYPE, "Content-Length": len(payload)},
        )
        if capture == original:
            block += payload
        else:
            headers |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(original),
                "WARC-Refers-To-Target-URI": quote(original[1], _URI_CHARACTERS),
                "WARC-Refers-To-Date": warc_date,
            }
        yield _format_header_block(
            "WARC/1.1", headers | {"Content-Length": len(block)}
        ) + block + _BLANK_LINE


def _record_id(capture: tuple) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(capture)).urn}>"


def _format_header_block(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_record(record: bytes) -> dict[str, object]:
    header_block, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_block.decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers["content-length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"The record {headers.get('warc-record-id')} is malformed.")
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload": (
            body[:length].partition(_BLANK_LINE)[2]
            if headers["warc-type"] == "response"
            else None
        ),
    }
