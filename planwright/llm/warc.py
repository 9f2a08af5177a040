"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

Each task streams its own pages into bundles; only digests are shuffled to deduplicate payloads.
The Parquet table ``index`` maps every record id to its bundle, frame and offset in the frame, so
reading a record decompresses only one frame. Writing the index also commits the archive: orphaned
bundles from failed tasks are not indexed and are never read.
"""

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from planwright.llm.files import create_output_folder, open_file, published_file
from planwright.llm.frames import null_safe_join, slices, get_shuffle_partitions
from planwright.llm.seekable import SeekableReader, SeekableWriter
from planwright.sources.location import Location, literal_path

INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame int, frame_offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, record_id string, refers_to_record string"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:invalid"
FRAMES_PER_READ = 16
INDEX_BATCH_ROWS = 10_000


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**30,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    ``page_id`` becomes a response record and the others become revisit records that refer to it.
    Rows that tie for that id are all responses, and null ids sort lowest. Record ids are derived
    from row contents, so duplicate rows share an id. Null html is written as an empty payload, a
    null URL reads back as null, and control characters and spaces in a URL are percent-encoded. An
    empty input produces an empty index.
    """
    output_dir = create_output_folder(pages.sparkSession, folder)
    archive_url = output_dir.path
    index_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            bundle = f"bundle-{uuid.uuid4().hex}.warc.zst"
            with published_file(f"{archive_url}/{bundle}") as stream:
                writer = SeekableWriter(stream, frame_bytes)
                for row in itertools.chain([first_row], rows):
                    record = _format_record(row, warc_date)
                    values = (
                        row["record_id"],
                        row["page_id"],
                        bundle,
                        *writer.add(record),
                    )
                    yield dict(zip(index_schema.names, (*values, len(record))))
                    if stream.tell() >= bundle_bytes:
                        break
                writer.finish()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_entries = write_bundles(_iter_rows(slices(batches, "payload")))
        while index_batch := list(itertools.islice(index_entries, INDEX_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(index_batch, index_schema)

    records = _mark_revisits(pages, min_revisit_bytes)
    records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        (output_dir / "index").path
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(literal_path(f"{folder}/index"))


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read records as ``RECORD_SCHEMA``, optionally filtered by the ``record_id`` of ``record_ids``.

    Only frames containing requested records are read. A revisit record has a null ``payload`` but
    keeps the original's size and digest. The read fails if a response's payload does not match its
    digest.
    """
    archive_url = Location(spark, str(folder)).qualified()
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, bundle_entries in itertools.groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with open_file(f"{archive_url}/{bundle}") as stream:
                reader = SeekableReader(stream)
                for frame_number, frame_entries in itertools.groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_number)
                    spans = map(itemgetter("frame_offset", "length"), frame_entries)
                    records = [
                        _parse_record(frame[start : start + size])
                        for start, size in spans
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    index = read_index(spark, archive_url)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    return (
        index.drop("record_id", "page_id")
        .repartition(
            get_shuffle_partitions(index),
            "bundle",
            F.floor(F.col("frame") / FRAMES_PER_READ),
        )
        .sortWithinPartitions("bundle", "frame", "frame_offset")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's digest, record id and, for revisits, the ``original`` record it refers to."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = (
        pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
        .withColumn("digest", F.sha1("payload"))
        .withColumn("record_id", _name_uuid("page_id", "url", "digest"))
    )
    originals = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    joined = null_safe_join(records, [F.col("digest")], originals.drop("copies"))
    return joined.withColumn("original", F.when(is_revisit, F.col("original")))


def _name_uuid(*columns: str) -> Column:
    """Build a version 3 UUID from the column values, formatted as a URN."""
    hex_digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _format_record(row: dict, warc_date: str) -> bytes:
    original = row["original"] or {}
    target_uri = PLACEHOLDER_URL if row["url"] is None else row["url"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(row["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else row["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), target_uri
        ),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Profile": REVISIT_PROFILE if original else None,
        "WARC-Refers-To": f"<{original['record_id']}>" if original else None,
        "Page-ID": row["page_id"],
        "Refers-To-Page-ID": original.get("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> dict:
    fields, body = _parse_header(record)
    http_headers, payload = _parse_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']} does not match its digest")
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if fields["WARC-Target-URI"] == PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
    }
