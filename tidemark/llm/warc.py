"""Convert monolithic web archives to a splittable layout.

A WARC file compressed as a single gzip stream can only be read sequentially. The normaliser
decompresses each such file once, rewrites every record as a separate gzip member, and writes a
sidecar index of the member offsets. Any subset of records can then be read in parallel.

Tasks stream the files through Arrow's file systems (local, HDFS, S3, GCS), and payloads are never
shuffled. Files are renamed to their final paths only when complete, so failed tasks can be retried.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import batches
from tidemark.llm.warc_format import CorruptArchiveError, Record, read_stream
from tidemark.operators.joins import salted_join
from tidemark.sources.files import Folder
from tidemark.sources.scratch import materialize

_RECORD_METADATA_SCHEMA = (
    "record_id string, record_type string, url string, page_id long, refers_to long,"
    " payload_bytes long, payload_digest string"
)
_SIDECAR_SUFFIX = ".index.jsonl"


def write_monolithic_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    archive_bytes: int = 256 << 20,
    level: int = 1,
) -> DataFrame:
    """Write one response per row to single-stream archives of about ``archive_bytes`` uncompressed.

    Returns each record's metadata and ``archive``. This manifest is authoritative: a retried task
    may leave an orphaned file that is not listed. Null HTML becomes an empty payload, a null URL
    becomes ``about:blank``, and a null key omits the ``Page-ID`` header. Duplicate rows each get a
    record, other columns are ignored, and empty input writes no files.
    """
    pages_df = pages.select(
        batches.column(key).cast("long").alias("page_id"),
        batches.clean_text_column(url).alias("url"),
        batches.clean_text_column(html).cast("binary").alias("html"),
    )
    write_fn = partial(
        _write_archives,
        folder=Folder(pages.sparkSession, folder).uri,
        date=f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
        level=level,
    )
    return materialize(
        batches.map_rows(
            pages_df, write_fn, f"archive string, {_RECORD_METADATA_SCHEMA}"
        ),
        "records",
    )


def find_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Return the responses whose payload, of at least ``min_bytes``, duplicates another response's.

    ``records`` comes from :func:`write_monolithic_archives` or :func:`read_index`. The original is
    the record with the smallest page id (nulls last), with ties broken by record id.
    """
    responses_df = records.filter(
        f"record_type = 'response' AND payload_bytes >= {min_bytes:d}"
    )
    responses_df = responses_df.filter("record_id IS NOT NULL")
    original = F.expr("min(struct(page_id IS NULL AS last, page_id, record_id))").alias(
        "original"
    )
    originals_df = responses_df.groupBy("payload_digest").agg(
        original, F.count("*").alias("copies")
    )
    digests_df = responses_df.select("archive", "record_id", "payload_digest")
    joined_df = salted_join(
        digests_df, originals_df.filter("copies > 1"), ["payload_digest"]
    )
    return joined_df.filter("record_id != original.record_id").drop("payload_digest")


def normalise(
    archives: DataFrame, folder: str, revisits: DataFrame | None = None, level: int = 3
) -> DataFrame:
    """Rewrite each file in the ``archive`` column to the empty ``folder``, with a sidecar index.

    Records are copied byte for byte, except those in ``revisits``, whose payload is dropped.
    Returns one row per file with its ``source``, the new ``archive``, the number of ``records`` and
    ``damage``: the error that stopped reading early, or null. Records before the error are kept.
    """
    output_folder = Folder(archives.sparkSession, folder)
    if output_folder.matching("*"):
        raise FileExistsError(f"{folder} is not empty")
    work_df = archives.select("archive").filter("archive IS NOT NULL").distinct()
    num_archives = work_df.count()
    if revisits is not None:
        revisit_list = F.collect_list(F.struct("record_id", "original")).alias(
            "revisits"
        )
        work_df = work_df.join(
            revisits.groupBy("archive").agg(revisit_list), "archive", "left"
        )
    # Each row is tiny but represents a whole file, so give each one its own task.
    work_df = work_df.repartitionByRange(max(num_archives, 1), "archive")
    rewrite_fn = partial(_rewrite_archives, folder=output_folder.uri, level=level)
    schema = "source string, archive string, records long, damage string"
    report_df = materialize(batches.map_rows(work_df, rewrite_fn, schema), "archives")
    output_folder.write_note("_SUCCESS", "")
    return report_df


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each normalised record's ``archive``, ``offset``, ``length`` and metadata."""
    reader = spark.read.schema(
        f"archive string, offset long, length long, {_RECORD_METADATA_SCHEMA}"
    )
    index_df = reader.json(
        folder, pathGlobFilter=f"*{_SIDECAR_SUFFIX}", mode="FAILFAST"
    )
    base_uri = F.lit(f"{Folder(spark, folder).uri}/")
    return index_df.withColumn("archive", F.concat(base_uri, "archive"))


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the metadata and ``payload`` of the records referenced by any subset of index rows."""
    locations_df = index_df.select("archive", "offset", "length")
    return batches.map_rows(
        locations_df, _read_gzip_members, f"{_RECORD_METADATA_SCHEMA}, payload binary"
    )


def _extract_record_metadata(record: Record) -> dict[str, object]:
    def parse_int_header(name: str) -> int | None:
        value = record[name] or ""
        return int(value) if value.removeprefix("-").isdecimal() else None

    size, digest = record.full_payload()
    return {
        "record_id": record["WARC-Record-ID"],
        "record_type": record["WARC-Type"],
        "url": record["WARC-Target-URI"],
        "page_id": parse_int_header("Page-ID"),
        "refers_to": parse_int_header("Refers-To-Page-ID"),
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _write_archives(
    pages: Iterator[dict], folder: str, date: str, archive_bytes: int, level: int
) -> Iterator[dict]:
    for first_page in pages:
        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        with (
            _open_atomic_output(archive) as file,
            gzip.GzipFile("", "wb", level, file) as stream,
        ):
            for page in chain([first_page], pages):
                record = Record.response(**page, date=date)
                stream.write(bytes(record))
                yield {"archive": archive, **_extract_record_metadata(record)}
                if stream.offset >= archive_bytes:
                    break


def _rewrite_archives(work: Iterator[dict], folder: str, level: int) -> Iterator[dict]:
    for work_item in work:
        source = work_item["archive"]
        record_count = 0
        error_message = None
        originals = {
            entry["record_id"]: entry["original"]
            for entry in work_item.get("revisits") or []
        }
        # Prefix a hash of the source path, since files from different folders may share a name.
        filename = f"{hashlib.sha1(source.encode()).hexdigest()[:12]}-{posixpath.basename(source)}"
        with (
            _open_atomic_output(f"{folder}/{filename}{_SIDECAR_SUFFIX}") as sidecar,
            _open_atomic_output(f"{folder}/{filename}") as output_file,
            _open_input_file(source) as input_file,
        ):
            try:
                for record in read_stream(gzip.GzipFile(fileobj=input_file, mode="rb")):
                    if original := originals.get(record["WARC-Record-ID"]):
                        record = record.revisiting(
                            original["record_id"], original["page_id"]
                        )
                    member = gzip.compress(bytes(record), level, mtime=0)
                    entry = {
                        "archive": filename,
                        "offset": output_file.tell(),
                        "length": len(member),
                    }
                    sidecar.write(
                        json.dumps(entry | _extract_record_metadata(record)).encode()
                        + b"\n"
                    )
                    output_file.write(member)
                    record_count += 1
            except (
                CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                error_message = str(error)
        yield {
            "source": source,
            "archive": f"{folder}/{filename}",
            "records": record_count,
            "damage": error_message,
        }


def _read_gzip_members(places: Iterator[dict]) -> Iterator[dict]:
    for archive, entries in groupby(places, itemgetter("archive")):
        with _open_input_file(archive) as file:
            for entry in entries:
                member = file.read_at(entry["length"], entry["offset"])
                (record,) = read_stream(io.BytesIO(gzip.decompress(member)))
                yield {**_extract_record_metadata(record), "payload": record.payload}


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file and rename it to ``uri`` once it is fully written."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, path)
