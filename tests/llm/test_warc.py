"""Tests for WARC archive handling. All pages, URLs and archives are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from tests.llm.corpus import table
from tests.tables import sort_rows, values
from tidemark.llm import warc

PAGES = [
    *(
        (n, f"https://example.org/{n}", f"<p>{n if n % 3 else 'same'} ü</p>")
        for n in range(3, 40)
    ),
    (1, None, None),
    (2, "https://example.org/a b\r\nWARC-Type: forged", ""),
    (None, "https://example.org/no-id", "<p>same ü</p>"),
    (
        -7,
        "https://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00",
    ),
    (50, "https://example.org/long", "<p>long</p>" * 500_000),
    (4, "https://example.org/4", "<p>4 ü</p>"),
]
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n over\r\n"
    b"content-length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 256\r\n\r\n%b\r\n\r\n"
    % bytes(range(256)),
]


def pages(spark, rows):
    return table(spark, "page_id long, url string, html string", rows)


def expected_records(min_bytes):
    original_ids, records = {}, []
    for page_id, _, html in sorted(PAGES, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if payload in original_ids and len(payload) >= min_bytes:
            records.append(
                (page_id, "revisit", original_ids[payload], len(payload), digest, b"")
            )
        else:
            records.append((page_id, "response", None, len(payload), digest, payload))
            original_ids[payload] = page_id
    return sort_rows(records)


def normalise_archives(spark, folder, **contents):
    for name, content in contents.items():
        (folder / name).mkdir()
        (folder / name / "crawl.warc.gz").write_bytes(content)
    paths = [(str(folder / name / "crawl.warc.gz"),) for name in contents]
    report_df = warc.normalise(
        table(spark, "archive string", [*paths, *paths, ()]), f"{folder}/out"
    )
    return {Path(row.source).parent.name: row for row in report_df.collect()}


@pytest.mark.parametrize("min_bytes", [0, 12])
def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path, min_bytes):
    raw_dir = str(tmp_path / "raw")
    output_dir = str(tmp_path / "out 100%")
    written_df = warc.write_monolithic_archives(
        pages(spark, PAGES), raw_dir, archive_bytes=3_000
    )
    report_df = warc.normalise(
        written_df, output_dir, warc.find_revisits(written_df, min_bytes)
    )
    assert report_df.count() > 3
    assert values(report_df, "sum(records)", "count(damage)") == [(len(PAGES), 0)]
    records_df = warc.read_records(warc.read_index(spark, output_dir).repartition(4))
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert values(records_df, *columns) == expected_records(min_bytes)
    for archive in Path(raw_dir).iterdir():
        decompressor = zlib.decompressobj(wbits=31)
        decompressor.decompress(archive.read_bytes())
        assert (
            decompressor.eof and not decompressor.unused_data
        ), "a raw archive is one gzip stream"


def test_third_party_records_are_copied_verbatim_to_gzip_members_at_indexed_offsets(
    spark, tmp_path
):
    report = normalise_archives(
        spark, tmp_path, whole=gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    content = Path(report["whole"].archive.removeprefix("file:")).read_bytes()
    index_df = warc.read_index(spark, f"{tmp_path}/out")
    members = [
        content[offset : offset + length]
        for offset, length in values(index_df, "offset", "length")
    ]
    assert (
        list(map(gzip.decompress, members)) == THIRD_PARTY_RECORDS
        and b"".join(members) == content
    )
    resource_df = warc.read_records(index_df.filter("record_type = 'resource'"))
    assert values(resource_df, "payload") == [(bytes(range(256)),)]


def test_corruption_is_reported_and_preceding_records_are_kept(spark, tmp_path):
    # Each of these archives is deliberately corrupted.
    report = normalise_archives(
        spark,
        tmp_path,
        cut_stream=gzip.compress(b"".join(THIRD_PARTY_RECORDS), 0)[:-100],
        cut_record=gzip.compress(b"".join(THIRD_PARTY_RECORDS)[:-100]),
        stray_text=gzip.compress(THIRD_PARTY_RECORDS[0] + b"stray text"),
        no_length=gzip.compress(THIRD_PARTY_RECORDS[0] + b"WARC/1.0\r\n\r\n"),
        not_gzip=b"plain text",
    )
    assert all(row.damage for row in report.values())
    assert {name for name, row in report.items() if row.records != 1} == {"not_gzip"}
    assert warc.read_records(warc.read_index(spark, f"{tmp_path}/out")).count() == 4


def test_empty_input_writes_no_archive_and_existing_output_is_rejected(spark, tmp_path):
    written_df = warc.write_monolithic_archives(pages(spark, []), f"{tmp_path}/raw")
    assert warc.normalise(
        written_df, f"{tmp_path}/out", warc.find_revisits(written_df)
    ).isEmpty()
    assert values(warc.read_records(warc.read_index(spark, f"{tmp_path}/out"))) == []
    with pytest.raises(FileExistsError):
        warc.normalise(written_df, f"{tmp_path}/out")
