import base64
import gzip
import hashlib
import json
import zlib
from datetime import datetime

import pytest

from tests.llm.support import with_conflicting_columns, write_table
from tests.support.tables import assert_same_rows, make_df, records
from waferlens.llm import queries, warc, warc_records
from waferlens.llm.corpus import SCHEMAS

DATE = "2025-01-01T00:00:00Z"
# Synthetic pages, some of which contain WARC syntax in their URL or body.
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, None, "<p>same</p>"),
    (3, "http://b.example/é \r\nWARC-Type: x", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (4, "", None),
    (-5, "http://d.example/", ""),
    (6, "http://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n😀"),
    (8, "http://f.example/", "long " * 1_000_000),
    (9, "http://g.example/", "twice"),
    (9, "http://g.example/", "twice"),
    (None, None, "no id at all"),
]


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        same_payload_ids = [
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        ]
        canonical_id = max(same_payload_ids, default=None)
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_reference


def make_page_records(count):
    return [
        warc_records.build_page_record(
            n, f"http://x.example/{n}", b"%d" % 7**n * 9, None, DATE
        )
        for n in range(count)
    ]


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_pages_round_trip_through_archives(spark, tmp_path, pages):
    data_dir = write_table(
        with_conflicting_columns(make_df(spark, pages, SCHEMAS["pages"])),
        tmp_path,
        "pages",
    )
    assert_same_rows(queries.archive_pages(spark, data_dir), expected_records(pages))


def test_sample_pages_round_trip_with_auto_broadcast_disabled(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages = [
        (page.page_id, page.url, page.html) for page in records(sample_dir, "pages")
    ]
    assert_same_rows(queries.archive_pages(spark, sample_dir), expected_records(pages))


def test_each_record_is_written_as_gzip_member_at_indexed_offset(spark, tmp_path):
    input_dir = tmp_path / "in put"
    output_dir = tmp_path / "out put"
    raw_records = make_page_records(40)
    input_dir.mkdir()
    (input_dir / "_whole.warc.gz").write_bytes(gzip.compress(b"".join(raw_records)))

    report = warc.normalise_archives(spark, str(input_dir), str(output_dir)).first()
    archive = (output_dir / report.archive).read_bytes()
    index = [
        json.loads(line)
        for line in (output_dir / (report.archive + warc.INDEX_SUFFIX))
        .read_text()
        .splitlines()
    ]
    assert (report.n_records, report.n_bytes, report.error) == (40, len(archive), None)
    assert [
        zlib.decompress(archive[entry["offset"] :][: entry["length"]], 31)
        for entry in index
    ] == raw_records
    assert gzip.decompress(archive) == b"".join(raw_records)

    filtered_index_df = warc.read_index(spark, str(output_dir)).filter(
        "url = 'http://x.example/2'"
    )
    assert [
        (row.page_id, row.payload)
        for row in warc.read_records(filtered_index_df, str(output_dir)).collect()
    ] == [(2, b"49" * 9)]


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    valid_warc = b"".join(make_page_records(3))
    # Deliberately corrupted archives.
    cases = {
        "cut-record": (gzip.compress(valid_warc[:-10]), 2, True),
        "cut-stream": (gzip.compress(valid_warc)[:-4], 3, True),
        "no-gzip": (b"plain text", 0, True),
        "no-warc": (gzip.compress(valid_warc + b"<html>"), 3, True),
        "false-length": (
            gzip.compress(b"WARC/1.0\r\nContent-Length: 99999999999999\r\n\r\nx"),
            0,
            True,
        ),
        "odd-members": (
            gzip.compress(valid_warc[:50]) + gzip.compress(valid_warc[50:]),
            3,
            False,
        ),
        "empty": (b"", 0, False),
    }
    for name, (content, _, _) in cases.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    report = warc.normalise_archives(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        report.selectExpr("source", "n_records", "error IS NOT NULL"),
        [
            (f"{name}.warc.gz", count, is_corrupt)
            for name, (_, count, is_corrupt) in cases.items()
        ],
    )


def test_write_archives_raises_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        warc.write_archives(
            make_df(spark, PAGES[:1], SCHEMAS["pages"]),
            str(tmp_path),
            datetime(2025, 1, 1),
        )
