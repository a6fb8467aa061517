import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from deskmetrics.llm import warc
from deskmetrics.sources.folders import SharedPath
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGE_SCHEMA,
    run_reference_sql,
    table,
    write_tables,
)
from tests.support import SimulatedCrash, assert_same_rows

# Synthetic pages, including a payload that mimics a WARC header and a URL attempting header injection.
FORGED_WARC_HEADERS = (
    "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n" * 3
)
EDGE_CASE_PAGES = [
    (-5, "http://a.example/é b\r\nWARC-Type: revisit", FORGED_WARC_HEADERS),
    (1, None, FORGED_WARC_HEADERS),
    (2, "http://a.example/100", "é" * 50),
    (3, "http://b.example/100", "é" * 50),
    (4, "http://a.example/99", "x" * 99),
    (5, "", "x" * 99),
    *(
        (10 + n, "http://odd.example/", text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ),
    *((100 + n, f"http://copy.example/{n}", FORGED_WARC_HEADERS) for n in range(200)),
]


def test_edge_case_pages_match_reference_sql(spark, tmp_path, as_if_large):
    rows = [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[0], EDGE_CASE_PAGES[1]]
    data_dir = write_tables(tmp_path, pages=table(spark, rows, PAGE_SCHEMA))
    job = warc.archive_round_trip
    assert_same_rows(job(spark, data_dir), run_reference_sql(job, data_dir))


def test_sample_pages_match_reference_sql(spark, medium_desk):
    job = warc.archive_round_trip
    assert_same_rows(job(spark, medium_desk), run_reference_sql(job, medium_desk))


@pytest.fixture
def archived(spark, tmp_path):
    output_dir = SharedPath(spark, str(tmp_path / "with space"))
    pages = table(
        spark,
        [*EDGE_CASE_PAGES[:16], (None, "http://no.id/", FORGED_WARC_HEADERS)],
        PAGE_SCHEMA,
    ).coalesce(1)
    warc.write_archives(
        pages, output_dir, datetime(2025, 1, 2, tzinfo=UTC), max_archive_bytes=2000
    )
    return output_dir, tmp_path / "with space" / "archives"


def test_index_points_to_valid_warc_records_and_covers_all_archive_bytes(archived):
    output_dir, archive_dir = archived
    index = warc.read_index(output_dir).collect()
    assert len({entry.file for entry in index}) > 1
    assert sum(entry.length for entry in index) == sum(
        f.stat().st_size for f in archive_dir.iterdir()
    )
    for entry in index:
        gzip_member = (archive_dir / entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        header, block = gzip.decompress(gzip_member).split(b"\r\n\r\n", 1)
        lines = header.decode().split("\r\n")
        assert lines[:2] == ["WARC/1.1", f"WARC-Type: {entry.record_type}"]
        assert sum(line.startswith("WARC-Type") for line in lines) == 1
        assert {
            "WARC-Date: 2025-01-02T00:00:00Z",
            f"Content-Length: {len(block) - 4}",
        } < set(lines)
    first_page_entry = next(entry for entry in index if entry.page_id == -5)
    assert (first_page_entry.url, first_page_entry.digest) == (
        EDGE_CASE_PAGES[0][1],
        hashlib.sha256(FORGED_WARC_HEADERS.encode()).hexdigest(),
    )


def test_decodes_only_selected_records_and_raises_on_corruption(archived):
    output_dir, archive_dir = archived
    index = warc.read_index(output_dir)
    corrupted_entry = index.filter("page_id = 4").first()
    with open(archive_dir / corrupted_entry.file, "r+b") as archive:
        archive.seek(corrupted_entry.offset + 20)
        archive.write(b"deliberate damage")

    intact_entries = index.filter(
        "record_type = 'response' AND page_id IS DISTINCT FROM 4"
    )
    payloads = dict(
        warc.read_records(intact_entries, output_dir)
        .select("page_id", "payload")
        .collect()
    )
    expected = {
        n: (html or "").encode()
        for n, _, html in EDGE_CASE_PAGES[:16]
        if n not in (1, 3, 4)
    }
    assert payloads == expected | {None: FORGED_WARC_HEADERS.encode()}
    with pytest.raises(PythonException):
        warc.read_records(index, output_dir).collect()


def test_retried_task_writes_exactly_one_complete_archive(tmp_path):
    def run_attempt(should_crash: bool) -> list[dict]:
        def generate_pages():
            page = {"page_id": 1, "url": None, "digest": "00", "original": None}
            yield page | {"payload": b"<p>", "payload_bytes": 3}
            if should_crash:
                raise SimulatedCrash

        return warc.write_archive(
            generate_pages(), tmp_path.as_uri(), "2025-01-02T00:00:00Z", 2**20
        )

    with pytest.raises(SimulatedCrash):
        run_attempt(should_crash=True)
    assert not list(tmp_path.glob("*.warc.gz"))
    (entry,) = run_attempt(should_crash=False)
    assert run_attempt(should_crash=False) == [entry]
    assert [file.name for file in tmp_path.glob("*.warc.gz")] == [entry["file"]]


def test_coalesces_nearby_byte_ranges():
    locations = [
        ("a", 0),
        ("a", 0),
        ("a", 15),
        ("a", 31),
        ("a", 41),
        ("a", 51),
        ("a", 61),
        ("b", 71),
    ]
    entries = [
        {"file": file, "offset": offset, "length": 10} for file, offset in locations
    ]
    read_groups = warc.coalesce_reads(entries, max_gap=5, max_read=30)
    assert [[entry["offset"] for entry in group] for group in read_groups] == [
        [0, 0, 15],
        [31, 41, 51],
        [61],
        [71],
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    data_dir = write_tables(tmp_path, pages=table(spark, [], PAGE_SCHEMA))
    assert warc.archive_round_trip(spark, data_dir).collect() == []
