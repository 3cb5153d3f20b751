"""Test lossless WARC round trips and the on-disk format read by other tools."""

import re
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, as_counter, make_df
from tests.support import assert_same_rows, rows_by_key, run_sql
from tidemark.llm import queries, warc
from tidemark.llm.queries_sql import ARCHIVED_PAGES
from tidemark.session import BROADCAST_BYTES

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


@pytest.fixture(params=[2**20, 0], ids=["broadcast", "shuffled"])
def either_plan(request, configure):
    configure({BROADCAST_BYTES: request.param})


def read_gzip_members(archive_dir) -> list[bytes]:
    members = []
    for archive in archive_dir.glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return members


def read_resolved_archives(spark, archive_dir):
    return warc.resolve_revisits(
        warc.read_archives(spark, str(archive_dir)), with_payload=True
    )


def test_sample_pages_match_sql_reference(spark, sample_dir):
    assert_same_rows(
        queries.warc_revisits(spark, sample_dir), run_sql(ARCHIVED_PAGES, sample_dir)
    )


def test_payloads_round_trip_and_are_deduplicated(spark, output, either_plan):
    # Synthetic test data: the first payload mimics a WARC record boundary.
    payloads = [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["not found"] * 700,
    ]
    rows = [(-i, f"http://example.org/{i}", html) for i, html in enumerate(payloads)]
    warc.write_archives(make_df(spark, rows, PAGES_SCHEMA), str(output))
    actual = rows_by_key(read_resolved_archives(spark, output), "page_id")
    min_id_by_payload = {html or "": page_id for page_id, _, html in rows}
    for page_id, url, html in rows:
        row = actual.pop(page_id)
        original_id = min_id_by_payload[html or ""]
        assert (row["url"], row["payload"], row["payload_bytes"]) == (
            url,
            (html or "").encode(),
            len(row["payload"]),
        )
        expected = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        assert (row["record_type"], row["refers_to"]) == expected
    assert (
        not actual
        and sum(b"not found" in member for member in read_gzip_members(output)) == 1
    )


def test_records_are_gzip_members_and_revisits_reference_their_response(spark, output):
    pages_df = make_df(
        spark,
        [(2, "http://example.org/b", "abc"), (1, "http://example.org/a", "abc")],
        PAGES_SCHEMA,
    )
    warc.write_archives(pages_df, str(output), date=datetime(2025, 1, 2, tzinfo=UTC))
    headers_by_type = {}
    for member in read_gzip_members(output):
        header_text, block = member.decode().split("\r\n\r\n", 1)
        headers = dict(re.findall(r"\n([\w-]+): ([^\r]*)", header_text))
        assert (
            header_text.startswith("WARC/1.1\r\n")
            and block[int(headers["Content-Length"]) :] == "\r\n\r\n"
        )
        assert headers["WARC-Payload-Digest"] == "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
        headers_by_type[headers["WARC-Type"]] = headers
    response = headers_by_type["response"]
    revisit = headers_by_type["revisit"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://example.org/a"
    assert revisit["WARC-Date"] == "2025-01-02T00:00:00Z"


def test_payloads_below_min_size_are_not_deduplicated(spark, output, either_plan):
    pages_df = make_df(
        spark,
        [(i, "u", html) for i, html in enumerate(["ab", "ab", "abc", "abc", "other"])],
        PAGES_SCHEMA,
    )
    warc.write_archives(pages_df, str(output), min_payload_bytes=3)
    assert as_counter(
        read_resolved_archives(spark, output), "page_id", "refers_to"
    ) == Counter(enumerate([*[None] * 3, 2, None]))


def test_handles_payload_exceeding_gzip_member_size(spark, output):
    page_df = spark.range(1).selectExpr(
        "id AS page_id", "'u' AS url", "repeat('é', 9000000 + int(id)) AS html"
    )
    warc.write_archives(page_df, str(output))
    assert (
        read_resolved_archives(spark, output).select("payload_bytes").first()[0]
        == 18_000_000
    )


def test_handles_duplicate_rows_nulls_and_conflicting_columns(
    spark, output, either_plan
):
    rows = [
        (None, None, "x"),
        (5, "a\r\nb", "x"),
        (5, "a\r\nb", "x"),
        (5, "z", "x"),
        (5, "z", "y"),
    ]
    warc.write_archives(
        corpora.with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)),
        str(output),
    )
    assert as_counter(
        read_resolved_archives(spark, output),
        "page_id",
        "url",
        "record_type",
        "refers_to",
    ) == {
        (None, "about:blank", "revisit", 5): 1,
        (5, "a%0D%0Ab", "response", None): 2,
        (5, "z", "revisit", 5): 1,
        (5, "z", "response", None): 1,
    }


def test_deduplicates_existing_archives_and_reports_invalid_records(
    spark, tmp_path, output
):
    source_dir = tmp_path / "source"
    warc.write_archives(
        make_df(spark, [(i, f"u{i}", "same") for i in range(3)], PAGES_SCHEMA),
        str(source_dir),
        min_payload_bytes=5,
    )
    # Synthetic test data: a revisit whose payload is missing from every archive, then a deliberately truncated record.
    orphan_revisit = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:GONE\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (source_dir / "other.warc").write_bytes(
        orphan_revisit + read_gzip_members(source_dir)[0][:-9]
    )
    type_counts = as_counter(warc.read_archives(spark, str(source_dir)), "record_type")
    assert type_counts == {("response",): 3, ("revisit",): 1, ("unreadable",): 1}

    unresolved_df = warc.deduplicate_archives(spark, str(source_dir), str(output))
    assert [row.payload_digest for row in unresolved_df.collect()] == ["GONE"]
    deduplicated = as_counter(
        read_resolved_archives(spark, output), "page_id", "refers_to", "payload"
    )
    assert deduplicated == Counter(
        [(0, None, b"same"), (1, 0, b"same"), (2, 0, b"same")]
    )


def test_handles_empty_input(spark, output):
    warc.write_archives(make_df(spark, [], PAGES_SCHEMA), str(output))
    assert read_resolved_archives(spark, output).collect() == []
