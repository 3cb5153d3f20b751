"""Write deduplicated WARC 1.1 archives, and read them back with revisit records resolved.

Headers are shuffled by payload digest to find the original capture of each payload. Payloads are not shuffled unless
the originals are too large to broadcast, in which case each task shuffles one copy of each potential duplicate.
Archives are written with Spark's built-in writer, so failed or re-executed tasks leave no partial or duplicate files.
"""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.sql import exprs, evaluate_once
from tidemark.llm.bloom import bloom_prefilter
from tidemark.llm.columns import MEBIBYTE, limit_batch_bytes, with_computed_columns
from tidemark.llm.scratch import materialize
from tidemark.llm.skew import SaltedLookup, count_by
from tidemark.llm.warc_records import (
    RECORD_FIELDS,
    Capture,
    format_record,
    parse_records,
)
from tidemark.operators.lookups import fits_broadcast

_COMPRESSION_LEVEL = 3
_RECORDS_PER_ARCHIVE = 10_000


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Compress a record as a gzip member, omitting the trailing zero byte that the writer's line separator supplies.

    A gzip member ends with its uncompressed size in four bytes, the last of which is zero below 16 MiB. For larger
    records, the final bytes go into a small second member.
    """
    chunks = [record] if len(record) < 16 * MEBIBYTE else [record[:-4], record[-4:]]
    return b"".join(
        zlib.compress(chunk, _COMPRESSION_LEVEL, wbits=31) for chunk in chunks
    )[:-1]


def _build_gzip_members(date: str, column: pa.StructArray) -> dict:
    def to_capture(fields: dict | None) -> Capture | None:
        return fields and Capture(fields["page_id"], fields["url"])

    records = (
        format_record(
            to_capture(row["page"]),
            bytes.fromhex(row["sha1"]),
            row["payload"],
            to_capture(row["original"]),
            date,
        )
        for row in column.to_pylist()
    )
    return {"member": [_gzip_without_last_byte(record) for record in records]}


def _rename_archives(spark: SparkSession, output_dir: str) -> None:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    file_system = hadoop_path(output_dir).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )
    for status in file_system.listStatus(hadoop_path(output_dir)):
        path = status.getPath()
        name = path.getName()
        if name.endswith(".txt") and not file_system.rename(
            path, hadoop_path(output_dir, f"{name[:-4]}.warc.gz")
        ):
            raise OSError(f"{output_dir}/{name} could not be renamed.")


def _deduplicate_payloads(captures: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return each capture's ``page`` and ``sha1``, with either its ``payload`` or the ``original`` it duplicates."""
    may_revisit_expr = f"length(payload) >= {min_payload_bytes} AS may_revisit"
    # Salting by row ID spreads even identical rows across tasks. Materialize the IDs to keep them stable on retry.
    headers_df = materialize(
        captures.selectExpr(
            "page", "sha1", may_revisit_expr, "monotonically_increasing_id() AS number"
        )
    )
    agg_exprs = exprs("count(*) AS n_rows", "min(page) AS first")
    duplicates_df = materialize(
        headers_df.where("may_revisit")
        .groupBy("sha1")
        .agg(*agg_exprs)
        .where("n_rows > 1")
    )
    output_exprs = "page", "sha1", "nullif(first, page) AS original"
    if fits_broadcast(duplicates_df):
        joined_df = captures.join(broadcast(duplicates_df), "sha1", "left")
        return joined_df.selectExpr(
            *output_exprs, "if(page != first, NULL, payload) AS payload"
        )

    maybe_duplicate = bloom_prefilter(duplicates_df.selectExpr("sha1 AS key"), "sha1")
    resolved_df = SaltedLookup(duplicates_df, "sha1").attach(
        headers_df.where(maybe_duplicate), ["number"], "left"
    )
    resolved_df = materialize(resolved_df.selectExpr(*output_exprs, "number"))
    payload_lookup = SaltedLookup(
        captures.where(maybe_duplicate).select("sha1", "payload").distinct(),
        "sha1",
        duplicates_df,
    )
    return (
        payload_lookup.attach(resolved_df.where("original IS NULL"), ["number"])
        .unionByName(
            resolved_df.where("original IS NOT NULL"), allowMissingColumns=True
        )
        .unionByName(captures.where(f"NOT {maybe_duplicate}"), allowMissingColumns=True)
        .drop("number")
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_payload_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``*.warc.gz`` files in a new directory.

    For duplicate payloads of at least ``min_payload_bytes``, the page with the lowest ID becomes the response record
    and the rest become revisit records. Null IDs sort last and ties are broken by URL. Rows with the same ID, URL and
    payload count as one capture and produce identical records. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and control characters and spaces in URLs are percent-encoded. Other columns are ignored. Empty
    input produces an archive with no records.
    """
    captures = pages.selectExpr(
        "struct(page_id IS NULL AS unnumbered, bigint(page_id) AS page_id, make_valid_utf8(url) AS url) AS page",
        "nvl(binary(html), X'') AS payload",
    ).selectExpr("*", f"{evaluate_once('sha1(payload)')} AS sha1")
    records = _deduplicate_payloads(captures, min_payload_bytes)
    written_at = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members_df = with_computed_columns(
        records, partial(_build_gzip_members, written_at), "member BINARY", "struct(*)"
    )
    writer = members_df.selectExpr("string(member)").write.option(
        "maxRecordsPerFile", _RECORDS_PER_ARCHIVE
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    _rename_archives(pages.sparkSession, output_dir)


def _parse_archives(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        for content in batch["content"]:
            for record in parse_records(content.as_py()):
                buffer.append(record)
                n_bytes += 512 + len(record.get("payload") or b"")
                if n_bytes >= 4 * MEBIBYTE:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's ``*.warc`` and ``*.warc.gz`` files into one row per record, with schema ``RECORD_FIELDS``.

    Response digests are recomputed from the payload. A corrupt file yields the records before the corruption, followed
    by one of type ``unreadable``. Each task loads one whole file at a time, so files must be smaller than 2 GB.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    limit_batch_bytes(files_df)
    schema = StructType.fromDDL(RECORD_FIELDS)
    return files_df.select("content").mapInArrow(
        partial(_parse_archives, to_arrow_schema(schema)), schema
    )


def resolve_revisits(records: DataFrame, with_payload: bool = False) -> DataFrame:
    """Join each revisit record to the first response with the same payload digest. Other record types are dropped.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``payload_bytes``, ``refers_to`` (the
    response's page ID, for revisits) and, if ``with_payload`` is set, ``payload``. Revisits with no matching response
    are kept, with null ``payload_bytes``, ``refers_to`` and ``payload``.
    """
    payload_cols = ["payload_bytes", *(["payload"] if with_payload else [])]
    header_cols = ["page_id", "url", "record_type", "payload_digest"]
    records = materialize(
        records.selectExpr("*", "bigint(length(payload)) AS payload_bytes").select(
            *header_cols, *payload_cols
        )
    )
    responses_df = records.where("record_type = 'response'")
    revisits_df = records.where("record_type = 'revisit'").select(*header_cols)

    first_response_expr = f"min(struct(page_id IS NULL AS unnumbered, page_id AS refers_to, {', '.join(payload_cols)})) AS first"
    originals = (
        responses_df.groupBy("payload_digest")
        .agg(*exprs(first_response_expr))
        .select("payload_digest", "first.*")
    )
    originals = SaltedLookup(
        originals, "payload_digest", count_by(revisits_df, "payload_digest")
    )
    resolved_df = originals.attach(revisits_df, ["page_id", "url"], "left").drop(
        "unnumbered"
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, input_dir: str, output_dir: str, min_payload_bytes: int = 0
) -> DataFrame:
    """Rewrite the captures in a directory of archives with new headers and deduplicated payloads.

    Returns the revisit records that could not be written because no archive in ``input_dir`` contains their payload.
    """
    captures = materialize(
        resolve_revisits(read_archives(spark, input_dir), with_payload=True)
    )
    resolved_df = captures.where("payload IS NOT NULL").withColumnRenamed(
        "payload", "html"
    )
    write_archives(resolved_df, output_dir, min_payload_bytes)
    return captures.where("payload IS NULL").select("page_id", "url", "payload_digest")
