"""Queries that run each operator on a full input table with its production settings.

The input directory contains ``documents.parquet`` (doc_id, text), ``pages.parquet`` (page_id, url, html),
``benchmark.parquet`` (item_id, text) and, optionally, ``labels.parquet`` (doc_id, toxic). Large outputs are reported
as digests.
"""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import literal_rows, literals
from tidemark.llm import bpe, pii, quality, warc
from tidemark.llm.abusive_words import get_abusive_words
from tidemark.llm.decontamination import find_leaks
from tidemark.llm.jaccard_join import near_duplicate_groups
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.pii_patterns import PATTERN_KINDS
from tidemark.llm.sentence_dedup import remove_repeated_sentences
from tidemark.llm.sharding import assign_shards
from tidemark.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tidemark.session import new_scratch_path
from tidemark.sources.catalog import read_table

N_SHARDS = 8
URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document, returning counts and a digest of pattern matches, and all spans as kind:start:end."""
    docs = _read_documents(spark, data_dir)
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    pattern_spans = f"filter(spans, span -> span.kind IN ({literals(PATTERN_KINDS)}))"
    return pii.find_personal_data(docs, pii.bootstrap_tagger(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines covering three lines, fifty words or a whole text, keeping the first occurrence."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and current policies."""
    docs = _read_documents(spark, data_dir)
    metrics_df = quality.write_quality_metrics(
        docs, new_scratch_path(spark, "ledger"), get_abusive_words(docs, data_dir)
    )
    return quality.apply_policy(metrics_df).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"NOT ({quality.BASE_POLICY.passes}) AS base_failed",
        "kept",
        "failure_bits",
        "failed_rules",
        "policy_version",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full and partial benchmark matches, and the minimum edit distance among full matches."""
    item_ids = "array_sort(concat(leaks.item_id, excerpts.item_id))"
    return find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        f"size({item_ids}) > 0 AS contaminated",
        f"bigint(size({item_ids})) AS n_items",
        f"array_join({item_ids}, ',') AS item_ids",
        "array_min(leaks.distance) AS min_distance",
    )


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return the number of tokens and a digest of each result."""
    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), bpe.Vocabulary.load()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(token_ids, ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read back each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    captures = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``, falling back to the host keyword blocklist if no rule matches."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts_df = apply_url_rules(pages, literal_rows(spark, URL_RULES, RULE_SCHEMA))
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_word"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate multi-sentence spans and fifty-word passages across the corpus, keeping the first occurrence."""
    return remove_repeated_sentences(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(removed_spans)) AS n_removed_spans",
        "n_removed_bytes",
        "text",
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in ``N_SHARDS`` byte-balanced shards and a checksum of its sharded text."""
    return assign_shards(_read_documents(spark, data_dir), N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )
