"""PII detection and masking using regex patterns and a skip-chain conditional random field (CRF).

Patterns detect fixed-format PII. The model adds names, account numbers, local telephone numbers and secrets. It links
mentions of the same word across a document, so a name identified from context in one sentence is detected in the rest.
Training uses a bounded sample; inference then tags each full document within its partition, without a shuffle.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.columns import VALID_TEXT, with_computed_columns
from tidemark.llm.pii_examples import generate_synthetic_examples
from tidemark.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tidemark.llm.pii_tagger import LEARNED_KINDS, Tagger

KINDS = (*PATTERN_KINDS, *LEARNED_KINDS)
SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"


def _sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Add a seeded row hash, ``lot``, and filter to the lowest values, oversampling so callers can take ``n`` rows."""
    hash_threshold = min(2**63 * (2 * n + 20) // max(df.count(), 1), 2**63 - 1)
    return df.selectExpr(
        "*", f"shiftrightunsigned(xxhash64({seed}, *), 1) AS lot"
    ).where(f"lot <= {hash_threshold}")


def train_tagger(
    annotated: DataFrame, max_examples: int = 2000, max_chars: int = 4000, seed: int = 0
) -> Tagger:
    """Train a tagger on up to ``max_examples`` rows of ``text`` and ``spans``, truncating texts to ``max_chars``."""
    examples = annotated.selectExpr(f"left({VALID_TEXT}, {max_chars}) AS text", "spans")
    sample = (
        _sample_rows(examples, max_examples, seed).orderBy("lot").take(max_examples)
    )
    return Tagger([row.asDict(recursive=True) for row in sample])


def bootstrap_tagger(
    docs: DataFrame, n_examples: int = 1200, excerpt_chars: int = 250, seed: int = 0
) -> Tagger:
    """Train without labels by injecting synthetic entities into one excerpt each of up to ``n_examples`` documents."""
    sample = _sample_rows(docs.select("doc_id", "text"), n_examples, seed).selectExpr(
        "lot",
        f"substring(text, int(pmod(lot, greatest(length(text) - {excerpt_chars}, 1))), {excerpt_chars}) AS text",
    )
    excerpts = (
        sample.selectExpr("lot", f"{VALID_TEXT} AS text")
        .orderBy("lot")
        .take(n_examples)
    )
    return Tagger(
        generate_synthetic_examples([row.text for row in excerpts], n_examples, seed)
    )


def _combine_spans(
    text: str, learned: list[tuple[str, int, int]]
) -> list[tuple[str, int, int]]:
    spans = list(find_pattern_spans(text))
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    spans += [
        (kind, start, end) for kind, start, end in learned if 0 in covered[start:end]
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _detect_spans(tagger: Tagger, confidence: float, texts: pa.Array) -> dict:
    return {
        "spans": list(
            map(_combine_spans, texts.to_pylist(), tagger.spans(texts, confidence))
        )
    }


def find_personal_data(
    docs: DataFrame, tagger: Tagger, confidence: float = 0.8
) -> DataFrame:
    """Add ``spans``: kind, start and exclusive end in code points, sorted by start and then by ``KINDS`` order.

    All pattern matches are kept, even when different kinds overlap. Model predictions that meet the ``confidence``
    threshold are added unless pattern matches fully cover them. Null or empty text has no spans. Rows are tagged
    independently and without truncation, regardless of ID, and other columns pass through.
    """
    return with_computed_columns(
        docs,
        partial(_detect_spans, tagger, confidence),
        f"spans {SPANS_TYPE}",
        slice_bytes=2**17,
    )


def _mask_text(row: dict) -> str | None:
    if row["text"] is None:
        return None
    parts, cursor = [], 0
    for span in row["spans"] or []:
        if span["start"] >= cursor:
            parts += [row["text"][cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, row["text"][cursor:]])


def mask_personal_data(tagged: DataFrame) -> DataFrame:
    """Replace the ``spans`` in ``text`` with placeholders such as ``[EMAIL]``, merging overlapping spans into one."""
    source = "struct(make_valid_utf8(text) AS text, spans)"
    return with_computed_columns(
        tagged,
        lambda rows: {"text": list(map(_mask_text, rows.to_pylist()))},
        "text STRING",
        source,
    )
