"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003). Spark SQL only.

1. Each window of line hashes selects its minimum as a fingerprint. A window has ``min_lines`` lines, or fewer if they
   reach ``min_words`` words or span the whole text. Identical windows select the same line, so always share one.
2. Fingerprints are joined with their corpus-wide counts. Those that occur more than once become match seeds.
3. Each seed is extended left and right to every window that selected it.
4. Extended windows are matched by content hash, not pairwise, so a line in a million documents costs a million rows.
   Overlapping matches are merged into runs, and every occurrence of a run except the first is removed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import ConfigurationError
from tidemark.functions.sql import literal, evaluate_once
from tidemark.llm.columns import unique_column_name
from tidemark.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_COLUMNS,
    with_document_attributes,
)
from tidemark.llm.repeats import (
    RANGES_TYPE,
    complement_ranges,
    find_repeated_ranges,
    total_length,
)
from tidemark.llm.scratch import Scratch
from tidemark.llm.skew import SaltedLookup, count_by

_LINES_EXPR = r"split(text, '\n')"
_TRIM_CHARS = literal(" \t\x0b\x0c\r")


def _windows(lines: str, window_size: int, min_words: int) -> str:
    """Build SQL for the sliding windows over a non-empty array of lines, each as an array of its lines."""
    max_length = f"least({window_size}, size({lines}))"
    run = f"transform(sequence(first, first + n - 1), i -> {lines}[i])"
    runs = f"transform(sequence(0, size({lines}) - n), first -> {run})"
    is_window = f"n = {max_length} OR aggregate(run.n_words, 0, (total, more) -> total + more) >= {min_words}"
    return f"flatten(transform(sequence(1, {max_length}), n -> filter({runs}, run -> {is_window})))"


def _compute_fingerprints(
    docs: DataFrame, window_size: int, min_words: int
) -> DataFrame:
    """Return one row per fingerprint line, with the context lines needed for seed extension in ``around``."""
    trimmed = f"transform({_LINES_EXPR}, (line, i) -> named_struct('number', i, 'body', btrim(line, {_TRIM_CHARS})))"
    n_words = rf"size(split(line.body, '\\s+', {min_words}))"
    hashed = f"""transform(filter({trimmed}, line -> line.body != ''),
                           line -> named_struct('number', line.number, 'hash', xxhash64(line.body),
                                                'n_words', {n_words}))"""
    ranked = "transform(lines, (line, i) -> named_struct('hash', line.hash, 'back', -i, 'n_words', line.n_words))"
    positions = f"array_distinct(transform({_windows('ranked', window_size, min_words)}, run -> -array_min(run).back))"
    context_indices = f"sequence(greatest(p - {window_size - 1}, 0), least(p + {window_size}, size(lines)) - 1)"
    fingerprint = f"named_struct('fingerprint', lines[p].hash, 'around', transform({context_indices}, i -> lines[i]))"
    return (
        docs.selectExpr(*DOCUMENT_KEY_COLUMNS, "text")
        .selectExpr(*DOCUMENT_KEY, f"{evaluate_once(hashed)} AS lines")
        .where("size(lines) > 0")
        .selectExpr("*", f"{evaluate_once(ranked)} AS ranked")
        .selectExpr(
            *DOCUMENT_KEY, f"inline(transform({positions}, p -> {fingerprint}))"
        )
    )


def _extend_seeds(seeds: DataFrame, window_size: int, min_words: int) -> DataFrame:
    return (
        seeds.selectExpr(
            *DOCUMENT_KEY,
            "fingerprint",
            f"explode({_windows('around', window_size, min_words)}) AS run",
        )
        .where("array_min(run.hash) = fingerprint")
        .selectExpr(
            *DOCUMENT_KEY,
            "xxhash64(run.hash) AS content",
            "run[0].number AS start",
            "element_at(run, -1).number + 1 AS end",
        )
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove each run of lines that also occurs earlier in the corpus or in the same text.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words. A text below both thresholds is
    removed if an earlier text has exactly the same lines.

    Replaces ``text`` and adds ``n_lines`` (before removal), ``n_removed_lines`` and ``removed_runs`` (line ranges).
    Lines are trimmed before comparison. Blank lines neither count toward nor break a run, and are removed only
    inside a matched window. Null text stays null and has no lines; a text with all lines removed becomes empty.
    Duplicate rows are treated as one document, null ids sort last, and other columns pass through.
    """
    if min(min_lines, min_words) < 1:
        raise ConfigurationError("A run has at least one line and one word.")
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = scratch.store(_compute_fingerprints(docs, min_lines, min_words))
        shared_fingerprints = SaltedLookup(
            scratch.store(count_by(fingerprints, "fingerprint").where("n_rows > 1")),
            "fingerprint",
        )
        seeds = shared_fingerprints.attach(
            fingerprints, [*DOCUMENT_KEY, "around[0].number"], "left_semi"
        )
        repeated_ranges = find_repeated_ranges(
            scratch.store(_extend_seeds(seeds, min_lines, min_words)), scratch
        )

    docs, attributes_col = with_document_attributes(docs, repeated_ranges)
    lines_col = unique_column_name(docs)
    removed_ranges = f"nvl({attributes_col}.ranges, CAST(array() AS {RANGES_TYPE}))"
    retained_indices = f"flatten(transform({complement_ranges(removed_ranges, f'size({lines_col})')}, part -> sequence(part.start, part.end - 1)))"
    output_exprs = {
        "n_lines": f"bigint(nvl(array_size({lines_col}), 0))",
        "n_removed_lines": total_length(removed_ranges),
        "removed_runs": removed_ranges,
        "text": rf"if({attributes_col} IS NULL, text, array_join(transform({retained_indices}, i -> {lines_col}[i]), '\n'))",
    }
    docs = docs.withColumn(lines_col, F.expr(evaluate_once(_LINES_EXPR)))
    return docs.withColumns(
        {name: F.expr(expr) for name, expr in output_exprs.items()}
    ).drop(attributes_col, lines_col)
