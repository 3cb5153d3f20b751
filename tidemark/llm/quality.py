"""Rule-based quality filtering: compute text metrics once, then evaluate policies against a failure bitmask.

The metrics table stores each document's metrics and one failure bit per rule. A policy is a mask over those bits, so
applying another policy version or running a rule ablation never rescans the text. Most thresholds are relaxed versions
of those in Rae et al. (2021).
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tidemark.errors import ConfigurationError
from tidemark.functions.sql import exprs, literal
from tidemark.llm.abusive_words import ABUSIVE_WORDS
from tidemark.llm.columns import with_computed_columns
from tidemark.llm.text_arrays import (
    BEYOND_ASCII,
    LOWER_CASE,
    UPPER_CASE,
    TextBuffer,
    WordSpans,
    byte_class,
    hash_lowercase_terms,
    hash_ngrams,
    hash_words,
    mix64,
)

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_letter_words",
    "n_shouted_words",
    "n_broken_chars",
    "n_abusive_words",
    "n_doubled_words",
)

# Failure predicate for each rule. A rule's position determines its bit, so new rules must be appended.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_shouted_words > 50 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "abusive": "n_abusive_words >= 2 AND 1000 * n_abusive_words > n_words",
    "stuttering": "100 * n_doubled_words > 30 * n_words",
}


class Policy(NamedTuple):
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        if unknown := set(self.rules) - set(RULES):
            raise ConfigurationError(
                f"Policy {self.version} names unknown rules: {', '.join(sorted(unknown))}."
            )
        return sum(1 << bit for bit, name in enumerate(RULES) if name in self.rules)

    @property
    def passes(self) -> str:
        return f"(failure_bits & {self.mask}) = 0"


BASE_POLICY = Policy(1, ("too_few_words", "repeated_passages"))
FORMAT_POLICY = Policy(2, tuple(RULES)[:10])
TOXICITY_POLICY = Policy(3, (*FORMAT_POLICY.rules, "abusive"))
CURRENT_POLICY = Policy(4, (*TOXICITY_POLICY.rules, "stuttering"))
POLICIES = (BASE_POLICY, FORMAT_POLICY, TOXICITY_POLICY, CURRENT_POLICY)

_REPEAT_WINDOW = 8
_BULLETS = tuple(bullet.encode() for bullet in ("- ", "* ", "•", "‣", "◦"))
_ELLIPSES = (b"...", "…".encode())
_SYMBOL = byte_class(b"#*$%&|<>")
_STARTS_WORD_CHAR = byte_class(
    b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0)), negate=True
)
_UPPER, _LOWER, _FOREIGN = (
    byte_class(chars) for chars in (UPPER_CASE, LOWER_CASE, BEYOND_ASCII)
)


def _in_repeated_window(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by an n-gram that occurs more than once in the same text."""
    ngram_hashes = hash_ngrams(hashes, _REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[_REPEAT_WINDOW - 1 :]
    )
    keys = ngram_hashes[starts] ^ mix64(text_indices[starts].view(np.uint64))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    duplicate_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    covered = np.zeros(len(text_indices), np.bool_)
    for offset in range(_REPEAT_WINDOW):
        covered[duplicate_starts + offset] = True
    return covered


def _equals_previous_word(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of words that equal the previous word in the same text."""
    return (hashes == np.roll(hashes, 1)) & (np.diff(text_indices, prepend=-1) == 0)


def _compute_metrics(abusive_hashes: np.ndarray, column: pa.Array) -> dict:
    texts = TextBuffer(column)
    words = texts.words()
    hashes = hash_words(texts.joined, words)
    text_indices = words.owners
    _, terms, term_hashes = hash_lowercase_terms(column)
    has_upper, has_lower, has_non_ascii = (
        words.containing(texts.where(table)) for table in (_UPPER, _LOWER, _FOREIGN)
    )
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts.each
    ]
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": texts.count_by_text(texts.where(_STARTS_WORD_CHAR)),
        "n_symbols": texts.count_by_text(texts.where(_SYMBOL)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": words.count_by_text(
            _in_repeated_window(hashes, text_indices)
        ),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_bullet_lines": [
            sum(line.lstrip().startswith(_BULLETS) for line in lines)
            for lines in lines_by_text
        ],
        "n_ellipsis_lines": [
            sum(line.rstrip().endswith(_ELLIPSES) for line in lines)
            for lines in lines_by_text
        ],
        "n_letter_words": words.count_by_text(has_upper | has_lower | has_non_ascii),
        "n_shouted_words": words.count_by_text(has_upper & ~has_lower),
        "n_broken_chars": [
            text.count("\N{REPLACEMENT CHARACTER}".encode()) for text in texts.each
        ],
        "n_abusive_words": terms.count_by_text(np.isin(term_hashes, abusive_hashes)),
        "n_doubled_words": words.count_by_text(
            _equals_previous_word(hashes, text_indices)
        ),
    }


def evaluate_rules(
    docs: DataFrame, abusive_words: Sequence[str] = ABUSIVE_WORDS
) -> DataFrame:
    """Add the ``METRICS`` columns and ``failure_bits`` in a single pass, without a shuffle.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_repeat_words`` counts the words covered by
    8-grams that occur more than once in the text, and ``abusive_words`` are matched case-insensitively. Rows are
    evaluated independently and without truncation, regardless of ID. Null or empty text gets zero for every metric
    and fails ``too_few_words``. Other columns pass through.
    """
    *_, abusive_hashes = hash_lowercase_terms(pa.array(abusive_words, pa.string()))
    metrics_df = with_computed_columns(
        docs,
        partial(_compute_metrics, abusive_hashes),
        ", ".join(f"{name} BIGINT" for name in METRICS),
    )
    bitmask_expr = " | ".join(
        f"if({predicate}, {1 << bit}L, 0L)"
        for bit, predicate in enumerate(RULES.values())
    )
    return metrics_df.withColumn("failure_bits", expr(bitmask_expr))


def write_quality_metrics(
    docs: DataFrame, path: str, abusive_words: Sequence[str] = ABUSIVE_WORDS
) -> DataFrame:
    """Write the output of ``evaluate_rules``, without ``text``, to a new Parquet directory and read it back."""
    metrics_df = evaluate_rules(docs, abusive_words).drop("text")
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules``, a comma-separated list of the policy rules that failed."""
    masked_bits = f"failure_bits & {policy.mask}"
    name_exprs = [
        f"if(getbit({masked_bits}, {bit}) = 1, {literal(name)}, NULL)"
        for bit, name in enumerate(RULES)
    ]
    return metrics_df.withColumns(
        {
            "kept": expr(policy.passes),
            "policy_version": lit(policy.version),
            "failed_rules": expr(f"concat_ws(',', {', '.join(name_exprs)})"),
        }
    )


def _count_by_case(metrics_df: DataFrame, cases: Sequence[str]) -> DataFrame:
    """Count documents and words per failure bitmask, then explode by case. Aggregating first limits the fan-out."""
    counts_df = metrics_df.groupBy("failure_bits").agg(
        *exprs("count(*) AS n_docs", "sum(n_words) AS n_words")
    )
    return counts_df.selectExpr("*", f"inline(array({', '.join(cases)}))")


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Return one row per rule, counting its failing documents and the documents and words that only it rejects.

    The latter would be recovered by removing the rule from the policy, or lost by adding it if it is not yet included.
    Empty input returns no rows.
    """
    cases = [
        f"named_struct('rule', {literal(name)}, 'bit', {1 << bit}L)"
        for bit, name in enumerate(RULES)
    ]
    is_only_failure = f"(failure_bits & ({policy.mask} | bit)) = bit"
    return (
        _count_by_case(metrics_df, cases)
        .groupBy("rule", expr(f"(bit & {policy.mask}) != 0 AS in_policy"))
        .agg(
            *exprs(
                "sum(if((failure_bits & bit) != 0, n_docs, 0)) AS n_failed",
                f"sum(if({is_only_failure}, n_docs, 0)) AS n_decided",
                f"sum(if({is_only_failure}, n_words, 0)) AS n_decided_words",
            )
        )
    )


def compare_policies(
    metrics_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Return one row per policy with its retained document and word counts. Empty input returns no rows."""
    cases = [
        f"named_struct('policy_version', {policy.version}, 'kept', {policy.passes})"
        for policy in policies
    ]
    totals = exprs(
        "sum(if(kept, n_docs, 0)) AS n_kept",
        "sum(if(kept, n_words, 0)) AS n_kept_words",
    )
    return _count_by_case(metrics_df, cases).groupBy("policy_version").agg(*totals)
