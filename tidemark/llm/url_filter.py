"""URL allowlist and blocklist matching by host and path, without joining pages to rules. Spark SQL only.

Each URL is expanded into a few candidate keys that a rule could match. The candidate keys of the whole corpus form
the universe of a Bloom filter cascade, so membership tests are exact. Pages are never shuffled, so hot hosts cause
no skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tidemark.errors import ConfigurationError
from tidemark.functions.sql import collection_literal, literal_rows, evaluate_once
from tidemark.llm.bloom_cascade import BloomCascade
from tidemark.llm.columns import unique_column_name
from tidemark.llm.scratch import materialize

RULE_SCHEMA = "verdict STRING, host STRING, path STRING"

# Hostname keywords that indicate gambling, adult content, drug sales, advertising or spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PARTS_PATTERN = "'://([^/?#]*)([^?#]*)'"
# Maximum host label count and path length per rule. These bound the number of distinct rule shapes.
_MOST_LABELS, _LONGEST_PATH = 127, 2048


def _lower_ascii(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Lowercase the hosts and drop rules that can never match a URL."""
    return rules.selectExpr(
        "verdict", f"{_lower_ascii('host')} AS host", "nvl(path, '') AS path"
    ).where(
        "verdict IS NOT NULL AND host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )


def _candidates(rules: DataFrame) -> str:
    """Build a SQL expression for a page's candidate matches. Structs that compare greater take precedence.

    Rule candidates are generated only for the shapes (verdict, host label count, path length) present in ``rules``.
    """
    shape_exprs = (
        "verdict",
        "size(split(host, '[.]')) AS n_labels",
        "length(path) AS n_chars",
    )
    shapes_df = rules.selectExpr(*shape_exprs)
    if not shapes_df.where(
        f"verdict NOT IN ('allow', 'block') OR n_labels > {_MOST_LABELS} OR n_chars > {_LONGEST_PATH}"
    ).isEmpty():
        raise ConfigurationError(
            f"A rule is 'allow' or 'block', with up to {_MOST_LABELS} labels and {_LONGEST_PATH} characters of path."
        )
    shapes_literal = collection_literal(
        [row.asDict() for row in shapes_df.distinct().collect()],
        f"ARRAY<{shapes_df.schema.simpleString()}>",
    )
    suffix = "substring_index(host, '.', -shape.n_labels)"
    prefix = "left(path, shape.n_chars)"
    format_match = (
        "named_struct('length', {}, 'host_length', {}, 'kind', {}, 'name', {})".format
    )
    rule_match = format_match(
        f"length({suffix} || {prefix})",
        f"length({suffix})",
        "shape.verdict",
        f"{suffix} || {prefix}",
    )
    word_match = format_match(0, 0, "'word'", "word")
    return f"concat(transform({shapes_literal}, shape -> {rule_match}), transform(split(host, '[^a-z]+'), word -> {word_match}))"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_host_words: Sequence[str] = BLOCKED_HOST_WORDS,
    keys_per_cascade: int = 2_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_word`` to a DataFrame with a ``url`` column.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is a prefix of the URL
    path. The longest rule takes precedence; ties go to the longer host, then to ``block``. If no rule matches,
    ``rule`` is null and the URL is blocked only if its host contains one of ``blocked_host_words``. Rules without a
    verdict or host are ignored, and rules without a path match every path. A URL that is null or lacks ``://`` gets
    an empty host and path and is allowed. Rows are evaluated independently, and other columns pass through.

    Each cascade holds about ``keys_per_cascade`` rules, which limits the data sent to the executors. Larger rule sets
    are applied in batches, with one additional pass over the pages per batch.
    """
    rules = _normalize_rules(rules)
    word_keys_df = literal_rows(
        pages.sparkSession,
        [{"key": f"word {word}"} for word in blocked_host_words],
        "key STRING",
    )
    rule_keys_df = rules.selectExpr("concat(verdict, ' ', host, path) AS key").union(
        word_keys_df
    )
    candidates_expr = _candidates(rules)
    key_expr = "concat(candidate.kind, ' ', candidate.name)"

    host_expr, path_expr = (
        f"regexp_extract(nvl(url, ''), {_URL_PARTS_PATTERN}, {group})"
        for group in (1, 2)
    )
    best_col = unique_column_name(pages, "_best")
    prev_best_col = unique_column_name(pages, "_so_far")
    pages = pages.withColumns(
        {
            "host": F.expr(_lower_ascii(host_expr)),
            "path": F.expr(path_expr),
            best_col: lit(None),
        }
    )
    universe_df = pages.selectExpr(
        f"explode({candidates_expr}) AS candidate"
    ).selectExpr(f"{key_expr} AS key")

    n_batches = max(1, math.ceil(rule_keys_df.count() / keys_per_cascade))
    for batch_idx in range(n_batches):
        cascade = BloomCascade(
            rule_keys_df.where(f"pmod(hash(key), {n_batches}) = {batch_idx}"),
            universe_df,
        )
        match_expr = f"array_max(filter({candidates_expr}, candidate -> {cascade.contains(key_expr)}))"
        pages = (materialize(pages) if batch_idx else pages).withColumnRenamed(
            best_col, prev_best_col
        )
        pages = pages.withColumn(
            best_col, F.expr(evaluate_once(f"greatest({prev_best_col}, {match_expr})"))
        ).drop(prev_best_col)

    output_exprs = {
        "rule": f"if({best_col}.kind != 'word', {best_col}.name, NULL)",
        "verdict": f"if({best_col}.kind != 'allow', 'block', 'allow')",
        "blocked_word": f"if({best_col}.kind = 'word', {best_col}.name, NULL)",
    }
    return pages.withColumns(
        {name: F.expr(expr) for name, expr in output_exprs.items()}
    ).drop(best_col)
