"""Join rows to their labels, from either stored targets or outcomes reported later."""

from pyspark.sql import DataFrame

from tidemark.functions.sql import (
    exprs,
    literal,
    literals,
    quote_identifier,
    quote_identifiers,
)
from tidemark.functions.times import utc_week
from tidemark.spec import DatasetSpec


def has_valid_label(spec: DatasetSpec) -> str:
    """Return a SQL predicate that checks whether the label is one of the two classes."""
    return f"{quote_identifier(spec.target)} IN ({literals(spec.classes)})"


def is_positive(spec: DatasetSpec) -> str:
    return f"({quote_identifier(spec.target)} = {literal(spec.positive)})"


def class_name(condition: str, spec: DatasetSpec) -> str:
    """Return a SQL expression for the positive class if ``condition`` is true, otherwise the negative class."""
    return f"if({condition}, {literal(spec.positive)}, {literal(spec.negative)})"


def join_targets(
    features_df: DataFrame,
    targets_df: DataFrame,
    join_key: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join features to targets with a sort-merge join, since both sides grow with the data.

    Spark estimates table size from file size, so it would otherwise broadcast millions of well-compressed rows.
    """
    return features_df.join(targets_df.hint("merge"), join_key, how)


def get_labelled_rows(
    features_df: DataFrame, targets_df: DataFrame, join_key: str, spec: DatasetSpec
) -> DataFrame:
    """Join feature rows to their valid labels for training. The join key must be unique on both sides."""
    return join_targets(features_df, targets_df.where(has_valid_label(spec)), join_key)


def find_unmatched_rows(
    features_df: DataFrame, targets_df: DataFrame, join_key: str, spec: DatasetSpec
) -> DataFrame:
    """Return rows that are unmatched on either side or have a null target, with the reason in ``problem``."""
    joined_df = features_df.selectExpr("*", "true AS _has_features").join(
        targets_df.selectExpr("*", "true AS _has_target"), join_key, "full"
    )
    problem_expr = f"""
        CASE WHEN _has_target IS NULL THEN 'no_target'
             WHEN _has_features IS NULL THEN 'no_features'
             WHEN {quote_identifier(spec.target)} IS NULL THEN 'null_target' END AS problem"""
    return joined_df.selectExpr(
        "* EXCEPT (_has_features, _has_target)", problem_expr
    ).where("problem IS NOT NULL")


def find_duplicate_groups(
    features_df: DataFrame,
    targets_df: DataFrame,
    join_key: str,
    load_col: str,
    spec: DatasetSpec,
) -> DataFrame:
    """Return one row per group of rows with identical features, with its row, load and per-class counts."""
    return (
        join_targets(features_df, targets_df, join_key, "left")
        .groupBy(*quote_identifiers(spec.features))
        .agg(
            *exprs(
                f"min({quote_identifier(join_key)}) AS {quote_identifier('first_' + join_key)}",
                "count(*) AS n_rows",
                f"count(DISTINCT {quote_identifier(load_col)}) AS n_loads",
                f"count_if({quote_identifier(spec.target)} = {literal(spec.negative)}) AS n_low",
                f"count_if({is_positive(spec)}) AS n_high",
            )
        )
        .where("n_rows > 1")
        .drop(*spec.features)
        .selectExpr("*", "n_low > 0 AND n_high > 0 AS conflicting")
    )


def get_valid_reports(outcomes_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return distinct outcome reports with a valid label, ignoring null and provisional labels."""
    return (
        outcomes_df.where(has_valid_label(spec))
        .select("request_id", "reported_at", quote_identifier(spec.target))
        .distinct()
    )


def latest_class(spec: DatasetSpec, condition: str = "true") -> str:
    """Return a SQL aggregate for the class of the latest report matching ``condition``. Ties go to the positive class.

    Using two max() calls allows hash aggregation, which a max() over (time, class) structs would not.
    """
    latest_at = f"max(if({condition}, reported_at, NULL))"
    latest_positive_at = (
        f"max(if({condition} AND {is_positive(spec)}, reported_at, NULL))"
    )
    return f"if({latest_at} IS NULL, NULL, {class_name(f'{latest_positive_at} = {latest_at}', spec)})"


def get_current_labels(outcomes_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return each request's latest label and report time, its report count, and whether its reports conflict."""
    return (
        outcomes_df.where(has_valid_label(spec))
        .groupBy("request_id")
        .agg(
            *exprs(
                f"{latest_class(spec)} AS {quote_identifier(spec.target)}",
                "max(reported_at) AS reported_at",
                "count(*) AS n_reports",
                f"bool_or({is_positive(spec)}) AND NOT bool_and({is_positive(spec)}) AS revised",
            )
        )
    )


def with_current_labels(
    requests_df: DataFrame,
    outcomes_df: DataFrame,
    spec: DatasetSpec,
    how: str = "inner",
) -> DataFrame:
    """Add the latest reported label to each request. Requests must already be deduplicated."""
    return requests_df.join(
        get_current_labels(outcomes_df, spec).select(
            "request_id", quote_identifier(spec.target)
        ),
        "request_id",
        how,
    )


def get_weekly_labels(outcomes_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return each request's label as of the end of every week in which it was reported (``reported_in``).

    ``replaced_in`` is the next week with a report, or null for the current label.
    """
    return (
        outcomes_df.where(has_valid_label(spec))
        .groupBy("request_id", *exprs(f"{utc_week('reported_at')} AS reported_in"))
        .agg(*exprs(f"{latest_class(spec)} AS {quote_identifier(spec.target)}"))
        .selectExpr(
            "*",
            "lead(reported_in) OVER (PARTITION BY request_id ORDER BY reported_in) AS replaced_in",
        )
    )


def as_training_rows(
    df: DataFrame, origin: str, key_col: str, spec: DatasetSpec, *extra_cols: str
) -> DataFrame:
    """Project labelled rows to the common training schema: origin, source_id, features, target and ``extra_cols``."""
    return df.selectExpr(
        f"{literal(origin)} AS origin",
        f"{quote_identifier(key_col)} AS source_id",
        *quote_identifiers([*spec.features, spec.target]),
        *extra_cols,
    )
