"""Parse the lines of delivered CSV files into typed rows.

Input rows are (delivery_id, line_no, line_text), with the header at line 0. A features file has an unused index
column followed by the features. Targets are matched to feature lines by position.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions import text
from tidemark.functions.sql import (
    exprs,
    literal,
    literals,
    evaluate_once,
    quote_identifier,
    quote_identifiers,
)
from tidemark.functions.times import utc_day
from tidemark.operators.lookups import Lookup
from tidemark.spec import DatasetSpec

DELIVERY_KEY = ["delivery_id"]
LINE_KEY = ["delivery_id", "line_no"]
IS_VALID_LINE = "line_no > 0 AND reason IS NULL"


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Split each CSV line into a ``fields`` array column."""
    return lines_df.selectExpr(
        "*", f"{evaluate_once(text.csv_fields('line_text'))} AS fields"
    )


def _with_feature_positions(lines_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add the column count (``width``) and feature ``positions`` (-1 if missing) from each file's header."""
    names_expr = f"transform(fields, header -> replace({text.strip('header')}, '-', '_')) AS names"
    positions_expr = f"transform(array({literals(spec.features)}), name -> int(array_position(names, name)) - 1)"
    headers_df = with_fields(lines_df.where("line_no = 0")).selectExpr(
        "delivery_id", names_expr
    )
    layouts_df = headers_df.selectExpr(
        "delivery_id", "size(names) AS width", f"{positions_expr} AS positions"
    )
    return Lookup(layouts_df, DELIVERY_KEY).attach(lines_df, "left")


def parse_feature_lines(
    lines_df: DataFrame,
    spec: DatasetSpec,
    missing_tokens: Sequence[str] = text.MISSING_TOKENS,
    by_header: bool = False,
) -> DataFrame:
    """Parse lines into cleaned, typed features, adding ``reason``, ``feature`` and the raw text for invalid data lines.

    No lines are dropped, so one pass feeds the clean table, the quarantine and the report. With ``by_header``,
    features are resolved by name, so column order and extra columns do not matter.
    """
    if by_header:
        lines_df = _with_feature_positions(lines_df, spec)
        width = "width"
        has_missing_column = "nvl(array_min(positions), -1) < 0"
        positions = [f"positions[{i}]" for i in range(len(spec.features))]
    else:
        width = len(spec.features) + 1
        has_missing_column = "false"
        positions = range(1, width)
    cleaned_df = with_fields(lines_df).selectExpr(
        *lines_df.columns,
        "size(fields) AS n_fields",
        *(
            f"{text.clean_field(f'get(fields, {position})', missing_tokens)} AS {quote_identifier(name)}"
            for position, name in zip(positions, spec.features)
        ),
    )
    non_integer_cases = " ".join(
        f"WHEN NOT {text.is_integer(quote_identifier(name))} THEN {literal(name)}"
        for name in spec.numeric
    )
    validated_df = cleaned_df.selectExpr(
        "*",
        f"CASE WHEN n_fields != {width} THEN string(NULL) {non_integer_cases} END AS feature",
        f"""CASE WHEN line_no <= 0 THEN NULL
                 WHEN {has_missing_column} THEN 'missing_column'
                 WHEN line_text = '' THEN 'empty'
                 WHEN n_fields < {width} THEN 'too_few_fields'
                 WHEN n_fields > {width} THEN 'too_many_fields'
                 WHEN feature IS NOT NULL THEN 'not_integer' END AS reason""",
    )
    return validated_df.selectExpr(
        *LINE_KEY,
        *(
            f"try_cast({quote_identifier(c.name)} AS {c.dataType.simpleString()}) AS {quote_identifier(c.name)}"
            for c in spec.schema
        ),
        "reason",
        "feature",
        "if(reason IS NULL, NULL, line_text) AS line_text",
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return valid data lines as typed rows, with the current UTC date as ``load_date``."""
    load_date_expr = f"{utc_day('current_timestamp()')} AS load_date"
    return parsed_df.where(IS_VALID_LINE).selectExpr(
        "* EXCEPT (reason, feature, line_text)", load_date_expr
    )


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid data lines with their raw text and rejection reason."""
    return parsed_df.where("reason IS NOT NULL").select(
        *LINE_KEY, "reason", "feature", "line_text"
    )


def summarize_feature_files(parsed_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Compute n_lines, n_rows, n_quarantined, duplicates and ``nulls`` (non-zero counts by feature) per delivery."""
    records_df = parsed_df.selectExpr(
        "delivery_id",
        f"{IS_VALID_LINE} AS good",
        "reason IS NOT NULL AS bad",
        *(
            f"if({IS_VALID_LINE}, {name}, NULL) AS {name}"
            for name in quote_identifiers(spec.features)
        ),
    )
    null_counts = ", ".join(
        f"{literal(name)}, sum(if(good AND {quote_identifier(name)} IS NULL, copies, 0))"
        for name in spec.features
    )
    return (
        records_df.groupBy(*quote_identifiers(records_df.columns))
        .agg(*exprs("count(*) AS copies"))
        .groupBy("delivery_id")
        .agg(
            *exprs(
                "sum(copies) AS n_lines",
                "sum(if(good, copies, 0)) AS n_rows",
                "sum(if(bad, copies, 0)) AS n_quarantined",
                "sum(if(good, copies - 1, 0)) AS duplicates",
                f"map_filter(map({null_counts}), (feature, n) -> n > 0) AS nulls",
            )
        )
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, and count its nulls.

    Fields are aggregated by line width before the join with the header, so individual data lines are never joined.
    """
    fields_df = with_fields(lines_df).selectExpr(
        *LINE_KEY, "size(fields) AS width", "posexplode(fields) AS (position, field)"
    )
    column_stats_df = (
        fields_df.where("line_no > 0")
        .selectExpr("*", f"{text.clean_field('field')} AS value")
        .groupBy("delivery_id", "width", "position")
        .agg(
            *exprs(
                "count_if(value IS NULL) AS n_null",
                f"""max(CASE WHEN {text.is_integer("value")} THEN 1
                             WHEN value IS NULL OR {text.is_decimal("value")} THEN 2 ELSE 3 END) AS widest""",
            )
        )
    )
    return (
        fields_df.where("line_no = 0")
        .join(column_stats_df, ["delivery_id", "width", "position"], "left")
        .selectExpr(
            "delivery_id",
            "position",
            f"if(field = '', concat({literal(text.INDEX_PREFIX)}, ': ', position), field) AS column_name",
            f"{text.is_index_header('field')} AS is_index",
            "elt(nvl(widest, 3), 'int64', 'float64', 'object') AS dtype",
            "nvl(n_null, 0) AS n_null",
        )
    )


def find_target_columns(lines_df: DataFrame, spec: DatasetSpec) -> Lookup:
    """Find each file's target column, if any: match by name, or fall back to the file's only data column."""
    target_name = literal(spec.target)
    headers_df = with_fields(lines_df.where("line_no = 0")).selectExpr(
        "*",
        f"filter(fields, header -> NOT {text.is_index_header('header')}) AS candidates",
        f"""CASE WHEN array_contains(fields, {target_name}) THEN {target_name}
                 WHEN size(candidates) = 1 THEN candidates[0] END AS target_column""",
    )
    target_columns_df = headers_df.where("target_column IS NOT NULL").selectExpr(
        "delivery_id",
        "target_column",
        "int(array_position(fields, target_column) - 1) AS target_position",
    )
    return Lookup(target_columns_df, ["delivery_id"])


def parse_target_lines(
    lines_df: DataFrame,
    target_columns: Lookup,
    spec: DatasetSpec,
    missing_tokens: Sequence[str] = text.MISSING_TOKENS,
) -> DataFrame:
    """Parse each data line into a normalised label and a ``status`` indicating whether it is a valid class."""
    label_col = quote_identifier(spec.target)
    return with_fields(
        target_columns.attach(lines_df.where("line_no > 0"), "left")
    ).selectExpr(
        *LINE_KEY,
        "target_column",
        f"{text.clean_label('get(fields, target_position)', missing_tokens)} AS {label_col}",
        f"""CASE WHEN target_column IS NULL THEN 'no_target_column'
                 WHEN {label_col} IS NULL THEN 'missing'
                 WHEN {label_col} IN ({literals(spec.classes)}) THEN 'ok' ELSE 'unexpected' END AS status""",
    )
