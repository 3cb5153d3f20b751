"""Ingestion of CSV deliveries whose schema is not known in advance.

Column names come from each file's header and types are inferred from its values. Files with the same schema share
a *layout*, stored as one Parquet table, ``csv_rows/<layout>/delivery_id=<id>/``. The ``csv_layouts`` table maps
each file to its layout. Lines are parsed once; only the final write runs per layout.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession

from tidemark.functions import text
from tidemark.functions.sql import (
    array_of,
    exprs,
    literal,
    literal_rows,
    quote_identifier,
)
from tidemark.functions.stats import percent
from tidemark.functions.times import utc_now
from tidemark.operators import deliveries, rules
from tidemark.operators.deliveries import DELIVERY_KEY, LINE_KEY
from tidemark.operators.lookups import Lookup
from tidemark.plans.classes import (
    as_ingestion_entries,
    write_class_distribution,
    write_class_counts_by_delivery,
)
from tidemark.session import run_concurrently, materialize
from tidemark.sources.files import read_lines
from tidemark.sources.folders import Folder, resolve_output_folder
from tidemark.sources.tables import Table
from tidemark.spec import INCOME

_SPARK_TYPES = {"int64": "BIGINT", "float64": "DOUBLE", "object": "STRING"}
_CELL_SCHEMA = "position INT, column_name STRING, dtype STRING, int_value BIGINT, float_value DOUBLE, text_value STRING"
_LAYOUT_EXPR = "concat(file, '-', left(sha2(to_json(columns), 256), 16)) AS layout"


def _deduplicate_column_names(columns: Sequence[Row]) -> list[str]:
    """Return quoted header names, suffixing case-insensitive duplicates (.1, .2, ...) to avoid clashes in Parquet."""
    seen, names = set(LINE_KEY), []
    for column in columns:
        name, suffix = column.column_name, 0
        while name.lower() in seen:
            suffix += 1
            name = f"{column.column_name}.{suffix}"
        seen.add(name.lower())
        names.append(quote_identifier(name))
    return names


def _write_layout_table(
    layout: Row, lines: DataFrame, scope: DataFrame, folder: Folder
) -> DataFrame:
    """Replace the deliveries in ``scope`` in one layout's table, then read the whole table back as one row per cell."""
    names = _deduplicate_column_names(layout.columns)
    cast_exprs = (
        f"CAST(fields[{i}] AS {_SPARK_TYPES[column.dtype]}) AS {names[i]}"
        for i, column in enumerate(layout.columns)
    )
    table = Table(folder / "csv_rows" / layout.layout, DELIVERY_KEY)
    layout_filter = f"layout = {literal(layout.layout)}"
    if layout.changed:
        table.upsert(
            lines.where(layout_filter).selectExpr(*LINE_KEY, *cast_exprs),
            DELIVERY_KEY,
            scope.where(layout_filter),
        )

    def build_cell_struct(column: Row, name: str) -> str:
        values = (name if dtype == column.dtype else "NULL" for dtype in _SPARK_TYPES)
        return f"CAST(struct({', '.join([*map(literal, column), *values])}) AS STRUCT<{_CELL_SCHEMA}>)"

    cells_expr = array_of(
        map(build_cell_struct, layout.columns, names), f"STRUCT<{_CELL_SCHEMA}>"
    )
    return table.read().selectExpr(
        "delivery_id",
        f"{literal(layout.file)} AS file",
        "line_no",
        f"inline({cells_expr})",
    )


def _describe_feature_files(lines: DataFrame) -> DataFrame:
    """Return the ``width``, data ``columns`` and their ``null_counts`` for each file that has a header."""
    column_struct = "if(is_index, NULL, struct(struct(position, column_name, dtype) AS column, n_null))"
    return (
        deliveries.infer_column_types(lines)
        .groupBy(DELIVERY_KEY)
        .agg(
            *exprs(
                "count(*) AS width",
                f"sort_array(collect_list({column_struct})) AS found",
            )
        )
        .selectExpr(
            "* EXCEPT (found)",
            "found.column AS columns",
            "found.n_null AS null_counts",
            "'features' AS file",
        )
    )


def _reports(files: DataFrame, parsed_df: DataFrame, classes: DataFrame) -> DataFrame:
    """Build one report per delivery. Duplicates are counted on typed values, so 7 and 007 are equal."""
    row_counts = (
        parsed_df.groupBy("delivery_id", "fields")
        .agg(*exprs("count_if(reason IS NULL) AS kept", "count(reason) AS dropped"))
        .groupBy(DELIVERY_KEY)
        .agg(
            *exprs(
                "sum(kept) AS n_rows",
                "sum(greatest(kept - 1, 0)) AS duplicates",
                "sum(dropped) AS dropped",
            )
        )
    )
    null_stats_struct = f"struct(c.column_name AS feature, n AS n_null, {percent('n', 'n_rows')} AS null_pct)"
    return (
        files.join(row_counts, DELIVERY_KEY, "left")
        .join(classes, DELIVERY_KEY, "left")
        .selectExpr(
            "*",
            f"filter(zip_with(columns, null_counts, (c, n) -> {null_stats_struct}), c -> c.n_null > 0) AS nulls",
        )
        .selectExpr(
            "delivery_id",
            f"{literal(utc_now())} AS timestamp_utc",
            "status",
            "nvl(n_rows, 0) AS rows",
            "nvl(array_size(columns), 0) AS columns",
            "nvl(duplicates, 0) AS duplicates_detected",
            "nulls AS null_values_per_column",
            f"filter(nulls, c -> c.null_pct > {rules.NULL_WARNING_PCT}) AS nulls_over_5",
            f"filter(nulls, c -> c.null_pct > {rules.NULL_ERROR_PCT}) AS nulls_over_20",
            "target_column",
            "if(n_classes IS NULL, array(), classes) AS target_classes",
            "nvl(n_classes, 0) AS n_target_classes",
            "nvl(dropped, 0) AS quarantined_lines",
        )
    )


def _write_reports(
    files: DataFrame, parsed_df: DataFrame, labels: DataFrame, folder: Folder
) -> None:
    class_counts = materialize(rules.count_classes(labels, INCOME.target, DELIVERY_KEY))
    classes = write_class_counts_by_delivery(
        class_counts, folder / "csv_delivery_classes", files
    )
    reports = materialize(_reports(files, parsed_df, classes))
    Table(folder / "csv_delivery_reports", DELIVERY_KEY, "json").upsert(
        reports, DELIVERY_KEY
    )
    metric_columns = ("rows", "duplicates_detected", "quarantined_lines")
    totals_by_status = reports.groupBy("status").agg(
        *exprs("count(*) AS n", *(f"sum({name}) AS {name}" for name in metric_columns))
    )
    totals = totals_by_status.collect()
    summary = {
        "status": (
            "success"
            if any(total.status == "success" for total in totals)
            else "failed"
        ),
        "deliveries": {total.status: total.n for total in totals},
        **{name: sum(total[name] for total in totals) for name in metric_columns},
    }
    class_summary = write_class_distribution(
        class_counts, folder / "csv_ingestion_classes"
    )
    folder.write_report(
        "csv_ingestion_report", summary | as_ingestion_entries(class_summary)
    )


def _parse_features(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse each data line of ``files`` into the cleaned ``fields`` of its data columns, or a rejection ``reason``."""
    cleaned_value = text.clean_field("fields[c.position]")
    normalization_cases = " ".join(
        f"WHEN '{dtype}' THEN string(try_cast({cleaned_value} AS {spark_type}))"
        for dtype, spark_type in _SPARK_TYPES.items()
    )
    layout_lookup = Lookup(
        files.selectExpr("delivery_id", "width", "columns", _LAYOUT_EXPR), DELIVERY_KEY
    )
    return deliveries.with_fields(
        layout_lookup.attach(lines.where("line_no > 0"))
    ).selectExpr(
        *LINE_KEY,
        "layout",
        f"if(size(fields) = width, transform(columns, c -> CASE c.dtype {normalization_cases} END), NULL) AS fields",
        "CASE WHEN size(fields) < width THEN 'too_few_fields' WHEN size(fields) > width THEN 'too_many_fields' END"
        " AS reason",
        "if(size(fields) = width, NULL, line_text) AS line_text",
    )


def _write_rows(
    lines: DataFrame, layouts: DataFrame, deliveries_df: DataFrame, folder: Folder
) -> DataFrame:
    """Upsert the lines into their layout tables, removing each delivery from any table that previously held it."""
    spark = folder.spark
    catalog = Table(folder / "csv_layouts").recover()
    existing_layouts = catalog.read_as(layouts.schema.toDDL())
    changed_layouts = materialize(
        existing_layouts.join(deliveries_df, DELIVERY_KEY, "semi").unionByName(layouts)
    )
    all_layouts = changed_layouts.selectExpr("*", "true AS changed").unionByName(
        existing_layouts.selectExpr("*", "false AS changed")
    )
    distinct_layouts = all_layouts.groupBy("layout", "file", "columns").agg(
        *exprs("bool_or(changed) AS changed")
    )
    partitioned_lines = (
        Table(resolve_output_folder(spark, None) / "lines", ["layout"])
        .overwrite(lines)
        .read()
    )
    write_tasks = (
        partial(_write_layout_table, layout, partitioned_lines, changed_layouts, folder)
        for layout in distinct_layouts.collect()
    )
    cell_dfs = run_concurrently(spark, *write_tasks)
    catalog.upsert(layouts, DELIVERY_KEY, deliveries_df)
    empty_df = literal_rows(
        spark, [], f"delivery_id BIGINT, file STRING, line_no BIGINT, {_CELL_SCHEMA}"
    )
    return reduce(DataFrame.union, cell_dfs, empty_df)


def ingest_any_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV deliveries of any schema, reading column names from the header and inferring types from the values.

    Index columns are dropped, and lines with the wrong field count are quarantined. Each delivery's JSON report lists
    its nulls, duplicates and classes, or identifies the missing file or column. A rerun replaces a delivery's output.
    Returns one row per stored cell.
    """
    folder = resolve_output_folder(spark, output_dir)
    feature_lines = read_lines(spark, data_dir, "feature_lines")
    target_lines = read_lines(spark, data_dir, "target_lines", required=False)
    target_columns = deliveries.find_target_columns(target_lines, INCOME)
    source_flags = feature_lines.selectExpr("delivery_id", "1 AS side").union(
        target_lines.selectExpr("delivery_id", "2")
    )
    files = materialize(
        source_flags.groupBy(DELIVERY_KEY)
        .agg(*exprs("bit_or(side) AS sides"))
        .join(_describe_feature_files(feature_lines), DELIVERY_KEY, "left")
        .join(target_columns.facts, DELIVERY_KEY, "left")
        .selectExpr(
            "*",
            """CASE WHEN sides = 2 THEN 'no_features_file' WHEN sides = 1 THEN 'no_targets_file'
                    WHEN width IS NULL THEN 'no_header' WHEN target_column IS NULL THEN 'no_target_column'
                    ELSE 'success' END AS status""",
        )
    )
    valid_files = files.where("status = 'success'")
    target_columns_expr = "array(struct(target_position AS position, target_column AS column_name, 'object' AS dtype)) AS columns"
    target_files = valid_files.selectExpr(
        *target_columns.facts.columns, "'targets' AS file", target_columns_expr
    )
    target_lookup = Lookup(
        target_files.selectExpr(*target_columns.facts.columns, _LAYOUT_EXPR),
        DELIVERY_KEY,
    )
    all_labels = deliveries.parse_target_lines(target_lines, target_lookup, INCOME)
    parsed_df, labels = run_concurrently(
        spark,
        lambda: materialize(_parse_features(feature_lines, valid_files)),
        lambda: materialize(all_labels.where("target_column IS NOT NULL")),
    )

    valid_lines = parsed_df.where("reason IS NULL").select(
        *LINE_KEY, "layout", "fields"
    )
    lines = valid_lines.union(
        target_lookup.attach(labels).selectExpr(
            *LINE_KEY, "layout", f"array({INCOME.target})"
        )
    )
    catalog_columns = ("delivery_id", "file", "columns", _LAYOUT_EXPR)
    layouts = valid_files.selectExpr(*catalog_columns).union(
        target_files.selectExpr(*catalog_columns)
    )
    quarantined_lines = parsed_df.where("reason IS NOT NULL").select(
        *LINE_KEY, "reason", "line_text"
    )
    cells_df, *_ = run_concurrently(
        spark,
        lambda: _write_rows(lines, layouts, files, folder),
        lambda: Table(folder / "csv_quarantined_lines", DELIVERY_KEY).upsert(
            quarantined_lines, DELIVERY_KEY, files
        ),
        lambda: _write_reports(files, parsed_df, labels, folder),
    )
    return cells_df
